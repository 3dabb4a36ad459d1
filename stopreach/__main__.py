"""Command-line entry point: ``python -m stopreach <command> ...``."""

import logging
from argparse import REMAINDER, ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from stopreach.jobs import by_name, end_to_end, maps, points, scores, words

_COMMANDS = {
    "points": points,
    "scores": scores,
    "maps": maps,
    "all": end_to_end,
    "words": words,
    "run": by_name,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and dispatch to the selected subcommand."""
    commands_help = "\n".join(
        f"  {name:8}{module.__doc__}" for name, module in _COMMANDS.items()
    )
    parser = ArgumentParser(
        "stopreach",
        epilog=f"commands:\n{commands_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=_COMMANDS)
    parser.add_argument(
        "options", nargs=REMAINDER, help="see stopreach <command> --help"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stopreach").setLevel(logging.INFO)
    _COMMANDS[args.command].main(args.options)


if __name__ == "__main__":
    main()
