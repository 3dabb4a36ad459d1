"""Run any report, table job or stream by name on a directory of input tables."""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Sequence

from stopreach import catalogue
from stopreach.session import create_session
from stopreach.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for the ``run`` command. Reports go to ``<output>/results/<name>``; jobs write their own outputs."""
    queries = catalogue.discover_queries()
    query_help = "\n".join(
        f"  {name}\n      {catalogue.get_query_description(query)}"
        for name, query in queries.items()
    )
    parser = ArgumentParser(
        "stopreach run",
        description=__doc__,
        epilog=f"names:\n{query_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the names below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.add_argument(
        "--set",
        action="append",
        type=_parse_parameter,
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, such as top=20",
    )
    parser.add_argument(
        "--keep-result",
        action="store_true",
        help="also store the rows that a job or stream returns",
    )
    args = parser.parse_args(argv)
    query = queries[args.name]
    query_kwargs = dict(args.set)
    param_names = set(inspect.signature(query).parameters)
    allowed_params = param_names - {"spark", "data_dir", "output"}
    if not query_kwargs.keys() <= allowed_params:
        parser.error(
            f"the parameters of {args.name} are: {', '.join(sorted(allowed_params)) or 'none'}"
        )

    is_report = "output" not in param_names
    if not is_report:
        query_kwargs["output"] = args.output
    result = query(create_session(args.name), args.data, **query_kwargs)
    if is_report or args.keep_result:
        write_table(result, f"{args.output}/results/{args.name}")


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` argument. The value is decoded as JSON, falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
