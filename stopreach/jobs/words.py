"""Count the words in a directory of text files."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.operators.words import count_words
from stopreach.plans.inputs import Inputs
from stopreach.session import create_session
from stopreach.sources.deliveries import read_texts
from stopreach.sources.scratch import new_folder, stage


def run(texts: DataFrame, output: str) -> DataFrame:
    """Count the words in the ``text`` column and write tab-separated word and count to ``<output>/word_counts``."""
    counts = stage(count_words(texts))
    counts.select(F.concat_ws("\t", "word", "occurrences")).write.mode(
        "overwrite"
    ).text(f"{output}/word_counts")
    return counts


def word_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the words in all documents and write tab-separated lines to ``<output>/word_counts``."""
    return run(Inputs(spark, data_dir).documents, output or new_folder(spark, "words"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``words`` command."""
    parser = ArgumentParser(prog="stopreach words", description=__doc__)
    parser.add_argument("--input", required=True, help="folder of text files")
    parser.add_argument("--output", required=True, help="folder for the results")
    args = parser.parse_args(argv)
    run(read_texts(create_session("words"), args.input), args.output)


if __name__ == "__main__":
    main()
