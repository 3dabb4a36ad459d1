"""From raw documents to a shuffled stream of token ids.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input schema. See ``stopreach.llm.documents`` for how the stages handle nulls, duplicate rows, column
name collisions and empty tables.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stopreach.llm.decontamination import drop_contaminated
from stopreach.llm.mixing import mix_sources, with_shuffle_key
from stopreach.llm.near_dedup import drop_near_duplicates
from stopreach.llm.quality import apply_quality_rules
from stopreach.llm.queries import read_benchmark, read_documents, tokenise_and_index
from stopreach.session import create_session
from stopreach.sources.scratch import drop_staged, stage_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are null, short, repetitive or boilerplate-heavy."""
    return apply_quality_rules(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ``doc_id`` in each group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source is weighted by the square root of its size, then shuffle them.

    Upsampled copies keep their original ``doc_id``.
    """
    return mix_sources(docs)


def token_output(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all rows to token files in the shuffled order from source mixing, and return an index of their positions."""
    return tokenise_and_index(
        with_shuffle_key(docs.select("doc_id", "text")),
        "shuffle_key",
        output,
        tokenizer_dir,
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result as Parquet for the next stage.

    Token files are written to the new directory ``output``, which defaults to one under the session's shared directory.
    """
    *steps, final_step = (step for _, step in STAGES)
    df = read_documents(spark, sf_dir)
    previous_staged = []
    for step in [
        *steps,
        partial(final_step, output=output, tokenizer_dir=tokenizer_dir),
    ]:
        df = stage_result(spark, partial(step, spark, df, sf_dir))
        drop_staged(*previous_staged)
        previous_staged = [df]
    return df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the document index to ``<output>/documents``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    parser.add_argument(
        "--tokenizer-dir",
        help="folder of the vocabulary file (default: $TOKENIZER_DIR)",
    )
    args = parser.parse_args(argv)
    doc_index = run(
        create_session("corpus"), args.data, args.output, args.tokenizer_dir
    )
    doc_index.write.parquet(f"{args.output}/documents")


if __name__ == "__main__":
    main()
