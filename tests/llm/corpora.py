"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})


def make_unique_text(seed, n_words: int) -> str:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéñß", k=rng.randint(6, 11)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n\n",
    "one",
    "İSTANBUL ΣΊΣΥΦΟΣ J̌ é ́x 😀😀 中文 不 断 \x85 \x1c \x00 ﻿ don't <|endoftext|> #$%&*|<>",
    "x" * 3000 + " " + "x" * 2999 + "y",
    "again " * 500,
    "again " * 40 + "and " * 40 + "to and fro " * 40,
    "a\nb\nc\n" * 5 + " a \r\n\nB\nc\t\n",
    make_unique_text("lines", 90).replace("a", "a\r\n"),
]


def make_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark, texts: list[str | None], sources: list[str | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, split across three partitions."""
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]
    return spark.createDataFrame(make_arrow_table(rows, DOCUMENTS_SCHEMA)).repartition(
        3, "doc_id"
    )


def items(spark, texts: list[str | None]) -> DataFrame:
    """Build a benchmark DataFrame with sequential IDs from 0."""
    return spark.createDataFrame(
        make_arrow_table(list(enumerate(texts)), BENCHMARK_SCHEMA)
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def sample_rows(name: str) -> list[tuple]:
    table = pq.read_table(
        Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def write_corpus(
    directory: Path, document_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    pq.write_table(
        make_arrow_table(document_rows, DOCUMENTS_SCHEMA),
        directory / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(benchmark_rows, BENCHMARK_SCHEMA),
        directory / "benchmark.parquet",
    )
    return str(directory)


def read_texts(directory: str) -> dict[int, str]:
    rows = pq.read_table(f"{directory}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
