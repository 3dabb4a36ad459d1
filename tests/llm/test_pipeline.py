"""Tests for the end-to-end pipeline with injected bad documents, operator query plans, and task retries."""

import os
import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

import corpus_pipeline
from stopreach.llm import queries
from stopreach.llm.mixing import mix_sources
from stopreach.llm.token_files import TokenFile
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_unique_text,
    make_arrow_table,
    write_corpus,
)
from tests.support.compare import assert_rows_equal


def test_token_stream_matches_shuffled_mix_of_clean_documents(spark, tmp_path):
    clean_rows = [
        (n, make_unique_text(n, 80), "en", "web" if n % 4 else "books", None)
        for n in range(40)
    ]
    question = make_unique_text("question", 15)
    footer = make_unique_text("footer", 60)
    bad_texts = [
        "too short",
        "spam spam spam " * 50,
        f"nothing of its own\n{footer}",
        clean_rows[1][1],
        clean_rows[2][1] + " with a few more words",
        f"{make_unique_text('leak', 70)} {question}!",
    ]
    rows = [
        (n, f"{text}\n{footer}" if n % 4 else text, *rest)
        for n, text, *rest in clean_rows
    ]
    rows += [(100 + n, text, "en", "web", None) for n, text in enumerate(bad_texts)]
    corpus_pipeline.main(
        [
            "--data",
            write_corpus(tmp_path, rows, [(1, question)]),
            "--output",
            f"{tmp_path}/tokens",
        ]
    )
    manifest = spark.read.parquet(f"{tmp_path}/tokens/documents")

    mixed = mix_sources(
        spark.createDataFrame(make_arrow_table(clean_rows, DOCUMENTS_SCHEMA))
    ).collect()
    assert [row.doc_id for row in manifest.orderBy("start").collect()] == [
        row.doc_id for row in mixed
    ]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    files = [
        TokenFile(path.read_bytes())
        for path in sorted(tmp_path.glob("tokens/files/*.tokens"))
    ]
    expected = [tokenizer.encode(row.text).ids + [queries.END_ID] for row in mixed]
    assert [ids.tolist() for file in files for ids in file] == expected


@pytest.fixture
def plans_of(spark, corpus_dir, capsys, monkeypatch):
    """Return a function that captures the query plans of a report and every intermediate table it writes."""
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    monkeypatch.setattr(queries, "spread_if_small", lambda df, *_: df)
    return lambda report: report(spark, corpus_dir).explain() or capsys.readouterr().out


@pytest.mark.parametrize(
    "report", [queries.line_dedup_report, queries.shard_report, queries.mixing_report]
)
def test_native_operators_use_no_python_udfs_and_only_equi_joins(plans_of, report):
    assert not re.search("Python|Pandas|Arrow|NestedLoop|Cartesian", plans_of(report))


@pytest.mark.parametrize(
    "report", [queries.contamination_report, queries.quality_report]
)
def test_texts_are_scanned_once(plans_of, report):
    assert (
        len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", plans_of(report))) == 1
    )


def _fail_first_attempt(df: DataFrame) -> DataFrame:
    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    "report",
    [
        queries.contamination_report,
        queries.substring_dedup_report,
        queries.line_dedup_report,
        queries.shard_report,
        queries.language_model_report,
        queries.near_copy_report,
        queries.token_report,
        queries.quality_report,
        queries.mixing_report,
    ],
)
def test_result_is_unchanged_by_task_retries(spark, corpus_dir, monkeypatch, report):
    expected = report(spark, corpus_dir).collect()
    read_documents = queries.read_documents
    monkeypatch.setattr(
        queries,
        "read_documents",
        lambda *args: _fail_first_attempt(read_documents(*args)),
    )
    assert_rows_equal(report(spark, corpus_dir), expected)
