"""Edge cases for all operators and stages: nulls, ties, duplicate rows, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stopreach.llm.decontamination import find_contamination
from stopreach.llm.line_dedup import remove_repeated_lines
from stopreach.llm.mixing import mix_sources_with_metadata
from stopreach.llm.near_dedup import find_near_copies
from stopreach.llm.quality import judge_quality
from stopreach.llm.sharding import assign_shards
from stopreach.llm.substring_dedup import remove_repeated_passages
from stopreach.llm.suffix_tree import score_texts, train_suffix_tree
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    items,
    make_unique_text,
    make_arrow_table,
)

_A, _B = (
    "\n".join(make_unique_text((name, line), 20) for line in range(3)) for name in "ab"
)
_LONG_TEXT = make_unique_text("long", 150_000).replace("s ", "s\n")
# The lang column holds a label that identifies each test case.
_ROWS = [
    (None, _A, "no id", None, None),
    (5, _A, "listed twice", "web", 1),
    (5, _A, "listed twice", "web", 1),
    (5, _B, "same id", "web", 1),
    (2**63 - 1, _B, "last id", "web", 1),
    (-(2**63), _LONG_TEXT, "long", "books", 1),
    (7, None, "null text", "web", None),
    (8, "", "empty", None, 0),
    (None, None, None, None, None),
]
_CONFLICTING_COLUMN_NAMES = "row id variant check host lines hash n_bytes slot found cut node label first size origin removed".split()

_OPERATORS = {
    "decontamination": lambda docs: find_contamination(
        docs, items(docs.sparkSession, [_B])
    ),
    "substring_dedup": remove_repeated_passages,
    "line_dedup": remove_repeated_lines,
    "sharding": lambda docs: assign_shards(docs, 1000),
    "scoring": lambda docs: score_texts(docs, train_suffix_tree(docs)),
    "near_dedup": find_near_copies,
    "quality": judge_quality,
    "mixing": lambda docs: mix_sources_with_metadata(docs, exponent=1, epochs=12).where(
        "copy = 1"
    ),
}
# Per operator: a filter on its output and the labels of the rows expected to match.
_EXPECTED_MATCHES = {
    "decontamination": ("n_hit = 60", ["last id", "same id"]),
    "substring_dedup": ("n_removed = 60 AND n_chars = 0", ["last id", "no id"]),
    "line_dedup": ("text = '' AND n_lines = 3", ["last id", "no id"]),
    "sharding": ("shard LIKE '%-%'", ["listed twice", "listed twice", "long"]),
    "near_dedup": (
        "representative",
        ["listed twice", "listed twice", "long", "null text", "same id"],
    ),
    "mixing": ("text IS NULL AND doc_id IS NOT NULL", ["null text"]),
}


@pytest.fixture(scope="module")
def odd(spark):
    extra_columns = {
        name: F.lit("mine")
        for name in [*_CONFLICTING_COLUMN_NAMES, "a.b c", "N_WORDS", "kept"]
    }
    return spark.createDataFrame(make_arrow_table(_ROWS, DOCUMENTS_SCHEMA)).withColumns(
        extra_columns
    )


@pytest.mark.parametrize("name", _OPERATORS)
def test_operator_handles_edge_case_rows(spark, odd, name):
    result = spark.createDataFrame(_OPERATORS[name](odd).toArrow())
    assert sorted(
        str(row.doc_id) for row in result.select("doc_id").collect()
    ) == sorted(str(row[0]) for row in _ROWS)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    if name in _EXPECTED_MATCHES:
        predicate, expected = _EXPECTED_MATCHES[name]
        assert (
            sorted(row.lang for row in result.where(predicate).select("lang").collect())
            == expected
        )
        assert {
            value
            for row in result.select(*_CONFLICTING_COLUMN_NAMES, "`a.b c`").collect()
            for value in row
        } == {"mine"}
        assert result.where("text IS NULL").count() == 2


@pytest.mark.parametrize("name", _OPERATORS)
def test_operator_returns_no_rows_for_empty_input(odd, name):
    assert _OPERATORS[name](odd.where("doc_id = 0")).collect() == []


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "quality_rules",
            ["last id", "listed twice", "listed twice", "long", "no id", "same id"],
        ),
        ("near_dedup", ["listed twice", "long", "null text", "same id"]),
        ("decontamination", sorted(str(row[2]) for row in _ROWS)),
        ("source_mixing", None),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(
    spark, odd, corpus_dir, name, expected
):
    result = dict(corpus_pipeline.STAGES)[name](spark, odd, corpus_dir)
    rows = result.collect()
    assert result.dtypes == odd.dtypes and set(rows) <= set(odd.collect())
    assert expected is None or sorted(str(row.lang) for row in rows) == expected


def test_token_output_writes_all_edge_case_rows(spark, odd, corpus_dir):
    manifest = corpus_pipeline.token_output(
        spark, odd.withColumn("shuffle_key", F.lit(0)), corpus_dir
    ).collect()
    assert sorted(str(row.doc_id) for row in manifest) == sorted(
        str(row[0]) for row in _ROWS
    )
    assert sum(row.n_tokens == 1 for row in manifest) == 3


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, odd, corpus_dir, name, stage):
    assert stage(spark, odd.where("doc_id = 0"), corpus_dir).collect() == []
