"""Check reports that can be expressed in SQL against their reference queries."""

import duckdb
import pytest

from stopreach.definitions import definition
from stopreach.llm import queries
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize(
    ("name", "finding"),
    [
        ("contamination_report", "contaminated"),
        ("substring_dedup_report", "n_removed BETWEEN 1 AND n_words - 1"),
        ("line_dedup_report", "n_removed BETWEEN 1 AND n_lines - 1"),
        ("quality_report", "NOT base_failed AND NOT kept"),
    ],
)
def test_report_matches_sql_definition(spark, corpus_dir, name, finding):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(definition(name))
        report = getattr(queries, name)(spark, corpus_dir)
        assert report.columns == expected.columns
        assert_rows_equal(report, expected.fetchall())
        assert expected.filter(finding).fetchall()
