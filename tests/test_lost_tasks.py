"""Test that results remain correct when tasks fail partway through and are retried."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from stopreach.jobs import scores
from stopreach.plans.inputs import Inputs
from stopreach.sources.named_files import write_files
from tests.support.compare import assert_matches_definition


def _fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after yielding all its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return df.mapInArrow(inject_failure, df.schema)


def test_scores_are_correct_after_task_retry(spark, data_dir, tmp_path):
    inputs = Inputs(spark, data_dir)
    scores_df = scores.run(
        _fail_first_attempt(inputs.delivered_points),
        _fail_first_attempt(inputs.feed),
        inputs.areas,
        str(tmp_path),
    )
    assert_matches_definition(scores_df, "access_score", data_dir)


def test_named_files_are_complete_after_task_retry(spark, tmp_path):
    output_dir = tmp_path / "two words"
    files_df = spark.range(20).selectExpr(
        "id % 3 || '/' || id || '.txt' AS name", "repeat('x', int(id)) AS content"
    )
    write_files(_fail_first_attempt(files_df), str(output_dir))
    assert {
        int(file.stem): file.read_text() for file in output_dir.glob("*/*.txt")
    } == {n: "x" * n for n in range(20)}
