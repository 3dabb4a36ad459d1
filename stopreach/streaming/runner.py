"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stopreach.sources.scratch import row_count, short_lived_stages, stage


def run_stream(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> None:
    """Call ``handler`` with each non-empty micro-batch of ``df`` and its batch ID, resuming from ``checkpoint``.

    Without ``interval``, processes all available data and returns. With a trigger interval such as ``"1 minute"``,
    runs until stopped. The last batch may be replayed after a restart, so handlers must be idempotent.
    """
    spark = df.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_stages(spark):
            # Stage the batch so that the stateful operator runs only once and the handler's queries can use AQE.
            staged = stage(batch, reader=spark)
            if row_count(staged):
                handler(staged, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    writer.foreachBatch(process_batch).start().awaitTermination()
