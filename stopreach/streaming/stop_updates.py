"""Streaming jobs for stop updates. No watermark is set because late updates must never be dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.jobs.register import upsert_states, open_register
from stopreach.operators import register
from stopreach.operators.joins import join_lookup
from stopreach.operators.stored_table import StoredTable
from stopreach.sources.scratch import new_folder, stage
from stopreach.sources.tables import stream_table
from stopreach.streaming.runner import run_stream

LATE_AFTER_SECONDS = 3600

_COUNTS_SCHEMA = "area_id bigint, change_date date, n_updates bigint, n_removed bigint, n_late bigint"
_JUMPS_SCHEMA = "update_id bigint, area_id bigint, stop_code string, previous_update_id bigint, distance_m double"
_STEPS_SCHEMA = (
    f"{register.STATE_SCHEMA}, before struct<{register.STATE_SCHEMA}>, period int"
)
# The move history is partitioned by event time into 30-day periods.
_PERIOD_SECONDS = 30 * 86400


def stream_stop_register(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest state of each stop, including removed stops, into ``<output>/register`` as updates arrive."""
    output = output or new_folder(spark, "stream")
    table = open_register(spark, output)
    states = _read_state_stream(spark, data_dir)
    run_stream(
        states,
        lambda batch, _: upsert_states(table, batch),
        f"{output}/checkpoints/register",
        every,
    )
    return table.read()


def stream_update_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count deduplicated updates, removals and late arrivals per area and UTC day in ``<output>/update_counts``."""
    output = output or new_folder(spark, "stream")
    table = StoredTable(
        spark, f"{output}/update_counts", _COUNTS_SCHEMA, ["area_id", "change_date"]
    )
    counts = (
        stream_table(spark, data_dir, "stop_updates")
        .where("changed_at IS NOT NULL")
        .selectExpr(
            "update_id",
            "area_id",
            "removed",
            "date_from_unix_date(int(floor(unix_seconds(changed_at) / 86400))) AS change_date",
            f"unix_micros(received_at) - unix_micros(changed_at) > {LATE_AFTER_SECONDS} * 1000000L AS late",
        )
        .dropDuplicates(["update_id"])
        .groupBy("area_id", "change_date")
        .agg(
            F.count("*").alias("n_updates"),
            F.count_if("removed").alias("n_removed"),
            F.count_if("late").alias("n_late"),
        )
    )
    run_stream(
        counts,
        lambda batch, _: table.upsert(batch),
        f"{output}/checkpoints/update_counts",
        every,
    )
    return table.read()


def stream_stop_jumps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    min_metres: float = 1000,
) -> DataFrame:
    """Record updates that move a stop by at least ``min_metres`` (likely errors) in ``<output>/jumps``.

    A late update can fall between any two earlier ones, so every move is appended to ``<output>/moves`` with its
    predecessor. Keeping this history in the state store would let a hot key grow without bound in a single task.
    An in-order update only needs its stop's row in ``<output>/last_moves``. Only late updates read the history,
    starting from their own event time.
    """
    output = output or new_folder(spark, "stream")
    jumps = StoredTable(spark, f"{output}/jumps", _JUMPS_SCHEMA, ["update_id"])
    last_moves = StoredTable(
        spark,
        f"{output}/last_moves",
        register.STATE_SCHEMA,
        register.STOP_KEYS,
        register.STATE_ORDER,
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        latest = stage(last_moves.read(matching=batch))
        known_moves = latest.unionByName(
            _history_for_late_moves(batch, latest, f"{output}/moves")
        )
        steps = stage(register.changed_steps(known_moves, batch))
        # Duplicate steps and steps split by a later move are harmless: only a step's two moves are read back.
        partitioned_steps = steps.withColumn("period", _period("changed_at")).hint(
            "rebalance", "period"
        )
        partitioned_steps.write.mode("append").partitionBy("period").parquet(
            f"{output}/moves"
        )
        distances = register.with_step_length(steps)
        is_jump = F.col("distance_m") >= min_metres
        jumps.upsert(
            distances.where(is_jump),
            gone=distances.where(~is_jump & F.col("was_known")),
        )
        last_moves.upsert(register.latest_states(batch))

    move_stream = _read_state_stream(spark, data_dir).where("NOT removed")
    run_stream(move_stream, process_batch, f"{output}/checkpoints/jumps", every)
    return jumps.read()


def _history_for_late_moves(
    batch: DataFrame, last_moves: DataFrame, history_path: str
) -> DataFrame:
    """Read the history of each stop with out-of-order moves, starting just before the earliest one in the batch."""
    earliest = batch.groupBy(*register.STOP_KEYS).agg(
        F.min("changed_at").alias("since")
    )
    late_stops = (
        earliest.join(last_moves, list(register.STOP_KEYS))
        .where("since <= changed_at")
        .select(*register.STOP_KEYS, "since")
    )
    first_period = late_stops.agg(F.min(_period("since"))).first()[0]
    if first_period is None:
        return last_moves.limit(0)
    recent_steps = (
        batch.sparkSession.read.schema(_STEPS_SCHEMA)
        .parquet(history_path)
        .where(F.col("period") >= first_period)
    )
    steps = join_lookup(recent_steps, late_stops, register.STOP_KEYS).where(
        "changed_at >= since"
    )
    return steps.select(
        F.inline(F.array_compact(F.array(F.struct(*register.STATE_COLUMNS), "before")))
    )


def _period(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / _PERIOD_SECONDS).cast("int")


def _read_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = stream_table(spark, data_dir, "stop_updates", spread_by="update_id")
    return register.states_from_updates(register.validate_updates(updates))
