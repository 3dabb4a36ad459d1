"""Batch jobs that sync the stored stops and scores with stop updates."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.functions.bands import MAX_DISTANCE_M
from stopreach.operators import register
from stopreach.operators.points import LOCATION_KEYS
from stopreach.operators.proximity import join_within
from stopreach.operators.scoring import score_points
from stopreach.operators.stored_table import StoredTable
from stopreach.plans.inputs import Inputs
from stopreach.sources import schemas, sinks
from stopreach.sources.scratch import new_folder, drop_staged, stage


def stop_register_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert the feed's stops, then openings, moves and closures, into ``<output>/register`` and return active stops.

    Invalid updates are appended to ``<output>/quarantined_updates`` with the reason in ``fault``.
    """
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "register")
    table = open_register(spark, output)
    upsert_states(table, register.feed_states(inputs.stops))
    # After validation, only quarantined updates need their entries.
    validated = stage(
        register.validate_updates(inputs.updates).withColumn(
            "entries", F.expr("nvl2(fault, entries, NULL)")
        )
    )
    for batch in batch_by_arrival(validated, n_batches):
        upsert_states(table, register.states_from_updates(batch))
    invalid_updates = (
        validated.where("fault IS NOT NULL")
        .select(*inputs.updates.columns, "fault")
        .distinct()
    )
    sinks.append_missing(invalid_updates, f"{output}/quarantined_updates", "update_id")
    return (
        table.read()
        .where("NOT removed")
        .select(*register.STOP_KEYS, "longitude", "latitude", "update_id")
    )


def stop_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each stop's location history to ``<output>/stop_history``, so that past scores can be reproduced."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "register")
    return sinks.write_table(
        register.build_version_history(inputs.stop_states), f"{output}/stop_history"
    )


def score_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh ``<output>/point_scores`` after stops open, move or close, and return the points whose score changed.

    The initial load uses the feed. ``<output>/scored_stops`` holds the stops that the scores were computed from.
    Points inserted, updated or deleted since the last run are also synced.
    """
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "register")
    scores = open_scores(spark, output)
    stops_snapshot = StoredTable(
        spark, f"{output}/scored_stops", register.STATE_SCHEMA, register.STOP_KEYS
    )
    feed_states = stage(register.feed_states(inputs.stops))
    old_stops = stops_snapshot.read() if stops_snapshot.exists else None
    # If this run is interrupted, the next one must not assume that the scores still match the old snapshot.
    stops_snapshot.invalidate()
    if not scores.exists:
        scores.overwrite(
            score_points(inputs.points, feed_states).select(
                *inputs.points.columns, "score"
            )
        )
        old_stops = feed_states
    states = feed_states.union(
        register.states_from_updates(register.validate_updates(inputs.updates))
    )
    new_stops = stage(register.latest_states(states).where("NOT removed"))
    changed = refresh_scores(scores, inputs.points, old_stops, new_stops)
    stops_snapshot.overwrite(new_stops)
    return changed


def open_register(spark: SparkSession, output: str) -> StoredTable:
    """Open the table of latest stop states. Removed stops remain as tombstones, so late updates cannot restore them."""
    return StoredTable(
        spark,
        f"{output}/register",
        register.STATE_SCHEMA,
        register.STOP_KEYS,
        register.STATE_ORDER,
    )


def upsert_states(table: StoredTable, states: DataFrame) -> None:
    """Upsert ``states``, keeping the latest state for each stop. Idempotent and independent of arrival order."""
    table.upsert(register.latest_states(states))


def batch_by_arrival(updates: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield batches of updates in arrival order, split into equal ``received_at`` intervals."""
    arrival_micros = F.unix_micros("received_at")
    min_micros, max_micros = updates.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_micros is not None:
        interval = (max_micros - min_micros) // n_batches + 1
        for start in range(min_micros, max_micros + 1, interval):
            start_ts, end_ts = (
                F.timestamp_micros(F.lit(micros))
                for micros in (start, start + interval)
            )
            yield updates.where(
                (F.col("received_at") >= start_ts) & (F.col("received_at") < end_ts)
            )


def open_scores(spark: SparkSession, output: str) -> StoredTable:
    """Open the table of points and their scores."""
    schema = f"{schemas.TABLES['populated_points']}, score bigint"
    return StoredTable(spark, f"{output}/point_scores", schema, ["point_id"])


def refresh_scores(
    table: StoredTable,
    points: DataFrame,
    old_stops: DataFrame | None,
    new_stops: DataFrame,
) -> DataFrame:
    """Incrementally update a table scored against ``old_stops`` to hold ``points`` scored against ``new_stops``.

    Returns the existing points whose score changed. Only new or modified points, and those within range of a
    location whose stop count changed, are scored. If ``old_stops`` is ``None``, all points are. Scores are
    recomputed rather than adjusted by a delta, so the refresh is idempotent.
    """
    attributes = F.struct(*LOCATION_KEYS, "population")
    stored = table.read().select(
        "point_id", attributes.alias("stored"), F.col("score").alias("old_score")
    )
    point_diff = points.join(stored, "point_id", "full").withColumn(
        "same", attributes.eqNullSafe(F.col("stored"))
    )
    point_diff = stage(point_diff.drop("stored"))
    affected = point_diff.where("area_id IS NOT NULL")
    if old_stops is not None:
        stop_deltas = new_stops.select(*LOCATION_KEYS, F.lit(1).alias("gain")).union(
            old_stops.select(*LOCATION_KEYS, F.lit(-1))
        )
        changed_locations = (
            stop_deltas.groupBy(*LOCATION_KEYS)
            .agg(F.sum("gain").alias("gain"))
            .where("gain <> 0")
        )
        nearby_points = join_within(
            affected.where("same"), changed_locations, MAX_DISTANCE_M, "semi"
        )
        affected = stage(nearby_points.unionByName(affected.where("NOT same")))
    scored = score_points(affected, new_stops).select(*affected.columns, "score")
    changed = stage(scored.where("NOT same OR score <> old_score"))
    table.upsert(changed, gone=point_diff.where("area_id IS NULL"))
    drop_staged(point_diff)
    return changed.where("score <> old_score").selectExpr(
        "point_id", "area_id", "old_score", "score AS new_score"
    )
