"""Stop history, built from the fetched stop list and the updates that open, move and close stops.

A stop is keyed by area and exact stop code. Its states are ordered by ``changed_at``, then ``update_id``,
never by arrival order. Both are null for the initial state from the feed, so it sorts before all updates.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopreach.functions import geo
from stopreach.operators.feed import with_position
from stopreach.operators.ordered import prepare_ordered_rows

STOP_KEYS = ("area_id", "stop_code")
STATE_ORDER = ("changed_at", "update_id")
STATE_COLUMNS = (
    *STOP_KEYS,
    "update_id",
    "changed_at",
    "removed",
    "longitude",
    "latitude",
)
STATE_SCHEMA = (
    "area_id bigint, stop_code string, update_id bigint, changed_at timestamp, removed boolean,"
    " longitude double, latitude double"
)


def feed_states(stops: DataFrame) -> DataFrame:
    """Return each stop's initial state from its last feed record. Records without a stop code are ignored."""
    records_by_stop = stops.where("stop_code IS NOT NULL").groupBy(*STOP_KEYS)
    return records_by_stop.agg(
        *[F.max_by(axis, "record_id").alias(axis) for axis in ("longitude", "latitude")]
    ).selectExpr(
        *STOP_KEYS,
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS changed_at",
        "false AS removed",
        "longitude",
        "latitude",
    )


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add each update's coordinates and its rejection reason as ``fault``, which is null for valid updates."""
    rejection_reason = (
        F.when(F.isnull("stop_code"), "no_stop_code")
        .when(F.isnull("changed_at"), "no_time")
        .when(~F.col("removed") & ~geo.has_valid_coordinates(), "no_position")
    )
    return with_position(updates).withColumn("fault", rejection_reason)


def states_from_updates(validated_updates: DataFrame) -> DataFrame:
    """Return the state after each update that passed ``validate_updates``. Removed stops have null coordinates."""
    accepted_updates = validated_updates.where("fault IS NULL")
    coordinates = {
        axis: F.when(~F.col("removed"), F.col(axis))
        for axis in ("longitude", "latitude")
    }
    return accepted_updates.withColumns(coordinates).select(*STATE_COLUMNS)


def latest_states(states: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest state per stop, or per combination of stop and ``extra_keys``."""
    latest = F.max(F.struct(*STATE_ORDER, "removed", "longitude", "latitude")).alias(
        "last"
    )
    return (
        states.groupBy(*STOP_KEYS, *extra_keys)
        .agg(latest)
        .select(*STOP_KEYS, *extra_keys, "last.*")
        .select(*STATE_COLUMNS, *extra_keys)
    )


def build_version_history(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of stop positions, with ``version_no``, ``valid_from`` and ``valid_to``."""
    position_changed = F.expr(
        "NOT (longitude <=> before.longitude AND latitude <=> before.latitude)"
    )
    versions = (
        prepare_ordered_rows(states.distinct(), STOP_KEYS, STATE_ORDER)
        .with_previous("before", "longitude", "latitude")
        .where(position_changed)
        .with_next("after", "changed_at")
        .where(~F.col("removed"))
        .with_position("earlier")
    )
    return versions.frame().selectExpr(
        *STOP_KEYS,
        "int(earlier + 1) AS version_no",
        "longitude",
        "latitude",
        "changed_at AS valid_from",
        "after.changed_at AS valid_to",
    )


def changed_steps(existing_moves: DataFrame, new_moves: DataFrame) -> DataFrame:
    """Merge new moves into the existing sequence and return those that are new or directly follow a new one.

    The ``before`` struct holds the stop's previous move. The inputs may contain duplicates, so a new move may
    also be in ``existing_moves``, as flagged by ``was_known``.
    """
    tagged_moves = existing_moves.withColumn("is_new", F.lit(False)).unionByName(
        new_moves.withColumn("is_new", F.lit(True))
    )
    moves = tagged_moves.groupBy(*STATE_COLUMNS).agg(
        F.max("is_new").alias("is_new"), (~F.min("is_new")).alias("was_known")
    )
    steps = (
        prepare_ordered_rows(moves, STOP_KEYS, STATE_ORDER)
        .with_previous("before", *STATE_COLUMNS, "is_new")
        .frame()
    )
    changed = steps.where("is_new OR before.is_new").drop("is_new")
    return changed.withColumn("before", F.col("before").dropFields("is_new"))


def with_step_length(steps: DataFrame) -> DataFrame:
    """Add ``previous_update_id`` and ``distance_m`` from the previous position. Both are null for a stop's first move."""
    distance = geo.haversine_m(
        "before.longitude", "before.latitude", "longitude", "latitude"
    )
    return steps.withColumns(
        {"previous_update_id": F.col("before.update_id"), "distance_m": distance}
    )


def states_as_of(states: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the states of active stops as of 00:00 UTC on up to 62 ``days``, given in ascending order.

    Bit n of the added ``days`` bitmask is set if the state is in effect on day n.
    """
    if not 0 < len(days) <= 62:
        raise ValueError("Give 1 to 62 days.")
    cutoffs = [
        int(datetime.combine(day, time(), timezone.utc).timestamp()) for day in days
    ]
    first_day_sql = " + ".join(
        f"IF(changed_at >= timestamp_seconds({cutoff}), 1, 0)" for cutoff in cutoffs
    )
    effective_states = latest_states(
        states.withColumn("first_day", F.expr(first_day_sql)), "first_day"
    )
    next_first_day = F.lead("first_day", default=len(days)).over(
        Window.partitionBy(*STOP_KEYS).orderBy("first_day")
    )
    return (
        effective_states.withColumn("end_day", next_first_day)
        .where("NOT removed AND first_day < end_day")
        .selectExpr(
            *STATE_COLUMNS, "shiftleft(1L, end_day) - shiftleft(1L, first_day) AS days"
        )
    )
