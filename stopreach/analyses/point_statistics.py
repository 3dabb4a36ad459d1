"""Summary statistics for sanity-checking populated points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions.arithmetic import WIDE_INTEGER, gcd
from stopreach.operators.joins import join_lookup
from stopreach.sources.scratch import row_count, stage

N_BINS = 10


def point_area(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``n_points`` and the land area per point, ``m2_per_point``, for every study area."""
    counts = points.groupBy("area_id").count()
    return areas.join(counts, "area_id", "left").selectExpr(
        "area_id",
        "coalesce(count, 0) AS n_points",
        "land_area_m2 / count AS m2_per_point",
    )


def population_bins(points: DataFrame, people_per_unit: int) -> DataFrame:
    """Count each area's points in ten fixed-width bins, one per density unit of ``people_per_unit`` people.

    Points below one unit fall in the first bin; points with eleven or more units are excluded.
    """
    binned_points = points.selectExpr(
        "area_id",
        f"greatest(population div {people_per_unit} - 1, 0) AS bin_no",
        "1L AS n_points",
    )
    counts = binned_points.groupBy("area_id").agg(_points_per_bin())
    return counts.select("area_id", F.posexplode("counts").alias("bin_no", "n_points"))


def population_histogram(points: DataFrame) -> DataFrame:
    """Explode ``equal_width_counts`` into one row per bin, with its lower and upper edges."""
    return (
        equal_width_counts(points)
        .select("*", F.posexplode("counts").alias("bin_no", "n_points"))
        .selectExpr(
            "area_id",
            "bin_no",
            f"low + bin_no * (high - low) / {N_BINS} AS lower_edge",
            f"low + (bin_no + 1) * (high - low) / {N_BINS} AS upper_edge",
            "n_points",
        )
    )


def equal_width_counts(points: DataFrame) -> DataFrame:
    """Return each area's point ``counts`` in equal-width population bins from ``low`` to ``high`` inclusive.

    Bins are assigned with integer arithmetic to avoid rounding errors at the edges. An area with only
    one distinct population value gets a range of width 1 centred on that value.
    """
    bin_index_sql = f"CAST(population - least AS {WIDE_INTEGER}) * {N_BINS} div nullif(most - least, 0)"
    margin_sql = "IF(least = most, 0.5D, 0D)"
    return (
        _with_area_range(_value_counts(points))
        .withColumn(
            "bin_no",
            F.expr(f"least(coalesce({bin_index_sql}, {N_BINS // 2}), {N_BINS - 1})"),
        )
        .groupBy("area_id", "least", "most")
        .agg(_points_per_bin())
        .selectExpr(
            "area_id",
            f"least - {margin_sql} AS low",
            f"most + {margin_sql} AS high",
            "counts",
        )
    )


def population_values(points: DataFrame) -> DataFrame:
    """Return each area's distinct population values, each as a ``multiple`` of ``unit``, their greatest common divisor."""
    value_counts = _value_counts(points)
    # Take each value's GCD with the area minimum first. No bigint has more than 161,280
    # divisors, which bounds the size of the collect_set result.
    units = (
        _with_area_range(value_counts)
        .groupBy("area_id", "least")
        .agg(F.collect_set(gcd(F.col("population"), F.col("least"))).alias("divisors"))
        .select("area_id", F.aggregate("divisors", "least", gcd).alias("unit"))
    )
    counts_with_unit = join_lookup(
        value_counts, units, ["area_id"], max_rows=row_count(value_counts)
    )
    return counts_with_unit.selectExpr(
        "area_id", "population", "n_points", "unit", "population div unit AS multiple"
    )


def _value_counts(points: DataFrame) -> DataFrame:
    return stage(
        points.groupBy("area_id", "population").agg(F.count("*").alias("n_points"))
    )


def _with_area_range(value_counts: DataFrame) -> DataFrame:
    ranges = value_counts.groupBy("area_id").agg(
        F.min("population").alias("least"), F.max("population").alias("most")
    )
    return join_lookup(
        value_counts, ranges, ["area_id"], max_rows=row_count(value_counts)
    )


def _points_per_bin() -> Column:
    """Return an aggregate expression that sums ``n_points`` per ``bin_no`` into an array, with 0 for empty bins."""
    return F.array(
        *[
            F.expr(f"sum(IF(bin_no = {bin_index}, n_points, 0))")
            for bin_index in range(N_BINS)
        ]
    ).alias("counts")
