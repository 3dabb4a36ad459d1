"""Equity of stop supply between and within areas. Scores include all stops in range and use no scoring grid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.functions.arithmetic import sum_where, weighted_mean
from stopreach.functions.bands import BANDS, WALK_DISTANCE_M
from stopreach.operators.joins import join_lookup
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.operators.points import stop_locations
from stopreach.operators.scoring import score_against_locations, score_points
from stopreach.sources.scratch import row_count, stage

# Use forward offsets only, so each pair of adjacent cells is counted once.
_FORWARD_OFFSETS = [(1, -1), (1, 0), (1, 1), (0, 1)]


def area_ranking(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Rank areas by the ``covered_share`` of their population and report their mean score. Ties share a rank."""
    locations = stage(stop_locations(stops))
    is_covered = (
        F.expr(
            " + ".join(band.column for band in BANDS if band.upper_m <= WALK_DISTANCE_M)
        )
        > 0
    )
    area_stats = stage(
        score_against_locations(points, locations)
        .groupBy("area_id")
        .agg(
            F.sum("population").alias("people"),
            weighted_mean("score").alias("mean_score"),
            (sum_where(is_covered, "population") / F.sum("population")).alias(
                "covered_share"
            ),
        )
        .join(
            locations.groupBy("area_id").agg(F.sum("n_stops").alias("n_stops")),
            "area_id",
            "left",
        )
    )
    share_counts = (
        area_stats.groupBy("covered_share")
        .count()
        .withColumn("best_first", -F.col("covered_share"))
    )
    ranks = (
        prepare_ordered_rows(share_counts, [], ["best_first"])
        .with_total_before("n_better", F.col("count"))
        .frame()
    )
    return join_lookup(
        area_stats, ranks, ["covered_share"], max_rows=row_count(area_stats)
    ).selectExpr(
        "area_id",
        "people AS population",
        "coalesce(n_stops, 0) AS n_stops",
        "mean_score",
        "covered_share",
        "n_better + 1 AS area_rank",
    )


def access_inequality(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each area's population-weighted ``mean_weight`` and ``gini`` coefficient of stop weights.

    The Gini coefficient is defined over all pairs of people, but only needs the population at each weight: the
    difference between consecutive weights contributes to every pair with one person on each side of it.
    """
    area_window = Window.partitionBy("area_id")
    weight_window = area_window.orderBy("weight")
    return (
        score_points(points, stops)
        .groupBy("area_id", "weight")
        .agg(F.sum("population").alias("people"))
        .withColumns(
            {
                "step": F.col("weight")
                - F.lag("weight", default=0).over(weight_window),
                "below": F.sum("people").over(weight_window) - F.col("people"),
                "population": F.sum("people").over(area_window),
            }
        )
        .groupBy("area_id", "population")
        .agg(
            weighted_mean("weight", "people").alias("mean_weight"),
            F.expr(
                "sum(step * (below / population) * ((population - below) / population)) AS half_mean_gap"
            ),
        )
        .selectExpr(
            "area_id",
            "population",
            "mean_weight",
            "try_divide(half_mean_gap, mean_weight) AS gini",
        )
    )


def stop_supply_regression(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Fit a least-squares regression of stop weight on point population per area; null if population is constant."""
    fits = (
        score_points(points, stops)
        .groupBy("area_id")
        .agg(
            F.count("*").alias("n_points"),
            F.expr("min(population) < max(population) AS has_line"),
            F.expr("IF(min(weight) = max(weight), min(weight), NULL) AS only_weight"),
            F.regr_slope("weight", "population").alias("slope"),
            F.regr_intercept("weight", "population").alias("intercept"),
            F.regr_r2("weight", "population").alias("r_squared"),
        )
    )
    return fits.selectExpr(
        "area_id",
        "n_points",
        "IF(has_line, nvl2(only_weight, 0D, slope), NULL) AS slope",
        "IF(has_line, coalesce(double(only_weight), intercept), NULL) AS intercept",
        "IF(has_line AND only_weight IS NULL, r_squared, NULL) AS r_squared",
    )


def score_autocorrelation(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute Moran's I of the mean neighbourhood scores per area. Positive values mean similar scores cluster."""
    scored_points = score_points(points, stops).withColumns(grid.neighbourhood_cell())
    cells = stage(
        scored_points.groupBy(*grid.CELL_KEYS).agg(F.avg("score").alias("mean"))
    )
    area_stats = cells.groupBy("area_id").agg(
        F.count("*").alias("n_cells"),
        F.avg("mean").alias("area_mean"),
        F.expr("IF(min(mean) < max(mean), var_pop(mean), NULL) AS variance"),
    )
    neighbours = cells.select("*", grid.explode_offsets(_FORWARD_OFFSETS)).selectExpr(
        "area_id",
        "cell_x + dx AS cell_x",
        "cell_y + dy AS cell_y",
        "mean AS other_mean",
    )
    adjacency_stats = (
        join_lookup(
            cells,
            area_stats.select("area_id", "area_mean"),
            ["area_id"],
            max_rows=row_count(cells),
        )
        .join(neighbours.hint("merge"), list(grid.CELL_KEYS))
        .groupBy("area_id")
        .agg(
            F.count("*").alias("n_links"),
            F.expr("avg((mean - area_mean) * (other_mean - area_mean)) AS covariance"),
        )
    )
    return area_stats.join(adjacency_stats, "area_id", "left").selectExpr(
        "area_id",
        "n_cells",
        "coalesce(n_links, 0) AS n_links",
        "try_divide(covariance, variance) AS morans_i",
    )
