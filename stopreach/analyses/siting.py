"""Site selection for new stops and hubs. ``sites`` are proposed stops with valid coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions.arithmetic import sum_where
from stopreach.functions.bands import WALK_DISTANCE_M
from stopreach.functions.geo import is_inside_bbox
from stopreach.models.hubs import fit_hubs
from stopreach.models.median_centre import find_median_centres
from stopreach.operators.joins import join_lookup
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.operators.points import (
    BBOX_COLUMNS,
    LOCATION_KEYS,
    population_by_reachable_set,
    uncovered,
    with_area,
    with_coverage,
)
from stopreach.operators.proximity import join_within, target_location
from stopreach.sources.scratch import drop_staged, row_count, stage


def planned_stop_gain(
    points: DataFrame, stops: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute each site's reached and newly covered population independently, and rank sites per area by the latter."""
    locations = stage(sites.select(*LOCATION_KEYS).distinct())
    population_by_location = (
        join_within(
            with_coverage(points, stops), locations, WALK_DISTANCE_M, costly=True
        )
        .groupBy(*target_location())
        .agg(
            F.sum("population").alias("reached_population"),
            sum_where(~F.col("covered"), "population").alias("gained_population"),
        )
    )
    site_gains = (
        join_lookup(
            sites,
            population_by_location,
            LOCATION_KEYS,
            "left",
            max_rows=row_count(locations),
        )
        .fillna(0, ["reached_population", "gained_population"])
        .withColumn("best_first", -F.col("gained_population"))
    )
    ranked_sites = (
        prepare_ordered_rows(site_gains, ["area_id"], ["best_first", "site_id"])
        .with_position("n_better")
        .frame()
    )
    return ranked_sites.selectExpr(
        "site_id",
        "area_id",
        "reached_population",
        "gained_population",
        "int(n_better + 1) AS site_rank",
    )


def greedy_stop_siting(
    points: DataFrame, stops: DataFrame, sites: DataFrame, n_sites: int
) -> DataFrame:
    """Greedily select up to ``n_sites`` sites per area, maximising the newly covered population in each round.

    All areas are processed in parallel. Ties go to the lowest ``site_id``, so sites at the same location are
    deduplicated to that id. Population is pre-aggregated by set of reachable sites, and each round reads
    only those aggregates.
    """
    locations = sites.groupBy(*LOCATION_KEYS).agg(F.min("site_id").alias("site_id"))
    population_groups = stage(
        population_by_reachable_set(
            stage(uncovered(points, stops)), locations, "site_id"
        )
    )
    selected_sites = stage(_select_best_sites(population_groups, 1))
    for round_no in range(2, n_sites + 1):
        selected_ids = selected_sites.groupBy("area_id").agg(
            F.collect_list("site_id").alias("chosen")
        )
        uncovered_groups = join_lookup(
            population_groups, selected_ids, ["area_id"]
        ).where("NOT arrays_overlap(reach, chosen)")
        previous_sites = selected_sites
        selected_sites = stage(
            selected_sites.union(_select_best_sites(uncovered_groups, round_no))
        )
        converged = row_count(selected_sites) == row_count(previous_sites)
        drop_staged(previous_sites)
        if converged:
            break
    return selected_sites


def hub_sites(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Fit up to four district hubs to the population inside each area's bounding box. See ``fit_hubs``."""
    return fit_hubs(_filter_inside_bbox(points, areas))


def population_median_centre(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the geometric median of the population inside each area's bounding box. See ``find_median_centres``."""
    return find_median_centres(_filter_inside_bbox(points, areas), areas)


def _select_best_sites(population_groups: DataFrame, round_no: int) -> DataFrame:
    site_populations = population_groups.select(
        "area_id", F.explode("reach").alias("site_id"), "population"
    )
    site_gains = site_populations.groupBy("area_id", "site_id").agg(
        F.sum("population").alias("gain")
    )
    best_sites = site_gains.groupBy("area_id").agg(
        F.expr("min_by(site_id, struct(-gain, site_id)) AS site_id"),
        F.max("gain").alias("gained_population"),
    )
    return best_sites.select(
        "area_id", F.lit(round_no).alias("round_no"), "site_id", "gained_population"
    )


def _filter_inside_bbox(points: DataFrame, areas: DataFrame) -> DataFrame:
    return stage(
        with_area(points, areas, *BBOX_COLUMNS)
        .where(is_inside_bbox())
        .select(*LOCATION_KEYS, "population")
    )
