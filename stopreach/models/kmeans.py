"""Weighted k-means with one clustering per area, fitting all areas together in a few passes.

Spark first aggregates each area to a summary of bounded size, regardless of its row count. A task computes
candidate centres from that summary, and Spark then evaluates them on all rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions.arithmetic import weighted_mean
from stopreach.kernels.centres import Embedding, group_means, k_means
from stopreach.operators.joins import join_lookup
from stopreach.sources.scratch import row_count, stage


@dataclass(frozen=True)
class KMeans:
    """Group rows into at most ``k`` clusters, using the coordinate columns ``axes`` and the ``weight`` column.

    ``error`` builds a row's squared distance to a centre from the centre's coordinate columns, and ``embed``
    defines the same metric for NumPy. A cluster is added only if it reduces the error by the fraction ``min_gain``.
    """

    axes: Sequence[str]
    weight: str
    k: int
    error: Callable[..., Column]
    embed: Embedding = np.asarray
    min_gain: float = 0.0

    def propose(
        self, df: DataFrame, initial_cluster: Column, cell_keys: Sequence[Column]
    ) -> DataFrame:
        """Return two trials of sorted ``centres`` per area: the ``initial_cluster`` means and their k-means refinement.

        The summary is grouped by ``initial_cluster`` and ``cell_keys``, so both must have bounded cardinality.
        """
        group_keys = {
            "start": initial_cluster,
            **{f"cell_{i}": key for i, key in enumerate(cell_keys)},
        }
        means = [weighted_mean(axis, self.weight).alias(axis) for axis in self.axes]
        summary = (
            df.withColumns(group_keys)
            .groupBy("area_id", *group_keys)
            .agg(*means, F.sum(self.weight).alias("weight"))
        )
        refine = partial(k_means, k=self.k, min_gain=self.min_gain, embed=self.embed)
        axes = self.axes
        sort_keys = [(name, "ascending") for name in group_keys]

        def fit_area(cells: pa.Table) -> pa.Table:
            cells = cells.sort_by(sort_keys)
            positions = np.array([cells[axis].to_numpy() for axis in axes]).T
            weights = cells["weight"].to_numpy()
            initial_centres = group_means(
                positions,
                weights,
                np.unique(cells["start"].to_numpy(), return_inverse=True)[1],
            )
            centres = [
                sorted(trial.tolist())
                for trial in (
                    initial_centres,
                    refine(positions, weights, initial_centres),
                )
            ]
            return pa.table(
                {
                    "area_id": pa.repeat(cells["area_id"][0], 2),
                    "trial": [0, 1],
                    "centres": centres,
                }
            )

        schema = "area_id bigint, trial bigint, centres array<array<double>>"
        return stage(summary.groupBy("area_id").applyInArrow(fit_area, schema))

    def best_trial(self, df: DataFrame, trials: DataFrame) -> DataFrame:
        """Assign rows to their nearest centre and return the ``clusters`` of each area's lowest-error trial.

        Each cluster has its ``centre`` and the ``mean`` and ``weight`` of its rows. Empty clusters are dropped.
        """
        clusters = (
            self._assign(df, trials)
            .groupBy("area_id", "trial", "centre_no")
            .agg(
                F.array(*[F.first(f"centre_{axis}") for axis in self.axes]).alias(
                    "centre"
                ),
                F.array(
                    *[weighted_mean(axis, self.weight) for axis in self.axes]
                ).alias("mean"),
                F.sum(self.weight).alias("weight"),
                F.expr(f"sum(error * {self.weight}) AS error"),
            )
        )
        per_trial = clusters.groupBy("area_id", "trial").agg(
            F.expr("sum(error) AS error"),
            F.expr(
                "sort_array(collect_list(struct(centre, mean, weight))) AS clusters"
            ),
        )
        return per_trial.groupBy("area_id").agg(
            F.expr("min_by(clusters, struct(error, trial)) AS clusters")
        )

    def each_cluster(self, areas: DataFrame, index_col: str) -> DataFrame:
        """Explode to one row per cluster, with its centre, weight and a zero-based ``index_col`` ordered by centre."""
        centre_exprs = [
            f"cluster.centre[{dim}] AS {axis}" for dim, axis in enumerate(self.axes)
        ]
        exploded = areas.select(
            "area_id", F.posexplode("clusters").alias(index_col, "cluster")
        )
        return exploded.selectExpr(
            "area_id", index_col, *centre_exprs, f"cluster.weight AS {self.weight}"
        )

    def _assign(self, df: DataFrame, trials: DataFrame) -> DataFrame:
        """Return each row once per trial, with its nearest centre and ``error``. Ties go to the first centre."""
        # Flat columns instead of nested arrays keep the generated code small enough for the JVM to compile.
        centre_cols = [[f"{axis}_{i}" for axis in self.axes] for i in range(self.k)]
        centre_exprs = [
            f"get(centres, {i})[{dim}] AS {name}"
            for i in range(self.k)
            for dim, name in enumerate(centre_cols[i])
        ]
        lookup = trials.selectExpr("area_id", "trial", "centres", *centre_exprs)
        errors = {f"error_{i}": self.error(*centre_cols[i]) for i in range(self.k)}
        when_clauses = " ".join(
            f"WHEN {name} THEN {i}" for i, name in enumerate(errors)
        )
        return (
            join_lookup(df, lookup, ["area_id"], max_rows=row_count(trials))
            .withColumns(errors)
            .withColumn("error", F.least(*errors, F.lit(None)))
            .withColumn("centre_no", F.expr(f"CASE error {when_clauses} END"))
            .selectExpr(
                "*",
                *[
                    f"centres[centre_no][{dim}] AS centre_{axis}"
                    for dim, axis in enumerate(self.axes)
                ],
            )
        )
