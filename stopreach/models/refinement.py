"""Run an iterative update on all areas in parallel until each one converges."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from stopreach.sources.scratch import row_count, stage

MAX_PASSES = 200

_log = logging.getLogger(__name__)


def iterate_until_converged(
    areas: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reapply ``update_fn`` to rows it has not marked as ``settled``, and return the final row for each area."""
    converged_dfs = []
    for _ in range(MAX_PASSES):
        result = stage(update_fn(areas))
        converged_dfs.append(result.where("settled").drop("settled"))
        areas = result.where("NOT settled")
        if not row_count(areas):
            return reduce(DataFrame.union, converged_dfs)
        _log.info(
            "%d areas have not settled after pass %d.",
            row_count(areas),
            len(converged_dfs),
        )
    raise RuntimeError(
        f"{row_count(areas)} areas have not settled after {MAX_PASSES} passes."
    )
