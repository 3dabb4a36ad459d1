"""Multi-source breadth-first search (BFS) over grid cells, with no depth limit.

Each tile is searched in full within one task, and Spark only propagates the frontier across tile borders.
The number of iterations therefore depends on how many tiles the longest path crosses, not on its step count.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.kernels.graph import UNREACHED, neighbour_table, propagate_labels
from stopreach.operators.joins import broadcast_if_small, join_lookup
from stopreach.session import task_count
from stopreach.sources.scratch import extend, drop_staged, row_count, stage

# Tile side length in cells. An area with at most one tile's worth of cells is a single tile, regardless of shape.
TILE_CELLS = 256

_TILE_KEYS = ["area_id", "tile_x", "tile_y"]
_STATE_COLUMNS = [*grid.CELL_KEYS, "tiled", "n_steps", "source"]
_STATE_SCHEMA = (
    "area_id bigint, cell_x int, cell_y int, tiled boolean, n_steps int, source bigint"
)


def steps_to_sources(cells: DataFrame) -> DataFrame:
    """Propagate ``source``, a bigint that is null for most cells, through 8-connected cells.

    Each cell gets the minimum ``n_steps`` to any source, and the lowest ``source`` at that
    distance. Both are null if no source is reachable.
    """
    cells = stage(cells)
    area_tiling = cells.groupBy("area_id").agg(
        (F.count("*") > TILE_CELLS**2).alias("tiled")
    )
    initial_states = join_lookup(
        cells, area_tiling, ["area_id"], max_rows=row_count(cells)
    )
    initial_states = initial_states.withColumn(
        "n_steps", F.when(F.isnotnull("source"), 0)
    ).select(*_STATE_COLUMNS)
    updates = _run_bfs_per_tile(_replicate_to_tiles(initial_states))
    states = initial_states.union(updates)
    reached = states.where("NOT tiled AND n_steps IS NOT NULL").drop("tiled")
    if row_count(cells) > TILE_CELLS**2:
        candidates = _propagate_across_tiles(
            states.where("tiled"), updates.where("tiled")
        ).where("own AND n_steps IS NOT NULL")
        best = candidates.groupBy(*grid.CELL_KEYS).agg(
            F.min(F.struct("n_steps", "source")).alias("best")
        )
        reached = reached.union(best.select(*grid.CELL_KEYS, "best.*"))
    return (
        cells.drop("source")
        .join(reached, list(grid.CELL_KEYS), "left")
        .select(*cells.columns, "n_steps")
    )


def _propagate_across_tiles(states: DataFrame, updates: DataFrame) -> DataFrame:
    """Rerun BFS on tiles bordering an updated cell until convergence, and return the full history of cell states.

    States are stored in one table, hash-partitioned by tile. Each iteration reads only the partitions of its active
    tiles and appends only the cells it updates.
    """
    n_buckets = task_count(states.sparkSession)

    def bucket_by_tile(cells: DataFrame) -> DataFrame:
        return _replicate_to_tiles(cells).withColumn(
            "bucket", F.pmod(F.hash(*_TILE_KEYS), F.lit(n_buckets))
        )

    history = extend(None, bucket_by_tile(states), "bucket")
    superseded = []
    while True:
        frontier = bucket_by_tile(updates).where("NOT own")
        buckets, frontier_size = frontier.agg(
            F.collect_set("bucket"), F.count("*")
        ).first()
        if not frontier_size:
            return history
        active_tiles = broadcast_if_small(frontier.select(*_TILE_KEYS), frontier_size)
        updates = _run_bfs_per_tile(
            history.where(F.col("bucket").isin(buckets)).join(
                active_tiles, _TILE_KEYS, "semi"
            )
        )
        history = extend(history, bucket_by_tile(updates), "bucket")
        drop_staged(*superseded)
        superseded = [updates]


def _run_bfs_per_tile(tiles: DataFrame) -> DataFrame:
    return stage(tiles.groupBy(*_TILE_KEYS).applyInArrow(_run_tile_bfs, _STATE_SCHEMA))


def _replicate_to_tiles(cells: DataFrame) -> DataFrame:
    """Replicate each cell to its ``own`` tile and to every tile it borders."""

    def tile_index_sql(cell_sql: str) -> str:
        return f"IF(tiled, floor(({cell_sql}) / {TILE_CELLS}), 0)"

    for axis in "xy":
        tile_range_sql = f"sequence({tile_index_sql(f'cell_{axis} - 1')}, {tile_index_sql(f'cell_{axis} + 1')})"
        cells = cells.selectExpr("*", f"explode({tile_range_sql}) AS tile_{axis}")
    return cells.selectExpr(
        "*",
        f"tile_x = {tile_index_sql('cell_x')} AND tile_y = {tile_index_sql('cell_y')} AS own",
    )


def _run_tile_bfs(tile: pa.Table) -> pa.Table:
    """Run BFS on a tile and return its own cells that get a shorter path, or a lower source at the same distance."""
    tile = tile.sort_by(
        [(name, "ascending") for name in ("cell_x", "cell_y", "n_steps", "source")]
    )
    is_best_state = np.append(
        True,
        np.diff([tile["cell_x"].to_numpy(), tile["cell_y"].to_numpy()]).any(axis=0),
    )
    tile = tile.filter(is_best_state)
    is_reached = tile["source"].is_valid().to_numpy()
    sources, source_index = np.unique(
        tile["source"].drop_null().to_numpy(), return_inverse=True
    )
    # Encode each state as one integer label that sorts by steps, then by source.
    step_cost = max(len(sources), 1)
    old_labels = np.full(len(tile), UNREACHED)
    old_labels[is_reached] = (
        tile["n_steps"].drop_null().to_numpy().astype(np.int64) * step_cost
        + source_index
    )
    neighbours = neighbour_table(
        tile["cell_x"].to_numpy(), tile["cell_y"].to_numpy(), grid.offsets_within(1)
    )
    new_labels = propagate_labels(old_labels, neighbours, step_cost)

    is_updated = (new_labels < old_labels) & tile["own"].to_numpy()
    n_steps, source_index = np.divmod(new_labels[is_updated], step_cost)
    cells = tile.select([*grid.CELL_KEYS, "tiled"]).filter(is_updated)
    return cells.append_column("n_steps", pa.array(n_steps, pa.int32())).append_column(
        "source", pa.array(sources[source_index], pa.int64())
    )
