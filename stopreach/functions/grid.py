"""The three spatial grids used for a study area.

* The scoring grid indexes cells east and north from the bounding box's south-west corner.
* The map grid indexes columns east and rows south from the bounding box's north-west corner.
* Neighbourhoods are indexed from longitude and latitude 0 and need no bounding box.

The first two truncate toward zero, so a position less than one cell outside the corner is in cell 0.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell sizes in degrees.
SCORING_CELL_DEG = 0.05
MAP_CELL_DEG = 0.001
NEIGHBOURHOOD_DEG = 0.005

CELL_KEYS = ("area_id", "cell_x", "cell_y")
MAP_CELL_KEYS = ("area_id", "map_row", "map_col")


@dataclass(frozen=True)
class ScoringGrid:
    """A grid of ``cell_size``-degree cells that matches each point to the stops at most ``ring`` cells away.

    With ``floor``, positions west or south of the bounding box get negative indices instead of sharing cell 0.
    """

    cell_size: float = SCORING_CELL_DEG
    ring: int = 0
    floor: bool = False

    def __post_init__(self) -> None:
        if self.cell_size <= 0 or self.ring < 0:
            raise ValueError("The cell size must be above 0, and the ring 0 or more.")

    def cell(self) -> dict[str, Column]:
        """Compute ``cell_x`` and ``cell_y`` from the row's coordinates and its area's bounding box."""
        return {
            "cell_x": _cells_between("west", "longitude", self.cell_size, self.floor),
            "cell_y": _cells_between("south", "latitude", self.cell_size, self.floor),
        }


SAME_CELL_GRID = ScoringGrid()


def map_cell(size: float = MAP_CELL_DEG, floor: bool = False) -> dict[str, Column]:
    """Compute ``map_row`` and ``map_col`` from the row's coordinates and its area's bounding box."""
    return {
        "map_row": _cells_between("latitude", "north", size, floor),
        "map_col": _cells_between("west", "longitude", size, floor),
    }


def map_shape(size: float = MAP_CELL_DEG) -> dict[str, Column]:
    """Compute the ``height`` and ``width`` of an area's map, excluding partial cells at the far edges."""
    return {
        "height": _cells_between("south", "north", size),
        "width": _cells_between("west", "east", size),
    }


def is_within_map() -> Column:
    """Return true if the row's map cell is within the map's ``height`` and ``width``."""
    return F.expr(
        "map_row >= 0 AND map_row < height AND map_col >= 0 AND map_col < width"
    )


def neighbourhood_cell(size: float = NEIGHBOURHOOD_DEG) -> dict[str, Column]:
    """Compute ``cell_x`` and ``cell_y`` of the neighbourhood containing the row's coordinates."""
    return {
        "cell_x": _cells_between("0", "longitude", size, floor=True),
        "cell_y": _cells_between("0", "latitude", size, floor=True),
    }


def global_cell(size: float) -> Column:
    """Return a globally unique id for the ``size``-degree cell containing the row's coordinates."""
    return F.expr(
        f"floor(latitude / {size!r}D) * {int(360 / size) + 2}L + floor((longitude + 180) / {size!r}D)"
    )


def offsets_within(radius: int) -> list[tuple[int, int]]:
    """Return the offsets of all cells at most ``radius`` rows and columns away, including (0, 0)."""
    offset_range = range(-radius, radius + 1)
    return [(dx, dy) for dx in offset_range for dy in offset_range]


def explode_offsets(offsets: list[tuple[int, int]]) -> Column:
    """Explode into one row per offset, with columns ``dx`` and ``dy``."""
    structs = ", ".join(f"named_struct('dx', {dx}, 'dy', {dy})" for dx, dy in offsets)
    return F.inline(F.expr(f"array({structs})"))


def explode_indices(count: Column | int) -> Column:
    """Explode into one row per index from 0 to ``count`` - 1, or no rows if the count is 0."""
    count = F.lit(count)
    return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)))


def _cells_between(start: str, end: str, size: float, floor: bool = False) -> Column:
    cells = F.expr(f"({end} - {start}) / {size!r}D")
    return (F.floor(cells) if floor else cells).cast("int")
