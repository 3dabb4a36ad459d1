"""Distance bands and the accessibility score derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DistanceBand:
    """A distance range from ``lower_m`` (inclusive) to ``upper_m`` (exclusive)."""

    lower_m: int
    upper_m: int
    weight: int

    @property
    def name(self) -> str:
        """The band's label in reports, such as ``0_100``."""
        return f"{self.lower_m}_{self.upper_m}"

    @property
    def column(self) -> str:
        """The name of the column holding a point's stop count for this band."""
        return f"stops_{self.name}"


# Distance bands in metres, each with its weight per stop.
BANDS = (
    DistanceBand(0, 100, 10),
    DistanceBand(100, 1000, 5),
    DistanceBand(1000, 2000, 1),
)
BAND_COLUMNS = tuple(band.column for band in BANDS)

# Stops at or beyond this distance do not contribute to the score.
MAX_DISTANCE_M = BANDS[-1].upper_m
# Walking distance: a point is covered if a stop is closer than this.
WALK_DISTANCE_M = 1000


def stop_weight() -> Column:
    """Return the weighted sum of the stop counts in ``BAND_COLUMNS``."""
    return F.expr(" + ".join(f"{band.weight} * {band.column}" for band in BANDS))


def score(weight: Column | str) -> Column:
    """Compute the accessibility score: stop weight divided by ``population``, rounded up."""
    return F.ceil(F.try_divide(weight, "population"))
