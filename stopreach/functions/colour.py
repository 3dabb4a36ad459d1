"""The density map legend and the colour ramp for published maps."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANNELS = ("red", "green", "blue")
MAX_LEGEND_COLOURS = 256


class LegendColour(NamedTuple):
    """A non-negative density class and its RGB colour."""

    density: int
    red: int
    green: int
    blue: int


Legend = Sequence[LegendColour]

# The density classes of the published maps and their colours. White means unpopulated.
STANDARD_LEGEND = (
    LegendColour(10, 25, 0, 117),
    LegendColour(9, 93, 26, 201),
    LegendColour(8, 176, 0, 150),
    LegendColour(7, 247, 25, 66),
    LegendColour(6, 247, 82, 82),
    LegendColour(5, 237, 149, 104),
    LegendColour(4, 255, 212, 105),
    LegendColour(3, 255, 255, 145),
    LegendColour(2, 255, 250, 181),
    LegendColour(1, 255, 255, 235),
    LegendColour(0, 255, 255, 255),
)

# Colours for the minimum, midpoint and maximum of a rendered surface.
COLOUR_RAMP = ((59, 76, 192), (221, 221, 221), (180, 4, 38))


def has_colour() -> Column:
    """Return true if all three RGB channels are non-null."""
    return F.expr(" AND ".join(f"{channel} IS NOT NULL" for channel in CHANNELS))


def _nearest_colour_sql(colours: Legend) -> str:
    """Build SQL that packs the nearest colour's index (low byte) and partial squared distance (higher bits).

    The partial distance omits the squared norm of the row's colour, making it linear in the channels. A single
    ``least`` then finds the colour without a join or explode, and the generated code stays small enough for the
    JVM to compile. Doubles represent these integers exactly and need no overflow checks.
    """
    candidates = []
    for index, (_, *channels) in enumerate(colours):
        cross_terms = " - ".join(
            f"{512 * value}D * {name}" for name, value in zip(CHANNELS, channels)
        )
        candidates.append(
            f"{256 * sum(value * value for value in channels) + index}D - {cross_terms}"
        )
    return (
        f"bigint(least({', '.join(candidates)}))"
        if len(candidates) > 1
        else f"bigint({candidates[0]})"
    )


def nearest_density(legend: Legend) -> Column:
    """Return the density of the legend colour nearest to the row's colour; ties go to the higher density."""
    colours = sorted(legend, reverse=True)
    densities = ", ".join(str(colour.density) for colour in colours)
    return F.expr(f"get(array({densities}), int({_nearest_colour_sql(colours)} & 255))")


def legend_error(legend: Legend) -> Column:
    """Return the Euclidean distance from the row's colour to the nearest legend colour."""
    squared_norm = " + ".join(f"double({channel}) * {channel}" for channel in CHANNELS)
    return F.expr(
        f"sqrt(shiftright({_nearest_colour_sql(sorted(legend, reverse=True))}, 8) + {squared_norm})"
    )


def pack_colour() -> Column:
    """Pack the RGB channels into a single 0xRRGGBB integer."""
    return F.expr("red * 65536L + green * 256L + blue")


def unpack_colour(colour_col: str) -> dict[str, Column]:
    """Unpack a 0xRRGGBB column into its RGB channels."""
    return {
        channel: F.expr(f"shiftright({colour_col}, {shift}) & 255")
        for channel, shift in zip(CHANNELS, (16, 8, 0))
    }


def ramp_colour(value: Column, low: Column, high: Column) -> Column:
    """Map ``value`` to 0xRRGGBB on the ramp from ``low`` to ``high``; equal bounds give the first colour."""
    ramp_position = 2 * F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0))
    lower_fraction = F.greatest(F.least(ramp_position, F.lit(1.0)), F.lit(0.0))
    upper_fraction = F.greatest(F.least(ramp_position - 1, F.lit(1.0)), F.lit(0.0))
    packed = F.lit(0)
    for start, middle, end in zip(*COLOUR_RAMP):
        channel = F.rint(
            start + lower_fraction * (middle - start) + upper_fraction * (end - middle)
        )
        packed = packed * 256 + channel.cast("int")
    return packed
