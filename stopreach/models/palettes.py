"""Learn the colour palette of each scanned map sheet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions.colour import CHANNELS, Legend, nearest_density
from stopreach.models.kmeans import KMeans
from stopreach.sources.scratch import stage

# Bin width per RGB channel, giving 32,768 colour bins in total.
_COLOUR_BIN_SIZE = 8
# Minimum relative error reduction required to add a cluster where fading has merged legend classes.
_MIN_GAIN = 0.2


def learn_palettes(readings: DataFrame, legend: Legend) -> DataFrame:
    """Cluster each sheet's colours into at most ``len(legend)`` entries, with ``colour_no`` and ``n_readings``.

    K-means is initialised from the mean colour of each legend class and never ends with a higher error.
    """
    kmeans = KMeans(
        CHANNELS,
        "n_readings",
        len(legend),
        _squared_colour_distance,
        min_gain=_MIN_GAIN,
    )
    colour_counts = stage(
        readings.groupBy("area_id", *CHANNELS).agg(F.count("*").alias("n_readings"))
    )
    colour_bin = [F.expr(f"{channel} div {_COLOUR_BIN_SIZE}") for channel in CHANNELS]
    trials = kmeans.propose(colour_counts, nearest_density(legend), colour_bin)
    return kmeans.each_cluster(kmeans.best_trial(colour_counts, trials), "colour_no")


def _squared_colour_distance(*other: str) -> Column:
    return F.expr(
        " + ".join(
            f"pow({channel} - {name}, 2)" for channel, name in zip(CHANNELS, other)
        )
    )
