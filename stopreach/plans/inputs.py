"""Cleaned inputs shared by reports, jobs and streams."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from stopreach.functions.colour import Legend, has_colour
from stopreach.functions.geo import has_valid_coordinates
from stopreach.operators.feed import parse_stops
from stopreach.operators.images import decode_images
from stopreach.operators.points import filter_valid_points
from stopreach.operators.raster import Rasters
from stopreach.operators.register import (
    validate_updates,
    feed_states,
    states_from_updates,
)
from stopreach.operators.scoring import pooled_scores
from stopreach.operators.sheets import classify_sheets
from stopreach.operators.surfaces import bin_scores
from stopreach.sources import tables


class Inputs:
    """The input tables in a data directory, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._read = partial(tables.read_table, spark, data_dir)

    @cached_property
    def areas(self) -> DataFrame:
        """The study areas."""
        return self._read("study_areas")

    @cached_property
    def legend(self) -> Legend:
        """The colours of the density classes."""
        return tables.read_legend(
            self._spark, tables.table_path(self._data_dir, "map_palette")
        )

    @cached_property
    def delivered_points(self) -> DataFrame:
        """The raw populated points, including invalid ones."""
        return self._read("populated_points", spread_by="point_id")

    @cached_property
    def points(self) -> DataFrame:
        """The points with a positive population and valid coordinates."""
        return filter_valid_points(self.delivered_points)

    @cached_property
    def feed(self) -> DataFrame:
        """The raw stop feed records."""
        return self._read("stop_feed", spread_by="record_id")

    @cached_property
    def stops(self) -> DataFrame:
        """The stops parsed from feed records that have a location."""
        return parse_stops(self.feed)

    @cached_property
    def updates(self) -> DataFrame:
        """The raw stop updates that follow the initial feed."""
        return self._read("stop_updates", spread_by="update_id")

    @cached_property
    def stop_states(self) -> DataFrame:
        """The state history of each stop: initial states from the feed and later states from the updates."""
        return feed_states(self.stops).union(
            states_from_updates(validate_updates(self.updates))
        )

    @cached_property
    def sites(self) -> DataFrame:
        """The proposed stop sites with valid coordinates."""
        return self._read("planned_stops").where(has_valid_coordinates())

    @cached_property
    def score_cells(self) -> DataFrame:
        """The scores binned into map cells, with each point scored against the stops in its own grid cell."""
        return bin_scores(
            pooled_scores(self.points, self.stops, self.areas), self.areas
        )

    @cached_property
    def map_files(self) -> DataFrame:
        """The published density map files, including unreadable ones."""
        return self._read("map_images", spread_by="image_id")

    @cached_property
    def map_tiles(self) -> DataFrame:
        """The map files, decoded and classified by the legend."""
        return decode_images(self.map_files, self.legend)

    @cached_property
    def readings(self) -> DataFrame:
        """The scanned sheets' pixel readings that have all three colour channels."""
        return self._read("map_pixels").where(has_colour())

    @cached_property
    def sheets(self) -> Rasters:
        """The scanned sheets, classified by the legend."""
        return classify_sheets(self.readings, self.legend)

    @cached_property
    def colour_samples(self) -> DataFrame:
        """The manually labelled colour samples that have all three channels."""
        return self._read("pixel_labels").where(has_colour())

    @cached_property
    def documents(self) -> DataFrame:
        """The input documents for word counts."""
        return self._read("documents", spread_by="doc_id")
