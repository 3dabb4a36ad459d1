"""Export regions with no nearby stop as GeoJSON for mapping tools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.operators.outlines import outline_vertices
from stopreach.operators.points import uncovered
from stopreach.plans.inputs import Inputs
from stopreach.session import task_count
from stopreach.sources.scratch import new_folder, stage

_SORT_COLUMNS = ("area_id", "polygon_no", "ring_no", "closes", "vertex_no")
_COLLECTION_PREFIX = '{"type":"FeatureCollection","features":['
_FEATURE_PREFIX = '{"type":"Feature","properties":{"area_id":%d,"polygon_no":%d},"geometry":{"type":"Polygon","coordinates":['


def underserved_outlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write regions with no stop within 1 km to ``<output>/outlines`` as GeoJSON polygons with holes."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "outlines")
    cells = (
        uncovered(inputs.points, inputs.stops)
        .withColumns(grid.neighbourhood_cell())
        .select(*grid.CELL_KEYS)
        .distinct()
    )
    vertices = stage(outline_vertices(cells))
    write_geojson(vertices, grid.NEIGHBOURHOOD_DEG, f"{output}/outlines")
    return vertices


def write_geojson(vertices: DataFrame, cell_size: float, output_dir: str) -> None:
    """Write ``outline_vertices`` rows as one GeoJSON FeatureCollection per partition, overwriting existing output.

    Each vertex is written as its own line with any enclosing brackets, so no polygon is materialised as one value.
    """
    closed_rings = vertices.withColumn(
        "closes",
        F.explode(F.expr("IF(vertex_no = 0, array(false, true), array(false))")),
    )
    bucketed = closed_rings.withColumn(
        "part",
        F.pmod(
            F.hash("area_id", "polygon_no"), F.lit(task_count(vertices.sparkSession))
        ),
    )
    file_window = Window.partitionBy("part").orderBy(*_SORT_COLUMNS)
    windowed = bucketed.withColumns(
        {
            "before": F.lag("ring_no").over(file_window),
            "after": F.lead("ring_no").over(file_window),
        }
    )
    is_ring_start = F.expr("vertex_no = 0 AND NOT closes")
    is_ring_end = F.col("closes")
    line = F.concat_ws(
        "",
        F.when(F.isnull("before"), _COLLECTION_PREFIX).otherwise(","),
        F.when(
            is_ring_start & (F.col("ring_no") == 0),
            F.format_string(_FEATURE_PREFIX, "area_id", "polygon_no"),
        ),
        F.when(is_ring_start, "["),
        F.format_string(
            "[%.6f,%.6f]", F.col("corner_x") * cell_size, F.col("corner_y") * cell_size
        ),
        F.when(is_ring_end, "]"),
        F.when(is_ring_end & F.expr("coalesce(after, 0) = 0"), "]}}"),
        F.when(F.isnull("after"), "]}"),
    )
    writer = (
        windowed.sortWithinPartitions("part", *_SORT_COLUMNS)
        .select("part", line)
        .write.mode("overwrite")
    )
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).partitionBy(
        "part"
    ).text(output_dir)
