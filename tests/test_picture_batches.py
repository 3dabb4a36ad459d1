"""Tests that Python workers receive tiles in small batches."""

from stopreach.operators import pictures
from stopreach.session import setting


def test_full_tiles_are_rendered_in_small_batches(spark, monkeypatch):
    original_paint = pictures._paint

    def paint_with_size_limit(widths, heights, backgrounds, pixels):
        if pixels.nbytes > 3_000_000:
            raise MemoryError(f"{pixels.nbytes} bytes at once")
        return original_paint(widths, heights, backgrounds, pixels)

    monkeypatch.setattr(pictures, "_paint", paint_with_size_limit)
    position_exprs = (
        "id div 65536 AS area_id",
        "int(id div 256 % 256) AS map_row",
        "int(id % 256) AS map_col",
    )
    cells_df = spark.range(4 * 65536).selectExpr(
        *position_exprs, "256 height", "256 width", "id % 7 score", "1D avg_3_distances"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        assert len(pictures.render_tiles(cells_df, 256).collect()) == 8
