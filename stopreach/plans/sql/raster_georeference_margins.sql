-- uses: palette_classify
SELECT area_id, pixel_row, pixel_col, density,
       round(west + x * round_even(round((east - west) * 1e6) / (max(x) OVER area + 1), 0) / 1e6, 6) AS longitude,
       round(north - y * round_even(round((north - south) * 1e6) / (max(y) OVER area + 1), 0) / 1e6, 6) AS latitude
FROM (
    SELECT *, pixel_col - min(pixel_col) OVER (PARTITION BY area_id) AS x,
           pixel_row - min(pixel_row) OVER (PARTITION BY area_id) AS y
    FROM palette_classify
    WHERE density > 0
) JOIN study_areas USING (area_id)
WINDOW area AS (PARTITION BY area_id)
