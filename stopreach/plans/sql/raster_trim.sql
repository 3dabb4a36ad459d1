-- uses: palette_classify
SELECT area_id, pixel_row, pixel_col,
       (dense_rank() OVER (PARTITION BY area_id ORDER BY pixel_row) - 1)::INTEGER AS new_row,
       (dense_rank() OVER (PARTITION BY area_id ORDER BY pixel_col) - 1)::INTEGER AS new_col, density,
       (count(DISTINCT pixel_row) OVER (PARTITION BY area_id))::INTEGER AS height,
       (count(DISTINCT pixel_col) OVER (PARTITION BY area_id))::INTEGER AS width
FROM (
    SELECT * FROM palette_classify
    QUALIFY max(density) OVER (PARTITION BY area_id, pixel_row) > 0
        AND max(density) OVER (PARTITION BY area_id, pixel_col) > 0
)
