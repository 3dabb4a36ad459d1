-- uses: palette_classify
SELECT area_id, pixel_row, pixel_col, density,
       (whole + (
           row_number() OVER (PARTITION BY area_id ORDER BY remainder DESC, pixel_row, pixel_col)
           <= total_population - sum(whole) OVER (PARTITION BY area_id)
       )::INTEGER)::BIGINT AS population
FROM (
    SELECT *, total_population::HUGEINT * density // sum(density) OVER (PARTITION BY area_id) AS whole,
           total_population::HUGEINT * density % sum(density) OVER (PARTITION BY area_id) AS remainder
    FROM palette_classify JOIN study_areas USING (area_id)
    WHERE density > 0
)
