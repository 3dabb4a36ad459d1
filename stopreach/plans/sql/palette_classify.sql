-- uses: classified_readings
SELECT area_id, pixel_row, pixel_col, max(density) AS density FROM classified_readings GROUP BY ALL
