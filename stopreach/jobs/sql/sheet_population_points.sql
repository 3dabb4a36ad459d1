-- uses: raster_trim
SELECT area_id, new_row AS grid_row, new_col AS grid_col,
       density * round_even(total_population / sum(density) OVER (PARTITION BY area_id), 0)::BIGINT AS population,
       round(west + new_col * round_even(round((east - west) * 1e6) / width, 0) / 1e6, 6) AS longitude,
       round(north - new_row * round_even(round((north - south) * 1e6) / height, 0) / 1e6, 6) AS latitude
FROM raster_trim JOIN study_areas USING (area_id)
QUALIFY population <> 0
