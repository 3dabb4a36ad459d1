-- uses: stops_parse
WITH map_rows AS (
    SELECT *, unnest(range(trunc((north - south) / 0.005::DOUBLE)::BIGINT))::INTEGER AS map_row
    FROM study_areas SEMI JOIN stops_parse USING (area_id)
),
centres AS (
    SELECT area_id, map_row, map_col, west + (map_col + 0.5::DOUBLE) * 0.005::DOUBLE AS x,
           north - (map_row + 0.5::DOUBLE) * 0.005::DOUBLE AS y
    FROM (SELECT *, unnest(range(trunc((east - west) / 0.005::DOUBLE)::BIGINT))::INTEGER AS map_col FROM map_rows)
)
SELECT area_id, map_row, map_col, record_id,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(latitude - y) / 2), 2)
           + cos(radians(y)) * cos(radians(latitude)) * pow(sin(radians(longitude - x) / 2), 2)
       ))) AS distance_m
FROM centres JOIN stops_parse USING (area_id)
QUALIFY row_number() OVER (PARTITION BY area_id, map_row, map_col ORDER BY distance_m, record_id) = 1
