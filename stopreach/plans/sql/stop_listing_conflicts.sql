-- uses: stops_parse, stop_distances
WITH codes AS (
    SELECT area_id, stop_code, max(record_id) AS record_id, count(DISTINCT (longitude, latitude)) AS n_positions
    FROM stops_parse
    WHERE stop_code IS NOT NULL
    GROUP BY area_id, stop_code
)
SELECT c.*, count(*) AS n_lines, max(distance_m) AS max_offset_m
FROM codes c JOIN stop_distances USING (record_id)
WHERE n_positions > 1 AND NOT other_code
GROUP BY ALL
