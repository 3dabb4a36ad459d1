-- uses: counted_updates
SELECT update_id, area_id, stop_code, previous_update_id,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(latitude - y) / 2), 2)
           + cos(radians(y)) * cos(radians(latitude)) * pow(sin(radians(longitude - x) / 2), 2)
       ))) AS distance_m
FROM (
    SELECT *, lag(update_id) OVER stop AS previous_update_id,
           lag(longitude) OVER stop AS x, lag(latitude) OVER stop AS y
    FROM counted_updates
    WHERE NOT removed
    WINDOW stop AS (PARTITION BY area_id, stop_code ORDER BY changed_at, update_id)
)
WHERE previous_update_id IS NOT NULL AND distance_m >= 1000
