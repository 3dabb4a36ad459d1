-- uses: points, stop_states, stop_register_upsert
WITH pairs AS (
    SELECT point_id, area_id, population, is_new,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(s.latitude - p.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(s.longitude - p.longitude) / 2), 2)
           ))) AS metres,
           CASE WHEN metres < 100 THEN 10 WHEN metres < 1000 THEN 5 WHEN metres < 2000 THEN 1 ELSE 0 END AS weight
    FROM points p JOIN (
        SELECT area_id, longitude, latitude, false AS is_new FROM stop_states WHERE update_id IS NULL
        UNION ALL
        SELECT area_id, longitude, latitude, true FROM stop_register_upsert
    ) s USING (area_id)
)
SELECT point_id, area_id, ceil(sum(if(is_new, 0, weight)) / population)::BIGINT AS old_score,
       ceil(sum(if(is_new, weight, 0)) / population)::BIGINT AS new_score
FROM pairs
GROUP BY point_id, area_id, population
HAVING old_score <> new_score
