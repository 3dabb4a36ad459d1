-- uses: stops_parse, nearest_stops, points
SELECT s.record_id, s.area_id, count(point_id) AS n_points, coalesce(sum(people), 0)::BIGINT AS population,
       sum(people * distance_m) / sum(people) AS mean_distance_m, max(distance_m) AS max_distance_m
FROM stops_parse s LEFT JOIN (
    SELECT record_id, point_id, population AS people, distance_m
    FROM nearest_stops JOIN points USING (point_id)
    WHERE stop_rank = 1 AND distance_m < 2000
) USING (record_id)
GROUP BY s.record_id, s.area_id
