-- Every point with its band counts, weight, score and coverage, and its neighbourhood.
-- uses: points, point_stop_distances
SELECT *, 10 * stops_0_100 + 5 * stops_100_1000 + stops_1000_2000 AS weight,
       ceil(weight / population)::BIGINT AS score, coalesce(nearest_m < 1000, false) AS covered,
       floor(longitude / 0.005::DOUBLE)::INTEGER AS cell_x, floor(latitude / 0.005::DOUBLE)::INTEGER AS cell_y
FROM (
    SELECT p.*, min(distance_m) AS nearest_m, list_avg(min(distance_m, 3)) AS avg_3_distances,
           count(*) FILTER (distance_m < 100) AS stops_0_100,
           count(*) FILTER (distance_m >= 100 AND distance_m < 1000) AS stops_100_1000,
           count(*) FILTER (distance_m >= 1000 AND distance_m < 2000) AS stops_1000_2000
    FROM points p LEFT JOIN point_stop_distances USING (point_id)
    GROUP BY ALL
)
