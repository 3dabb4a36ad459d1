-- uses: grid_pairs
SELECT area_id, population, longitude, latitude,
       count(*) FILTER (distance_m < 100) AS stops_0_100,
       count(*) FILTER (distance_m >= 100 AND distance_m < 1000) AS stops_100_1000,
       count(*) FILTER (distance_m >= 1000 AND distance_m < 2000) AS stops_1000_2000,
       ceil((10 * stops_0_100 + 5 * stops_100_1000 + stops_1000_2000) / population)::BIGINT AS score,
       list_avg(min(distance_m, 3)) AS avg_3_distances
FROM grid_pairs
WHERE cells_apart = 0
GROUP BY area_id, population, longitude, latitude
