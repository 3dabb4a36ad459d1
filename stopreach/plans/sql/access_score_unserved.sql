-- uses: points, grid_pairs
SELECT p.point_id, p.area_id, count(distance_m) AS n_candidates,
       count(*) FILTER (distance_m < 100) AS stops_0_100,
       count(*) FILTER (distance_m >= 100 AND distance_m < 1000) AS stops_100_1000,
       count(*) FILTER (distance_m >= 1000 AND distance_m < 2000) AS stops_1000_2000,
       ceil((10 * stops_0_100 + 5 * stops_100_1000 + stops_1000_2000) / p.population)::BIGINT AS score,
       list_avg(min(distance_m, 3)) AS avg_3_distances
FROM points p
JOIN study_areas USING (area_id)
LEFT JOIN (SELECT point_id, distance_m FROM grid_pairs WHERE cells_apart = 0) USING (point_id)
GROUP BY p.point_id, p.area_id, p.population
