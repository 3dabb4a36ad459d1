-- uses: points, point_stop_distances
SELECT point_id, area_id, count(demand) AS n_stops, coalesce(sum(1000 / demand), 0) AS stops_per_thousand
FROM points LEFT JOIN (
    SELECT point_id, sum(population) OVER (PARTITION BY record_id) AS demand
    FROM point_stop_distances
    WHERE distance_m < 1000
) USING (point_id)
GROUP BY point_id, area_id
