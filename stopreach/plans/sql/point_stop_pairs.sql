-- uses: point_stop_distances
SELECT point_id, record_id, area_id, distance_m,
       CASE WHEN distance_m < 100 THEN '0_100' WHEN distance_m < 1000 THEN '100_1000' ELSE '1000_2000' END AS band
FROM point_stop_distances
WHERE distance_m < 2000
