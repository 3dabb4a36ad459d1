-- uses: points, point_stop_distances
SELECT area_id, cell_size, count(distance_m) AS near_pairs, count(*) FILTER (cells_apart = 0) AS same_cell_pairs,
       count(*) FILTER (cells_apart <= 1) AS ring_pairs
FROM (
    SELECT area_id, cell_size, distance_m, greatest(
               abs(trunc((longitude - west) / cell_size) - trunc((stop_longitude - west) / cell_size)),
               abs(trunc((latitude - south) / cell_size) - trunc((stop_latitude - south) / cell_size))
           ) AS cells_apart
    FROM (SELECT *, unnest([0.01, 0.025, 0.05, 0.1]::DOUBLE[]) AS cell_size
          FROM study_areas SEMI JOIN points USING (area_id))
    LEFT JOIN (SELECT * FROM point_stop_distances WHERE distance_m < 2000) USING (area_id)
)
GROUP BY area_id, cell_size
