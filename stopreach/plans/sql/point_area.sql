-- uses: points
SELECT area_id, count(point_id) AS n_points, land_area_m2 / nullif(n_points, 0) AS m2_per_point
FROM study_areas LEFT JOIN points USING (area_id)
GROUP BY area_id, land_area_m2
