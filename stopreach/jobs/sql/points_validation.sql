SELECT point_id, area_id,
       CASE WHEN (abs(longitude) <= 180 AND abs(latitude) <= 90) IS NOT TRUE THEN 'bad_position'
            WHEN (population > 0) IS NOT TRUE THEN 'bad_population'
            WHEN west IS NULL THEN 'unknown_area'
            WHEN longitude NOT BETWEEN west AND east OR latitude NOT BETWEEN south AND north THEN 'outside_box'
            WHEN point_id > min(point_id) OVER (PARTITION BY area_id, population, longitude, latitude) THEN 'repeat'
            ELSE 'ok' END AS status
FROM populated_points LEFT JOIN study_areas USING (area_id)
