-- uses: points, stops_parse
SELECT area_id, trunc((longitude - west) / 0.05::DOUBLE)::INTEGER AS cell_x,
       trunc((latitude - south) / 0.05::DOUBLE)::INTEGER AS cell_y,
       count(*) FILTER (people > 0) AS n_points, sum(people)::BIGINT AS population,
       count(*) FILTER (people = 0) AS n_stops, population / nullif(n_stops, 0) AS people_per_stop
FROM (
    SELECT area_id, longitude, latitude, population AS people FROM points
    UNION ALL
    SELECT area_id, longitude, latitude, 0 FROM stops_parse
) JOIN study_areas USING (area_id)
GROUP BY area_id, cell_x, cell_y
