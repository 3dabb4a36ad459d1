-- uses: points, map_shapes
SELECT area_id, trunc((north - latitude) / 0.001::DOUBLE)::INTEGER AS map_row,
       trunc((longitude - west) / 0.001::DOUBLE)::INTEGER AS map_col,
       count(*) AS n_points, sum(population)::BIGINT AS population
FROM points JOIN map_shapes USING (area_id)
WHERE map_row BETWEEN 0 AND height - 1 AND map_col BETWEEN 0 AND width - 1
GROUP BY area_id, map_row, map_col
