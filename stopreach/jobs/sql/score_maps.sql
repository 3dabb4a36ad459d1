-- uses: access_score, map_shapes
SELECT area_id, trunc((north - latitude) / 0.001::DOUBLE)::INTEGER AS map_row,
       trunc((longitude - west) / 0.001::DOUBLE)::INTEGER AS map_col, score, avg_3_distances
FROM access_score JOIN map_shapes USING (area_id)
WHERE map_row BETWEEN 0 AND height - 1 AND map_col BETWEEN 0 AND width - 1
QUALIFY row_number() OVER (
    PARTITION BY area_id, map_row, map_col ORDER BY longitude DESC, latitude DESC, population DESC
) = 1
