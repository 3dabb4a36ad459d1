-- Every cell of each map that has an occupied one, with 0 where it is empty.
-- uses: score_maps, map_shapes
SELECT area_id, map_row, map_col, coalesce(score, 0)::DOUBLE AS score, coalesce(avg_3_distances, 0) AS avg_3_distances
FROM (
    SELECT area_id, map_row, unnest(range(width))::INTEGER AS map_col
    FROM (SELECT *, unnest(range(height))::INTEGER AS map_row FROM map_shapes SEMI JOIN score_maps USING (area_id))
) LEFT JOIN score_maps USING (area_id, map_row, map_col)
