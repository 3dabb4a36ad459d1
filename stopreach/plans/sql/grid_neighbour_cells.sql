-- uses: points
SELECT area_id, (trunc((longitude - west) / 0.05::DOUBLE) + dx)::INTEGER AS cell_x,
       (trunc((latitude - south) / 0.05::DOUBLE) + dy)::INTEGER AS cell_y,
       bool_or(dx = 0 AND dy = 0) AS inhabited, count(DISTINCT (dx, dy))::INTEGER AS inhabited_cells,
       sum(population)::BIGINT AS block_population
FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM (SELECT *, unnest([-1, 0, 1]) AS dx FROM points))
JOIN study_areas USING (area_id)
GROUP BY area_id, cell_x, cell_y
