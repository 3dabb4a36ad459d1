-- uses: score_maps, map_shapes
SELECT area_id, y AS map_row, x AS map_col,
       coalesce(any_value(value) FILTER (gap = 0), sum(value / nullif(gap, 0)) / sum(1 / nullif(gap, 0))) AS score,
       min(gap) > 0 AS interpolated
FROM (
    SELECT area_id, score AS value, map_row + dy AS y, map_col + dx AS x, dx * dx + dy * dy AS gap
    FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS dy FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS dx FROM score_maps))
) JOIN map_shapes USING (area_id)
WHERE y BETWEEN 0 AND height - 1 AND x BETWEEN 0 AND width - 1
GROUP BY area_id, y, x
