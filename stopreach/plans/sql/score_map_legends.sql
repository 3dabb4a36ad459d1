-- uses: full_maps
WITH ranges AS (
    SELECT area_id, layer, min(value) AS low, max(value) AS high
    FROM full_maps UNPIVOT (value FOR layer IN (score, avg_3_distances))
    GROUP BY area_id, layer
)
SELECT area_id, layer, tick, CASE WHEN tick = 9 THEN high ELSE low + tick * (high - low) / 9 END AS tick_value,
       trunc(tick_value)::BIGINT AS tick_label
FROM (SELECT *, unnest(range(10))::INTEGER AS tick FROM ranges)
