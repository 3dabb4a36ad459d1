-- The updates that count, once each. A removal has no position.
SELECT DISTINCT area_id, stop_code, update_id, changed_at, removed,
       CASE WHEN NOT removed THEN try_cast(x AS DOUBLE) END AS longitude,
       CASE WHEN NOT removed THEN try_cast(y AS DOUBLE) END AS latitude
FROM (
    SELECT *, [e.value FOR e IN entries IF e.key = 'dlug_geo'][1] AS x,
           [e.value FOR e IN entries IF e.key = 'szer_geo'][1] AS y
    FROM stop_updates
)
WHERE stop_code IS NOT NULL AND changed_at IS NOT NULL AND (
    removed
    OR regexp_full_match(x, ' *-?\d+(\.\d+)? *') AND regexp_full_match(y, ' *-?\d+(\.\d+)? *')
       AND abs(longitude) <= 180 AND abs(latitude) <= 90
)
