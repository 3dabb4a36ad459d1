-- uses: feed_lines
SELECT record_id, area_id,
       [e.value FOR e IN entries IF e.key = 'stop_code'][1] AS stop_code,
       [e.value FOR e IN entries IF e.key = 'stop_name'][1] AS stop_name,
       [e.value FOR e IN entries IF e.key = 'street_id'][1] AS street_id,
       [e.value FOR e IN entries IF e.key = 'direction'][1] AS direction,
       [e.value FOR e IN entries IF e.key = 'dlug_geo'][1] AS dlug_geo,
       [e.value FOR e IN entries IF e.key = 'szer_geo'][1] AS szer_geo,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
            THEN try_cast(day AS DATE) END AS valid_from
FROM (SELECT *, [e.value FOR e IN entries IF e.key = 'valid_from'][1] AS day FROM feed_lines)
WHERE len(entries) > 0
