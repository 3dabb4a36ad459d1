-- uses: feed_lines, stops_pivot
WITH texts AS (
    SELECT record_id, area_id, dlug_geo, szer_geo,
           [e.value FOR e IN entries IF lower(e.key) = 'dlug_geo'][1] AS x_text,
           [e.value FOR e IN entries IF lower(e.key) = 'szer_geo'][1] AS y_text
    FROM feed_lines JOIN stops_pivot USING (record_id, area_id)
), numbers AS (
    SELECT *, try_cast(replace(x_text, ',', '.') AS DOUBLE) AS x_read,
           try_cast(replace(y_text, ',', '.') AS DOUBLE) AS y_read,
           if(abs(x_read) >= 1000, x_read / 1e6, x_read) AS x, if(abs(y_read) >= 1000, y_read / 1e6, y_read) AS y,
           NOT (x BETWEEN west AND east AND y BETWEEN south AND north) AS swapped
    FROM texts JOIN study_areas USING (area_id)
    WHERE regexp_full_match(x_text, ' *-?\d+([.,]\d+)? *') AND regexp_full_match(y_text, ' *-?\d+([.,]\d+)? *')
)
SELECT record_id, area_id,
       concat_ws(',',
           if(x_text IS DISTINCT FROM dlug_geo OR y_text IS DISTINCT FROM szer_geo, 'key_case', NULL),
           if(contains(x_text || y_text, ','), 'decimal_comma', NULL),
           if(x <> x_read OR y <> y_read, 'micro_degrees', NULL),
           if(swapped, 'swapped', NULL)
       ) AS repairs,
       if(swapped, y, x) AS longitude, if(swapped, x, y) AS latitude
FROM numbers
WHERE repairs <> '' AND longitude BETWEEN west AND east AND latitude BETWEEN south AND north
