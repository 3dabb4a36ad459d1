-- uses: feed_entries
SELECT area_id, entry_no // 2 AS pair_no, min(record_id) AS first_record_id,
       first(value ORDER BY entry_no) FILTER (key = 'dlug_geo') AS longitude_text,
       first(value ORDER BY entry_no) FILTER (key = 'szer_geo') AS latitude_text,
       count(DISTINCT record_id) = 2 AS mixed
FROM (
    SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY record_id, place) - 1 AS entry_no
    FROM feed_entries
    WHERE key IN ('dlug_geo', 'szer_geo')
)
GROUP BY area_id, pair_no
