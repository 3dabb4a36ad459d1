-- Every state of every stop, numbered in order. The state from the feed has no update and comes first.
-- uses: stops_parse, counted_updates
SELECT *, row_number() OVER (PARTITION BY area_id, stop_code ORDER BY changed_at NULLS FIRST, update_id) AS state_no
FROM (
    SELECT * FROM counted_updates
    UNION ALL BY NAME
    SELECT area_id, stop_code, false AS removed, longitude, latitude
    FROM stops_parse
    WHERE stop_code IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY area_id, stop_code)
)
