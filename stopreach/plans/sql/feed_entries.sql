-- One row per feed entry that has a key.
-- uses: feed_lines
SELECT record_id, area_id, place, entry.key AS key, entry.value AS value
FROM (SELECT record_id, area_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM feed_lines)
WHERE entry.key IS NOT NULL
