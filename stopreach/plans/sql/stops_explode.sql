-- uses: feed_entries
SELECT record_id, area_id, (place - 1)::INTEGER AS place, key, value
FROM feed_entries
WHERE key IN ('dlug_geo', 'szer_geo')
