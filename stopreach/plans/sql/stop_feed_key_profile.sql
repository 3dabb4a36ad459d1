-- uses: feed_entries
SELECT key AS entry_key, count(*) AS n_entries, count(DISTINCT record_id) AS n_lines,
       count(DISTINCT area_id) AS n_areas, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_distinct, max(length(value))::INTEGER AS max_length
FROM feed_entries
GROUP BY key
