-- Every feed line with its list of entries, if it is a complete JSON object.
SELECT record_id, area_id, readable,
       CASE WHEN readable AND json_type(line, '$.values') = 'ARRAY'
            THEN from_json(line -> '$.values', '[{"key": "VARCHAR", "value": "VARCHAR"}]') END AS entries
FROM (
    SELECT record_id, area_id, CASE WHEN json_valid(payload) THEN payload END AS line,
           coalesce(json_type(line) = 'OBJECT', false) AS readable
    FROM stop_feed
)
