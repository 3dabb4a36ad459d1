-- uses: stop_states
WITH changes AS (
    SELECT * FROM stop_states
    WINDOW stop AS (PARTITION BY area_id, stop_code ORDER BY state_no)
    QUALIFY removed OR (longitude = lag(longitude) OVER stop AND latitude = lag(latitude) OVER stop) IS NOT TRUE
)
SELECT area_id, stop_code, (count(longitude) OVER stop)::INTEGER AS version_no, longitude, latitude,
       changed_at AS valid_from, lead(changed_at) OVER stop AS valid_to
FROM changes
WINDOW stop AS (PARTITION BY area_id, stop_code ORDER BY state_no)
QUALIFY NOT removed
