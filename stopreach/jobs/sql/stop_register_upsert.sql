-- uses: stop_states
SELECT area_id, stop_code, longitude, latitude, update_id
FROM stop_states
QUALIFY state_no = max(state_no) OVER (PARTITION BY area_id, stop_code) AND NOT removed
