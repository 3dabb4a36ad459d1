-- uses: counted_updates
SELECT * FROM counted_updates
QUALIFY row_number() OVER (PARTITION BY area_id, stop_code ORDER BY changed_at DESC, update_id DESC) = 1
