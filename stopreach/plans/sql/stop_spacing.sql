-- uses: stops_parse, stop_distances
SELECT record_id, area_id, other_id AS neighbour_record_id, distance_m
FROM stops_parse LEFT JOIN (SELECT * FROM stop_distances WHERE other_code) USING (record_id, area_id)
WHERE stop_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance_m, other_id) = 1
