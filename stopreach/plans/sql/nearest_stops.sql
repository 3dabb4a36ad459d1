-- uses: point_stop_distances
SELECT point_id, (row_number() OVER (PARTITION BY point_id ORDER BY distance_m, record_id))::INTEGER AS stop_rank,
       area_id, record_id, distance_m
FROM point_stop_distances
QUALIFY stop_rank <= 3
