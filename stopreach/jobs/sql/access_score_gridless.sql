-- uses: point_access
SELECT point_id, area_id, stops_0_100, stops_100_1000, stops_1000_2000, score, avg_3_distances FROM point_access
