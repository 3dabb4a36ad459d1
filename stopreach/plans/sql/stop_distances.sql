-- Every stop with every stop of its area, itself included.
-- uses: stops_parse
SELECT area_id, a.record_id, b.record_id AS other_id, a.stop_code <> b.stop_code AS other_code,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
       ))) AS distance_m
FROM stops_parse a JOIN stops_parse b USING (area_id)
