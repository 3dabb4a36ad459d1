-- Every point with every stop of its area.
-- uses: points, stops_parse
SELECT p.*, s.record_id, s.stop_code, s.longitude AS stop_longitude, s.latitude AS stop_latitude,
       2 * 6371000 * asin(least(1, sqrt(
           pow(sin(radians(s.latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - p.longitude) / 2), 2)
       ))) AS distance_m
FROM points p JOIN stops_parse s USING (area_id)
