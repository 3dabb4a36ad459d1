-- Every proposed site with the points within walking distance of it.
-- uses: sites, point_access
SELECT area_id, site_id, point_id, population, covered
FROM sites s JOIN point_access p USING (area_id)
WHERE 2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(s.latitude - p.latitude) / 2), 2)
    + cos(radians(p.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - p.longitude) / 2), 2)
))) < 1000
