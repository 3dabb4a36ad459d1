-- The delivered points that have people and a position on the globe.
SELECT * FROM populated_points
WHERE population > 0 AND isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90
