-- The proposed sites that have a position on the globe.
-- NaN is ruled out by name: Parquet statistics ignore it, and DuckDB skips a range test that they satisfy.
SELECT * FROM planned_stops
WHERE isfinite(longitude + latitude) AND abs(longitude) <= 180 AND abs(latitude) <= 90
