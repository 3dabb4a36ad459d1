-- uses: stop_distances
WITH RECURSIVE links AS MATERIALIZED (SELECT area_id, record_id, other_id FROM stop_distances WHERE distance_m < 100),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.area_id, r.record_id, l.other_id FROM reached r JOIN links l ON l.record_id = r.other_id
)
SELECT record_id, area_id, min(other_id) AS interchange_id, count(*) AS n_stops
FROM reached
GROUP BY record_id, area_id
