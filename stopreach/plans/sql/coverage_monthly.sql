-- uses: points, stop_states
WITH standing AS (
    SELECT area_id, as_of, longitude, latitude
    FROM (SELECT *, make_date(2025, unnest(range(1, 8)), 1) AS as_of FROM stop_states)
    WHERE changed_at IS NULL OR epoch_us(changed_at) < epoch_us(as_of)
    QUALIFY state_no = max(state_no) OVER (PARTITION BY area_id, stop_code, as_of) AND NOT removed
),
covered AS (
    SELECT DISTINCT area_id, as_of, point_id, population
    FROM points p JOIN standing s USING (area_id)
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(s.latitude - p.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - p.longitude) / 2), 2)
    ))) < 1000
)
SELECT area_id, as_of, coalesce(stops, 0) AS n_stops, people AS population, coalesce(reached, 0) AS covered_population
FROM (
    SELECT area_id, sum(population)::BIGINT AS people, make_date(2025, unnest(range(1, 8)), 1) AS as_of
    FROM points GROUP BY area_id
)
LEFT JOIN (SELECT area_id, as_of, count(*) AS stops FROM standing GROUP BY ALL) USING (area_id, as_of)
LEFT JOIN (SELECT area_id, as_of, sum(population)::BIGINT AS reached FROM covered GROUP BY ALL) USING (area_id, as_of)
