-- uses: points, stop_states
WITH latest AS (
    SELECT * FROM stop_states
    WHERE changed_at IS NULL OR epoch_us(changed_at) < epoch_us(TIMESTAMP '2025-04-01')
    QUALIFY state_no = max(state_no) OVER (PARTITION BY area_id, stop_code)
), pairs AS (
    SELECT point_id, p.area_id, population,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(s.latitude - p.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(s.latitude))
                 * pow(sin(radians(s.longitude - p.longitude) / 2), 2)
           ))) AS metres
    FROM points p LEFT JOIN (SELECT * FROM latest WHERE NOT removed) s USING (area_id)
)
SELECT point_id, area_id,
       count(*) FILTER (metres < 100) AS stops_0_100,
       count(*) FILTER (metres >= 100 AND metres < 1000) AS stops_100_1000,
       count(*) FILTER (metres >= 1000 AND metres < 2000) AS stops_1000_2000,
       ceil((10 * stops_0_100 + 5 * stops_100_1000 + stops_1000_2000) / population)::BIGINT AS score
FROM pairs
GROUP BY point_id, area_id, population
