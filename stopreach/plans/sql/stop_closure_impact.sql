-- uses: stops_parse, point_stop_distances
WITH served AS (
    SELECT area_id, stop_code, population, count(*) OVER (PARTITION BY point_id) AS n_codes
    FROM point_stop_distances
    WHERE distance_m < 1000 AND stop_code IS NOT NULL
    GROUP BY area_id, stop_code, point_id, population
)
SELECT area_id, stop_code, coalesce(sum(population), 0)::BIGINT AS served_population,
       coalesce(sum(population) FILTER (n_codes = 1), 0)::BIGINT AS stranded_population
FROM (SELECT DISTINCT area_id, stop_code FROM stops_parse WHERE stop_code IS NOT NULL)
LEFT JOIN served USING (area_id, stop_code)
GROUP BY area_id, stop_code
