-- uses: point_access
SELECT area_id, band, n_points, people AS population,
       people / sum(people) OVER (PARTITION BY area_id) AS population_share
FROM (
    SELECT area_id, count(*) AS n_points, sum(population)::BIGINT AS people,
           CASE WHEN nearest_m < 100 THEN '0_100' WHEN nearest_m < 1000 THEN '100_1000'
                WHEN nearest_m < 2000 THEN '1000_2000' ELSE 'unserved' END AS band
    FROM point_access
    GROUP BY area_id, band
)
