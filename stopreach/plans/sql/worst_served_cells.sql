-- uses: point_access
SELECT area_id,
       (row_number() OVER (
           PARTITION BY area_id ORDER BY uncovered_population DESC, cell_x, cell_y
       ))::INTEGER AS cell_rank,
       cell_x, cell_y, people AS population, uncovered_population
FROM (
    SELECT area_id, cell_x, cell_y, sum(population)::BIGINT AS people,
           (sum(population) FILTER (NOT covered))::BIGINT AS uncovered_population
    FROM point_access
    GROUP BY ALL
)
WHERE uncovered_population > 0
QUALIFY cell_rank <= 10
