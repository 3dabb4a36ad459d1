-- uses: point_access
WITH cells AS (
    SELECT area_id, cell_x, cell_y, sum(score) / count(*) AS mean,
           mean - avg(mean) OVER (PARTITION BY area_id) AS deviation
    FROM point_access
    GROUP BY area_id, cell_x, cell_y
),
links AS (
    SELECT area_id, count(*) // 2 AS n_links, avg(a.deviation * b.deviation) AS product
    FROM cells a JOIN cells b USING (area_id)
    WHERE greatest(abs(a.cell_x - b.cell_x), abs(a.cell_y - b.cell_y)) = 1
    GROUP BY area_id
)
SELECT area_id, count(*) AS n_cells, coalesce(any_value(n_links), 0) AS n_links,
       CASE WHEN min(mean) < max(mean) THEN any_value(product) / avg(deviation * deviation) END AS morans_i
FROM cells LEFT JOIN links USING (area_id)
GROUP BY area_id
