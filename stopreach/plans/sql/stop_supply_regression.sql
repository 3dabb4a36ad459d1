-- uses: point_access
SELECT area_id, n AS n_points, xy / nullif(xx, 0) AS slope, mean_y - slope * mean_x AS intercept,
       slope * xy / nullif(yy, 0) AS r_squared
FROM (
    SELECT area_id, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y, n * sum(x * y) - sum(x) * sum(y) AS xy,
           n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(y * y) - sum(y) * sum(y) AS yy
    FROM (SELECT area_id, population::HUGEINT AS x, weight::HUGEINT AS y FROM point_access)
    GROUP BY area_id
)
