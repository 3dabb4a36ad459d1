-- uses: points
SELECT area_id, population, count(*) AS n_points, unit, population // unit AS multiple
FROM points JOIN (
    SELECT area_id, list_reduce(list(DISTINCT population), lambda a, b: gcd(a, b)) AS unit FROM points GROUP BY area_id
) USING (area_id)
GROUP BY area_id, population, unit
