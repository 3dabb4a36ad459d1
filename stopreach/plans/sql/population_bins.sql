-- uses: points
SELECT area_id, bin_no::INTEGER AS bin_no, count(*) FILTER (trunc(population / 5 - 1) = bin_no) AS n_points
FROM (SELECT *, unnest(range(10)) AS bin_no FROM points)
GROUP BY area_id, bin_no
