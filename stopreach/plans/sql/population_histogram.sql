-- Populations are doubled, so that the edges of an area with a single population are whole too.
-- uses: points
WITH ranges AS (
    SELECT area_id, (min(population) = max(population))::INTEGER AS margin,
           2 * min(population)::HUGEINT - margin AS low, 2 * max(population)::HUGEINT + margin AS high
    FROM points
    GROUP BY area_id
)
SELECT area_id, bin_no::INTEGER AS bin_no, (10 * low + bin_no * (high - low)) / 20 AS lower_edge,
       (10 * low + (bin_no + 1) * (high - low)) / 20 AS upper_edge,
       count(*) FILTER (
           10 * (2 * population - low) >= bin_no * (high - low)
           AND (10 * (2 * population - low) < (bin_no + 1) * (high - low) OR bin_no = 9)
       ) AS n_points
FROM (SELECT *, unnest(range(10)) AS bin_no FROM ranges) JOIN points USING (area_id)
GROUP BY area_id, bin_no, low, high
