-- uses: point_access
WITH levels AS (SELECT area_id, weight, sum(population) AS people FROM point_access GROUP BY ALL),
gaps AS (
    SELECT area_id, sum(a.people * b.people * abs(a.weight - b.weight)) AS total_gap
    FROM levels a JOIN levels b USING (area_id)
    GROUP BY area_id
)
SELECT area_id, sum(people)::BIGINT AS population, sum(people * weight) / sum(people) AS mean_weight,
       total_gap / (2 * sum(people) * sum(people) * nullif(mean_weight, 0)) AS gini
FROM levels JOIN gaps USING (area_id)
GROUP BY area_id, total_gap
