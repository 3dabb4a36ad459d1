-- uses: point_access, stops_parse
SELECT area_id, people AS population, (SELECT count(*) FROM stops_parse s WHERE s.area_id = a.area_id) AS n_stops,
       mean_score, covered_share, rank() OVER (ORDER BY covered_share DESC) AS area_rank
FROM (
    SELECT area_id, sum(population)::BIGINT AS people, sum(population * score) / people AS mean_score,
           sum(population * covered::INTEGER) / people AS covered_share
    FROM point_access
    GROUP BY area_id
) a
