-- uses: point_access, access_score_unserved
SELECT p.area_id, sum(p.population)::BIGINT AS population,
       sum(if(g.score < p.score, p.population, 0))::BIGINT AS underscored_population,
       sum(g.score * p.population) / sum(p.population) AS mean_grid_score,
       sum(p.score * p.population) / sum(p.population) AS mean_gridless_score
FROM point_access p JOIN access_score_unserved g USING (point_id)
GROUP BY p.area_id
