-- uses: point_access
SELECT area_id, zoom_out,
       floor(floor((north - latitude) / 0.001::DOUBLE) / pow(2, zoom_out))::INTEGER AS map_row,
       floor(floor((longitude - west) / 0.001::DOUBLE) / pow(2, zoom_out))::INTEGER AS map_col,
       sum(p.population)::BIGINT AS population, sum(p.population * score) / sum(p.population) AS mean_score,
       max(score) AS max_score
FROM (SELECT *, unnest(range(6))::INTEGER AS zoom_out FROM point_access) p JOIN study_areas USING (area_id)
GROUP BY area_id, zoom_out, map_row, map_col
