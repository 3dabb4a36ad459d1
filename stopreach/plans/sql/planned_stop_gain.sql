-- uses: sites, site_offers
SELECT site_id, area_id, coalesce(sum(population), 0)::BIGINT AS reached_population,
       coalesce(sum(population) FILTER (NOT covered), 0)::BIGINT AS gained_population,
       (row_number() OVER (PARTITION BY area_id ORDER BY gained_population DESC, site_id))::INTEGER AS site_rank
FROM sites LEFT JOIN site_offers USING (site_id, area_id)
GROUP BY site_id, area_id
