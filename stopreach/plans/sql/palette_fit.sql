-- uses: classified_readings
SELECT area_id, density, count(*) AS n_readings, count(*) FILTER (error = 0) AS n_exact,
       avg(error) AS mean_error, max(error) AS max_error
FROM classified_readings
GROUP BY area_id, density
