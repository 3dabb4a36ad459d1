SELECT area_id, make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS n_updates,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late
FROM (SELECT DISTINCT ON (update_id) * FROM stop_updates)
WHERE changed_at IS NOT NULL
GROUP BY area_id, change_date
