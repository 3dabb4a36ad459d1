-- uses: feed_lines, stops_pivot
SELECT record_id, area_id,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN coalesce(len(entries), 0) = 0 THEN 'no_entries'
            WHEN dlug_geo IS NULL OR szer_geo IS NULL THEN 'missing_coordinate'
            WHEN NOT regexp_full_match(dlug_geo, ' *-?\d+(\.\d+)? *')
              OR NOT regexp_full_match(szer_geo, ' *-?\d+(\.\d+)? *') THEN 'bad_number'
            WHEN abs(dlug_geo::DOUBLE) > 180 OR abs(szer_geo::DOUBLE) > 90 THEN 'out_of_range'
            ELSE 'ok' END AS status
FROM feed_lines LEFT JOIN stops_pivot USING (record_id, area_id)
