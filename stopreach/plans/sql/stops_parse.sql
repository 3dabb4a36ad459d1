-- uses: stops_pivot
SELECT record_id, area_id, stop_code,
       try_cast(dlug_geo AS DOUBLE) AS longitude, try_cast(szer_geo AS DOUBLE) AS latitude
FROM stops_pivot
WHERE regexp_full_match(dlug_geo, ' *-?\d+(\.\d+)? *') AND regexp_full_match(szer_geo, ' *-?\d+(\.\d+)? *')
  AND abs(longitude) <= 180 AND abs(latitude) <= 90
