WITH scaled AS (
    SELECT point_id, study_areas.*, abs(longitude) >= 1000 OR abs(latitude) >= 1000 AS micro_degrees,
           if(abs(longitude) >= 1000, longitude / 1e6, longitude) AS x,
           if(abs(latitude) >= 1000, latitude / 1e6, latitude) AS y,
           NOT (x BETWEEN west AND east AND y BETWEEN south AND north) AS swapped
    FROM populated_points JOIN study_areas USING (area_id)
)
SELECT point_id, area_id,
       concat_ws(',', if(micro_degrees, 'micro_degrees', NULL), if(swapped, 'swapped', NULL)) AS repairs,
       if(swapped, y, x) AS longitude, if(swapped, x, y) AS latitude
FROM scaled
WHERE repairs <> '' AND longitude BETWEEN west AND east AND latitude BETWEEN south AND north
