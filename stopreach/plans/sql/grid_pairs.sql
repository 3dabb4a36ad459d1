-- Every point with every stop of its area, and how many cells of the scoring grid they lie apart.
-- uses: point_stop_distances
SELECT d.*, greatest(
           abs(trunc((longitude - west) / 0.05::DOUBLE) - trunc((stop_longitude - west) / 0.05::DOUBLE)),
           abs(trunc((latitude - south) / 0.05::DOUBLE) - trunc((stop_latitude - south) / 0.05::DOUBLE))
       ) AS cells_apart
FROM point_stop_distances d JOIN study_areas USING (area_id)
