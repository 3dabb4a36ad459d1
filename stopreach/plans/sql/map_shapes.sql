-- Every study area with the size of its map.
SELECT *, trunc((north - south) / 0.001::DOUBLE)::INTEGER AS height,
       trunc((east - west) / 0.001::DOUBLE)::INTEGER AS width
FROM study_areas
