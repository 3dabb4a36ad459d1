-- uses: full_maps
SELECT area_id, map_row, map_col, score FROM full_maps
