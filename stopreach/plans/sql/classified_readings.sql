-- Every reading that has three channels, with its nearest legend colour.
SELECT area_id, pixel_row, pixel_col, density, error
FROM map_pixels JOIN (
    SELECT c.*, p.density, sqrt(pow(c.red - p.red, 2) + pow(c.green - p.green, 2) + pow(c.blue - p.blue, 2)) AS error
    FROM (SELECT DISTINCT red, green, blue FROM map_pixels) c, map_palette p
    QUALIFY row_number() OVER (PARTITION BY c.red, c.green, c.blue ORDER BY error, density DESC) = 1
) USING (red, green, blue)
