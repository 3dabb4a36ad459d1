"""Explicit schemas for all reads. Schema inference is never used."""

ENTRIES = "array<struct<key: string, value: string>>"

TABLES = {
    "study_areas": (
        "area_id bigint, area_name string, west double, east double, south double, north double,"
        " total_population bigint, land_area_m2 bigint"
    ),
    "map_palette": "idx bigint, density int, red int, green int, blue int",
    "map_images": "image_id bigint, area_id bigint, file_name string, published_at timestamp, image_bytes binary",
    "map_pixels": "area_id bigint, pixel_row int, pixel_col int, red int, green int, blue int",
    "pixel_labels": "label_id bigint, area_id bigint, red int, green int, blue int, true_density int",
    "populated_points": "point_id bigint, area_id bigint, population bigint, longitude double, latitude double",
    "stop_feed": "record_id bigint, area_id bigint, fetched_at timestamp, payload string",
    "stop_updates": (
        "update_id bigint, area_id bigint, stop_code string, removed boolean, changed_at timestamp,"
        f" received_at timestamp, entries {ENTRIES}"
    ),
    "planned_stops": "site_id bigint, area_id bigint, longitude double, latitude double",
    "documents": "doc_id bigint, text string",
}

# Schemas of the intermediate datasets persisted between batch jobs.
MAP_POINTS = (
    "image_id bigint, area_id bigint, grid_row int, grid_col int, population bigint,"
    " longitude double, latitude double"
)
STORED_SCORES = (
    "area_id bigint, population bigint, longitude double, latitude double, `0_100_stops` bigint,"
    " `100_1000_stops` bigint, `1000_2000_stops` bigint, score bigint, avg_3_distances double"
)
MAP_CELLS = (
    "area_id bigint, map_row int, map_col int, height int, width int, population bigint, score bigint,"
    " avg_3_distances double"
)
EDITIONS = "area_id bigint, published_at timestamp, image_id bigint"
