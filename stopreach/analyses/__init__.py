"""Reports, implemented as DataFrame transformations.

Throughout this package, ``points`` is the output of ``filter_valid_points`` with a unique ``point_id``, ``stops`` is
the output of ``parse_stops``, and ``areas`` holds the study areas. Rows are only matched within the same ``area_id``.
Points and stops are not deduplicated, so every occurrence counts.
"""
