"""Named reports over a directory of input tables. Each takes ``(spark, data_dir)`` and writes no output."""
