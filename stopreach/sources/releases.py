"""Publish related files, such as map tiles, as versioned releases so that output from different runs never mixes.

Each run writes a new timestamped directory, then updates the sibling ``LATEST`` pointer file. Previous releases
are left unchanged, and ``LATEST`` never points to an incomplete release.
"""

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stopreach.sources import files
from stopreach.sources.named_files import write_files


def publish(df: DataFrame, base_dir: str) -> str:
    """Write each row's ``content`` to the file ``name`` in a new release under ``base_dir`` and return its path."""
    spark = df.sparkSession
    release_path = new_timestamped_path(spark, f"{base_dir}/")
    files.write_text(spark, f"{release_path}/_STARTED", "")
    write_files(df, release_path)
    files.write_text(
        spark, f"{base_dir}/LATEST", release_path.removeprefix(f"{base_dir}/")
    )
    return release_path


def latest_release_path(spark: SparkSession, base_dir: str) -> str:
    """Return the path of the latest complete release in ``base_dir``."""
    if not (release_name := files.read_text(spark, f"{base_dir}/LATEST")):
        raise FileNotFoundError(f"Nothing has been published in {base_dir}.")
    return f"{base_dir}/{release_name}"


def new_timestamped_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path consisting of ``prefix`` and a UTC timestamp with second precision."""
    while files.exists(
        spark, path := f"{prefix}{datetime.now(timezone.utc):%Y-%m-%d-%H-%M-%S}"
    ):
        time.sleep(0.2)
    return path
