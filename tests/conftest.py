import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stopreach.models import hubs
from stopreach.operators import (
    blocks,
    components,
    cover,
    images,
    joins,
    ordered,
    pictures,
    skew,
    wavefront,
)
from tests.support import awkward
from tests.support.builders import read_rows, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the whole-table tests on this folder instead of the built one",
    )


def pytest_itemcollected(item):
    if "as_if_large" in item.fixturenames:
        item.add_marker("large")


@pytest.fixture(scope="session")
def spark():
    session = (
        # Four threads, and two attempts for each task.
        SparkSession.builder.master("local[4, 2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Reduce planning, compilation and file creation overhead, which dominates the runtime on tiny tables.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of a realistic sample that is large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return a directory with the smallest sample tables plus edge-case rows, unless ``--tables`` overrides it."""
    if override_dir := request.config.getoption("--tables", None):
        return override_dir
    base_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"
    tables = {
        name: read_rows(base_dir, name) + rows
        for name, rows in awkward.tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 1)
    monkeypatch.setattr(ordered, "MAX_WINDOW_ROWS", 2)
    monkeypatch.setattr(blocks, "MAX_SHORTLIST", 40)
    monkeypatch.setattr(blocks, "MAX_CELLS", 100)
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 10)
    monkeypatch.setattr(components, "TILE_CELLS", 8)
    monkeypatch.setattr(cover, "MAX_TASK_OFFERS", 500)
    monkeypatch.setattr(wavefront, "TILE_CELLS", 8)
    monkeypatch.setattr(images, "MAX_HELD_PIXELS", 10)
    monkeypatch.setattr(hubs, "SUMMARY_CELLS", 32)
    monkeypatch.setattr(pictures, "STRIP_PIXELS", 500)


@pytest.fixture(params=["small", pytest.param("large", marks=pytest.mark.large)])
def at_any_size(request):
    """Run the test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
