"""Discovery of the queries that can be run by name on a directory of input tables."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("stopreach.plans", "stopreach.jobs", "stopreach.streaming")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find all reports, jobs and streams: the public functions in ``_PACKAGES`` that take ``(spark, data_dir)``."""
    queries = {}
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            queries.update(inspect.getmembers(import_module(module.name), _is_query))
    return queries


def get_query_description(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring as plain text."""
    return inspect.getdoc(query).splitlines()[0].replace("``", "")


def _is_query(member: object) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__name__.startswith("_")
        or not member.__module__.startswith(_PACKAGES)
    ):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
