"""A log-structured Parquet table whose upsert cost scales with the number of changed rows."""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.operators.joins import join_lookup
from stopreach.sources import files
from stopreach.sources.scratch import row_count, stage
from stopreach.sources.tables import empty_table

_TOMBSTONE = "_gone"


class StoredTable:
    """A table unique on ``keys``, stored as a few runs of plain Parquet under ``<path>/runs``. Single writer only.

    Each upsert appends a new run. Reads return the latest row per key: the greatest by ``order``, with ties going to
    the most recent write. A new run is compacted with preceding runs that are at most twice its size. This keeps
    the number of runs low, and a row is rewritten only when its run would grow by at least half.

    A run is committed once a manifest lists it. Manifests alternate between two files, so an interrupted write
    leaves the table unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._order = list(order)
        self._columns = empty_table(spark, schema).columns
        manifests = [
            json.loads(text)
            for slot in (0, 1)
            if (text := files.read_text(spark, self._note(slot))).endswith("}")
        ]
        # Runs are (folder number, row count) pairs, oldest first.
        self._version, self._runs = max(
            ((manifest["version"], manifest["runs"]) for manifest in manifests),
            default=(0, []),
        )

    @property
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""
        return bool(self._runs)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose keys are in ``matching``. The result is valid until the table changes."""
        if not self.exists:
            return empty_table(self._spark, self._schema)
        df = self._scan(self._runs)
        if matching is not None:
            df = join_lookup(
                df, matching.select(self._keys).distinct(), self._keys, "semi"
            )
        return (
            (self._latest(df) if len(self._runs) > 1 else df)
            .where(~F.col(_TOMBSTONE))
            .select(self._columns)
        )

    def invalidate(self) -> None:
        """Mark the stored rows as stale. ``exists`` is false until the table is written again."""
        self._commit([])

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which must be unique on the keys."""
        self._commit(
            [self._write_run(df.select(*self._columns, F.lit(False).alias(_TOMBSTONE)))]
        )

    def upsert(self, changes: DataFrame, gone: DataFrame | None = None) -> None:
        """Upsert ``changes`` and delete the keys in ``gone``. Keys must be unique across both inputs."""
        new_run = changes.select(*self._columns, F.lit(False).alias(_TOMBSTONE))
        if gone is not None:
            new_run = new_run.unionByName(
                gone.select(*self._keys, F.lit(True).alias(_TOMBSTONE)),
                allowMissingColumns=True,
            )
        new_run = stage(new_run)
        retained_runs = list(self._runs)
        n_rows = row_count(new_run)
        if not n_rows:
            return
        while retained_runs and retained_runs[-1][1] <= 2 * n_rows:
            n_rows += retained_runs.pop()[1]
        if runs_to_compact := self._runs[len(retained_runs) :]:
            new_run = self._latest(
                self._scan(runs_to_compact).unionByName(
                    new_run.withColumn("_run", F.lit(len(runs_to_compact)))
                )
            )
        self._commit(
            [
                *retained_runs,
                self._write_run(
                    new_run if retained_runs else new_run.where(~F.col(_TOMBSTONE))
                ),
            ]
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self._columns if name not in self._keys + self._order
        ]
        latest = df.groupBy(self._keys).agg(
            F.max(F.struct(*self._order, "_run", _TOMBSTONE, *value_columns)).alias(
                "_latest"
            )
        )
        return latest.select(*self._keys, "_latest.*").select(
            *self._columns, _TOMBSTONE
        )

    def _scan(self, runs: list) -> DataFrame:
        scans = (
            self._read_run(folder).withColumn("_run", F.lit(index))
            for index, (folder, _) in enumerate(runs)
        )
        return reduce(DataFrame.union, scans)

    def _read_run(self, folder: int) -> DataFrame:
        return self._spark.read.schema(f"{self._schema}, {_TOMBSTONE} boolean").parquet(
            f"{self._path}/runs/{folder}"
        )

    def _write_run(self, df: DataFrame) -> tuple[int, int]:
        """Write to the first folder not used by a current run, and return its number and row count."""
        folder = next(number for number in count() if number not in dict(self._runs))
        df.write.mode("overwrite").parquet(f"{self._path}/runs/{folder}")
        return folder, self._read_run(folder).count()

    def _commit(self, runs: list) -> None:
        version = self._version + 1
        files.write_text(
            self._spark,
            self._note(version),
            json.dumps({"version": version, "runs": runs}),
        )
        self._version, self._runs = version, runs

    def _note(self, version: int) -> str:
        return f"{self._path}/note-{version % 2}.json"
