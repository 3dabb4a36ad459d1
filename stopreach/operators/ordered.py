"""Running totals and lag/lead over groups that may be too large for one task.

A window function sends an entire group to one task. When the largest group is too large for that,
the rows are range-partitioned into slices and the window runs within each slice. Values needed from
other slices are joined in from a carry-over table with at most one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopreach.operators.skew import has_oversized_group
from stopreach.session import task_count
from stopreach.sources.scratch import stage

# Maximum group size for a plain window, without range partitioning.
MAX_WINDOW_ROWS = 250_000

_SLICE = "_slice"
_CARRIED = "_carried"


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so skewed groups are reduced on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def prepare_ordered_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> "OrderedRows":
    """Prepare ``rows`` for window operations. ``order_by`` is an ascending sort key and must be unique per group."""
    rows = stage(rows)
    sliced = has_oversized_group(rows, keys, MAX_WINDOW_ROWS)
    if sliced:
        # Range boundaries are sampled, so stage the result to keep partition IDs stable across reads.
        partitioned = rows.repartitionByRange(
            task_count(rows.sparkSession), *keys, *order_by
        )
        rows = stage(partitioned.withColumn(_SLICE, F.spark_partition_id()))
    return OrderedRows(rows, tuple(keys), tuple(order_by), sliced)


@dataclass(frozen=True)
class OrderedRows:
    """Chainable window operations over ordered groups. Call ``frame`` to get the result."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    def frame(self) -> DataFrame:
        """Return the DataFrame with the columns added by the chained operations."""
        return self.rows.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows seen by subsequent operations."""
        filtered = self.rows.where(condition)
        return replace(self, rows=stage(filtered) if self.sliced else filtered)

    def with_position(self, name: str) -> "OrderedRows":
        """Add a 0-based row number within each group."""
        return self.with_total_before(name, F.lit(1))

    def with_total_before(self, name: str, value: Column) -> "OrderedRows":
        """Add the group's running total of ``value``, excluding the current row. ``value`` must not be null."""
        total = (
            F.sum(value).over(self._within().rowsBetween(Window.unboundedPreceding, 0))
            - value
        )
        if not self.sliced:
            return replace(self, rows=self.rows.withColumn(name, total))
        slice_offset = F.sum(_CARRIED).over(
            self._across().rowsBetween(Window.unboundedPreceding, -1)
        )
        rows = self._carry(F.sum(value), slice_offset)
        return replace(
            self,
            rows=rows.withColumn(name, total + F.coalesce(_CARRIED, F.lit(0))).drop(
                _CARRIED
            ),
        )

    def with_previous(self, name: str, *columns: str) -> "OrderedRows":
        """Add a struct of ``columns`` from the previous row; null for a group's first row."""
        return self._with_neighbour(name, columns, F.lag, F.max_by)

    def with_next(self, name: str, *columns: str) -> "OrderedRows":
        """Add a struct of ``columns`` from the next row; null for a group's last row."""
        return self._with_neighbour(name, columns, F.lead, F.min_by)

    def _with_neighbour(
        self,
        name: str,
        columns: Sequence[str],
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> "OrderedRows":
        """Add the adjacent row using ``offset_fn`` (lag or lead). ``boundary_agg`` selects each slice's boundary row."""
        value = F.struct(*columns)
        neighbour = offset_fn(value).over(self._within())
        if not self.sliced:
            return replace(self, rows=self.rows.withColumn(name, neighbour))
        rows = self._carry(
            boundary_agg(value, F.struct(*self.order)),
            offset_fn(_CARRIED).over(self._across()),
        )
        return replace(
            self,
            rows=rows.withColumn(name, F.coalesce(neighbour, _CARRIED)).drop(_CARRIED),
        )

    def _carry(self, slice_agg: Column, carry_expr: Column) -> DataFrame:
        """Join each row with the value carried over from the other slices of its group.

        At most one group spans each slice boundary, so the broadcast table has fewer rows than
        there are slices.
        """
        summaries = self.rows.groupBy(*self.keys, _SLICE).agg(slice_agg.alias(_CARRIED))
        carry_over = summaries.withColumn(_CARRIED, carry_expr).where(
            F.col(_CARRIED).isNotNull()
        )
        joined = self.rows.join(F.broadcast(carry_over), [*self.keys, _SLICE], "left")
        return joined.select(*self.rows.columns, _CARRIED)

    def _within(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([_SLICE] if self.sliced else [])
        ).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
