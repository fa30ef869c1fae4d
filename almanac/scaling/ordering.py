"""Skew-safe window calculations that depend on the order of rows within a group.

A plain window sorts each group in a single task. That is fine when the calendar bounds the group size, as with
one row per month of a series, and such windows are written directly. All other cases should use this module.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from almanac.scaling.joins import with_join_hint
from almanac.session import checkpoint, default_task_count, task_count_for_load

GROUP_ROWS_SETTING = "spark.almanac.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000
TASK_ROWS_SETTING = "spark.almanac.gatheredRowsPerTask"
DEFAULT_TASK_ROWS = 250_000


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row of each group.

    Spark applies this limit in every task before the shuffle, so a skewed group shuffles only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def last_per_group(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row of each group with the greatest values in the ``order_by`` columns."""
    return first_per_group(df, keys, *(F.desc(name) for name in order_by))


@dataclass(frozen=True)
class WindowCalculation:
    """A window calculation that can be computed on consecutive slices of a group and then merged."""

    within: Callable[[WindowSpec], Column]
    """Computes a row's local value, given the ordered window over its slice."""
    summary: Callable[[Column], Column]
    """Computes the partial aggregate that a slice shares with other slices, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry, given the partial aggregates and the ordered window over the group's slices."""
    combine: Callable[[Column, Column], Column]
    """Computes the final value from the local value and the carry."""


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> WindowCalculation:
    """Compute the sum of ``value`` up to and including the current row. ``value`` must not be null."""
    return WindowCalculation(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda partial_sums, window: F.sum(partial_sums).over(
            _preceding_frame(window)
        ),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_min(value: Column | str) -> WindowCalculation:
    """Compute the minimum non-null value up to and including the current row."""
    return WindowCalculation(
        within=lambda window: F.min(value).over(_running_frame(window)),
        summary=lambda _: F.min(value),
        carry=lambda partial_mins, window: F.min(partial_mins).over(
            _preceding_frame(window)
        ),
        combine=F.least,
    )


def row_position() -> WindowCalculation:
    """Compute the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> WindowCalculation:
    """Count the rows in the whole group."""
    return WindowCalculation(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=lambda _: F.count("*"),
        carry=lambda partial_counts, window: F.sum(partial_counts).over(
            _unbounded_frame(window)
        ),
        combine=lambda local, total: F.coalesce(total, local),
    )


def previous(column: str) -> WindowCalculation:
    """Get the column's value from the previous row (lag), or null for the first row."""
    return _adjacent_value(column, F.lag, F.max_by)


def next_value(column: str) -> WindowCalculation:
    """Get the column's value from the next row (lead), or null for the last row."""
    return _adjacent_value(column, F.lead, F.min_by)


def _adjacent_value(
    column: str, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> WindowCalculation:
    # Wrapping in a struct distinguishes an adjacent row whose value is null from one that is in another slice.
    wrapped = F.struct(F.col(column).alias("value"))
    return WindowCalculation(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        carry=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


@dataclass(frozen=True)
class WindowGroups:
    """A grouping by non-null ``keys`` that records whether any group is too large for one task."""

    keys: tuple[str, ...]
    has_hot_group: bool
    n_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, *keys: str, at_most: int | None = None) -> WindowGroups:
        """Measure the group sizes of ``df``, reading only its keys. Any table with equally large groups can be used.

        A group is hot (skewed) if its row count exceeds the session limit or ``at_most``.
        """
        max_rows = int(
            df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))
        )
        if at_most is not None:
            max_rows = min(max_rows, at_most)
        max_group_size, n_rows = (
            df.groupBy(*keys).count().select(F.max("count"), F.sum("count")).first()
        )
        return cls(
            keys, max_group_size is not None and max_group_size > max_rows, n_rows or 0
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the group keys, so that later steps on these keys, or a superset of them, share one shuffle.

        Those steps all hold their state in the same task, where a row takes many times its compressed shuffle size.
        The partition count for a large table is therefore derived from its row count rather than left to Spark.

        If a group is skewed, ``df`` is returned unchanged and each step reduces the data before its own shuffle.
        """
        if self.has_hot_group:
            return df
        rows_per_task = int(
            df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
        )
        if self.n_rows <= rows_per_task:
            return df.repartition(*self.keys)
        return df.repartition(
            task_count_for_load(df.sparkSession, self.n_rows, rows_per_task), *self.keys
        )

    def in_order(
        self, df: DataFrame, order_by: Sequence[str], **calculations: WindowCalculation
    ) -> DataFrame:
        """Add one column per calculation, sorting each group ascending by ``order_by``, which must have no ties."""
        if self.has_hot_group:
            return self._in_slices(df, order_by, calculations)
        window = Window.partitionBy(*self.keys).orderBy(*order_by)
        null_carry = F.lit(None)
        return df.withColumns(
            {
                name: calc.combine(calc.within(window), null_carry)
                for name, calc in calculations.items()
            }
        )

    def _in_slices(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        calculations: dict[str, WindowCalculation],
    ) -> DataFrame:
        """Range-partition the rows into even slices, compute each separately and merge using partial aggregates."""
        n_slices = default_task_count(df.sparkSession)
        # Range boundaries are sampled, so checkpoint to ensure that both branches read the same slices.
        sliced = checkpoint(
            df.repartitionByRange(n_slices, *self.keys, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        slice_keys = [*self.keys, "_slice"]
        window = Window.partitionBy(*slice_keys).orderBy(*order_by)
        return (
            sliced.repartitionById(n_slices, "_slice")
            .withColumns(
                {name: calc.within(window) for name, calc in calculations.items()}
            )
            .join(
                with_join_hint(
                    checkpoint(self._carries(sliced, order_by, calculations))
                ),
                slice_keys,
                "left",
            )
            .withColumns(
                {
                    name: calc.combine(F.col(name), F.col("_carried")[name])
                    for name, calc in calculations.items()
                }
            )
            .select(*df.columns, *calculations)
        )

    def _carries(
        self,
        sliced: DataFrame,
        order_by: Sequence[str],
        calculations: dict[str, WindowCalculation],
    ) -> DataFrame:
        """Compute the carry for each part of a group that spans slices. A slice holds at most two such parts."""
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_cols = (
            calc.carry(F.col(name), cross_slice_window).alias(name)
            for name, calc in calculations.items()
        )
        return (
            sliced.groupBy(*self.keys, "_slice")
            .agg(
                *(
                    calc.summary(F.struct(*order_by)).alias(name)
                    for name, calc in calculations.items()
                )
            )
            .withColumns(
                {
                    "_carried": F.struct(*carry_cols),
                    "_n_parts": F.count("*").over(_unbounded_frame(cross_slice_window)),
                }
            )
            .filter("_n_parts > 1")
            .select(*self.keys, "_slice", "_carried")
        )
