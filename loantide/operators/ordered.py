"""Skew-resistant running aggregates and run detection (gaps and islands).

A window partitioned by key sorts all rows of that key in a single task. These operators instead
split each key into *slices*, contiguous ranges of its sort order. Slices are processed in
parallel, and only one or two rows per slice are combined to carry results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.numbers import floor_div
from loantide.operators.lookup import materialise_join_side

HOT_KEY_ROWS_SETTING = "spark.loantide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000
RANGE_WIDTH = 65_536

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Ordering:
    """Specifies rows partitioned by ``keys`` and ordered by ``slice``, then by the unique column ``by``.

    Omit ``slice`` only if every key is known to be small. ``tasks`` sets the number of partitions
    for the slices; otherwise adaptive query execution (AQE) chooses it from their compressed size.
    """

    keys: Sequence[str]
    by: str
    slice: Column | None = None
    tasks: int | None = None

    @classmethod
    def in_ranges(
        cls, keys: Sequence[str], by: str, width: int = RANGE_WIDTH
    ) -> Ordering:
        """Create an ordering on a fairly dense integer column, with at most ``width`` rows per slice."""
        return cls(keys, by, floor_div(F.col(by), width))

    def spread(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by the keys and the existing ``_slice`` column if ``tasks`` is set."""
        return (
            sliced_df.repartition(self.tasks, *self.keys, "_slice")
            if self.tasks
            else sliced_df
        )


def in_key_order(
    rows: DataFrame,
    key: str,
    by: str,
    apply: Callable[[DataFrame, Ordering], DataFrame],
) -> DataFrame:
    """Deduplicate rows and apply an ordered operator, handling hot keys separately.

    Small keys gain nothing from slicing, so they use one shuffle and a plain window. Hot keys are
    deduplicated before any shuffle and sliced by the square root of their span in ``by``, which
    bounds both the rows per slice and the number of slices.
    """
    conf = rows.sparkSession.conf
    hot_key_threshold = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    span = F.max(by).cast("double") - F.min(by) + 1
    hot_keys = (
        rows.groupBy(key)
        .agg(F.count("*").alias("_rows"), F.ceil(F.sqrt(span)).alias("_width"))
        .filter(F.col("_rows") > hot_key_threshold)
        .drop("_rows")
    )
    tagged_df = rows.join(materialise_join_side(hot_keys), key, "left")
    width = F.col("_width")
    is_duplicate = (
        F.lag(by).over(Window.partitionBy(key).orderBy(by)).eqNullSafe(F.col(by))
    )
    small_key_df = (
        tagged_df.filter(width.isNull())
        .withColumn("_copy", is_duplicate)
        .filter(~F.col("_copy"))
        .drop("_width", "_copy")
    )
    hot_key_df = tagged_df.filter(width.isNotNull()).distinct()
    # Pin the partition count: one key's rows compress so well that AQE would coalesce its slices.
    sliced_ordering = Ordering(
        [key],
        by,
        floor_div(F.col(by), width),
        int(conf.get("spark.sql.shuffle.partitions")),
    )
    return apply(small_key_df, Ordering([key], by)).unionByName(
        apply(hot_key_df, sliced_ordering).drop("_width")
    )


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` from a key's first row up to the window frame bound ``until``.

    If ``aggregate`` is omitted, the result is the last non-null value.
    """

    value: Column
    aggregate: Aggregate | None = None
    until: int = Window.currentRow

    def accumulate(self, value: Column) -> Column:
        """Return the aggregate expression to evaluate over a window."""
        return (
            self.aggregate(value) if self.aggregate else F.last(value, ignorenulls=True)
        )

    def summarise(self, by: str) -> Column:
        """Return an expression that aggregates a whole slice without sorting it."""
        if self.aggregate:
            return self.aggregate(self.value)
        return F.max_by(self.value, F.when(self.value.isNotNull(), F.col(by)))


def running_sum(value: Column) -> WindowAggregate:
    """Return the cumulative sum up to and including each row."""
    return WindowAggregate(value, F.sum)


def running_max(value: Column) -> WindowAggregate:
    """Return the cumulative maximum up to and including each row."""
    return WindowAggregate(value, F.max)


def overall_max(value: Column) -> WindowAggregate:
    """Return the maximum over all rows of the key."""
    return WindowAggregate(value, F.max, Window.unboundedFollowing)


def forward_fill(value: Column) -> WindowAggregate:
    """Return the last non-null value up to and including each row."""
    return WindowAggregate(value)


def previous_non_null(value: Column) -> WindowAggregate:
    """Return the last non-null value before each row."""
    return WindowAggregate(value, until=-1)


def scan(rows: DataFrame, ordering: Ordering, **folds: WindowAggregate) -> DataFrame:
    """Add or replace one column for each window aggregate in ``folds``.

    Each slice gets a seed row holding the aggregate of all preceding slices. A regular window
    over the slice then continues from that row, which avoids a join back to the input.
    """

    def build_window_columns(
        window: Window, frame_end: Callable[[WindowAggregate], int]
    ) -> dict[str, Column]:
        return {
            name: agg.accumulate(F.col(name)).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end(agg))
            )
            for name, agg in folds.items()
        }

    values = {name: agg.value for name, agg in folds.items()}
    if ordering.slice is None:
        key_window = Window.partitionBy(*ordering.keys).orderBy(ordering.by)
        return rows.withColumns(values).withColumns(
            build_window_columns(key_window, lambda agg: agg.until)
        )

    sliced_df = rows.withColumn("_slice", ordering.slice)
    cross_slice_window = Window.partitionBy(*ordering.keys).orderBy("_slice")
    seed_rows = (
        sliced_df.groupBy(*ordering.keys, "_slice")
        .agg(*(agg.summarise(ordering.by).alias(name) for name, agg in folds.items()))
        .withColumns(
            build_window_columns(
                cross_slice_window, lambda agg: agg.until if agg.until > 0 else -1
            )
        )
        .withColumn("_opening", F.lit(True))
    )
    slice_window = Window.partitionBy(*ordering.keys, "_slice").orderBy(
        F.desc("_opening"), ordering.by
    )
    return (
        sliced_df.withColumns(values)
        .unionByName(seed_rows, allowMissingColumns=True)
        .transform(ordering.spread)
        .withColumns(build_window_columns(slice_window, lambda agg: agg.until))
        .filter(F.col("_opening").isNull())
        .drop("_slice", "_opening")
    )


def runs(
    rows: DataFrame,
    ordering: Ordering,
    same: Sequence[str],
    boundary: Sequence[str] = (),
    measures: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Collapse each maximal run of consecutive rows with equal ``same`` columns into one row.

    The output has the run's ``length`` and, for the order column and each ``boundary`` column, the
    value from the run's first row and, as ``next_<column>``, from the row after the run.
    ``measures`` maps columns to their aggregate over the run: ``F.sum``, ``F.min`` or ``F.max``.
    """
    boundary = [ordering.by, *boundary]
    measures = {"length": F.sum, **(measures or {})}
    dtypes = dict(rows.dtypes)
    partial_runs = rows.withColumns(
        {
            "length": F.lit(1),
            **{f"next_{name}": F.lit(None).cast(dtypes[name]) for name in boundary},
        }
    )
    partition_cols = list(ordering.keys)
    if ordering.slice is not None:
        partition_cols.append("_slice")
        sliced_df = ordering.spread(partial_runs.withColumn("_slice", ordering.slice))
        partial_runs = _merge_adjacent_runs(
            sliced_df, partition_cols, same, boundary, measures
        )
        # Only a slice's first and last runs can cross its boundaries, so only those are merged across slices.
        is_interior = (F.col("_run") > 1) & F.col(f"next_{ordering.by}").isNotNull()
        partial_runs = partial_runs.withColumn(
            "_slice", F.when(is_interior, F.col("_slice"))
        )
    return _merge_adjacent_runs(
        partial_runs, partition_cols, same, boundary, measures
    ).drop("_slice", "_run")


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    partition_cols: Sequence[str],
    same: Sequence[str],
    boundary: Sequence[str],
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge each partial run that has no known successor with the next one if their ``same`` columns match."""
    order_col = boundary[0]
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    is_open = F.col(f"next_{order_col}").isNull()
    continues_run = F.lag(is_open, default=False).over(window)
    for name in same:
        continues_run &= F.lag(name).over(window).eqNullSafe(F.col(name))
    next_values = {
        f"next_{name}": F.when(is_open, F.lead(name).over(window)).otherwise(
            F.col(f"next_{name}")
        )
        for name in boundary
    }
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partial_runs.withColumn("_starts", ~continues_run)
        .withColumns(
            {"_run": F.count_if("_starts").over(running_window), **next_values}
        )
        .groupBy(*partition_cols, "_run", *same)
        .agg(
            *(
                F.min_by(name, order_col).alias(name)
                for name in boundary
                if name not in same
            ),
            *(F.max_by(name, order_col).alias(name) for name in next_values),
            *(
                aggregate(F.col(name)).alias(name)
                for name, aggregate in measures.items()
            ),
        )
    )
