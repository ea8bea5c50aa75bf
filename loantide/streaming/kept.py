"""Stream history storage, used to correct already written results when late data arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import floor_div
from loantide.functions.times import HOUR, MINUTE, step_ceil
from loantide.operators.intervals import bounding_range_per_slice
from loantide.operators.lookup import materialise_join_side
from loantide.sources.table import Partitioning
from loantide.warehouse import Warehouse


class TimeBucketedTable:
    """A table partitioned on ``time_col`` into buckets of ``hours`` hours, and queried by minute range.

    Each micro-batch reuses the batch logic to recompute only the minutes it can affect. Its cost
    does not grow with the history, and old rows are stored in Parquet instead of a state store.
    A minute range is a row with the ``keys`` columns, ``from_step`` and ``to_step``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        time_col: str,
        keys: Sequence[str] = (),
        hours: int = 1,
    ):
        self._keys = keys
        self._step = step_ceil(time_col)
        self._width = hours * HOUR // MINUTE
        partitioning = Partitioning(
            "slice", floor_div(self._step, self._width).cast("int")
        )
        self._table = warehouse.table(name, partitioning=partitioning)

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Append a micro-batch to the table."""
        self._table.append(batch_df, label)

    def ranges_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the minute ranges that cover a micro-batch, at most one per time bucket and key."""
        ranges_df = batch_df.withColumns(
            {"from_step": self._step, "to_step": self._step}
        )
        return bounding_range_per_slice(ranges_df, self._keys, self._width).drop(
            "slice"
        )

    def within(self, ranges_df: DataFrame, lookback_minutes: int = 0) -> DataFrame:
        """Read the rows in the ranges and the preceding ``lookback_minutes``, pruning all other partitions."""
        extended_df = ranges_df.withColumn(
            "from_step", F.col("from_step") - lookback_minutes
        )
        bounds_df = materialise_join_side(
            bounding_range_per_slice(extended_df, self._keys, self._width)
        )
        partitions = [
            row.slice for row in bounds_df.select("slice").distinct().collect()
        ]
        return (
            self._table.stored(partitions=partitions)
            .join(bounds_df, [*self._keys, "slice"])
            .filter(self._step.between(F.col("from_step"), F.col("to_step")))
            .drop("slice", "from_step", "to_step")
        )
