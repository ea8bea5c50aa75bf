"""Union, join and diff operators for DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_as_structs(key: str, **sides: DataFrame) -> DataFrame:
    """Full outer join two DataFrames on a unique key, with each side as a struct that is null when unmatched."""
    left, right = (
        df.select(key, F.struct(*df.drop(key).columns).alias(name))
        for name, df in sides.items()
    )
    return left.join(right, key, "full_outer")


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return change records between snapshots: ``op`` 'c' or 'u' with the new row, 'd' with only the key.

    The comparison is null-safe. Only net changes between the snapshots are detected.
    """
    before, after = F.col("before"), F.col("after")
    op = F.when(before.isNull(), "c").when(after.isNull(), "d").otherwise("u")
    return (
        full_outer_join_as_structs(
            key, before=old_df.select(*new_df.columns), after=new_df
        )
        .filter(~before.eqNullSafe(after))
        .select(key, op.alias("op"), "after.*")
    )
