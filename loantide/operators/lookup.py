"""Join helpers that broadcast the smaller side only when it is known to fit the broadcast limit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loantide.session import checkpoint_rows

BROADCAST_LIMIT_SETTING = "spark.loantide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
NUM_ID_RANGES = 16


def materialise_join_side(df: DataFrame) -> DataFrame:
    """Eagerly materialise a join side with a flat schema, and broadcast it if it is small enough.

    Knowing the size before planning avoids shuffling the large side. Above the limit the join
    is a sort-merge join, and adaptive query execution splits its skewed partitions.
    """
    checkpointed = checkpoint_rows(df)
    row_bytes = F.lit(8 * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype == "string":
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return _with_join_hint(
        checkpointed, checkpointed.agg(F.sum(row_bytes)).first()[0] or 0
    )


def semi_join_on_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join a large DataFrame to ``keys`` on all columns of ``keys``."""
    return df.join(materialise_join_side(keys), keys.columns, "left_semi")


def semi_join_on_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Like ``semi_join_on_keys`` for one integer column, with a few id range predicates pushed down to the scan.

    If the files are sorted by that column, the scan skips data that cannot contain the ids.
    """
    (id_col,), checkpointed = ids.columns, checkpoint_rows(ids.dropna())
    count, min_id, max_id = checkpointed.agg(
        F.count("*"), F.min(id_col), F.max(id_col)
    ).first()
    if not count:
        return df.limit(0)
    bucket = F.floor(F.col(id_col) / ((max_id - min_id + 1) / NUM_ID_RANGES))
    ranges = checkpointed.groupBy(bucket).agg(F.min(id_col), F.max(id_col)).collect()
    range_predicate = " OR ".join(
        f"(`{id_col}` >= {lower}L AND `{id_col}` <= {upper}L)"
        for _, lower, upper in sorted(ranges)
    )
    return (
        df.where(range_predicate)
        .join(_with_join_hint(checkpointed, 16 * count), id_col, "left_semi")
        .select(*df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of settings or results that is embedded in the query plan."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def _with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return F.broadcast(df) if size_bytes <= limit else df.hint("merge")
