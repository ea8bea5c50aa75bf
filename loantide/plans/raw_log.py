"""The raw log: every version of every loan, and the current state derived from them.

A loan's latest version is resolved across all posting months. A delete has no posting date and is stored
under 1970, so filtering by month or by ``is_deleted`` before resolving would make deleted loans reappear.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.times import MICROS_PER_SECOND, timestamp_literal
from loantide.operators.combine import union_by_name
from loantide.operators.lookup import semi_join_on_ids, materialise_join_side
from loantide.operators.ordered import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from loantide.operators.ranking import first_per_key
from loantide.schemas import (
    AMOUNT_COLUMNS,
    BUSINESS_COLUMNS,
    PII_METADATA,
    TEXT_COLUMNS,
)
from loantide.session import checkpoint_rows

# The only columns needed to resolve a loan's current version.
VERSION_COLUMNS = ("id", "_version", "topic_partition", "is_deleted")

_EARLIEST_WHOLE_SECOND = -(2**63 // MICROS_PER_SECOND)


def to_raw_log_columns(get_source_column: Callable[[str], Column]) -> list[Column]:
    """Convert source columns, looked up by name, to the raw log's format.

    Nulls are replaced with '', 0 or 1970-01-01. Timestamps are floored to whole seconds.
    """

    def convert_column(name: str) -> Column:
        if name in TEXT_COLUMNS:
            return F.coalesce(get_source_column(name), F.lit(""))
        if name in AMOUNT_COLUMNS:
            return F.coalesce(get_source_column(name).cast("double"), F.lit(0.0))
        seconds = F.zeroifnull(F.unix_seconds(get_source_column(name)))
        return F.timestamp_seconds(F.greatest(seconds, F.lit(_EARLIEST_WHOLE_SECOND)))

    return [
        *(convert_column(name).alias(name) for name in BUSINESS_COLUMNS),
        convert_column("updated_at").alias("source_updated_at"),
    ]


def newest_first() -> list[Column]:
    """Return the version sort order. Ties prefer rows that came from a message, then the higher partition."""
    return [F.desc("_version"), F.desc_nulls_last("topic_partition")]


def is_live() -> Column:
    """Return whether a version is not a delete."""
    return F.col("is_deleted") == 0


def get_latest_versions(log_df: DataFrame) -> DataFrame:
    """Return the latest version of each loan. Deletes are kept so a stale version cannot restore a deleted loan."""
    return first_per_key(log_df, ["id"], newest_first())


def live_loans(log_df: DataFrame) -> DataFrame:
    """Return the latest version of each loan, excluding deleted loans."""
    return get_latest_versions(log_df).filter(is_live())


def get_versions_as_of(log_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions that reached the broker at or before ``as_of``."""
    return log_df.filter(F.col("message_ts") <= timestamp_literal(as_of))


def get_unexpired_versions(log_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the distinct versions at or after ``cutoff``, plus each loan's latest version regardless of age."""
    is_recent = F.col("message_ts") >= timestamp_literal(cutoff)
    return (
        log_df.filter(is_recent)
        .dropDuplicates(list(VERSION_COLUMNS))
        .unionByName(get_latest_versions(log_df).filter(~is_recent))
    )


def deduplicate_versions(log_df: DataFrame) -> DataFrame:
    """Deduplicate versions, co-locating those of the same loan.

    A loan's versions share most values, so co-locating them greatly improves compression in this shuffle and
    the next. Hot keys and rows with a null id are partitioned by version and deduplicated before the shuffle.
    """
    hot_key_threshold = int(
        log_df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    hot_ids_df = checkpoint_rows(
        log_df.groupBy("id")
        .count()
        .filter(F.col("count") > hot_key_threshold)
        .select("id")
    )
    non_skewed_df = (
        log_df.filter(F.isnotnull("id"))
        .join(materialise_join_side(hot_ids_df), "id", "left_anti")
        .repartition("id")
    )
    skewed_df = union_by_name(
        semi_join_on_ids(log_df, hot_ids_df), log_df.filter(F.isnull("id"))
    )
    return union_by_name(
        *(
            first_per_key(df, VERSION_COLUMNS, newest_first())
            for df in (non_skewed_df, skewed_df)
        )
    )


def redact_deleted_names(log_df: DataFrame) -> DataFrame:
    """Deduplicate versions and blank names up to each loan's last delete. A recreated loan keeps its later names."""
    last_deletes_df = materialise_join_side(
        log_df.filter(~is_live())
        .groupBy("id")
        .agg(F.max("_version").alias("last_delete"))
    )
    redacted_name = F.when(F.col("_version") <= F.col("last_delete"), "").otherwise(
        F.col("name")
    )
    redacted_df = (
        deduplicate_versions(log_df)
        .join(last_deletes_df, "id", "left")
        .withColumn("name", redacted_name)
    )
    return redacted_df.withMetadata("name", PII_METADATA).drop("last_delete")


def compute_net_changes(
    existing_df: DataFrame | None, incoming_df: DataFrame
) -> DataFrame:
    """Compute the net changes from applying the versions in ``incoming_df`` to those in ``existing_df``.

    For each loan whose latest version changes, the new version has ``sign`` 1 and the superseded
    version, if any, has -1. Stale and duplicate versions produce no rows. Only the id ranges of
    incoming loans are read from ``existing_df``, and only those loans are shuffled.
    """
    candidates_df = incoming_df.withColumn("sign", F.lit(1))
    if existing_df is None:
        return get_latest_versions(candidates_df)
    matched_df = semi_join_on_ids(
        existing_df, incoming_df.select("id").distinct()
    ).withColumn("sign", F.lit(-1))
    latest_by_sign_df = first_per_key(
        union_by_name(candidates_df, matched_df), ["id", "sign"], newest_first()
    )
    latest_sign = F.first("sign").over(
        Window.partitionBy("id").orderBy(*newest_first(), "sign")
    )
    return (
        latest_by_sign_df.withColumn("winner", latest_sign)
        .filter(F.col("winner") == 1)
        .select(*candidates_df.columns)
    )
