"""Source-to-target reconciliation, from row counts down to column-level differences."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import indicator, from_hundredths, to_hundredths
from loantide.functions.times import (
    null_if_epoch,
    timestamp_literal,
    staleness_seconds,
    year_month,
)
from loantide.operators.combine import full_outer_join_as_structs, union_by_name
from loantide.plans.messages import MESSAGE_KEY
from loantide.plans.raw_log import to_raw_log_columns, get_latest_versions, live_loans
from loantide.schemas import AMOUNT_COLUMNS, BUSINESS_COLUMNS

MISSING_IN_TARGET = "missing_in_target"
MISSING_IN_SOURCE = "missing_in_source"
DIFFERENT = "different"


def _union_source_and_target(source_df: DataFrame, log_df: DataFrame) -> DataFrame:
    return union_by_name(
        source_df.select(*to_raw_log_columns(F.col), F.lit(True).alias("in_source")),
        live_loans(log_df).withColumn("in_source", F.lit(False)),
    )


def _build_count_columns() -> list[Column]:
    source_count = F.count_if("in_source")
    target_count = F.count_if(~F.col("in_source"))
    return [
        source_count.alias("source_count"),
        target_count.alias("target_count"),
        (source_count - target_count).alias("drift"),
    ]


def compute_drift_and_lag(
    source_df: DataFrame, log_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return one row with the row count drift (source minus target) and the age of the latest live target row."""
    latest_update = F.max(F.when(~F.col("in_source"), F.col("source_updated_at")))
    return _union_source_and_target(source_df, log_df).agg(
        *_build_count_columns(),
        null_if_epoch(latest_update).alias("newest_update"),
        staleness_seconds(latest_update, timestamp_literal(now)).alias("lag_seconds"),
    )


def compute_drift_by_month(source_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compare source and target row counts and funded amounts per posting month."""
    cents = to_hundredths(F.col("funded_amount"))
    source_cents = F.zeroifnull(F.sum(F.when(F.col("in_source"), cents)))
    target_cents = F.zeroifnull(F.sum(F.when(~F.col("in_source"), cents)))
    return (
        _union_source_and_target(source_df, log_df)
        .groupBy(year_month("posted_date").alias("posted_ym"))
        .agg(
            *_build_count_columns(),
            from_hundredths(source_cents).alias("source_funded"),
            from_hundredths(target_cents).alias("target_funded"),
            (source_cents == target_cents).alias("in_sync"),
        )
        .withColumn("in_sync", F.col("in_sync") & (F.col("drift") == 0))
    )


def _find_mismatches(source_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return mismatched loans, with the source row converted to raw log format as ``expected``."""

    def normalize_field(side: str, name: str) -> Column:
        return (
            F.rint(F.col(side)[name] * 100)
            if name in AMOUNT_COLUMNS
            else F.col(side)[name]
        )

    in_source = F.col("source").isNotNull()
    in_target = F.col("target.is_deleted").eqNullSafe(0)
    differing_columns = F.concat_ws(
        ",",
        *(
            F.when(
                normalize_field("expected", name) != normalize_field("target", name),
                name,
            )
            for name in BUSINESS_COLUMNS
        ),
    )
    mismatch_type = (
        F.when(in_source & in_target, F.when(differing_columns != "", DIFFERENT))
        .when(in_source, MISSING_IN_TARGET)
        .when(in_target, MISSING_IN_SOURCE)
    )
    target_df = get_latest_versions(log_df).select(
        "id", *BUSINESS_COLUMNS, "is_deleted", "_version"
    )
    return (
        full_outer_join_as_structs("id", source=source_df, target=target_df)
        .withColumn("expected", F.struct(*to_raw_log_columns(F.col("source").getField)))
        .withColumns(
            {
                "problem": mismatch_type,
                "differing_columns": F.when(in_source & in_target, differing_columns),
            }
        )
        .filter(F.col("problem").isNotNull())
    )


def find_row_differences(source_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return loans that are missing, orphaned or stale in the target. Row count checks can miss these."""
    return _find_mismatches(source_df, log_df).select(
        "id", "problem", "differing_columns"
    )


def build_corrections(
    source_df: DataFrame, log_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Build one corrective version per mismatched loan to sync the log with the source.

    Each uses the loan's latest version number plus one, so any in-flight message overrides it.
    """
    mismatch_type = F.col("problem")
    op = (
        F.when(mismatch_type == MISSING_IN_TARGET, "c")
        .when(mismatch_type == DIFFERENT, "u")
        .otherwise("d")
    )
    return _find_mismatches(source_df, log_df).select(
        "id",
        "expected.*",
        op.alias("_op"),
        indicator(op == "d").alias("is_deleted"),
        F.zeroifnull(F.col("target._version") + 1).alias("_version"),
        timestamp_literal(now).alias("message_ts"),
    )


def count_rows_by_stage(
    source_df: DataFrame,
    topic_df: DataFrame,
    log_df: DataFrame,
    sector_mart_df: DataFrame,
    feature_mart_df: DataFrame,
) -> DataFrame:
    """Return the deduplicated row count and latest timestamp for each pipeline stage."""
    null_timestamp = F.lit(None).cast("timestamp")
    stages = {
        "source": (source_df, "updated_at"),
        "topic": (topic_df.select(*MESSAGE_KEY, "message_ts").distinct(), "message_ts"),
        "raw_log": (
            log_df.select("id", "_version", "message_ts").distinct(),
            "message_ts",
        ),
        "live": (live_loans(log_df), "source_updated_at"),
        "sector_mart": (sector_mart_df, null_timestamp),
        "feature_mart": (feature_mart_df, null_timestamp),
    }
    return union_by_name(
        *(
            df.agg(
                F.lit(stage).alias("stage"),
                F.count("*").alias("row_count"),
                F.max(ts_col).alias("newest"),
            )
            for stage, (df, ts_col) in stages.items()
        )
    )
