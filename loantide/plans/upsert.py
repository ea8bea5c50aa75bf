"""Transformations for upserting accepted API records into the source table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import from_hundredths, to_hundredths
from loantide.operators.combine import union_by_name
from loantide.operators.ordered import (
    Ordering,
    in_key_order,
    previous_non_null,
    running_sum,
    scan,
)
from loantide.schemas import BUSINESS_COLUMNS, PII_METADATA, SOURCE_LOANS
from loantide.session import checkpoint_rows

# The only columns an upsert updates on an existing loan.
UPDATED_COLUMNS = ("status", "funded_amount", "updated_at")


def _arrival_order() -> Column:
    return F.struct("run_id", "page", "pos")


def get_first_and_last_records(records_df: DataFrame) -> DataFrame:
    """Return each id's insert values from its ``first`` record and update values from its ``last`` record."""
    insert_values = F.struct(
        *BUSINESS_COLUMNS,
        F.col("fetched_at").alias("ingested_at"),
        F.col("fetched_at").alias("updated_at"),
    )
    update_values = F.struct(
        *(insert_values[name].alias(name) for name in UPDATED_COLUMNS)
    )
    return records_df.groupBy("id").agg(
        F.min_by(insert_values, _arrival_order()).alias("first"),
        F.max_by(update_values, _arrival_order()).alias("last"),
    )


def build_upserted_rows(source_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the upserted row for each id in ``incoming_df``, with ``op`` 'c' for inserts and 'u' for updates.

    Equivalent to applying the records sequentially: the first inserts the row, and the
    last overwrites the mutable columns, even with nulls.
    """
    columns = SOURCE_LOANS.names[1:]
    base_row = F.coalesce("stored", "first")
    return incoming_df.join(
        source_df.select("id", F.struct(*columns).alias("stored")), "id", "left"
    ).select(
        "id",
        F.when(F.col("stored").isNull(), "c").otherwise("u").alias("op"),
        *(
            (F.col("last") if name in UPDATED_COLUMNS else base_row)[name].alias(name)
            for name in columns
        ),
    )


def find_unapplied_values(source_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Find insert-only columns where a loan's latest record differs from its source row.

    The source row comes from ``source_df`` or, for a new loan, from its first record. These
    corrections never reach the warehouse, and reconciliation with the source cannot detect them. Both
    values may contain PII (a borrower's name).
    """
    immutable_columns = [
        name for name in BUSINESS_COLUMNS if name not in UPDATED_COLUMNS
    ]
    immutable_values = F.struct(*immutable_columns)
    incoming_df = records_df.groupBy("id").agg(
        F.min_by(immutable_values, _arrival_order()).alias("first"),
        F.max_by(immutable_values, _arrival_order()).alias("offered"),
        F.max("run_id").alias("run_id"),
    )
    comparisons = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce("stored", "first")[name].cast("string").alias("source_value"),
            F.col("offered")[name].cast("string").alias("api_value"),
        )
        for name in immutable_columns
    )
    return (
        incoming_df.join(
            source_df.select("id", immutable_values.alias("stored")), "id", "left"
        )
        .select("id", "run_id", F.inline(F.array(*comparisons)))
        .filter(
            F.col("api_value").isNotNull()
            & ~F.col("api_value").eqNullSafe(F.col("source_value"))
        )
        .withMetadata("source_value", PII_METADATA)
        .withMetadata("api_value", PII_METADATA)
    )


def build_run_report(
    totals_df: DataFrame, records_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Split each run's ingested record count into inserts (the first occurrence of a new id) and updates."""
    insert_counts_df = (
        records_df.groupBy("id")
        .agg(F.min("run_id").alias("run_id"))
        .join(source_df, "id", "left_anti")
        .groupBy("run_id")
        .count()
    )
    insert_count = F.coalesce("count", F.lit(0))
    return totals_df.join(insert_counts_df, "run_id", "left").select(
        "run_id",
        "pages_read",
        "pages_rejected",
        "records_ingested",
        insert_count.alias("inserted"),
        (F.col("records_ingested") - insert_count).alias("updated"),
        "outcome",
    )


def compute_state_after_each_run(
    runs_df: DataFrame, records_df: DataFrame, source_df: DataFrame, live_df: DataFrame
) -> DataFrame:
    """Compute the row counts and total funded amount that a refresh after each run would have produced.

    Instead of replaying refreshes, this computes a delta per loan and run, then takes a
    running sum in run order. The initial state is treated as a synthetic run that precedes
    all others.
    """
    # Each loan's contribution to the totals.
    contributions = {
        "source_count": F.lit(1),
        "target_count": F.lit(1),
        "cents": to_hundredths(F.zeroifnull(F.col("funded_amount").cast("double"))),
    }
    source_measure, *target_measures = (
        expr.alias(name) for name, expr in contributions.items()
    )
    baseline_run_id = (runs_df.agg(F.min("run_id")).scalar() - 1).alias("run_id")
    combined_df = union_by_name(
        source_df.select("id", baseline_run_id, source_measure),
        live_df.select("id", baseline_run_id, *target_measures),
        records_df.select(
            "id", "run_id", "page", "pos", source_measure, *target_measures
        ),
    )
    states_df = combined_df.groupBy("id", "run_id").agg(
        F.max("source_count").alias("source_count"),
        F.max("target_count").alias("target_count"),
        F.max(F.struct("page", "pos", "cents"))["cents"].alias("cents"),
    )
    prev_values = {
        f"earlier_{name}": previous_non_null(F.col(name)) for name in contributions
    }
    transitions_df = in_key_order(
        checkpoint_rows(states_df), "id", "run_id", partial(scan, **prev_values)
    )
    deltas = (
        F.sum(F.zeroifnull(name) - F.zeroifnull(f"earlier_{name}")).alias(name)
        for name in contributions
    )
    run_deltas_df = (
        union_by_name(
            transitions_df, runs_df.select("run_id", F.lit(True).alias("is_run"))
        )
        .groupBy("run_id")
        .agg(F.max("is_run").alias("is_run"), *deltas)
    )
    running_totals = {name: running_sum(F.col(name)) for name in contributions}
    return (
        scan(
            checkpoint_rows(run_deltas_df),
            Ordering.in_ranges([], "run_id"),
            **running_totals,
        )
        .filter("is_run")
        .select(
            "run_id",
            "source_count",
            "target_count",
            (F.col("source_count") - F.col("target_count")).alias("drift"),
            from_hundredths(F.col("cents")).alias("total_funded"),
        )
    )
