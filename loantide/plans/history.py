"""Loan history and point-in-time metrics derived from the ordered versions in the raw log."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.numbers import (
    clamp_non_negative,
    indicator,
    from_hundredths,
    to_hundredths,
)
from loantide.functions.times import (
    DAY,
    HOUR,
    null_if_epoch,
    timestamp_literal,
    seconds_between,
    staleness_seconds,
    step_ceil,
    step_floor,
    step_to_timestamp,
)
from loantide.operators.intervals import aggregate_per_step
from loantide.operators.median import summarise_with_median
from loantide.operators.ordered import (
    in_key_order,
    overall_max,
    previous_non_null,
    running_max,
    runs,
    scan,
)
from loantide.operators.ranking import first_per_key
from loantide.plans.raw_log import is_live, live_loans, newest_first
from loantide.schemas import BUSINESS_COLUMNS
from loantide.session import checkpoint_rows


def _order_by_version(
    log: DataFrame, columns: list[str], operator: partial
) -> DataFrame:
    return in_key_order(
        log.select("id", "_version", "is_deleted", *columns), "id", "_version", operator
    )


def build_validity_periods(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per loan state and its validity period.

    Versions that change no business column extend the current period. A delete closes the period
    and produces no row of its own.
    """
    periods = _order_by_version(
        log,
        [*BUSINESS_COLUMNS, "message_ts"],
        partial(runs, same=[*BUSINESS_COLUMNS, "is_deleted"], boundary=["message_ts"]),
    )
    return periods.filter(is_live()).select(
        "id",
        F.col("_version").alias("first_version"),
        *BUSINESS_COLUMNS,
        F.col("message_ts").alias("valid_from"),
        F.col("next_message_ts").alias("valid_to"),
        F.col("length").alias("versions"),
        F.col("next__version").isNull().alias("is_current"),
    )


def summarize_status_transitions(log: DataFrame) -> DataFrame:
    """Return the count and mean hours in the prior status for each transition, excluding any across a delete."""
    status_periods = _order_by_version(
        log,
        ["status", "message_ts"],
        partial(
            runs,
            same=["status", "is_deleted"],
            boundary=["status", "is_deleted", "message_ts"],
        ),
    )
    return (
        status_periods.filter(is_live() & (F.col("next_is_deleted") == 0))
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("id").alias("loans"),
            F.avg(seconds_between("message_ts", "next_message_ts") / HOUR).alias(
                "mean_stay_hours"
            ),
        )
    )


def find_sequence_anomalies(log: DataFrame) -> DataFrame:
    """Find versions that indicate a lost or replayed change, and flag whether each is the loan's latest."""
    versions = _order_by_version(
        log,
        ["_op", "source_updated_at"],
        partial(
            scan,
            was_deleted=previous_non_null(F.col("is_deleted")),
            newest_update=running_max(F.col("source_updated_at")),
            last_version=overall_max(F.col("_version")),
        ),
    )
    is_create = F.col("_op").isin("c", "r")
    was_deleted = F.col("was_deleted")
    anomalies = F.array(
        F.when(was_deleted.isNull() & ~is_create, "no_create"),
        F.when((was_deleted == 1) & (F.col("_op") == "u"), "update_after_delete"),
        F.when((was_deleted == 0) & is_create, "repeated_create"),
        F.when(
            is_live() & (F.col("source_updated_at") < F.col("newest_update")), "stale"
        ),
    )
    is_latest = F.col("_version") == F.col("last_version")
    exploded_df = versions.select(
        "id",
        "_version",
        F.explode(anomalies).alias("anomaly"),
        is_latest.alias("is_latest"),
    )
    return exploded_df.filter(F.col("anomaly").isNotNull())


def count_daily_changes(log: DataFrame) -> DataFrame:
    """Count each day's versions by operation. ``idle_updates`` are no-op updates that change no business column."""
    state = F.struct("is_deleted", *BUSINESS_COLUMNS)
    versions = _order_by_version(
        log,
        ["_op", "message_ts", *BUSINESS_COLUMNS],
        partial(scan, before=previous_non_null(state)),
    )
    op = F.col("_op")
    return versions.groupBy(F.to_date("message_ts").alias("message_date")).agg(
        F.count("*").alias("versions"),
        F.count_distinct("id").alias("loans"),
        F.count_if(op.isin("c", "r")).alias("creates"),
        F.count_if(op == "u").alias("updates"),
        F.count_if(op == "d").alias("deletes"),
        F.count_if(
            (op == "u") & (F.col("before") == state.withField("is_deleted", F.lit(0)))
        ).alias("idle_updates"),
    )


def compute_time_to_funding(log: DataFrame, posted_since: datetime) -> DataFrame:
    """Compute the mean and median hours from posting to full funding, per country and sector.

    Set ``posted_since`` to when change data capture began: the log does not show when older loans
    became fully funded.
    """
    funded_loans = (
        log.filter(is_live() & (F.col("funded_amount") >= F.col("loan_amount")))
        .groupBy("id")
        .agg(F.min("source_updated_at").alias("funded_at"))
    )
    funding_durations = (
        live_loans(log)
        .filter(F.col("posted_date") >= timestamp_literal(posted_since))
        .join(funded_loans, "id", "left")
        .select(
            "country",
            "sector",
            clamp_non_negative(
                seconds_between("posted_date", "funded_at") / HOUR
            ).alias("hours"),
        )
    )
    summary = summarise_with_median(
        checkpoint_rows(funding_durations),
        ["country", "sector"],
        "hours",
        F.count("*").alias("loans"),
        F.count("hours").alias("funded_loans"),
        F.avg("hours").alias("mean_hours"),
    )
    return summary.select(
        *summary.drop("median").columns, F.col("median").alias("median_hours")
    )


def _get_effective_versions_by_step(
    log: DataFrame, first_seen_step: Column, step_seconds: int
) -> DataFrame:
    """Return each version that is its loan's latest at some step, with its effective step range.

    Versions are first deduplicated to one per loan and step, so a loan's window partition is
    bounded by the number of steps, however many versions the loan has.
    """
    last_step = log.agg(step_floor(F.max("message_ts"), step_seconds)).scalar()
    loan_window = Window.partitionBy("id").orderBy("from_step")
    max_prior_version = F.max("_version").over(
        loan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_per_key(
            log.withColumn("from_step", first_seen_step),
            ["id", "from_step"],
            newest_first(),
        )
        .withColumn("outdated", F.col("_version") <= max_prior_version)
        .filter(~F.col("outdated").eqNullSafe(True))
        .withColumn("to_step", F.lead("from_step").over(loan_window) - 1)
        .withColumn("to_step", F.coalesce("to_step", last_step))
    )


def compute_hourly_freshness(log: DataFrame) -> DataFrame:
    """Compute the live loan count and the age of the latest update as of each hour boundary."""
    states = _get_effective_versions_by_step(
        log, step_ceil("message_ts", HOUR), HOUR
    ).withColumns(
        {
            "target_count": indicator(is_live()),
            "newest": F.when(is_live(), F.col("source_updated_at")),
        }
    )
    tick = step_to_timestamp(F.col("step"), HOUR)
    return aggregate_per_step(
        states, [], {"target_count": F.sum, "newest": F.max}
    ).select(
        tick.alias("tick"),
        "target_count",
        null_if_epoch(F.col("newest")).alias("newest_update"),
        staleness_seconds(F.col("newest"), tick).alias("lag_seconds"),
    )


def build_daily_sector_snapshots(log: DataFrame) -> DataFrame:
    """Build end-of-day snapshots of loan counts and amounts for each sector."""
    measures = {
        "live_loans": F.lit(1),
        "fully_funded_loans": indicator(F.col("funded_amount") >= F.col("loan_amount")),
        "loan_cents": to_hundredths(F.col("loan_amount")),
        "funded_cents": to_hundredths(F.col("funded_amount")),
    }
    states = (
        _get_effective_versions_by_step(log, step_floor("message_ts", DAY), DAY)
        .filter(is_live())
        .withColumns(measures)
    )
    return aggregate_per_step(
        states, ["sector"], dict.fromkeys(measures, F.sum)
    ).select(
        F.to_date(step_to_timestamp(F.col("step"), DAY)).alias("as_of_date"),
        "sector",
        "live_loans",
        "fully_funded_loans",
        from_hundredths(F.col("loan_cents")).alias("total_loan_volume"),
        from_hundredths(F.col("funded_cents")).alias("total_funded"),
    )
