"""Derive notification events and incidents from alert states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.functions.numbers import floor_div
from loantide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    step_ceil,
    step_floor,
    step_to_timestamp,
)
from loantide.operators.intervals import explode_slices
from loantide.operators.ordered import (
    Ordering,
    overall_max,
    previous_non_null,
    runs,
    scan,
)
from loantide.plans.alerts import FIRING, INSTANCE_KEYS, PENDING
from loantide.plans.rules import AlertRule, build_rule_table
from loantide.plans.series import SLICE_STEPS, with_ticks


def build_notification_events(
    states: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Build one event per deployment, folder, title and minute in which instances start or stop firing.

    Each firing row is also emitted for the following minute, so a plain aggregation can detect
    transitions without a sort.
    """
    is_firing = F.col("state") == FIRING
    is_original_row = F.col("ahead") == 0
    firing = F.col("firing")
    was_firing = F.col("was_firing")
    return (
        states.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), is_firing.cast("int")))
        )
        .groupBy(*INSTANCE_KEYS, (step_floor("tick") + F.col("ahead")).alias("step"))
        .agg(
            F.bool_or(F.when(is_original_row, is_firing)).alias("firing"),
            F.bool_or(~is_original_row).alias("was_firing"),
        )
        .filter(firing | was_firing)
        .join(build_rule_table(states.sparkSession, rules), "rule_uid")
        .groupBy("deployment_id", "folder", "title", "step")
        .agg(
            F.when(F.bool_or(firing), "firing").otherwise("resolved").alias("status"),
            F.count_if(firing & ~was_firing).alias("fired"),
            F.count_if(was_firing & ~firing).alias("resolved"),
            F.count_if(firing).alias("firing"),
        )
        .filter(F.col("fired") + F.col("resolved") > 0)
        .transform(with_ticks)
    )


def build_incidents(states: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Build one incident per breach that fired, with its start, firing and resolution times and worst value."""
    is_firing = F.col("state") == FIRING
    minute_states = states.select(
        *INSTANCE_KEYS,
        "tick",
        F.col("state").isin(PENDING, FIRING).alias("breached"),
        F.when(is_firing, F.col("tick")).alias("fired_at"),
        is_firing.cast("int").alias("firing_minutes"),
        *(
            F.when(is_firing, F.col("value")).alias(name)
            for name in ("highest", "lowest")
        ),
    )
    periods = runs(
        minute_states,
        Ordering(INSTANCE_KEYS, "tick", step_floor("tick", HOUR)),
        same=["breached"],
        measures={
            "fired_at": F.min,
            "firing_minutes": F.sum,
            "highest": F.max,
            "lowest": F.min,
        },
    )
    return (
        periods.filter(F.col("firing_minutes") > 0)
        .join(build_rule_table(states.sparkSession, rules), "rule_uid")
        .select(
            *INSTANCE_KEYS,
            "fired_at",
            F.col("tick").alias("pending_since"),
            F.col("next_tick").alias("resolved_at"),
            "firing_minutes",
            F.when(F.col("comparison") == "gt", F.col("highest"))
            .otherwise(F.col("lowest"))
            .alias("worst_value"),
            "severity",
        )
    )


def find_overlapping_outages(
    incidents: DataFrame, outage_rule: str = "connector_down"
) -> DataFrame:
    """Summarize the overlapping outages in the same deployment for each non-outage incident.

    The range join is binned by hour, so each incident is compared only with nearby outages. To
    avoid double counting, a pair counts only in the hour in which its overlap starts.
    """
    intervals = incidents.withColumns(
        {
            "first": step_floor("pending_since"),
            "last": step_floor("fired_at") + F.col("firing_minutes") - 1,
        }
    ).withColumn("slice", explode_slices(F.col("first"), F.col("last"), SLICE_STEPS))
    is_outage = F.col("rule_uid") == outage_rule
    outages = intervals.filter(is_outage).select(
        "deployment_id",
        "slice",
        F.col("first").alias("outage_first"),
        F.col("last").alias("outage_last"),
    )
    overlap_start = F.greatest("first", "outage_first")
    overlaps = overlap_start <= F.least("last", "outage_last")
    outage_start = F.when(
        overlaps & (floor_div(overlap_start, SLICE_STEPS) == F.col("slice")),
        F.col("outage_first"),
    )
    return (
        intervals.filter(~is_outage)
        .join(outages, ["deployment_id", "slice"], "left")
        .groupBy(*INSTANCE_KEYS, "fired_at")
        .agg(
            F.count(outage_start).alias("outages"),
            step_to_timestamp(F.min(outage_start)).alias("outage_began_at"),
            (F.min("first") - F.min(outage_start)).alias("minutes_after_outage"),
        )
    )


def detect_ingestion_stalls(
    log: DataFrame, range_minutes: int = 5, hold_minutes: int = 5
) -> DataFrame:
    """Return an incident for each raw log ingestion gap longer than ``range_minutes + hold_minutes``.

    The warehouse's insert counter includes its own telemetry, which masks these stalls. Gaps are
    measured between consecutive minutes with ingested rows, so idle minutes are never generated.
    """
    active_minutes = log.groupBy(step_ceil("message_ts").alias("step")).agg(
        F.max("message_ts").alias("newest")
    )
    step = F.col("step")
    ordering = Ordering.in_ranges([], "step", DAY // MINUTE)
    gaps = scan(
        active_minutes,
        ordering,
        before=previous_non_null(step),
        newest=overall_max(F.col("newest")),
    )
    pending_step = F.col("before") + range_minutes
    fired_step = pending_step + hold_minutes
    return gaps.filter(fired_step < step).select(
        step_to_timestamp(pending_step).alias("pending_since"),
        step_to_timestamp(fired_step).alias("fired_at"),
        F.when(step <= step_floor("newest"), step_to_timestamp(step)).alias(
            "resolved_at"
        ),
        (step - fired_step).alias("firing_minutes"),
    )
