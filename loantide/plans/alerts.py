"""Evaluate alert rules at one-minute intervals.

An *instance* is one rule applied to one series. Its state at a given minute depends only on the
preceding hold duration of the rule, so time is split into slices that overlap by that duration
and are evaluated in parallel. The same code handles a full history and the few minutes affected
by a micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.documents import string_map_literal
from loantide.operators.combine import union_by_name
from loantide.operators.intervals import bounding_range_per_slice, explode_slices
from loantide.operators.lookup import materialise_join_side
from loantide.plans.rules import ALERTING, AlertRule, build_rule_table
from loantide.plans.series import (
    LOOKBACK_SECONDS,
    SERIES_KEY,
    SLICE_STEPS,
    compute_counter_rates,
    get_latest_samples_by_step,
    filter_metrics,
    get_observed_step_range,
    with_ticks,
)

INSTANCE_KEYS = ("rule_uid", "deployment_id", "labels")
INACTIVE = "inactive"
PENDING = "pending"
FIRING = "firing"
NO_DATA = "NoData"
ERROR = "Error"


def alert_states(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return each instance's value and state for every minute in its deployment's observed range."""
    instances = build_alert_instances(
        samples, materialise_join_side(get_observed_step_range(samples)), rules
    )
    full_range = {"from_step": F.col("first_step"), "to_step": F.col("last_step")}
    return evaluate_states_in_ranges(samples, instances.withColumns(full_range), rules)


def build_alert_instances(
    series: DataFrame, step_ranges: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Build the alert instances for ``series``, each joined to its deployment's row in ``step_ranges``."""
    per_series_rules = [rule for rule in rules if not rule.merges_series]
    merging_rule_uids = F.lit(
        [rule.rule_uid for rule in rules if rule.merges_series]
    ).cast("array<string>")
    per_series = (
        filter_metrics(series, [rule.metric for rule in per_series_rules])
        .select(*SERIES_KEY)
        .distinct()
        .join(
            build_rule_table(series.sparkSession, per_series_rules).select(
                "metric", "rule_uid"
            ),
            "metric",
        )
        .join(step_ranges, "deployment_id")
        .drop("metric")
    )
    return per_series.unionByName(
        step_ranges.withColumn("rule_uid", F.explode(merging_rule_uids)).withColumn(
            "labels", F.lit("")
        )
    )


def evaluate_states_in_ranges(
    samples: DataFrame, ranges: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Evaluate alert states over the given ranges of minutes.

    ``ranges`` holds instances with ``first_step``, ``from_step`` and ``to_step``. ``samples`` must
    also cover the hold duration plus five minutes before each range.
    """
    settings = build_rule_table(samples.sparkSession, rules)
    hold_durations = settings.select("rule_uid", "hold")
    slice_width = max([SLICE_STEPS, *(4 * rule.hold for rule in rules)])
    step, hold = F.col("step"), F.col("hold")
    grid = (
        bounding_range_per_slice(ranges, [*INSTANCE_KEYS, "first_step"], slice_width)
        .join(hold_durations, "rule_uid")
        .select(
            *INSTANCE_KEYS,
            "slice",
            F.greatest("first_step", F.col("from_step") - hold).alias("step"),
            "to_step",
            F.col("from_step").alias("wanted_from"),
        )
    )
    readings = _aggregate_readings(samples, settings, rules).withColumn(
        "slice", explode_slices(step, step + hold, slice_width)
    )
    # Explode the grid into minutes after repartitioning, so it shuffles only one row per slice.
    minute_readings = (
        union_by_name(grid, readings.drop("hold"))
        .repartition(*INSTANCE_KEYS, "slice")
        .withColumn("step", F.explode(F.sequence(step, F.coalesce("to_step", step))))
        .groupBy(*INSTANCE_KEYS, "slice", step)
        .agg(*(F.max(name).alias(name) for name in ("value", "failed", "wanted_from")))
        .filter(F.col("wanted_from").isNotNull())
    )
    return (
        minute_readings.join(settings, "rule_uid")
        .select(
            *INSTANCE_KEYS,
            "step",
            "value",
            _alert_state().alias("state"),
            "wanted_from",
        )
        .filter(step >= F.col("wanted_from"))
        .drop("wanted_from")
        .transform(with_ticks)
    )


def with_severity(states: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add a ``severity`` column looked up from each row's rule."""
    return states.withColumn(
        "severity",
        string_map_literal({rule.rule_uid: rule.severity for rule in rules})[
            F.col("rule_uid")
        ],
    )


def _aggregate_readings(
    samples: DataFrame, settings: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Return the ``value`` and whether a scrape ``failed`` for each instance and minute with samples."""
    latest_samples = get_latest_samples_by_step(
        filter_metrics(samples, [rule.metric for rule in rules])
    )
    rates = compute_counter_rates(
        filter_metrics(samples, [r.metric for r in rules if r.reading == "rate"]),
        [LOOKBACK_SECONDS],
    )
    reading = F.col("reading")
    is_rate = F.col("reading") == "rate"
    value = (
        F.when(is_rate, F.col("rate"))
        .when(reading == "abs", F.abs("value"))
        .otherwise(F.col("value"))
    )
    failed = F.bool_or(F.col("sampled_at").isNotNull() & F.col("value").isNull())
    return (
        union_by_name(latest_samples, rates)
        .join(settings, "metric")
        .withColumn(
            "labels", F.when(F.col("merges_series"), "").otherwise(F.col("labels"))
        )
        .groupBy(*INSTANCE_KEYS, "hold", "step")
        .agg(
            F.when(~(failed & F.bool_or(is_rate)), F.min(value)).alias("value"),
            failed.alias("failed"),
        )
    )


def _alert_state() -> Column:
    step = F.col("step")
    value = F.col("value")
    threshold = F.col("threshold")
    violates_threshold = F.when(
        F.col("comparison") == "gt", value > threshold
    ).otherwise(value < threshold)
    fallback_state = F.when(F.col("failed"), F.col("error_state")).otherwise(
        F.col("no_data_state")
    )
    is_breached = F.coalesce(violates_threshold, fallback_state == ALERTING)
    running_window = (
        Window.partitionBy(*INSTANCE_KEYS, "slice")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    breach_start = F.coalesce(
        F.max(F.when(~is_breached, step + 1)).over(running_window),
        F.min(step).over(running_window),
    )
    return (
        F.when(
            is_breached,
            F.when(step - breach_start >= F.col("hold"), FIRING).otherwise(PENDING),
        )
        .when(value.isNotNull(), INACTIVE)
        .when(F.col("failed"), ERROR)
        .otherwise(NO_DATA)
    )
