"""Derive gauges, error counters, outages and service levels from the monitor's raw polls.

A poll runs four probes that fail independently: source count, target count, lag and connector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.documents import parse_json_object
from loantide.functions.numbers import indicator
from loantide.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    staleness_seconds,
    step_floor,
)
from loantide.operators.ordered import Ordering, forward_fill, running_sum, runs, scan
from loantide.plans import metric_names as names

# Maximum drift and lag at which replication is considered healthy.
MAX_DRIFT = 5
MAX_LAG_SECONDS = 120

# Maximum time span of a deployment's polls that a single task sorts.
SLICE_SECONDS = 15 * MINUTE

# These columns keep their last value while their probe is failing.
FORWARD_FILL_COLUMNS = (
    "source_rows",
    "target_rows",
    "drift",
    "lag_seconds",
    "failed_tasks",
    "last_success_at",
)
GAUGES = (
    "source_rows",
    "target_rows",
    "drift",
    "lag_seconds",
    "connector_state",
    "failed_tasks",
)

# Maps each probe's error counter to the `source` label it is published with.
ERROR_LABELS = {
    "source_errors": "postgres",
    "target_errors": "clickhouse",
    "lag_errors": "clickhouse_lag",
    "connector_errors": "debezium",
}


def parse_polls(polls_df: DataFrame) -> DataFrame:
    """Parse each poll into readings (null if a probe returned nothing) and 0/1 error flags. Supports streaming.

    A connector is healthy (state 1) if it is running, has at least one task, and all its tasks are running.
    """
    parsed_df = polls_df.withColumn(
        "status",
        parse_json_object("status_json", "struct<connector variant, tasks variant>"),
    )
    parsed_df = parsed_df.withColumn(
        "tasks", F.col("status.tasks").try_cast("array<struct<state string>>")["state"]
    )
    is_reachable = F.col("status").isNotNull()
    task_states = F.col("tasks")
    is_healthy = (
        F.try_variant_get("status.connector", "$.state", "string") == "RUNNING"
    ) & (F.array_distinct(task_states) == F.array(F.lit("RUNNING")))
    failed_tasks = F.zeroifnull(
        F.array_size(task_states) - F.array_size(F.array_remove(task_states, "FAILED"))
    )
    probe_failures = (
        F.isnull("source_count"),
        F.isnull("target_count"),
        ~F.col("lag_probe_ok"),
        ~is_reachable,
    )
    return parsed_df.select(
        "deployment_id",
        "polled_at",
        "connector",
        is_reachable.alias("reachable"),
        F.col("source_count").alias("source_rows"),
        F.col("target_count").alias("target_rows"),
        (F.col("source_count") - F.col("target_count")).alias("drift"),
        F.when(
            F.col("lag_probe_ok"),
            staleness_seconds(F.col("max_updated_at"), F.col("polled_at")),
        ).alias("lag_seconds"),
        indicator(is_healthy).alias("connector_state"),
        F.when(is_reachable, failed_tasks).alias("failed_tasks"),
        F.when(~F.greatest(*probe_failures), F.col("polled_at")).alias(
            "last_success_at"
        ),
        *(
            indicator(failed).alias(name)
            for name, failed in zip(ERROR_LABELS, probe_failures)
        ),
    )


def _get_poll_ordering() -> Ordering:
    return Ordering(
        ["deployment_id"], "polled_at", step_floor("polled_at", SLICE_SECONDS)
    )


def compute_monitor_state(polls_df: DataFrame) -> DataFrame:
    """Compute the monitor's gauges, error totals and last success time after each distinct poll."""
    return scan(
        parse_polls(polls_df).distinct(),
        _get_poll_ordering(),
        **{name: forward_fill(F.col(name)) for name in FORWARD_FILL_COLUMNS},
        **{name: running_sum(F.col(name)) for name in ERROR_LABELS},
    )


def compute_current_monitor_state(polls_df: DataFrame) -> DataFrame:
    """Compute the monitor's state as of each deployment's latest poll, regardless of arrival order.

    Supports streaming. Duplicates only affect the error total, so only polls with a failed probe
    are kept in the deduplication state. A watermark on ``polled_at`` would allow that state to be evicted.
    """
    parsed_df = parse_polls(polls_df).withColumn(
        "probe_errors", sum(map(F.col, ERROR_LABELS))
    )
    has_errors = F.col("probe_errors") > 0
    latest_gauges = {
        name: forward_fill(F.col(name)).summarise("polled_at").alias(name)
        for name in GAUGES
    }
    return (
        parsed_df.filter(has_errors)
        .dropDuplicates(["deployment_id", "polled_at"])
        .unionByName(parsed_df.filter(~has_errors))
        .groupBy("deployment_id")
        .agg(
            F.max("polled_at").alias("polled_at"),
            *latest_gauges.values(),
            F.sum("probe_errors").alias("probe_errors"),
            F.max("last_success_at").alias("last_success_at"),
        )
    )


def to_metric_samples(state_df: DataFrame) -> DataFrame:
    """Convert the monitor's state to metric samples. An error counter is omitted until its first failure."""

    def make_sample(
        metric: str, value: Column | str, labels: Column | None = None
    ) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.struct(
            F.lit(metric).alias("metric"),
            (F.lit("") if labels is None else labels).alias("labels"),
            F.col("polled_at").alias("ts"),
            value.cast("double").alias("value"),
        )

    connector_label = F.concat(F.lit('connector="'), "connector", F.lit('"'))
    samples = F.array(
        make_sample(names.SOURCE_ROWS, "source_rows"),
        make_sample(names.TARGET_ROWS, "target_rows"),
        make_sample(names.DRIFT, "drift"),
        make_sample(names.LAG, "lag_seconds"),
        make_sample(names.CONNECTOR_STATE, "connector_state", connector_label),
        make_sample(names.FAILED_TASKS, "failed_tasks", connector_label),
        make_sample(
            names.LAST_SUCCESS, F.unix_micros("last_success_at") / MICROS_PER_SECOND
        ),
        *(
            make_sample(
                names.PROBE_ERRORS, F.nullifzero(counter), F.lit(f'source="{label}"')
            )
            for counter, label in ERROR_LABELS.items()
        ),
    )
    return state_df.select("deployment_id", F.inline(samples)).filter(
        F.col("value").isNotNull()
    )


def detect_outages(polls_df: DataFrame) -> DataFrame:
    """Return each run of consecutive polls with an unhealthy connector, with its peak absolute drift."""
    abs_drift = F.abs("drift").alias("peak_drift")
    parsed_df = (
        parse_polls(polls_df)
        .select("deployment_id", "polled_at", "connector_state", abs_drift)
        .distinct()
    )
    state_runs_df = runs(
        parsed_df,
        _get_poll_ordering(),
        same=["connector_state"],
        measures={"peak_drift": F.max},
    )
    return state_runs_df.filter(F.col("connector_state") == 0).select(
        "deployment_id",
        F.col("polled_at").alias("started_at"),
        F.col("next_polled_at").alias("recovered_at"),
        seconds_between("polled_at", "next_polled_at").alias("duration_seconds"),
        F.col("length").alias("polls"),
        "peak_drift",
    )


def compute_service_levels(
    state_df: DataFrame,
    max_drift: int = MAX_DRIFT,
    max_lag_seconds: float = MAX_LAG_SECONDS,
) -> DataFrame:
    """Compute the share of polls that met each SLO, per deployment and hour. A null gauge counts as a miss."""
    return state_df.groupBy(
        "deployment_id", F.date_trunc("hour", "polled_at").alias("hour_start")
    ).agg(
        F.count("*").alias("polls"),
        F.avg("connector_state").alias("connector_up_share"),
        F.avg(indicator(F.abs("drift") <= max_drift)).alias("in_sync_share"),
        F.avg(indicator(F.col("lag_seconds") <= max_lag_seconds)).alias("fresh_share"),
        F.max(F.abs("drift")).alias("peak_drift"),
        F.max("lag_seconds").alias("peak_lag_seconds"),
    )
