"""Jobs that consume the streams of polls and metric samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantide.functions.times import HOUR, MINUTE, step_floor
from loantide.operators.combine import union_by_name
from loantide.operators.intervals import bounding_range_per_slice
from loantide.operators.lookup import semi_join_on_ids, materialise_join_side
from loantide.operators.ranking import first_per_key
from loantide.plans.alerts import (
    INSTANCE_KEYS,
    build_alert_instances,
    evaluate_states_in_ranges,
)
from loantide.plans.incidents import build_notification_events
from loantide.plans.metric_names import COUNTERS
from loantide.plans.polls import compute_current_monitor_state
from loantide.plans.rules import AlertRule
from loantide.plans.series import (
    LOOKBACK_SECONDS,
    SERIES_KEY,
    compute_counter_rates,
    filter_metrics,
    get_observed_step_range,
    with_ticks,
)
from loantide.schemas import LONG, TEXT, struct
from loantide.session import cached, checkpoint_rows
from loantide.sources.table import KeyedTable, Partitioning
from loantide.streaming.kept import TimeBucketedTable
from loantide.streaming.runner import start, start_aggregate_stream
from loantide.warehouse import Warehouse

_EVENT_KEY = ("deployment_id", "folder", "title", "tick")
# The minute range evaluated so far. A null rule_uid marks a deployment-level row, as it may have no instances yet.
_INSTANCE_SCHEMA = struct(
    rule_uid=TEXT, deployment_id=LONG, labels=TEXT, first_step=LONG, last_step=LONG
)

_Evaluate = Callable[[DataFrame], DataFrame]


def track_gauges(
    warehouse: Warehouse, polls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each deployment's current gauges, error total and last successful poll."""
    return start_aggregate_stream(
        warehouse,
        "gauges",
        compute_current_monitor_state(polls),
        _get_gauges_table(warehouse),
        every,
    )


def read_gauges(warehouse: Warehouse) -> DataFrame:
    """Read the gauges maintained by :func:`track_gauges`."""
    return _get_gauges_table(warehouse).read()


def track_rates(
    warehouse: Warehouse,
    samples: DataFrame,
    every: str | None = None,
    counters: Sequence[str] = COUNTERS,
) -> StreamingQuery:
    """Maintain one-minute rates for the given counters."""
    history_table = TimeBucketedTable(
        warehouse, "live_rates_samples", "ts", ["deployment_id"]
    )
    rates_table = _get_rates_table(warehouse)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            history_table.add(batch_df, label)
            affected_df = history_table.within(history_table.ranges_of(batch_df))
        rates_table.append(
            with_ticks(
                compute_counter_rates(affected_df, [MINUTE]).drop("range_seconds")
            ),
            label,
        )

    return start(
        warehouse, "live_rates", filter_metrics(samples, counters), write_batch, every
    )


def read_rates(warehouse: Warehouse) -> DataFrame:
    """Read the rates maintained by :func:`track_rates`."""
    return _get_rates_table(warehouse).read()


def track_alerts(
    warehouse: Warehouse,
    samples: DataFrame,
    rules: Sequence[AlertRule],
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the per-minute state of each alert instance, up to its deployment's latest sample.

    Evaluation uses event time, so a series that stops reporting gets no-data states as soon as any other
    series in its deployment advances. A rule changed between restarts applies from that point on.
    """
    alerts_table = _get_alerts_table(warehouse)

    def write_states(
        instances_df: DataFrame,
        stale_ranges_df: DataFrame,
        evaluate: _Evaluate,
        label: str,
    ) -> None:
        alerts_table.append(evaluate(stale_ranges_df), label)

    return _start_alert_stream(
        warehouse, "live_alerts", samples, rules, write_states, every
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alert states maintained by :func:`track_alerts`."""
    return _get_alerts_table(warehouse).read()


def track_alert_events(
    warehouse: Warehouse,
    samples: DataFrame,
    rules: Sequence[AlertRule],
    every: str | None = None,
) -> StreamingQuery:
    """Maintain alert firing and resolution events per deployment, folder, title and minute.

    Each batch recomputes the events for the minutes it can affect, using the states of all instances in
    those minutes and the preceding one. Stored events in those minutes that no longer occur are retracted.
    """
    events_table = _get_events_table(warehouse)

    def write_events(
        instances_df: DataFrame,
        stale_ranges_df: DataFrame,
        evaluate: _Evaluate,
        label: str,
    ) -> None:
        # A state also determines whether there is a transition in the next minute.
        extended_df = stale_ranges_df.withColumn("to_step", F.col("to_step") + 1)
        affected_ranges_df = materialise_join_side(
            bounding_range_per_slice(extended_df, ["deployment_id"], HOUR // MINUTE)
        )

        def filter_to_affected_ranges(df: DataFrame) -> DataFrame:
            joined_df = df.withColumn("slice", events_table.partitioning.value).join(
                affected_ranges_df, ["deployment_id", "slice"]
            )
            return joined_df.filter(
                step_floor("tick").between(F.col("from_step"), F.col("to_step"))
            ).select(*df.columns)

        eval_ranges_df = instances_df.join(
            affected_ranges_df, "deployment_id"
        ).withColumns(
            {
                "from_step": F.greatest(F.col("from_step") - 1, "first_step"),
                "to_step": F.least("to_step", "last_step"),
            }
        )
        events_df = filter_to_affected_ranges(
            build_notification_events(evaluate(eval_ranges_df), rules)
        )
        if events_table.exists():
            hours = [
                hour
                for hour, in affected_ranges_df.select("slice").distinct().collect()
            ]
            existing_keys_df = filter_to_affected_ranges(
                events_table.stored(partitions=hours).select(*_EVENT_KEY)
            )
            events_df = first_per_key(
                union_by_name(events_df, existing_keys_df),
                _EVENT_KEY,
                [F.asc_nulls_last("status")],
            )
        events_table.append(events_df, label)

    return _start_alert_stream(
        warehouse, "live_events", samples, rules, write_events, every
    )


def read_alert_events(warehouse: Warehouse) -> DataFrame:
    """Read the events maintained by :func:`track_alert_events`."""
    return _get_events_table(warehouse).read().drop("slice")


def keyed_tables(warehouse: Warehouse) -> list[KeyedTable]:
    """Return the tables written by these jobs that benefit from compaction."""
    progress_tables = (
        _get_progress_table(warehouse, name) for name in ("live_alerts", "live_events")
    )
    return [
        _get_gauges_table(warehouse),
        _get_rates_table(warehouse),
        _get_alerts_table(warehouse),
        _get_events_table(warehouse),
        *progress_tables,
    ]


def _start_alert_stream(
    warehouse: Warehouse,
    name: str,
    samples: DataFrame,
    rules: Sequence[AlertRule],
    write: Callable[[DataFrame, DataFrame, _Evaluate, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``write`` with the alert instances of each batch's deployments, their stale ranges and an evaluator.

    Progress is committed last, so a batch that fails midway computes the same ranges on replay.
    """
    history_table = TimeBucketedTable(
        warehouse, f"{name}_samples", "ts", ["deployment_id"]
    )
    progress_table = _get_progress_table(warehouse, name)
    # A sample can affect alert states up to this many minutes later.
    lookback_minutes = LOOKBACK_SECONDS // MINUTE + max(
        (rule.hold for rule in rules), default=0
    )

    def evaluate(ranges_df: DataFrame) -> DataFrame:
        return evaluate_states_in_ranges(
            history_table.within(ranges_df, lookback_minutes), ranges_df, rules
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if progress_table.has(label):
            return
        with cached(batch_df):
            rule_samples_df = filter_metrics(batch_df, [rule.metric for rule in rules])
            history_table.add(rule_samples_df, label)
            progress_df = checkpoint_rows(
                _with_progress(batch_df, progress_table, rules)
            )
            instances_df = progress_df.filter(F.isnotnull("rule_uid"))
            stale_ranges_df = checkpoint_rows(
                _find_stale_ranges(
                    instances_df,
                    history_table.ranges_of(rule_samples_df),
                    lookback_minutes,
                )
            )
        write(instances_df, stale_ranges_df, evaluate, label)
        progress_table.append(progress_df.select(*_INSTANCE_SCHEMA.names), label)

    return start(warehouse, name, samples, write_batch, every)


def _with_progress(
    batch_df: DataFrame, progress_table: KeyedTable, rules: Sequence[AlertRule]
) -> DataFrame:
    """Return the batch's deployments and all their instances, with observed and evaluated (null if new) ranges."""
    observed_df = get_observed_step_range(batch_df)
    progress_df = progress_table.stored()
    if progress_table.exists():
        progress_df = semi_join_on_ids(progress_df, observed_df.select("deployment_id"))
    # Ranges only ever widen, so superseded rows do not affect the min and max.
    bound_aggs = (
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
    )
    deployment_ranges_df = (
        union_by_name(observed_df, progress_df)
        .groupBy("deployment_id")
        .agg(*bound_aggs)
    )
    evaluated_df = progress_df.withColumnsRenamed(
        {"first_step": "first_done", "last_step": "last_done"}
    )
    return (
        union_by_name(
            build_alert_instances(batch_df, observed_df, rules),
            observed_df,
            evaluated_df,
        )
        .groupBy(*INSTANCE_KEYS)
        .agg(
            F.min("first_done").alias("first_done"),
            F.max("last_done").alias("last_done"),
        )
        .join(deployment_ranges_df, "deployment_id")
    )


def _find_stale_ranges(
    instances_df: DataFrame, batch_ranges_df: DataFrame, lookback_minutes: int
) -> DataFrame:
    """Return the ranges to evaluate: new minutes at either end, and minutes affected by ``batch_ranges_df``."""
    first_step = F.col("first_step")
    last_step = F.col("last_step")
    first_done = F.col("first_done")

    def select_clamped_ranges(
        df: DataFrame, from_step: Column, to_step: Column
    ) -> DataFrame:
        return df.select(
            *INSTANCE_KEYS,
            first_step,
            F.greatest(from_step, first_step).alias("from_step"),
            F.least(to_step, last_step).alias("to_step"),
        )

    affected_df = instances_df.join(batch_ranges_df, "deployment_id")
    return union_by_name(
        select_clamped_ranges(instances_df, F.col("last_done") + 1, last_step),
        select_clamped_ranges(
            instances_df.filter(first_step < first_done),
            first_step,
            first_done + lookback_minutes,
        ),
        select_clamped_ranges(
            affected_df, F.col("from_step"), F.col("to_step") + lookback_minutes
        ),
    ).filter(F.col("from_step") <= F.col("to_step"))


def _get_gauges_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("gauges", ["deployment_id"])


def _get_rates_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("live_rates", [*SERIES_KEY, "tick"])


def _get_alerts_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("live_alerts", [*INSTANCE_KEYS, "tick"])


def _get_events_table(warehouse: Warehouse) -> KeyedTable:
    """Return the alert events table, where a null status is the tombstone for a retracted event."""
    by_hour = Partitioning("slice", step_floor("tick", HOUR).cast("int"))
    return warehouse.keyed_table(
        "live_events", _EVENT_KEY, removed=F.isnull("status"), partitioning=by_hour
    )


def _get_progress_table(warehouse: Warehouse, name: str) -> KeyedTable:
    return warehouse.keyed_table(
        f"{name}_instances",
        ["deployment_id", "rule_uid", "labels"],
        schema=_INSTANCE_SCHEMA,
    )
