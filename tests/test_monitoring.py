"""Tests for connector health, rates and alert states against hand-computed results."""

import math

import pytest

from loantide.jobs.monitoring import record_poll
from loantide.plans import metric_names as names
from loantide.plans import panels, polls, rules, series
from loantide.plans.alerts import alert_states
from loantide.plans.incidents import build_incidents, build_notification_events
from loantide.schemas import METRIC_SAMPLES, MONITOR_POLLS, RAW_LOG
from loantide.sources.external import connector_status
from tests.compare import to_sorted_rows
from tests.rows import make_timestamp, make_df, make_poll_row, sample, status, version


def make_minute_samples_df(spark, metric, values, first_minute=0):
    samples = (
        sample(metric, 60 * minute, value)
        for minute, value in enumerate(values, first_minute)
    )
    return make_df(spark, METRIC_SAMPLES, *samples)


def collect_alert_states(samples_df, rule) -> list[str]:
    return [
        state
        for _, state in to_sorted_rows(
            alert_states(samples_df, [rule]).select("tick", "state")
        )
    ]


def test_connector_is_healthy_only_when_it_and_all_tasks_are_running(spark):
    cases = [
        (status(), 1, 0),
        (status("PAUSED"), 0, 0),
        (status(tasks=[]), 0, 0),
        (status(tasks=["FAILED", "RUNNING", "FAILED"]), 0, 2),
        (status(tasks=["RUNNING", None]), 0, 0),
        (None, 0, None),
    ]
    parsed_df = polls.parse_polls(
        make_df(
            spark,
            MONITOR_POLLS,
            *(make_poll_row(n, status_json=case[0]) for n, case in enumerate(cases))
        )
    )
    assert to_sorted_rows(
        parsed_df.select("polled_at", "connector_state", "failed_tasks")
    ) == [(make_timestamp(n), *case[1:]) for n, case in enumerate(cases)]


def test_failed_probe_does_not_stop_other_probes(spark, warehouse, tmp_path):
    def raise_timeout():
        raise TimeoutError

    warehouse.raw_log.append(make_df(spark, RAW_LOG, version(1, 1), version(1, 2)))
    record_poll(warehouse, 1, "feed", raise_timeout, make_timestamp(15))
    warehouse.source.adopt(str(tmp_path / "vanished"))
    status_file = tmp_path / "connectors" / "feed" / "status"
    status_file.parent.mkdir(parents=True)
    status_file.write_text(status())
    record_poll(
        warehouse,
        1,
        "feed",
        lambda: connector_status(tmp_path.as_uri(), "feed"),
        make_timestamp(30),
    )
    assert to_sorted_rows(warehouse.polls.read()) == [
        (1, make_timestamp(15), 0, 1, make_timestamp(0), True, "feed", None),
        (1, make_timestamp(30), None, 1, make_timestamp(0), True, "feed", status()),
    ]


def test_gauge_is_forward_filled_across_hours_of_failed_probes(spark):
    poll_rows = [
        make_poll_row(0, source_count=14),
        *(make_poll_row(3600 * hour, source_count=None) for hour in (1, 2, 30)),
    ]
    state_df = polls.compute_monitor_state(make_df(spark, MONITOR_POLLS, *poll_rows))
    assert to_sorted_rows(
        state_df.select("source_errors", "drift", "last_success_at")
    ) == [(n, 4, make_timestamp(0)) for n in range(4)]


@pytest.mark.parametrize(
    ("values", "rate"),
    [
        ({15: 100, 30: 130, 45: 10, 60: 40}, 70 / 45),
        ({15: 0, 30: 15, 45: 30, 60: 45}, 45 / 60),
        ({45: 1000, 60: 1030}, 30 * 22.5 / 15 / 60),
    ],
    ids=["reset", "not extended below zero", "series begins late"],
)
def test_one_minute_rates(spark, values, rate):
    samples_df = make_df(
        spark, METRIC_SAMPLES, *(sample("counter", *point) for point in values.items())
    )
    assert [
        row.rate for row in series.compute_counter_rates(samples_df, [60]).collect()
    ] == [pytest.approx(rate)]


def test_alert_fires_after_pending_period_across_hour_boundary(spark):
    samples_df = make_minute_samples_df(
        spark, names.DRIFT, [-6] * 5 + [-8, 7, 5, 9, math.nan, 9], 57
    )
    rule = rules.row_drift()
    assert collect_alert_states(samples_df, rule) == ["pending"] * 5 + [
        "firing"
    ] * 2 + ["inactive", "pending", "Error", "pending"]
    states_df = alert_states(samples_df, [rule])
    assert to_sorted_rows(build_incidents(states_df, [rule])) == [
        (
            "row_drift",
            1,
            "",
            make_timestamp(minutes=62),
            make_timestamp(minutes=57),
            make_timestamp(minutes=64),
            2,
            8,
            "warning",
        )
    ]
    assert to_sorted_rows(
        build_notification_events(states_df, [rule]).select("tick", "status", "firing")
    ) == [
        (make_timestamp(minutes=62), "firing", 1),
        (make_timestamp(minutes=64), "resolved", 0),
    ]


def test_threshold_and_pending_period_are_configurable(spark):
    states = collect_alert_states(
        make_minute_samples_df(spark, names.LAG, [11] * 700),
        rules.replication_lag(10, for_seconds=9000),
    )
    assert states == ["pending"] * 150 + ["firing"] * 550


def test_connector_down_alert_fires_when_metric_is_absent(spark):
    samples_df = make_minute_samples_df(spark, names.MEMORY, [1, 1, 1])
    assert collect_alert_states(samples_df, rules.connector_down()) == [
        "pending",
        "pending",
        "firing",
    ]
    assert alert_states(samples_df, []).isEmpty()


def test_gauge_resampling_respects_time_range_and_step(spark):
    samples_df = make_df(
        spark,
        METRIC_SAMPLES,
        *(sample("gauge", 60 * minute, minute) for minute in (0, 8, 15, 29, 40, 55))
    )
    resampled_df = panels.resample_gauges(
        samples_df,
        ["gauge"],
        make_timestamp(minutes=10),
        make_timestamp(minutes=39),
        step_seconds=600,
    )
    assert to_sorted_rows(resampled_df.select("tick", "value")) == [
        (make_timestamp(minutes=10), 8),
        (make_timestamp(minutes=30), 29),
    ]
