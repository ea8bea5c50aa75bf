"""Tests for query edge cases, using small inputs and hand-computed expected results."""

import math
from datetime import date

import pytest

from loantide.plans import metric_names as names
from loantide.plans.incidents import find_overlapping_outages
from loantide.queries.catalog import get_all_queries
from loantide.schemas import INPUT_TABLES, LONG, TEXT, TIME, struct
from tests.compare import to_sorted_rows
from tests.rows import (
    make_timestamp,
    make_delete_row,
    make_message,
    make_poll_row,
    record,
    make_delete_payload,
    make_api_response,
    sample,
    make_source_row,
    status,
    table,
    version,
    write_parquet_file,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        for table_name, rows in tables.items():
            write_parquet_file(
                tmp_path / f"{table_name}.parquet", INPUT_TABLES[table_name], rows
            )
        return get_all_queries()[name](spark, str(tmp_path))

    return run_query


def make_raw_log_row(
    version_number: int, hours: float, op: str = "u", **fields
) -> dict:
    return version(
        1,
        version_number,
        _op=op,
        message_ts=make_timestamp(hours=hours),
        **{"source_updated_at": make_timestamp(hours=hours), **fields},
    )


# Events for one loan: create, no-op update, funding (delivered twice), delete, and a stale replay that restores it.
LOAN_LIFECYCLE_EVENTS = [
    make_raw_log_row(1, 0, "c"),
    make_raw_log_row(2, 1),
    *[make_raw_log_row(3, 2, status="funded", funded_amount=100.0)] * 2,
    make_delete_row(1, 4, message_ts=make_timestamp(hours=24)),
    make_raw_log_row(5, 48, source_updated_at=make_timestamp(hours=1)),
]

# Run 1 creates loan 2 and updates loans 1 and 2. Run 2 has a rejected page, creates loan 3 and then fails.
API_RUN_RESPONSES = [
    make_api_response(
        1, [record(2), record(1, funded_amount=60), record(2, funded_amount=70)]
    ),
    make_api_response(2, []),
    make_api_response(1, [record(4), record("bad")], run_id=2),
    make_api_response(2, [record(3, funded_amount=None)], run_id=2),
    *(
        make_api_response(3, None, run_id=2, attempt=attempt, http_status=500)
        for attempt in (1, 2, 3)
    ),
    make_api_response(3, [record(5)], run_id=2, attempt=4),
]


@pytest.mark.parametrize("ending", [",null]", ",null] junk", ',{"id":2}]', ",{}"])
def test_all_parsers_reject_trailing_text_after_json_object(run, ending):
    # The malformed JSON documents are synthetic.
    messages = [make_message(1, make_delete_payload(1) + ending)]
    assert to_sorted_rows(
        run("rejected_changes", change_messages=messages).select("reason")
    ) == [("malformed",)]
    assert run("message_schema_drift").isEmpty()
    assert run(
        "flatten_api_records",
        api_pages=[make_api_response(1, None, body='{"loans":[{"id":1}]}' + ending)],
    ).isEmpty()
    health_df = run(
        "connector_health",
        monitor_polls=[make_poll_row(0, status_json=status() + ending)],
    )
    assert to_sorted_rows(health_df.select("reachable", "connector_state")) == [
        (False, 0)
    ]


def test_average_funding_rate_is_unweighted_and_excludes_zero_amount_loans(run):
    log_rows = [
        version(1, 1),
        version(2, 1, loan_amount=800.0, funded_amount=1.0),
        version(3, 1, loan_amount=0.0),
    ]
    assert to_sorted_rows(
        run(
            "executive_kpis",
            loan_versions=[*log_rows, version(4, 1), make_delete_row(4, 2)],
        )
    ) == [(101, 25.06, 3)]


def test_ingest_report_counts_first_occurrence_of_new_id_as_insert(run):
    report_df = run(
        "ingest_run_report",
        api_pages=API_RUN_RESPONSES,
        source_loans=[make_source_row(1)],
    )
    assert to_sorted_rows(report_df) == [
        (1, 1, 0, 3, 1, 2, "complete"),
        (2, 2, 1, 1, 1, 0, "failed"),
    ]


def test_refresh_history_updates_counts_and_capital_per_run(run):
    initial_tables = {
        "source_loans": [make_source_row(1), make_source_row(8), make_source_row(9)],
        "loan_versions": [version(9, 1)],
    }
    assert to_sorted_rows(
        run("refresh_history", api_pages=API_RUN_RESPONSES, **initial_tables)
    ) == [(1, 4, 3, 1, 180), (2, 5, 4, 1, 180)]


def test_noop_update_extends_validity_period_and_delete_closes_it(run):
    columns = (
        "first_version",
        "status",
        "valid_from",
        "valid_to",
        "versions",
        "is_current",
    )
    assert to_sorted_rows(
        run("loan_history", loan_versions=LOAN_LIFECYCLE_EVENTS).select(*columns)
    ) == [
        (1, "fundraising", make_timestamp(), make_timestamp(hours=2), 2, False),
        (3, "funded", make_timestamp(hours=2), make_timestamp(hours=24), 1, False),
        (5, "fundraising", make_timestamp(hours=48), None, 1, True),
    ]


def test_status_transitions_do_not_span_deletes(run):
    assert to_sorted_rows(
        run("status_transitions", loan_versions=LOAN_LIFECYCLE_EVENTS)
    ) == [("fundraising", "funded", 1, 1, 2)]


def test_sequence_audit_detects_each_anomaly_type(run):
    assert to_sorted_rows(
        run(
            "change_sequence_audit",
            loan_versions=[
                *LOAN_LIFECYCLE_EVENTS,
                version(2, 1),
                version(2, 2, _op="r"),
            ],
        )
    ) == [
        (1, 5, "stale", True),
        (1, 5, "update_after_delete", True),
        (2, 1, "no_create", False),
        (2, 2, "repeated_create", True),
    ]


def test_time_to_full_funding_uses_first_fully_funded_version(run):
    funding_events = [(2, 2, 9), (2, 1, 4), (3, 1, -1), (4, 1, 10)]
    log_rows = [
        version(
            loan_id,
            version_number,
            funded_amount=100.0,
            source_updated_at=make_timestamp(hours=hours),
        )
        for loan_id, version_number, hours in funding_events
    ]
    result_df = run(
        "time_to_full_funding",
        loan_versions=[*LOAN_LIFECYCLE_EVENTS, *log_rows, version(5, 1)],
    )
    assert to_sorted_rows(result_df) == [("Kenya", "Agriculture", 5, 4, 4, 3)]


def test_version_on_hour_boundary_is_included_in_that_hour(run):
    hourly_rows = to_sorted_rows(
        run("replication_lag_history", loan_versions=LOAN_LIFECYCLE_EVENTS).drop(
            "newest_update"
        )
    )
    assert len(hourly_rows) == 49 and [hourly_rows[n] for n in (2, 23, 24, 48)] == [
        (make_timestamp(hours=2), 1, 0),
        (make_timestamp(hours=23), 1, 21 * 3600),
        (make_timestamp(hours=24), 0, None),
        (make_timestamp(hours=48), 1, 47 * 3600),
    ]


def test_version_at_midnight_belongs_to_new_day(run):
    assert to_sorted_rows(
        run("daily_portfolio", loan_versions=LOAN_LIFECYCLE_EVENTS)
    ) == [
        (date(2026, 6, 1), "Agriculture", 1, 1, 100, 100),
        (date(2026, 6, 3), "Agriculture", 1, 0, 100, 50),
    ]
    assert to_sorted_rows(run("daily_change_volume")) == [
        (date(2026, 6, 1), 3, 1, 1, 2, 0, 1),
        (date(2026, 6, 2), 1, 1, 0, 0, 1, 0),
        (date(2026, 6, 3), 1, 1, 0, 1, 0, 0),
    ]


def test_dashboard_shows_only_last_thirty_minutes(run):
    samples = [
        sample(names.MEMORY, 6 * 60, 1),
        sample(names.SOURCE_ROWS, 6 * 60 + 1, 2),
        sample(names.LAG, 40 * 60, 3),
    ]
    assert to_sorted_rows(
        run("operations_dashboard", metric_samples=samples).select(
            "panel", "tick", "value"
        )
    ) == [
        ("lag", make_timestamp(minutes=40), 3),
        ("row_counts", make_timestamp(minutes=11), 2),
    ]


def test_status_band_thresholds_are_inclusive_and_drift_is_signed(run):
    samples = [
        sample(names.DRIFT, n, value)
        for n, value in enumerate([-9, 2.9, 3, 6, 5.9, math.nan])
    ]
    assert to_sorted_rows(
        run(
            "status_bands",
            metric_samples=[*samples, samples[0], sample(names.SOURCE_UP, 0, 1)],
        )
    ) == [
        (1, names.DRIFT, "", 5.9, "orange", None, 2, 2, 1),
        (1, names.SOURCE_UP, "", 1, "green", "UP", 1, 0, 0),
    ]


def test_latest_metric_value_skips_failed_scrapes(run):
    samples = [
        sample(names.LAG, n, value) for n, value in enumerate([1, 2, math.inf, None])
    ]
    assert to_sorted_rows(
        run(
            "latest_metric_values",
            metric_samples=[*samples, sample(names.LAG, 9, None, labels="a")],
        )
    ) == [
        (1, names.LAG, "", make_timestamp(1), 2, make_timestamp(3)),
        (1, names.LAG, "a", None, None, make_timestamp(9)),
    ]


def test_down_connector_is_excluded_after_five_minutes_without_samples(run):
    samples = [
        sample(names.CONNECTOR_STATE, *sample_args)
        for sample_args in ((240, 1), (300, 1))
    ]
    worst_state_df = run(
        "worst_connector_state",
        metric_samples=[*samples, sample(names.CONNECTOR_STATE, 0, 0, labels="a")],
    )
    assert to_sorted_rows(worst_state_df.drop("deployment_id"))[3:] == [
        (make_timestamp(180), 0, 1, 1),
        (make_timestamp(240), 0, 2, 1),
        (make_timestamp(300), 1, 1, 0),
    ]


def test_ingestion_stalled_alert_fires_on_sixth_minute_of_unchanged_counter(run):
    alert_df = run(
        "alert_ingestion_stalled",
        metric_samples=[sample(names.INSERTED_ROWS, 60 * n, 7) for n in range(7)],
    )
    assert [state for _, state in to_sorted_rows(alert_df.select("tick", "state"))] == [
        "NoData",
        *["pending"] * 5,
        "firing",
    ]


def test_landing_stalled_alert_fires_for_six_minute_stall_but_not_five(run):
    log_rows = [
        version(1, minute, message_ts=make_timestamp(minutes=minute))
        for minute in (0, 10, 21)
    ]
    stalls_df = run("alert_landing_stalled", loan_versions=log_rows)
    assert to_sorted_rows(stalls_df) == [
        (
            make_timestamp(minutes=15),
            make_timestamp(minutes=20),
            make_timestamp(minutes=21),
            1,
        )
    ]


def test_outage_adjacent_to_incident_does_not_count_as_overlap(spark):
    schema = struct(
        rule_uid=TEXT,
        deployment_id=LONG,
        labels=TEXT,
        pending_since=TIME,
        fired_at=TIME,
    )
    incidents = [
        ("connector_down", 10, 12, 3),
        ("before", 5, 7, 3),
        ("after", 15, 16, 1),
        ("during", 14, 20, 1),
    ]
    incident_rows = [
        (
            rule_uid,
            1,
            "",
            make_timestamp(minutes=pending_since),
            make_timestamp(minutes=fired_at),
            firing_minutes,
        )
        for rule_uid, pending_since, fired_at, firing_minutes in incidents
    ]
    overlaps_df = find_overlapping_outages(
        table(spark, schema.add("firing_minutes", LONG), incident_rows)
    )
    assert to_sorted_rows(
        overlaps_df.select(
            "rule_uid", "outages", "outage_began_at", "minutes_after_outage"
        )
    ) == [
        ("after", 0, None, None),
        ("before", 0, None, None),
        ("during", 1, make_timestamp(minutes=10), 4),
    ]
