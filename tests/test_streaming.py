"""Tests that streaming results match batch results regardless of arrival order, batch size and restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from loantide.ml import funding
from loantide.operators.lookup import BROADCAST_LIMIT_SETTING
from loantide.plans import metric_names as names
from loantide.plans.portfolio import MART_KEY, aggregate_loan_totals, sector_mart
from loantide.plans.reconcile import compute_drift_and_lag
from loantide.plans.rules import load_rules, row_drift
from loantide.queries.catalog import get_expected_sql
from loantide.queries.common import SNAPSHOT_TIME
from loantide.schemas import (
    CHANGE_MESSAGES,
    INPUT_TABLES,
    METRIC_SAMPLES,
    MONITOR_POLLS,
    RAW_LOG,
    SOURCE_LOANS,
)
from loantide.sources.inputs import read_table, stream_parquet, table_path
from loantide.streaming import changes, monitoring, portfolio
from tests import rows
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql, corrupt_files
from tests.rows import make_timestamp


def read_log(warehouse):
    return warehouse.raw_log.read().drop("topic_partition")


def read_last_reading(warehouse):
    return portfolio.read_reconciliation(warehouse, latest_only=True).drop("taken_at")


reconcile = partial(portfolio.track_reconciliation, now=SNAPSHOT_TIME)

# Query name -> (input table, start function, read function, table whose commit the job is stopped before).
JOBS = {
    "stream_land_changes": (
        "change_messages",
        changes.land_changes,
        read_log,
        "raw_log",
    ),
    "stream_current_loans": (
        "change_messages",
        changes.track_current_loans,
        changes.read_current_loans,
        "current_loans",
    ),
    "stream_landing_rate": (
        "change_messages",
        changes.track_throughput,
        changes.read_throughput,
        "throughput",
    ),
    "stream_sector_mart": (
        "loan_versions",
        portfolio.track_sector_mart,
        portfolio.read_live_sector_mart,
        "live_sector_mart_loans",
    ),
    "stream_executive_dashboard": (
        "loan_versions",
        portfolio.track_dashboard,
        portfolio.read_dashboard,
        "live_dashboard",
    ),
    "stream_reconciliation": (
        "loan_versions",
        reconcile,
        read_last_reading,
        "live_reconciliation_loans",
    ),
    "stream_poll_gauges": (
        "monitor_polls",
        monitoring.track_gauges,
        monitoring.read_gauges,
        "gauges",
    ),
    "stream_counter_rate": (
        "metric_samples",
        monitoring.track_rates,
        monitoring.read_rates,
        "live_rates",
    ),
    "stream_alerts": (
        "metric_samples",
        monitoring.track_alerts,
        monitoring.read_alerts,
        "live_alerts_instances",
    ),
    "stream_alert_events": (
        "metric_samples",
        monitoring.track_alert_events,
        monitoring.read_alert_events,
        "live_events_instances",
    ),
}


class FileStreamSource:
    """A directory of incrementally added Parquet files, streamed one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.files = 0
        folder.mkdir()

    def next_path(self):
        self.files += 1
        return self.folder / f"{self.files}.parquet"

    def stream(self):
        return stream_parquet(self.spark, str(self.folder), self.schema, batch_bytes=1)

    def after(self, *new_rows):
        rows.write_parquet_file(self.next_path(), self.schema, list(new_rows))
        return self.stream()


@pytest.fixture
def feed(spark, tmp_path):
    return partial(FileStreamSource, spark, tmp_path / "feed")


@pytest.mark.parametrize(
    "name", ["stream_land_changes", "stream_poll_gauges", "stream_sector_mart"]
)
def test_replaying_fully_written_batch_is_idempotent(
    spark, warehouse, feed, awkward_tables, monkeypatch, setting, name
):
    input_name, start_query, read_result, _ = JOBS[name]
    input_table = pq.read_table(table_path(awkward_tables, input_name))
    source = feed(INPUT_TABLES[input_name])
    for chunk in (input_table.slice(0, 100), input_table.slice(100)):
        pq.write_table(chunk, source.next_path())
    writer_cls = type(source.stream().writeStream)
    original_foreach_batch = writer_cls.foreachBatch

    def write_then_fail(write_batch, batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(
            writer_cls,
            "foreachBatch",
            lambda self, write_batch: original_foreach_batch(
                self, partial(write_then_fail, write_batch)
            ),
        )
        start_query(warehouse, source.stream()).awaitTermination()
    with setting(BROADCAST_LIMIT_SETTING, 0):
        start_query(warehouse, source.stream()).awaitTermination()
    assert_tables_equal(
        read_result(warehouse), run_sql(get_expected_sql(name), awkward_tables)
    )


def test_breach_start_persists_across_restarts_until_late_sample_resets_it(
    warehouse, feed
):
    source = feed(METRIC_SAMPLES)

    def run_and_get_states(*samples):
        monitoring.track_alerts(
            warehouse, source.after(*samples), [row_drift()]
        ).awaitTermination()
        return "".join(
            state[0]
            for _, state in to_sorted_rows(
                monitoring.read_alerts(warehouse).select("tick", "state")
            )
        )

    assert (
        run_and_get_states(
            rows.sample(names.DRIFT, 58 * 60, 9), rows.sample(names.DRIFT, 60 * 60, 9)
        )
        == "ppp"
    )
    assert run_and_get_states(rows.sample(names.MEMORY, 66 * 60, 1)) == "pppppffNN"
    assert run_and_get_states(rows.sample(names.DRIFT, 59 * 60, 0)) == "pipppppNN"


def test_alert_events_are_corrected_by_late_samples_and_not_duplicated_on_restart(
    warehouse, feed
):
    source = feed(METRIC_SAMPLES)

    def run_and_get_events(*drift_samples):
        stream_df = source.after(
            *(
                rows.sample(names.DRIFT, 60 * minute, drift)
                for minute, drift in drift_samples
            )
        )
        monitoring.track_alert_events(
            warehouse, stream_df, [row_drift(for_seconds=120)]
        ).awaitTermination()
        return to_sorted_rows(
            monitoring.read_alert_events(warehouse).select(
                "tick", "status", "fired", "resolved", "firing"
            )
        )

    assert (
        run_and_get_events((57, 9), (59, 9))
        == run_and_get_events((62, 9))
        == [(make_timestamp(minutes=59), "firing", 1, 0, 1)]
    )
    corrected_events = [
        (make_timestamp(minutes=61), "firing", 1, 0, 1),
        (make_timestamp(minutes=63), "resolved", 0, 1, 0),
    ]
    assert run_and_get_events((58, 0), (63, 0)) == corrected_events
    assert run_and_get_events((61, 0)) == []


def test_batch_writes_only_affected_deployments(warehouse, feed):
    source = feed(METRIC_SAMPLES)
    for deployment_ids, seconds in (([1, 2], 0), ([2], 60)):
        stream_df = source.after(
            *(
                rows.sample(names.DRIFT, seconds, 9, deployment_id=n)
                for n in deployment_ids
            )
        )
        monitoring.track_alerts(warehouse, stream_df, [row_drift()]).awaitTermination()
    for table_name in ("live_alerts", "live_alerts_instances"):
        assert to_sorted_rows(
            warehouse.table(table_name).written_as().select("deployment_id").distinct()
        ) == [(2,)]


def test_current_loans_upsert_does_not_read_existing_rows(warehouse, feed):
    source = feed(CHANGE_MESSAGES)
    for offset in (1, 2):
        corrupt_files(warehouse.root)
        changes.track_current_loans(
            warehouse,
            source.after(rows.make_message(offset, rows.make_change_payload(1))),
        ).awaitTermination()
    assert to_sorted_rows(
        warehouse.table("current_loans").written_as().select("id", "_version")
    ) == [(1, 2)]


def test_reconciliation_recomputes_lag_when_last_updated_loan_is_deleted(
    spark, warehouse, feed
):
    warehouse.source.replace(
        rows.make_df(
            spark, SOURCE_LOANS, rows.make_source_row(1), rows.make_source_row(2)
        )
    )
    source = feed(RAW_LOG)
    query = portfolio.track_reconciliation(
        warehouse, source.stream(), every="0 seconds", now=make_timestamp(100)
    )
    for batch in (
        [
            rows.version(1, 1, source_updated_at=make_timestamp(10)),
            rows.version(3, 1, source_updated_at=make_timestamp(90)),
        ],
        [rows.make_delete_row(3, 2)],
        [
            rows.version(2, 1, source_updated_at=make_timestamp(5)),
            rows.version(3, 1, source_updated_at=make_timestamp(90)),
        ],
    ):
        source.after(*batch)
        query.processAllAvailable()
    query.stop()
    assert to_sorted_rows(
        portfolio.read_reconciliation(warehouse).drop("taken_at")
    ) == [
        (2, 1, 1, 1, 0, 90),
        (2, 2, 0, 0, 0, 90),
        (2, 2, 0, 1, 1, 10),
    ]


def test_closed_and_deleted_loans_stay_unscored_after_replay(warehouse, feed):
    funding.save_model(
        warehouse.funding_model, funding.FundingModel(-2.0, {"log_loan_amount": 1.0})
    )
    source = feed(CHANGE_MESSAGES)

    def run_and_get_scores(*offset_payloads):
        stream_df = source.after(
            *(rows.make_message(*pair) for pair in offset_payloads)
        )
        changes.score_open_loans(warehouse, stream_df).awaitTermination()
        return to_sorted_rows(changes.read_scores(warehouse))

    open_loan_messages = [
        (n, rows.make_change_payload(n, loan_amount=amount))
        for n, amount in ((1, 99), (2, 99), (3, -1))
    ]
    assert run_and_get_scores(*open_loan_messages) == [
        (1, 1, 0.5),
        (2, 2, 0.5),
        (3, 3, None),
    ]
    assert run_and_get_scores(
        (4, rows.make_change_payload(1, status="funded")),
        (5, rows.make_delete_payload(2)),
    ) == [(3, 3, None)]
    assert run_and_get_scores(*open_loan_messages) == [(3, 3, None)]


def test_watermark_evicts_old_failures_from_gauge_state(warehouse, feed):
    source = feed(MONITOR_POLLS)
    for poll_times in ([1, 2, 2, 3], [86_400]):
        stream_df = source.after(
            *(rows.make_poll_row(seconds, source_count=None) for seconds in poll_times)
        )
        query = monitoring.track_gauges(
            warehouse, stream_df.withWatermark("polled_at", "1 hour")
        )
        query.awaitTermination()
    assert {state.numRowsTotal for state in query.lastProgress.stateOperators} == {1}
    assert monitoring.read_gauges(warehouse).first().probe_errors == 4


def test_late_message_updates_only_windows_containing_it(warehouse, feed):
    source = feed(CHANGE_MESSAGES)
    for minutes in ([54, 57, 65], [60, 60]):
        stream_df = source.after(
            *(rows.make_message(60 * minute, None) for minute in minutes)
        )
        changes.track_throughput(warehouse, stream_df).awaitTermination()
    expected = [
        (make_timestamp(minutes=tick), sum(0 <= tick - m < 5 for m in (54, 57, 60, 65)))
        for tick in range(54, 70)
    ]
    assert (
        to_sorted_rows(changes.read_throughput(warehouse).select("tick", "tombstones"))
        == expected
    )


def test_landed_changes_propagate_to_live_sector_mart(warehouse, feed):
    source = feed(CHANGE_MESSAGES)
    portfolio.track_sector_mart(warehouse, warehouse.raw_log).awaitTermination()
    # The second batch ends with a synthetic malformed message.
    for batch in (
        [
            (1, rows.make_change_payload(1)),
            (2, rows.make_change_payload(2, sector="Food")),
        ],
        [(3, rows.make_delete_payload(2)), (4, '{"id":')],
    ):
        changes.land_changes(
            warehouse, source.after(*(rows.make_message(*pair) for pair in batch))
        ).awaitTermination()
        portfolio.track_sector_mart(warehouse, warehouse.raw_log).awaitTermination()
    assert to_sorted_rows(portfolio.read_live_sector_mart(warehouse)) == [
        ("Kenya", "Agriculture", 1, 100, 50, 50, 50)
    ]
    assert to_sorted_rows(
        warehouse.rejects.read().select("message_value", "reason")
    ) == [('{"id":', "malformed")]
