"""Tests for fetching, validating and upserting API pages, and for the refresh job."""

import json
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path
from urllib.error import HTTPError

import pytest

from loantide.jobs.ingest import IngestSummary, ingest
from loantide.jobs.marts import ChecksFailed, read_sector_mart
from loantide.jobs.refresh import IngestFailed, refresh
from loantide.plans import pages, upsert
from loantide.plans.models import get_pii_columns
from loantide.plans.reconcile import find_row_differences
from loantide.schemas import API_PAGES, SOURCE_LOANS
from loantide.sources.pages import HttpFetch, LivePages
from loantide.warehouse import Warehouse
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.rows import (
    make_timestamp,
    make_delete_row,
    make_df,
    record,
    make_api_response,
    make_source_row,
)


class StubPages:
    def __init__(self, *responses):
        self.given = responses

    def responses(self, spark):
        return make_df(spark, API_PAGES, *self.given)


@dataclass
class FakeApi:
    """Serve five pages of one loan each. Page 2 succeeds on the third attempt; ``broken_page`` always times out."""

    calls: Path
    broken_page: int | None = None

    def __call__(self, page):
        with self.calls.open("a") as call_log:
            call_log.write(f"{page}\n")
        attempt = self.calls.read_text().split().count(str(page))
        if page == self.broken_page or (page, attempt) == (2, 1):
            raise TimeoutError
        if (page, attempt) == (2, 2):
            return 200, "<html>Please wait</html>"
        return 200, json.dumps({"loans": [record(page)] if page <= 5 else []})


def make_live_pages(tmp_path, broken_page=None, **options):
    api = FakeApi(tmp_path / "calls", broken_page)
    return LivePages(
        api,
        9,
        str(tmp_path / "recording"),
        wave=4,
        connections=2,
        backoff_seconds=0,
        **options,
    )


def test_upsert_inserts_from_first_record_and_updates_from_last(spark, warehouse):
    warehouse.source.replace(
        make_df(spark, SOURCE_LOANS, make_source_row(1, name=None), make_source_row(3))
    )
    updates = {
        "name": "Later",
        "loan_amount": 999,
        "status": "funded",
        "funded_amount": None,
    }
    source = StubPages(
        make_api_response(2, [record(2), record(1, **updates), record(2, **updates)]),
        make_api_response(1, [record(2)]),
    )
    expected = [
        (1, None, 100, "funded", None, make_timestamp(0), make_timestamp(2)),
        (2, "Ada", 100, "funded", None, make_timestamp(1), make_timestamp(2)),
        (3, "Ada", 100, "fundraising", 50, make_timestamp(0), make_timestamp(0)),
    ]
    columns = (
        "id",
        "name",
        "loan_amount",
        "status",
        "funded_amount",
        "ingested_at",
        "updated_at",
    )
    for label in ("first", "again"):
        assert ingest(warehouse, source, label) == IngestSummary(4, 0, 0)
        assert to_sorted_rows(warehouse.source.read().select(*columns)) == expected


def test_reports_unapplied_correction_for_loan_inserted_by_earlier_run_in_batch(spark):
    batch = [
        make_api_response(1, [record(1), record(2)]),
        make_api_response(1, [record(1, name="Bea"), record(2, name=None)], run_id=2),
    ]
    records_df = pages.flatten_records(
        pages.parse_responses(make_df(spark, API_PAGES, *batch))
    )
    unapplied_df = upsert.find_unapplied_values(
        make_df(spark, SOURCE_LOANS, make_source_row(2, sector=None)), records_df
    )
    assert to_sorted_rows(unapplied_df) == [
        (1, 2, "name", "Ada", "Bea"),
        (2, 2, "sector", None, "Agriculture"),
    ]
    assert get_pii_columns(unapplied_df) == ["source_value", "api_value"]


def test_invalid_record_quarantines_page_without_stopping_run(warehouse):
    invalid_page = make_api_response(
        1, [record(1), record(None), record(2, status="x" * 51)]
    )
    source = StubPages(
        invalid_page,
        invalid_page,
        make_api_response(2, [record(3)]),
        make_api_response(3, []),
        make_api_response(4, [record(4)]),
    )
    assert ingest(warehouse, source, "run") == IngestSummary(1, 1, 0)
    assert to_sorted_rows(warehouse.source.read().select("id")) == [(3,)]
    assert to_sorted_rows(
        warehouse.quarantine.read().select("page", "invalid_records", "reason", "body")
    ) == [
        (
            1,
            2,
            "id is missing or not an integer; status is longer than 50 characters",
            invalid_page["body"],
        )
    ]


def test_amounts_are_rounded_as_decimals_up_to_precision_limit(spark):
    amounts = [
        "1.005",
        "-1.005",
        '"2.5"',
        "1e2",
        "9999999999999.994",
        "9999999999999.995",
    ]
    body = (
        '{"loans":['
        + ",".join(f'{{"id":1,"id":1,"loan_amount":{amount}}}' for amount in amounts)
        + "]}"
    )
    parsed_df = pages.parse_responses(
        make_df(spark, API_PAGES, make_api_response(1, None, body=body))
    )
    expected = [
        *map(Decimal, ["1.01", "-1.01", "2.50", "100", "9999999999999.99"]),
        None,
    ]
    assert to_sorted_rows(
        pages.flatten_records(parsed_df).select("pos", "loan_amount")
    ) == list(enumerate(expected))
    assert parsed_df.first().invalid_records == 1


def test_live_pages_retry_and_paginate_without_refetching(warehouse, tmp_path):
    source = make_live_pages(tmp_path)
    assert ingest(warehouse, source, "live") == IngestSummary(5, 0, 0)
    call_log = source.fetch.calls.read_text()
    attempts_df = (
        source.responses(warehouse.spark)
        .filter("page = 2")
        .select("attempt", "http_status")
    )
    assert to_sorted_rows(attempts_df) == [(1, None), (2, 200), (3, 200)]
    assert source.fetch.calls.read_text() == call_log


def test_live_pages_stop_at_configured_last_page(spark, tmp_path):
    responses_df = make_live_pages(tmp_path, last_page=4).responses(spark)
    assert to_sorted_rows(responses_df.select("page").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_failed_run_keeps_ingested_pages_and_can_abort_refresh(warehouse, tmp_path):
    with pytest.raises(IngestFailed):
        refresh(
            warehouse,
            make_live_pages(tmp_path, broken_page=3),
            "live",
            stop_on_failed_run=True,
        )
    assert to_sorted_rows(warehouse.source.read().select("id")) == [(1,), (2,)]
    assert not warehouse.topic.exists()


def test_fetch_returns_status_and_body_on_http_error(monkeypatch, tmp_path):
    (tmp_path / "body").write_text("busy")

    def raise_http_error(request, timeout):
        assert (request.full_url, timeout) == (
            "https://loans.invalid/search?status=funded&per_page=100&page=3",
            10,
        )
        raise HTTPError(request.full_url, 503, "", {}, (tmp_path / "body").open("rb"))

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert HttpFetch("https://loans.invalid/search")(3) == (503, "busy")


def test_incremental_refresh_matches_full_refresh_checks_and_loan_ages(spark, tmp_path):
    full = Warehouse(spark, tmp_path / "full")
    incremental = Warehouse(spark, tmp_path / "updated")
    for warehouse in (full, incremental):
        refresh(
            warehouse,
            StubPages(make_api_response(1, [record(1, posted_date="2026-05-01")])),
            "may",
            make_timestamp(),
        )
        source = StubPages(
            make_api_response(1, [record(2, loan_amount=-5, posted_date="2026-06-20")])
        )
        with pytest.raises(ChecksFailed, match="non_negative on staged.loan_amount"):
            refresh(
                warehouse,
                source,
                "june",
                make_timestamp(days=31),
                incremental=warehouse is incremental,
            )
    for name in ("check_report", "sector_mart", "feature_mart"):
        assert_tables_equal(
            getattr(incremental, name).read(), getattr(full, name).read()
        )
    assert to_sorted_rows(
        incremental.feature_mart.read().select("loan_id", "days_since_posted")
    ) == [(1, 62), (2, 12)]
    assert to_sorted_rows(incremental.feature_mart.written_as().select("loan_id")) == [
        (2,)
    ]
