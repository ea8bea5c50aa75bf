"""Tests for the data models, marts and data quality checks."""

from datetime import date, datetime

import pytest

from loantide.jobs import marts, upkeep
from loantide.plans import models, portfolio, quality
from loantide.plans.features import LABEL, build_loan_features
from loantide.plans.raw_log import live_loans
from loantide.queries.catalog import get_expected_sql
from loantide.queries.models import build_column_catalog
from loantide.schemas import LONG, RAW_LOG, struct
from tests.compare import (
    assert_tables_equal,
    get_input_folders,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
    corrupt_files,
)
from tests.rows import EPOCH, make_delete_row, make_df, version

AS_OF = date(2026, 8, 11)


def make_posted_date_fields(month: int) -> dict:
    return {"posted_date": datetime(2026, month, 5)}


@pytest.fixture
def built(spark, warehouse):
    """Return a warehouse with both marts built from one loan per month, January to April."""
    loans = (
        version(month, 1, sector=f"Sector {month}", **make_posted_date_fields(month))
        for month in (1, 2, 3, 4)
    )
    warehouse.raw_log.append(make_df(spark, RAW_LOG, *loans))
    marts.rebuild_marts(warehouse, AS_OF)
    return warehouse


def assert_update_matches_rebuild(warehouse):
    marts.update_marts(warehouse)
    live_df = live_loans(warehouse.raw_log.read())
    assert_tables_equal(
        warehouse.sector_mart.read(),
        portfolio.sector_mart(
            portfolio.aggregate_loan_totals(live_df, portfolio.MART_KEY)
        ),
    )
    assert_tables_equal(
        warehouse.feature_mart.read(), build_loan_features(live_df, AS_OF, "posted_ym")
    )


def test_funding_tiers_and_labels_at_boundary_values(spark):
    cases = [
        (500, 500, "Fully Funded", 100, 1, 1),
        (1000, 900, "Almost Funded", 90, 0.9, 0),
        (1000, 899.99, "Needs Funding", 90, 0.9, 0),
        (1000, 1050, "Needs Funding", 105, 1.05, 1),
        (0, 0, "Fully Funded", None, None, 1),
        (800, 1, "Needs Funding", 0.12, 0.0012, 0),
    ]
    live_df = make_df(
        spark,
        RAW_LOG,
        *(
            version(loan_id, 1, loan_amount=case[0], funded_amount=case[1])
            for loan_id, case in enumerate(cases)
        ),
    )
    tiers_df = models.enrich_loans(models.stage_loans(live_df)).select(
        "loan_id", "funding_tier"
    )
    columns = (
        "loan_amount",
        "funded_amount",
        "funding_tier",
        "funding_percentage",
        "funding_ratio",
        LABEL,
    )
    assert to_sorted_rows(
        tiers_df.join(build_loan_features(live_df, AS_OF), "loan_id").select(*columns)
    ) == sorted(cases)


def test_loan_age_uses_calendar_days_and_weeks_start_on_monday(spark):
    live_df = make_df(
        spark, RAW_LOG, version(1, 1, posted_date=datetime(2026, 8, 10, 23, 59))
    )
    assert to_sorted_rows(
        build_loan_features(live_df, AS_OF).select(
            "posted_day_of_week", "days_since_posted"
        )
    ) == [(1, 1)]


def test_borrower_name_is_tagged_as_pii_in_views_and_excluded_from_features(spark):
    raw_log_df = make_df(spark, RAW_LOG, version(1, 1))
    models.create_views(raw_log_df)
    for view in (models.STAGED_VIEW, models.ENRICHED_VIEW):
        assert models.get_pii_columns(spark.table(view)) == ["entrepreneur_name"]
    assert "Ada" not in build_loan_features(raw_log_df, AS_OF).first()


def test_update_matches_rebuild_without_rewriting_unchanged_partitions(spark, built):
    changes = [
        make_delete_row(1, 2),
        version(2, 2, **make_posted_date_fields(5)),
        version(3, 0, sector="Outdated"),
        version(9, 1, **make_posted_date_fields(4)),
    ]
    built.raw_log.append(make_df(spark, RAW_LOG, *changes))
    assert_update_matches_rebuild(built)
    expected_folders = {
        "posted_ym=202603/write=1",
        "posted_ym=202604/write=2",
        "posted_ym=202605/write=2",
    }
    assert get_input_folders(built.feature_mart.read()) == expected_folders

    built.raw_log.append(make_df(spark, RAW_LOG, *changes))
    assert_update_matches_rebuild(built)
    assert_update_matches_rebuild(built)
    assert get_input_folders(built.feature_mart.read()) == expected_folders


def test_update_does_not_read_processed_log_or_unchanged_partitions(spark, built):
    built.raw_log.append(
        make_df(spark, RAW_LOG, version(1, 2, **make_posted_date_fields(1)))
    )
    marts.update_marts(built)
    upkeep.compact_keyed_tables(built)
    corrupt_files(built.raw_log.path)
    corrupt_files(f"{built.feature_mart.path}/base=1/posted_ym=202603")
    built.raw_log.append(
        make_df(
            spark,
            RAW_LOG,
            version(1, 3, sector="Sector 2", **make_posted_date_fields(2)),
        )
    )
    marts.update_marts(built)
    sectors = to_sorted_rows(built.sector_mart.read().select("sector", "total_loans"))
    assert sectors == [("Sector 2", 2), ("Sector 3", 1), ("Sector 4", 1)]


def test_backfill_overwrites_one_partition_and_next_update_removes_stale_rows(
    spark, built
):
    built.raw_log.append(
        make_df(
            spark,
            RAW_LOG,
            make_delete_row(1, 2),
            version(2, 2, **make_posted_date_fields(1)),
            make_delete_row(3, 2),
        )
    )
    marts.backfill_feature_month(built, 202601)
    stored_df = built.feature_mart.read().select("loan_id", "posted_ym")
    assert to_sorted_rows(stored_df) == [
        (2, 202601),
        (2, 202602),
        (3, 202603),
        (4, 202604),
    ]
    assert get_input_folders(built.feature_mart.written_as()) == {
        "posted_ym=202601/write=2"
    }
    built.raw_log.append(
        make_df(spark, RAW_LOG, version(2, 3, **make_posted_date_fields(7)))
    )
    assert_update_matches_rebuild(built)


def test_failure_counts_for_each_check_type(spark):
    model_df = make_df(
        spark, struct(x=LONG), *({"x": x} for x in [None, None, -5, -5, -5, 0, 1, 1, 7])
    )
    checks = [
        quality.not_null("m", "x"),
        quality.unique("m", "x"),
        quality.accepted_values("m", "x", [0, 1]),
        quality.non_negative("m", "x"),
        quality.accepted_values("m", "x", [-5, 0, 1, 7]),
    ]
    assert to_sorted_rows(
        quality.check_report({"m": model_df}, checks).select(
            "check_name", "failures", "passed"
        )
    ) == [
        ("accepted_values", 0, True),
        ("accepted_values", 2, False),
        ("non_negative", 3, False),
        ("not_null", 2, False),
        ("unique", 2, False),
    ]


def test_row_checks_on_same_model_share_one_filtered_scan(built):
    row_checks = [
        check
        for check in quality.MODEL_CHECKS
        if check.model == "feature_mart" and check.name != "unique"
    ]
    plan = get_physical_plan(
        quality.check_report({"feature_mart": built.feature_mart.read()}, row_checks)
    )
    assert (
        len(row_checks) == 3
        and plan.count("FileScan") == 1
        and "IsNull(loan_id)" in plan
    )


def test_row_checks_on_staged_and_enriched_views_share_one_scan(built, monkeypatch):
    plans = []

    def check_report_spy(*args, **kwargs):
        report_df = quality.check_report(*args, **kwargs)
        plans.append(get_physical_plan(report_df))
        return report_df

    monkeypatch.setattr(marts, "check_report", check_report_spy)
    row_checks = [
        check
        for check in quality.MODEL_CHECKS
        if check.model in ("staged", "enriched") and check.name != "unique"
    ]
    marts.transform(built, AS_OF, row_checks)
    assert len(row_checks) == 7 and [plan.count("FileScan") for plan in plans] == [1]


@pytest.mark.parametrize(
    "copies, failures", [(0, [0] * 8), (2, [2, 1, 2, 2, 2, 2, 0, 0])]
)
def test_shared_scan_matches_separate_scans_on_nulls_and_duplicates(
    spark, copies, failures
):
    # Synthetic rows that deliberately fail the checks.
    invalid_rows = [
        version(None, 1, status=None),
        version(1, 1, loan_amount=None),
        version(2, 1, status="", loan_amount=-1.0),
    ]
    staged_df = models.stage_loans(make_df(spark, RAW_LOG, *invalid_rows * copies))
    views = {"staged": staged_df, "enriched": models.enrich_loans(staged_df)}
    view_checks = [check for check in quality.MODEL_CHECKS if check.model in views]
    shared_report_df = quality.check_report(
        views, view_checks, within={"staged": "enriched"}
    )
    assert_tables_equal(shared_report_df, quality.check_report(views, view_checks))
    assert sorted(row.failures for row in shared_report_df.collect()) == sorted(
        failures
    )


def test_checks_can_read_columns_unused_by_marts(built):
    checks = [
        quality.not_null("staged", "activity"),
        quality.row_check("hill", "staged", ["town"], "town > 'H'"),
    ]
    with pytest.raises(marts.ChecksFailed, match="^hill on staged.town$"):
        marts.transform(built, AS_OF, checks, incremental=True)
    assert to_sorted_rows(built.check_report.read().select("failures")) == [(0,), (4,)]


def test_catalog_profiles_all_model_columns(spark, folder):
    catalog = {
        (row.model, row.column_name): row
        for row in build_column_catalog(spark, folder).collect()
    }
    query_names = {"staged": "staged_loans", "enriched": "enriched_loans"}
    query_names |= {mart: f"build_{mart}" for mart in ("sector_mart", "feature_mart")}
    statements = {model: get_expected_sql(name) for model, name in query_names.items()}
    for model, statement in {
        "raw": "SELECT DISTINCT * FROM loan_versions",
        **statements,
    }.items():
        for column, values in run_sql(statement, folder).to_pydict().items():
            entry, default_count = catalog[model, column], sum(
                value in ("", 0, EPOCH) for value in values
            )
            assert entry[6:9] == (len(values), values.count(None), default_count)
            assert entry.distinct_values == pytest.approx(
                len(set(values) - {None}), rel=0.03
            )
    assert len(catalog) == 67 and sum(entry.checks for entry in catalog.values()) == 15
    assert catalog["staged", "loan_amount"][2:6] == ("raw", "double", False, 2)
    pii_columns = [
        ("enriched", "entrepreneur_name"),
        ("raw", "name"),
        ("staged", "entrepreneur_name"),
    ]
    assert (
        sorted(key for key, entry in catalog.items() if entry.is_personal)
        == pii_columns
    )
