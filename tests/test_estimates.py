"""Test that approximate aggregates match the exact results within their error bounds."""

import pytest

from loantide.queries import history
from loantide.queries.catalog import get_expected_sql
from tests.compare import run_sql


def query_grouped_values(sql: str, folder: str) -> dict:
    return dict(zip(*run_sql(sql, folder).to_pydict().values()))


def assert_quantiles(row, values):
    assert row.p50 <= row.p90 <= row.p99
    for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(
            values
        )


def test_approx_amount_quantiles_within_tolerance(spark, folder):
    amounts_by_sector = query_grouped_values(
        f"SELECT sector, list(loan_amount) FROM ({get_expected_sql('live_loans')}) GROUP BY 1",
        folder,
    )
    estimates = history.approx_amount_quantiles(spark, folder).collect()
    assert {row.sector: row.loans for row in estimates} == {
        sector: len(values) for sector, values in amounts_by_sector.items()
    }
    for row in estimates:
        assert_quantiles(row, amounts_by_sector[row.sector])


def test_approx_capture_delay_within_tolerance(spark, folder):
    sql = """
        SELECT message_ts::DATE, list(greatest((epoch_us(message_ts) - epoch_us(source_updated_at)) / 1e6, 0))
        FROM (SELECT DISTINCT * FROM loan_versions WHERE _op IN ('c', 'u') AND epoch_us(source_updated_at) > 0)
        GROUP BY 1"""
    delays_by_date = query_grouped_values(sql, folder)
    estimates = history.approx_capture_delay(spark, folder).collect()
    assert {row[0]: row[1:3] for row in estimates} == {
        day: (len(values), max(values)) for day, values in delays_by_date.items()
    }
    for row in estimates:
        assert_quantiles(row, delays_by_date[row.message_date])


def test_approx_changed_loans_within_tolerance(spark, folder):
    sql = """
        SELECT period, list(id)
        FROM (
            SELECT id, unnest([strftime(message_ts, 'day %Y-%m-%d'), strftime(message_ts, 'month %Y-%m'), 'all all'])
            FROM loan_versions
        ) AS periods (id, period)
        GROUP BY 1"""
    ids_by_period = query_grouped_values(sql, folder)
    estimates = {
        f"{row.grain} {row.period}": row
        for row in history.approx_changed_loans(spark, folder).collect()
    }
    assert estimates.keys() == ids_by_period.keys()
    for period, ids in ids_by_period.items():
        assert estimates[period].row_count == len(ids)
        assert estimates[period].changed_loans == pytest.approx(
            len(set(ids)), rel=0.05, abs=2
        )
