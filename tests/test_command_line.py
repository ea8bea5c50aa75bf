"""Test the warehouse CLI end to end."""

import pyarrow.parquet as pq
import pytest

from loantide.__main__ import main
from loantide.schemas import API_PAGES, CHANGE_MESSAGES, SOURCE_LOANS
from loantide.sources.inputs import table_path
from tests import rows
from tests.compare import to_sorted_rows


@pytest.fixture
def run(warehouse):
    return lambda command, *options: main(
        [command, "--warehouse", warehouse.root, *map(str, options)]
    )


def test_warehouse_lifecycle_from_init_to_repair(run, warehouse, tmp_path, capsys):
    source_path = rows.write_parquet_file(
        tmp_path / "source.parquet", SOURCE_LOANS, [rows.make_source_row(1)]
    )
    pages_path = rows.write_parquet_file(
        tmp_path / "pages.parquet",
        API_PAGES,
        [rows.make_api_response(1, [rows.record(2)])],
    )
    orphan_message = rows.make_message(9, rows.make_change_payload(3, loan_amount=-5))
    messages_path = rows.write_parquet_file(
        tmp_path / "messages.parquet", CHANGE_MESSAGES, [orphan_message]
    )

    assert (
        run("init", "--source", source_path, "--topic-partitions", 3)
        == run("bootstrap")
        == 0
    )
    assert (
        run("refresh", "--pages", pages_path, "--label", "first", "--now", "2026-07-01")
        == 0
    )
    assert (
        run("refresh", "--pages", pages_path, "--label", "second", "--incremental") == 0
    )
    assert (
        warehouse.check_report.commit().number == 2
        and warehouse.feature_mart.commit().base == 1
    )
    assert (
        warehouse.newest_versions.commit().notes["log_commit"]
        == warehouse.raw_log.commit().number
        == 3
    )
    assert run("stream", "--job", "land", "--source", messages_path) == 0
    assert run("transform") == 1
    assert "non_negative on staged.loan_amount" in capsys.readouterr().err
    assert (run("reconcile", "--tolerance", 1), run("reconcile", "--tolerance", 0)) == (
        0,
        1,
    )
    assert "The row drift is -1" in capsys.readouterr().err
    assert (
        run("repair")
        == run("update-marts")
        == run("compact")
        == run("compact-tables")
        == 0
    )
    sql = "SELECT total_loans, (SELECT id FROM raw_log ANTI JOIN source_loans USING (id)) AS stray FROM sector_mart"
    assert run("sql", "--text", sql, "--output", tmp_path / "answer") == 0
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"total_loans": 2, "stray": 3}
    ]
    assert to_sorted_rows(warehouse.raw_log.read().select("id", "is_deleted")) == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_alert_command_is_idempotent(run, warehouse, awkward_tables):
    events = []
    for _ in range(2):
        assert (
            run("alert", "--samples", table_path(awkward_tables, "metric_samples")) == 0
        )
        events.append(to_sorted_rows(warehouse.alert_events.read()))
    assert events[0] and events[0] == events[1]


def test_queries_run_by_name(spark, awkward_tables, capsys):
    assert (
        main(["query", "--name", "top_countries", "--tables", str(awkward_tables)]) == 0
    )
    assert "Rwanda" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "--name", "no_such_query", "--tables", str(awkward_tables)])
    assert "top_countries" in capsys.readouterr().err
