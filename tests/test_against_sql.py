"""Test each deterministic query against its DuckDB reference SQL."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from loantide.operators.ordered import HOT_KEY_ROWS_SETTING
from loantide.queries import replication
from loantide.queries.catalog import get_all_queries, get_expected_sql, sql_sources
from tests.compare import assert_tables_equal, run_sql

QUERIES_WITH_SQL = [name for name in get_all_queries() if name in sql_sources()]


@pytest.fixture(scope="module")
def result_of(request, spark, folder):
    """Return a function that gets a query result by name. Selected batch queries run concurrently in separate sessions."""

    def run_query(name):
        session = spark.newSession()
        session.conf.set(HOT_KEY_ROWS_SETTING, 12)
        return get_all_queries()[name](session, folder).toArrow()

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "result_of" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in sorted(selected_queries)
            if not name.startswith("stream_")
        }
    return lambda name: futures[name].result() if name in futures else run_query(name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, folder, name):
    expected = run_sql(get_expected_sql(name), folder)
    assert expected.num_rows > 0
    assert_tables_equal(result_of(name), expected)


def test_published_messages_match_source_changes(spark, folder):
    published_df = replication.publish_changes(spark, folder)
    assert_tables_equal(
        published_df.drop("message_value"),
        run_sql(get_expected_sql("published_fields"), folder),
    )
    for row in map(
        lambda row: row.asDict(), published_df.drop("message_key").collect()
    ):
        payload = row.pop("message_value")
        is_tombstone = row.pop("is_tombstone")
        assert payload is None if is_tombstone else json.loads(payload) == row


def test_bootstrap_loads_all_source_rows(spark, folder):
    raw_log_df = replication.bootstrap_raw_log(spark, folder)
    assert_tables_equal(
        raw_log_df.drop("_version"), run_sql(get_expected_sql("snapshot_rows"), folder)
    )
    assert raw_log_df.filter("_version IS NULL").isEmpty()
