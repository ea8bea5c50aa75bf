"""Tests for the physical plan properties that keep queries fast on large, skewed tables."""

import re

import pytest

from loantide.queries.catalog import get_all_queries
from tests.compare import get_physical_plan

# Queries computed in a single plan rather than read back from a materialized table.
UNMATERIALIZED_QUERIES = (
    "flatten_api_records",
    "decode_changes",
    "reconcile_source_target",
    "status_transitions",
    "replication_lag_history",
    "hot_loans",
    "poll_gauges",
    "operations_dashboard",
    "alert_incidents",
)


@pytest.fixture
def plan(spark, awkward_tables, setting):
    with setting("spark.sql.maxMetadataStringLength", 10_000):
        yield lambda name: re.sub(
            r"#\d+L?",
            "",
            get_physical_plan(get_all_queries()[name](spark, awkward_tables)),
        )


@pytest.mark.parametrize("name", UNMATERIALIZED_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(plan, name):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan(name))


def test_versions_are_partially_deduplicated_before_shuffle_and_columns_are_pruned(
    plan,
):
    plan_text = plan("top_sectors")
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit .*Partial", plan_text
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan_text)[1]
    )
    assert set(scanned_columns) == {
        "id",
        "_version",
        "topic_partition",
        "is_deleted",
        "sector",
        "funded_amount",
    }


def test_filters_are_pushed_down_to_scan(plan):
    assert "LessThanOrEqual(message_ts" in plan("loans_as_of")
    assert "In(metric" in plan("counter_rate")


def test_polls_are_partitioned_by_slice_and_only_aggregates_shuffle_by_deployment(plan):
    plan_text = plan("poll_gauges")
    assert "Exchange hashpartitioning(deployment_id, _slice," in plan_text
    deployment_shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(deployment_id, \d+\).*\n(.*)", plan_text
    )
    assert deployment_shuffle_inputs and all(
        "keys=[deployment_id, _slice]" in node for node in deployment_shuffle_inputs
    )
