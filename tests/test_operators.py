"""Tests comparing the skew-safe operators with plain Python reference implementations."""

import itertools
import random
import statistics
from functools import partial

import pytest
from pyspark.sql import functions as F

from loantide.operators import intervals, ordered
from loantide.operators.combine import diff_snapshots
from loantide.operators.lookup import BROADCAST_LIMIT_SETTING, semi_join_on_keys
from loantide.operators.lookup import BROADCAST_LIMIT_SETTING
from loantide.operators.median import summarise_with_median
from loantide.operators.ranking import top_n_by_score
from loantide.schemas import DOUBLE, LONG, TEXT, struct
from tests.compare import get_physical_plan, to_sorted_rows
from tests.rows import table

SEQUENCES_SCHEMA = struct(key=LONG, position=LONG, value=LONG, weight=LONG)


@pytest.fixture(scope="module")
def sequences() -> list[tuple]:
    """Generate rows for one hot key and a few small keys, with long runs, nulls and gaps in position."""
    rng, rows = random.Random(3), []
    for key, length in enumerate([300, 40, 2, 1]):
        value = None
        for position in sorted(rng.sample(range(-200, 300), length)):
            value = rng.choice([None, 1, 2]) if rng.random() < 0.2 else value
            rows.append((key, position, value, rng.randrange(-5, 100)))
    return rows


@pytest.fixture(
    params=["whole", 1, 7, 10_000, "hot keys", "too many hot keys to broadcast"]
)
def in_order(request, spark, sequences, setting):
    """Yield a function that applies an ordered operator to the sequences, once per partitioning strategy."""
    df = table(spark, SEQUENCES_SCHEMA, sequences).repartition(4)
    if request.param == "whole":
        yield lambda operator: operator(df, ordered.Ordering(["key"], "position"))
    elif isinstance(request.param, int):
        yield lambda operator: operator(
            df, ordered.Ordering.in_ranges(["key"], "position", request.param)
        )
    else:
        broadcast_limit = 1024 if request.param == "hot keys" else 0
        with setting(ordered.HOT_KEY_ROWS_SETTING, 10), setting(
            BROADCAST_LIMIT_SETTING, broadcast_limit
        ):
            yield partial(ordered.in_key_order, df.union(df), "key", "position")


def test_scan_matches_python_reference(sequences, in_order):
    expected = []
    for key, rows in itertools.groupby(sequences, lambda row: row[0]):
        _, positions, values, weights = zip(*rows)
        filled = None
        for count, (position, value) in enumerate(zip(positions, values), 1):
            previous = filled
            filled = filled if value is None else value
            expected.append(
                (
                    key,
                    position,
                    previous,
                    filled,
                    sum(weights[:count]),
                    max(weights[:count]),
                    max(weights),
                )
            )
    aggregations = {
        "before": ordered.previous_non_null(F.col("value")),
        "value": ordered.forward_fill(F.col("value")),
        "total": ordered.running_sum(F.col("weight")),
        "record": ordered.running_max(F.col("weight")),
        "peak": ordered.overall_max(F.col("weight")),
    }
    assert (
        to_sorted_rows(
            in_order(partial(ordered.scan, **aggregations)).select(
                "key", "position", *aggregations
            )
        )
        == expected
    )


def test_runs_match_python_reference(sequences, in_order):
    expected = []
    for key, rows in itertools.groupby(sequences, lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(rows, lambda row: row[2])]
        for run, next_run_start in zip(
            runs, [*(run[0][1:3] for run in runs[1:]), (None, None)]
        ):
            expected.append(
                (
                    key,
                    *run[0][1:3],
                    *next_run_start,
                    len(run),
                    max(row[3] for row in run),
                )
            )
    actual_df = in_order(
        partial(
            ordered.runs, same=["value"], boundary=["value"], measures={"weight": F.max}
        )
    )
    columns = (
        "key",
        "position",
        "value",
        "next_position",
        "next_value",
        "length",
        "weight",
    )
    assert to_sorted_rows(actual_df.select(*columns)) == expected


def test_per_step_aggregation_matches_exploded_ranges(spark):
    rng = random.Random(5)
    ranges = [
        (rng.randrange(2), rng.randint(-70, 70), rng.randint(-70, 70), n, n)
        for n in range(400)
    ]
    ranges += [(2, 0, 63, 1, 1), (2, 64, 64, 2, 2), (2, -1, 0, 3, 3)]
    values_by_key_step = {}
    for key, from_step, to_step, value, _ in ranges:
        for step in range(from_step, to_step + 1):
            values_by_key_step.setdefault((key, step), []).append(value)
    ranges_df = table(
        spark,
        struct(key=LONG, from_step=LONG, to_step=LONG, total=LONG, peak=LONG),
        ranges,
    )
    actual_df = intervals.aggregate_per_step(
        ranges_df, ["key"], {"total": F.sum, "peak": F.max}
    )
    assert to_sorted_rows(actual_df) == sorted(
        (*key_step, sum(values), max(values))
        for key_step, values in values_by_key_step.items()
    )


def test_bounding_ranges_include_only_overlapped_slices(spark):
    ranges_df = table(
        spark,
        struct(from_step=LONG, to_step=LONG),
        [(-2, 3), (7, 8), (45, 46), (30, 29)],
    )
    assert to_sorted_rows(intervals.bounding_range_per_slice(ranges_df, [], 10)) == [
        (-1, -2, -1),
        (0, 0, 8),
        (4, 45, 46),
    ]


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(7)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "odd": [rng.lognormvariate(0, 3) for _ in range(3001)],
        "even": [rng.uniform(-1, 1) for _ in range(3000)],
        "split down the middle": [0.0] * 500 + [1e9] * 500,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    df = table(spark, struct(name=TEXT, value=DOUBLE), rows).repartition(9)
    actual = dict(
        to_sorted_rows(summarise_with_median(df, ["name"], "value", accuracy=accuracy))
    )
    assert actual == {
        "none": None,
        **{name: statistics.median(values) for name, values in groups.items()},
    }


def test_top_n_breaks_ties_by_code_point(spark):
    df = table(
        spark,
        struct(label=TEXT, score=LONG),
        [("a", 5), ("𝒜", 5), ("ｚ", 5), ("B", 5), ("top", 9), ("", -1)],
    )
    assert [
        tuple(row) for row in top_n_by_score(df, "label", "score", 4).collect()
    ] == [
        ("top", 9, 1),
        ("B", 5, 2),
        ("a", 5, 3),
        ("ｚ", 5, 4),
    ]


def test_snapshot_diff_distinguishes_null_empty_and_missing(spark):
    schema = struct(id=LONG, text=TEXT)
    old_df = table(spark, schema, [(1, None), (2, None), (3, "a"), (4, None)])
    new_df = table(spark, schema, [(1, None), (2, ""), (3, "A"), (5, None)])
    assert to_sorted_rows(diff_snapshots(old_df, new_df, "id")) == [
        (2, "u", ""),
        (3, "u", "A"),
        (4, "d", None),
        (5, "c", None),
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, setting, limit, join):
    df = spark.range(100).select(
        F.lpad(F.col("id").cast("string"), 500, "0").alias("text")
    )
    with setting(BROADCAST_LIMIT_SETTING, limit):
        matched_df = semi_join_on_keys(df, df.limit(5))
    assert join in get_physical_plan(matched_df)
    assert matched_df.count() == 5
