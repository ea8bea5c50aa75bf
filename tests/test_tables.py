"""Tests that table writes are atomic and never modify existing files."""

import copy
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loantide.operators.lookup import semi_join_on_ids
from loantide.schemas import LONG, TEXT, struct
from loantide.session import new_scratch_folder, get_shared_folder
from loantide.sources.folder import Folder
from loantide.sources.table import Partitioning
from tests.compare import get_input_folders, get_physical_plan, to_sorted_rows
from tests.rows import make_df, write_parquet_file

SCHEMA = struct(id=LONG, text=TEXT)


@pytest.fixture
def rows(spark):
    return lambda text, *ids: make_df(
        spark, SCHEMA, *({"id": row_id, "text": text} for row_id in ids)
    )


@pytest.fixture
def table(warehouse):
    partitioning = Partitioning("tens", F.floor(F.col("id") / 10).cast("int"))
    return warehouse.table(
        "numbers", schema=SCHEMA, partitioning=partitioning, sort_by=["id"]
    )


def test_table_reads_as_empty_only_if_schema_is_known(warehouse, table, rows):
    assert table.read().columns == ["id", "text", "tens"] and table.read().isEmpty()
    table.replace(rows("none"))
    assert table.exists() and table.read().isEmpty()
    with pytest.raises(LookupError):
        warehouse.table("unknown").read()


def test_label_persists_after_overwrite_and_requires_exact_match(table, rows):
    table.append(rows("a", 1), "day-1")
    table.replace(rows("b", 2))
    assert table.has("day-1") and not table.has("1") and not table.has("day")
    with pytest.raises(ValueError):
        table.append(rows("c", 3), "../*")


def test_overwrite_fails_without_losing_concurrent_append(table, rows, monkeypatch):
    concurrent_writer = copy.copy(table)
    original_write_files = table._write_files

    def write_with_concurrent_append(*args):
        original_write_files(*args)
        concurrent_writer.append(rows("rival", 2))

    monkeypatch.setattr(table, "_write_files", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="Another job"):
        table.replace(rows("rewritten", 1))
    assert to_sorted_rows(table.read()) == [(2, "rival", 0)]


def test_replace_partitions_can_empty_a_partition_and_preserves_others(table, rows):
    table.replace(rows("old", -1, 1, 11, 21))
    table.replace_partitions(rows("new", 2, 22), [0, 1])
    assert to_sorted_rows(table.read()) == [
        (-1, "old", -1),
        (2, "new", 0),
        (21, "old", 2),
    ]
    assert get_input_folders(table.read()) == {
        "tens=-1/write=1",
        "tens=0/write=2",
        "tens=2/write=1",
    }
    assert to_sorted_rows(table.stored(partitions=[0, 1, 7])) == [(2, "new", 0)]


def test_files_are_sorted_and_skewed_partition_is_split(spark, table, setting):
    skewed_df = spark.range(3000, numPartitions=6).select(
        F.when(F.col("id") % 50 == 0, F.col("id") % 30).otherwise(5)
    )
    with setting("spark.sql.adaptive.coalescePartitions.enabled", False):
        table.replace(skewed_df.toDF("id"))
    file_paths = [urlparse(uri).path for uri in table.read().inputFiles()]
    assert sum("tens=0" in path for path in file_paths) > 1
    for ids in (pq.ParquetFile(path).read()["id"].to_pylist() for path in file_paths):
        assert ids == sorted(ids)


def test_commit_file_size_and_path_lookups_stay_small_over_many_appends(
    warehouse, table, rows, monkeypatch
):
    single_row_df = rows("a", 1)
    resolved_names = []
    original_resolve = Folder._resolve
    monkeypatch.setattr(
        Folder,
        "_resolve",
        lambda folder, name: resolved_names.append(name)
        or original_resolve(folder, name),
    )

    def measure_batch_cost(label: str) -> tuple[int, int]:
        resolved_names.clear()
        previous_commit = table.commit()
        table.append(single_row_df, label)
        return len(table.added(previous_commit, table.commit()).inputFiles()), len(
            resolved_names
        )

    table.append(single_row_df, "first")
    baseline_cost = measure_batch_cost("early")
    with monkeypatch.context() as patch:
        patch.setattr(table, "_write_files", lambda df, commit: None)
        for batch_id in range(200):
            table.append(single_row_df, f"batch-{batch_id}")
    assert measure_batch_cost("later") == baseline_cost
    commit_file_sizes = [
        Path(table.path, f"commits/{commit_number}.json").stat().st_size
        for commit_number in (2, 203)
    ]
    assert commit_file_sizes[1] - commit_file_sizes[0] == 2 * (len("203") - len("2"))

    resolved_names.clear()
    reopened_table = warehouse.table("numbers")
    assert (
        reopened_table.commit().number == 203
        and reopened_table.has("batch-7")
        and len(resolved_names) < 25
    )


def test_table_instance_deletes_only_replaced_folders_it_created(warehouse, rows):
    warehouse.table("shared").append(rows("earlier run", 1))
    table = warehouse.table("shared")
    table.append(rows("same folder", 2))
    for text in ("own", "current"):
        table.replace(rows(text, 3))
    assert table.replaced_folders() == [f"{table.path}/base=0", f"{table.path}/base=3"]
    table.discard_own_replaced()
    assert table.replaced_folders() == [f"{table.path}/base=0"] and to_sorted_rows(
        table.read()
    ) == [(3, "current")]


def test_append_can_add_a_column(table, rows):
    table.append(rows("a", 1))
    table.append(rows("b", 2).withColumn("extra", F.lit(True)).drop("text"))
    assert to_sorted_rows(table.read()) == [(1, "a", None, 0), (2, None, True, 0)]


def test_external_files_are_read_in_place_and_never_modified(tmp_path, table, rows):
    external_path = Path(
        write_parquet_file(
            tmp_path / "outside.parquet", SCHEMA, [{"id": 11, "text": "adopted"}]
        )
    )
    original_bytes = external_path.read_bytes()
    table.adopt(str(external_path))
    table.append(rows("own", 1))
    table.adopt(str(external_path))
    assert to_sorted_rows(table.read()) == [(1, "own", 0), (11, "adopted", 1)]
    with pytest.raises(ValueError):
        table.adopt(str(tmp_path / "other.parquet"))
    table.replace(rows("new", 2))
    assert (
        to_sorted_rows(table.read()) == [(2, "new", 0)]
        and external_path.read_bytes() == original_bytes
    )


def test_pending_labels_are_returned_in_commit_order(warehouse, table, rows):
    downstream_table = warehouse.table("follower")
    for label in "cab":
        table.append(rows(label, 1), label)
    downstream_table.append(rows("c", 1), "c")
    assert downstream_table.labels_pending_from(table) == ["a", "b"]


def test_keyed_table_returns_latest_row_per_key_before_and_after_compaction(
    warehouse, rows
):
    table = warehouse.keyed_table("keyed", ["id"], removed=F.col("text") == "gone")
    expected = {}
    for text, ids in [
        ("a", range(4)),
        ("b", [1, -1]),
        ("gone", [0, 1]),
        ("c", [1]),
        ("d", [-1, 2]),
    ]:
        table.append(rows(text, *ids))
        expected.update(dict.fromkeys(ids, text))
        assert to_sorted_rows(table.read()) == sorted(
            row for row in expected.items() if row[1] != "gone"
        )
    assert to_sorted_rows(table.read(ids=rows("", 0, 1, 9).select("id"))) == [(1, "c")]
    before_df = table.read()
    table.compact()
    assert to_sorted_rows(table.stored()) == sorted(
        expected.items()
    ) and to_sorted_rows(table.read()) == to_sorted_rows(before_df)
    assert "Exchange" not in get_physical_plan(table.read())


def test_semi_join_pushes_id_ranges_down_to_scan(table, rows, setting):
    table.append(rows("a", -(2**33), 5, 6, 7, 1000, 2**33))
    with setting("spark.sql.maxMetadataStringLength", 10_000):
        result_df = semi_join_on_ids(
            table.read(), rows("", 5, 7, 2**33, None).select("id")
        )
        assert (
            "And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,7))"
            in get_physical_plan(result_df)
        )
    assert to_sorted_rows(result_df.select("id")) == [(5,), (7,), (2**33,)]
    assert semi_join_on_ids(table.read(), rows("").select("id")).isEmpty()
    assert semi_join_on_ids(
        table.read(), rows("", -(2**63), 2**63 - 1).select("id")
    ).isEmpty()


def make_fake_session(master: str, **settings):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_folder(cluster_session).startswith("hdfs:///shared/loantide-")
    assert new_scratch_folder(cluster_session) != new_scratch_folder(cluster_session)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master))
