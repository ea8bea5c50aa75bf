"""Tests for publishing changes, landing them in the raw log and maintaining the log."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loantide.jobs import marts, replication, upkeep
from loantide.operators.lookup import BROADCAST_LIMIT_SETTING
from loantide.operators.ordered import HOT_KEY_ROWS_SETTING
from loantide.plans import messages
from loantide.plans.raw_log import live_loans, compute_net_changes, redact_deleted_names
from loantide.plans.reconcile import compute_drift_and_lag, find_row_differences
from loantide.plans.topic import audit_keys, audit_partitions, detect_schema_drift
from loantide.queries.catalog import get_expected_sql
from loantide.queries.replication import (
    decode_changes,
    evolve_log_schema,
    rejected_changes,
)
from loantide.schemas import CHANGE_MESSAGES, MESSAGE_REPAIRS, RAW_LOG, SOURCE_LOANS
from loantide.sources.external import from_kafka_records, read_source_table
from loantide.sources.inputs import read_table, table_path
from loantide.warehouse import Warehouse
from tests.compare import (
    assert_tables_equal,
    get_physical_plan,
    to_sorted_rows,
    run_sql,
    corrupt_files,
)
from tests.rows import (
    EPOCH,
    make_timestamp,
    make_change_payload,
    make_delete_row,
    make_df,
    make_message,
    make_delete_payload,
    make_source_row,
    version,
)


def test_publish_continues_after_max_version_without_rereading_old_files(
    spark, warehouse
):
    def publish(label: str) -> list[tuple]:
        changes_df = make_df(spark, SOURCE_LOANS, make_source_row(1)).withColumn(
            "op", F.lit("u")
        )
        replication.publish(warehouse, changes_df, label)
        return to_sorted_rows(
            warehouse.topic.written_as(label).select(
                "topic_partition", "message_offset"
            )
        )

    replication.create_topic(warehouse, 1)
    warehouse.raw_log.append(make_df(spark, RAW_LOG, version(2, 40)))
    assert publish("first") == [(0, 41)]
    corrupt_files(warehouse.raw_log.path)
    assert publish("second") == [(0, 42)]
    corrupt_files(f"{warehouse.topic.path}/base=0/write=2")
    warehouse.raw_log.append(make_df(spark, RAW_LOG, version(1, 90)))
    assert publish("third") == [(0, 91)]
    with pytest.raises(ValueError):
        replication.create_topic(warehouse, 2)


def test_key_audit_reports_hottest_key_per_partition(spark):
    loan_ids = [9, 9, 4, 4, 1]
    batch = [
        make_message(offset, make_change_payload(n), message_key=f'{{"id":{n}}}')
        for offset, n in enumerate(loan_ids)
    ]
    batch += [
        batch[0],
        make_message(0, make_change_payload(1), topic_partition=1),
        make_message(1, make_change_payload(2), topic_partition=1),
    ]
    batch[-1]["message_key"] = '{"id":3}'
    audit_df = audit_keys(make_df(spark, CHANGE_MESSAGES, *batch))
    assert to_sorted_rows(audit_df) == [
        (0, 5, 0, 0, 3, 1, 4, 2),
        (1, 2, 1, 1, 2, 1, 1, 1),
    ]


def test_schema_drift_distinguishes_null_missing_unknown_and_wrong_type(spark):
    payloads = [
        make_change_payload(1, name=None),
        make_change_payload(2, name=7, extra=True),
        make_delete_payload(3),
        "[]",
    ]
    batch = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    drift_df = detect_schema_drift(
        make_df(spark, CHANGE_MESSAGES, *batch, batch[0])
    ).filter("field_name IN ('id', 'name', 'extra')")
    assert to_sorted_rows(drift_df) == [
        ("extra", "boolean", "unknown", 1, make_timestamp(1)),
        ("id", "number", "ok", 3, make_timestamp(0)),
        ("name", "missing", "missing", 1, make_timestamp(2)),
        ("name", "null", "ok", 1, make_timestamp(0)),
        ("name", "number", "wrong_type", 1, make_timestamp(1)),
    ]


def test_partition_audit_finds_gaps_across_offset_ranges(spark, awkward_tables):
    audit_df = audit_partitions(
        read_table(spark, awkward_tables, "change_messages"), width=3
    )
    assert_tables_equal(
        audit_df, run_sql(get_expected_sql("topic_audit"), awkward_tables)
    )


def test_payload_timestamps_are_floored_to_seconds_at_any_magnitude(spark):
    epoch_micros = [1786453340999999, None, -1, -(2**63), 2**63 - 1]
    batch_df = make_df(
        spark,
        CHANGE_MESSAGES,
        *(
            make_message(n, make_change_payload(n, posted_date=micros))
            for n, micros in enumerate(epoch_micros)
        ),
    )
    accepted_df = messages.get_accepted_changes(
        messages.classify_messages(batch_df)
    ).select("id", F.unix_seconds("posted_date"))
    assert to_sorted_rows(accepted_df) == list(
        enumerate([1786453340, 0, -1, -9223372036854, 9223372036854])
    )


def first_offsets(spark, warehouse) -> list[int]:
    replication.publish(
        warehouse,
        make_df(spark, SOURCE_LOANS, make_source_row(1)).withColumn("op", F.lit("u")),
        "first",
    )
    return warehouse.topic.commit().notes["first_offsets"]


@pytest.mark.parametrize("copies", [0, 2])
def test_first_publish_skips_log_files_covered_by_latest_versions(
    spark, warehouse, tmp_path, copies
):
    initial_rows = [
        version(1, 5),
        make_delete_row(1, 40),
        version(None, 70),
        version(2, None),
        version(2, 9, status=None),
    ] * copies
    untracked_warehouse = Warehouse(spark, tmp_path / "untracked")
    untracked_warehouse.raw_log.append(
        make_df(spark, RAW_LOG, *initial_rows, version(3, 20))
    )
    warehouse.raw_log.append(make_df(spark, RAW_LOG, *initial_rows))
    marts.update_latest_versions(warehouse)
    corrupt_files(warehouse.raw_log.path)
    warehouse.raw_log.append(make_df(spark, RAW_LOG, version(3, 20)))
    offsets = first_offsets(spark, warehouse)
    assert offsets == first_offsets(spark, untracked_warehouse) and max(offsets) == (
        71 if copies else 21
    )


def test_first_publish_rescans_log_rewritten_after_latest_versions_update(
    spark, warehouse
):
    warehouse.raw_log.append(make_df(spark, RAW_LOG, version(1, 50)))
    marts.update_latest_versions(warehouse)
    warehouse.raw_log.replace(make_df(spark, RAW_LOG, version(1, 7)))
    assert max(first_offsets(spark, warehouse)) == 8


def test_net_changes_ignore_stale_and_duplicate_versions(spark):
    existing_df = make_df(
        spark,
        RAW_LOG,
        version(1, 5),
        version(2, 5),
        version(3, 4),
        version(3, 5),
        version(4, 5),
    )
    incoming_rows = [version(1, 4), version(2, 5), version(3, 6), make_delete_row(3, 7)]
    incoming_rows += [version(4, 5, topic_partition=0), version(5, 1)]
    result_df = compute_net_changes(
        existing_df, make_df(spark, RAW_LOG, *incoming_rows)
    ).select("id", "sign", "_version")
    assert to_sorted_rows(result_df) == [
        (3, -1, 5),
        (3, 1, 7),
        (4, -1, 5),
        (4, 1, 5),
        (5, 1, 1),
    ]


def test_deleted_loan_stays_deleted_after_compaction(spark, warehouse):
    raw_log = warehouse.raw_log
    raw_log.append(
        make_df(
            spark,
            RAW_LOG,
            version(1, 1),
            make_delete_row(1, 2),
            make_delete_row(2, 1),
            version(2, 2),
        )
    )
    upkeep.compact(warehouse)
    assert to_sorted_rows(raw_log.read().select("id", "_version", "posted_ym")) == [
        (1, 2, 197001),
        (2, 2, 202606),
    ]
    raw_log.append(make_df(spark, RAW_LOG, version(1, 1)))
    assert to_sorted_rows(live_loans(raw_log.read()).select("id")) == [(2,)]


def test_version_expiry_preserves_live_loans_and_is_idempotent(
    warehouse, awkward_tables
):
    raw_log = warehouse.raw_log
    cutoff = datetime(2026, 6, 2)
    raw_log.adopt(table_path(awkward_tables, "loan_versions"))
    before_df = raw_log.read()
    upkeep.expire_superseded_versions(warehouse, cutoff)
    first_run_df = raw_log.read()
    upkeep.expire_superseded_versions(warehouse, cutoff)
    assert first_run_df.count() < before_df.distinct().count()
    assert_tables_equal(live_loans(first_run_df), live_loans(before_df))
    assert_tables_equal(raw_log.read(), first_run_df)


def test_raw_log_repair_is_idempotent(warehouse, awkward_tables):
    warehouse.source.adopt(table_path(awkward_tables, "source_loans"))
    warehouse.raw_log.adopt(table_path(awkward_tables, "loan_versions"))
    assert to_sorted_rows(
        upkeep.repair_raw_log(warehouse).select("_op").distinct()
    ) == [("c",), ("d",), ("u",)]
    assert upkeep.repair_raw_log(warehouse).isEmpty()


def test_replay_scans_log_once_for_before_and_after_states(
    spark, warehouse, monkeypatch
):
    topic_df = make_df(spark, CHANGE_MESSAGES)
    repairs_df = make_df(
        spark, MESSAGE_REPAIRS, make_message(9, make_delete_payload(1), repair_id=1)
    )
    warehouse.raw_log.append(make_df(spark, RAW_LOG, version(1, 5)))
    plans = []
    original_checkpoint = type(topic_df).checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(topic_df), "checkpoint", record_plan_and_checkpoint)
    effects_df = replication.replay_rejected_messages(
        warehouse, repairs_df, topic_df, "repairs"
    )
    plans.append(get_physical_plan(effects_df))
    assert len(re.findall(r"FileScan parquet \[id#\w+,name#", "".join(plans))) == 1
    assert to_sorted_rows(effects_df) == [(1, 1, 5, 9, "deleted")]


def test_replay_report_handles_invalid_rows_and_ignores_later_appends(spark, warehouse):
    # Synthetic rows that would not occur in a valid log or repairs table.
    log_rows = [
        version(None, 1),
        version(1, None),
        version(2, 1, name=None),
        version(3, 1, is_deleted=None),
    ]
    log_rows += [
        version(4, 8, topic_partition=1, status="funded"),
        version(5, 1),
        make_delete_row(5, 20),
    ]
    offset_payloads = [
        (5, make_change_payload(1)),
        (6, make_change_payload(2)),
        (7, make_change_payload(3)),
        (8, make_change_payload(4)),
        (9, make_change_payload(5)),
        (10, make_change_payload(5)),
    ]
    offset_payloads += [
        (11, None),
        (12, make_change_payload(None)),
        (None, make_change_payload(6)),
    ]
    repair_rows = (
        make_message(0, payload, message_offset=offset, repair_id=n)
        for n, (offset, payload) in enumerate(offset_payloads)
    )
    topic_df = make_df(spark, CHANGE_MESSAGES)
    repairs_df = make_df(spark, MESSAGE_REPAIRS, *repair_rows)
    assert replication.replay_rejected_messages(
        warehouse, make_df(spark, MESSAGE_REPAIRS), topic_df, "none"
    ).isEmpty()
    warehouse.raw_log.append(make_df(spark, RAW_LOG, *log_rows * 2))
    for _ in range(2):
        assert to_sorted_rows(
            replication.replay_rejected_messages(
                warehouse, repairs_df.union(repairs_df), topic_df, "repairs"
            )
        ) == [
            (1, 1, None, 5, "unchanged"),
            (2, 1, 1, 6, "updated"),
            (3, 1, 1, 7, "created"),
            (4, 1, 8, 8, "unchanged"),
            (5, 2, 20, 20, "unchanged"),
        ]
        warehouse.raw_log.append(make_df(spark, RAW_LOG, make_delete_row(1, 30)))


def test_redaction_splits_only_hot_keys_across_partitions(spark, setting):
    log_rows = [
        version(loan_id, n)
        for loan_id, version_count in ((1, 20), (2, 20), (3, 60))
        for n in range(version_count)
    ]
    with setting(HOT_KEY_ROWS_SETTING, 20), setting(
        "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        redacted_df = redact_deleted_names(make_df(spark, RAW_LOG, *log_rows))
        plan = get_physical_plan(redacted_df)
        loan_partitions = set(
            redacted_df.select("id", F.spark_partition_id()).collect()
        )
    assert sorted(loan_id for loan_id, _ in loan_partitions) == [1, 2, 3, 3, 3]
    assert re.search(
        r"Exchange hashpartitioning\(id#\w+, _version.*\n.*WindowGroupLimit .*Partial",
        plan,
    )


@pytest.mark.parametrize(
    "hot_rows, broadcast_bytes", [(100, 10_000), (4, 10_000), (4, 0)]
)
def test_redaction_keeps_one_copy_of_each_edge_case_version(
    spark, setting, hot_rows, broadcast_bytes
):
    # Synthetic rows that would not occur in a valid log.
    log_rows = [
        version(None, 1),
        make_delete_row(None, 2),
        version(1, None),
        version(1, 1, name=None),
        make_delete_row(1, 2),
    ]
    log_rows += [
        version(1, 1, topic_partition=3),
        version(2, 1),
        version(2, 1, posted_date=None),
    ]
    log_rows += [
        version(3, 1, name=None),
        version(3, 2, is_deleted=None),
        version(4, 1),
        make_delete_row(4, 1),
    ]
    with setting(HOT_KEY_ROWS_SETTING, hot_rows), setting(
        BROADCAST_LIMIT_SETTING, broadcast_bytes
    ):
        assert redact_deleted_names(make_df(spark, RAW_LOG)).isEmpty()
        redacted_df = redact_deleted_names(make_df(spark, RAW_LOG, *log_rows * 2))
    assert redacted_df.columns == RAW_LOG.names
    assert to_sorted_rows(redacted_df.select("id", "_version", "name")) == [
        (None, 1, "Ada"),
        (None, 2, ""),
        (1, None, "Ada"),
        (1, 1, ""),
        (1, 1, ""),
        (1, 2, ""),
        (2, 1, "Ada"),
        (3, 1, None),
        (3, 2, "Ada"),
        (4, 1, ""),
        (4, 1, ""),
    ]


def test_erasure_error_lists_files_it_does_not_own(spark, warehouse, awkward_tables):
    warehouse.raw_log.adopt(table_path(awkward_tables, "loan_versions"))
    warehouse.raw_log.append(make_df(spark, RAW_LOG, version(1, 1)))
    with pytest.raises(
        upkeep.ErasureIncomplete, match="loan_versions.parquet, .*raw_log/base=0$"
    ):
        upkeep.erase_deleted_borrowers(Warehouse(spark, warehouse.root))


def test_drift_and_lag_use_only_live_rows(spark):
    source_df = make_df(spark, SOURCE_LOANS)
    log_rows = [
        version(1, 1, source_updated_at=make_timestamp(99)),
        make_delete_row(1, 2),
        version(2, 1, source_updated_at=make_timestamp(10)),
    ]
    assert to_sorted_rows(
        compute_drift_and_lag(
            source_df, make_df(spark, RAW_LOG, *log_rows), make_timestamp(100)
        )
    ) == [(0, 1, -1, make_timestamp(10), 90)]
    undated_df = make_df(spark, RAW_LOG, version(1, 1, source_updated_at=EPOCH))
    assert to_sorted_rows(
        compute_drift_and_lag(source_df, undated_df, make_timestamp(100))
    ) == [(0, 1, -1, None, None)]


@pytest.fixture
def land_evolving(spark, warehouse):
    def land_batch(label, *id_field_pairs):
        batch_df = make_df(
            spark,
            CHANGE_MESSAGES,
            *(
                make_message(n, make_change_payload(n, **fields))
                for n, fields in id_field_pairs
            ),
        )
        replication.land_with_schemas(warehouse, batch_df.union(batch_df), label)
        return sorted(
            warehouse.raw_log.read()
            .select("id", "schema_version", "added_fields")
            .collect()
        )

    return land_batch


def test_schema_evolution_preserves_compatible_fields_and_rejects_type_changes(
    spark, warehouse, land_evolving
):
    warehouse.raw_log.append(make_df(spark, RAW_LOG, version(0, 0)))
    first_batch = [
        (1, {"risk": None}),
        (2, {"risk": 0.5, "tags": ["a"]}),
        (3, {"risk": "high"}),
        (4, {"name": 4}),
    ]
    edge_case_fields = {
        "__lsn": 2**53 + 1,
        "riskScore": "7",
        "Odd `Name`": {},
        "is_deleted": 1,
    }
    land_evolving(
        "first",
        *first_batch,
        (5, edge_case_fields),
        (7, {"loan_amount": "x", "junk": 1}),
    )
    land_evolving("first", *first_batch)
    assert land_evolving(
        "second", (8, {"vetted": True, "risk": 1}), (9, {"tags": "a", "junk": 1})
    ) == [
        (0, None, None),
        (1, 1, {}),
        (2, 2, {"risk": "0.5", "tags": '["a"]'}),
        (
            5,
            3,
            {
                "__lsn": "9007199254740993",
                "riskScore": '"7"',
                "Odd `Name`": "{}",
                "is_deleted": "1",
            },
        ),
        (8, 4, {"risk": "1", "vetted": "true"}),
    ]
    assert to_sorted_rows(
        warehouse.table(replication.SCHEMA_REGISTRY)
        .read()
        .filter("schema_version IN (2, 4, 5)")
    ) == [
        (2, "risk", "number"),
        (2, "tags", "array"),
        (4, "vetted", "boolean"),
    ]
    assert to_sorted_rows(
        warehouse.rejects.read().select(
            F.get_json_object("message_value", "$.id"), "reason"
        )
    ) == [
        ("3", "type_changed: risk"),
        ("4", "type_changed: name"),
        ("7", "bad_type"),
        ("9", "type_changed: tags"),
    ]


def test_wide_message_does_not_block_later_messages(warehouse, land_evolving):
    land_evolving("junk", (1, {f"field_{n}": n for n in range(600)}))
    wide_row, later_row = land_evolving("later", (2, {"partner_id": 5}))
    assert len(wide_row.added_fields) == 600 and later_row == (
        2,
        3,
        {"partner_id": "5"},
    )
    assert warehouse.raw_log.read().columns == [
        *RAW_LOG.names,
        "schema_version",
        "added_fields",
        "posted_ym",
    ]


def test_maintenance_preserves_added_fields_and_catalog_lists_them(
    warehouse, land_evolving
):
    landed_rows = land_evolving("first", (1, {"risk": 1}), (2, {"risk": 2}))
    upkeep.expire_superseded_versions(warehouse, EPOCH)
    upkeep.compact(warehouse)
    upkeep.erase_deleted_borrowers(warehouse)
    assert land_evolving("first") == landed_rows
    marts.rebuild_marts(warehouse, EPOCH.date())
    marts.publish_catalog(warehouse)
    assert (
        warehouse.column_catalog.read()
        .filter("column_name = 'added_fields'")
        .first()
        .distinct_values
        == 2
    )


def test_duplicate_added_field_keeps_last_value(spark, warehouse):
    replication.land_with_schemas(
        warehouse,
        make_df(spark, CHANGE_MESSAGES, make_message(1, '{"id":1,"a":1,"a":2}')),
        "twice",
    )
    assert warehouse.raw_log.read().first().added_fields == {"a": "2"}


def test_schema_evolution_accounts_for_every_message(spark, sample_tables):
    landed_dfs = (
        read_table(spark, sample_tables, "loan_versions"),
        decode_changes(spark, sample_tables),
    )
    expected_count = sum(
        df.count() for df in (*landed_dfs, rejected_changes(spark, sample_tables))
    )
    report_rows = evolve_log_schema(spark, sample_tables).collect()
    assert sum(row.row_count for row in report_rows) == expected_count
    assert {row.outcome for row in report_rows} == {"landed", "held_back"}


def test_jdbc_read_partitions_by_id_and_casts_to_declared_schema(spark, monkeypatch):
    source_df = make_df(spark, SOURCE_LOANS, make_source_row(3), make_source_row(90))
    partition_args = []

    def fake_jdbc(reader, url, table, *partitioning, properties):
        partition_args.extend(partitioning)
        stored_df = source_df.withColumns(
            {
                "id": F.col("id").cast("int"),
                "updated_at": F.to_timestamp_ntz("updated_at"),
            }
        )
        stored_df.createOrReplaceTempView("stored_loans")
        return spark.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(type(spark.read), "jdbc", fake_jdbc)
    result_df = read_source_table(spark, "jdbc:made-up", "stored_loans", connections=4)
    assert partition_args == ["id", 3, 90, 4] and result_df.schema == SOURCE_LOANS
    assert_tables_equal(result_df, source_df)


def test_kafka_records_are_converted_to_change_messages(spark):
    expected_df = make_df(
        spark,
        CHANGE_MESSAGES,
        make_message(3, make_change_payload(1, name="名前"), message_key='{"id":1}'),
        make_message(4, None),
    )
    kafka_df = expected_df.selectExpr(
        "binary(message_key) AS key",
        "binary(message_value) AS value",
        "'loans' AS topic",
        "topic_partition AS partition",
        "message_offset AS offset",
        "message_ts AS timestamp",
    )
    assert_tables_equal(from_kafka_records(kafka_df), expected_df)
