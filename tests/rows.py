"""Builders for test input rows. All names, locations and amounts are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loantide.operators.lookup import create_literal_df
from tests.compare import strip_timezones

EPOCH = datetime(1970, 1, 1)
START_TIME = datetime(2026, 6, 1)

_DEFAULT_TEXT_FIELDS = {
    "name": "Ada",
    "status": "fundraising",
    "activity": "Goats",
    "sector": "Agriculture",
}
_DEFAULT_LOCATION = {"country": "Kenya", "town": "Hillside"}


def make_timestamp(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def record(loan_id, **overrides) -> dict:
    amounts = {"funded_amount": 50, "loan_amount": 100}
    return {
        "id": loan_id,
        **_DEFAULT_TEXT_FIELDS,
        **amounts,
        "location": _DEFAULT_LOCATION,
        "posted_date": "2026-06-01T00:00:00Z",
        **overrides,
    }


def make_api_response(page: int, loans: list | None, **overrides) -> dict:
    body = json.dumps({"loans": loans})
    return {
        "run_id": 1,
        "page": page,
        "attempt": 1,
        "fetched_at": make_timestamp(page),
        "http_status": 200,
        "body": body,
        **overrides,
    }


def make_source_row(loan_id: int, **overrides) -> dict:
    amounts = {"funded_amount": Decimal(50), "loan_amount": Decimal(100)}
    timestamps = dict.fromkeys(("posted_date", "ingested_at", "updated_at"), START_TIME)
    return {
        "id": loan_id,
        **_DEFAULT_TEXT_FIELDS,
        **_DEFAULT_LOCATION,
        **amounts,
        **timestamps,
        **overrides,
    }


def make_change_payload(loan_id, **overrides) -> str:
    timestamps = dict.fromkeys(
        ("posted_date", "updated_at"), to_epoch_micros(START_TIME)
    )
    cdc_fields = {"__op": "u", "__deleted": "false"}
    amounts = {"funded_amount": 50.0, "loan_amount": 100.0}
    return json.dumps(
        {
            "id": loan_id,
            **_DEFAULT_TEXT_FIELDS,
            **_DEFAULT_LOCATION,
            **amounts,
            **timestamps,
            **cdc_fields,
            **overrides,
        },
        ensure_ascii=False,
    )


def make_delete_payload(loan_id: int) -> str:
    return json.dumps({"id": loan_id, "__op": "d", "__deleted": "true"})


def make_message(offset: int, value: str | None, **overrides) -> dict:
    return {
        "message_offset": offset,
        "topic_partition": 0,
        "message_ts": make_timestamp(offset),
        "message_value": value,
        **overrides,
    }


def version(loan_id: int, number: int, **overrides) -> dict:
    amounts = {"funded_amount": 50.0, "loan_amount": 100.0}
    timestamps = dict.fromkeys(
        ("posted_date", "source_updated_at", "message_ts"), START_TIME
    )
    cdc_fields = {"_op": "u", "is_deleted": 0, "_version": number}
    return {
        "id": loan_id,
        **_DEFAULT_TEXT_FIELDS,
        **_DEFAULT_LOCATION,
        **amounts,
        **timestamps,
        **cdc_fields,
        **overrides,
    }


def make_delete_row(loan_id: int, number: int, **overrides) -> dict:
    empty_fields = {
        **dict.fromkeys((*_DEFAULT_TEXT_FIELDS, *_DEFAULT_LOCATION), ""),
        "funded_amount": 0.0,
        "loan_amount": 0.0,
    }
    delete_fields = {
        "posted_date": EPOCH,
        "source_updated_at": EPOCH,
        "_op": "d",
        "is_deleted": 1,
    }
    return version(loan_id, number, **empty_fields, **delete_fields, **overrides)


def status(connector_state: str | None = "RUNNING", tasks=("RUNNING",)) -> str:
    return json.dumps(
        {
            "connector": {"state": connector_state},
            "tasks": [{"state": state} for state in tasks],
        }
    )


def make_poll_row(seconds: float, **overrides) -> dict:
    probe_fields = {
        "source_count": 10,
        "target_count": 10,
        "max_updated_at": make_timestamp(seconds),
        "lag_probe_ok": True,
    }
    connector_fields = {"connector": "feed", "status_json": status()}
    return {
        "deployment_id": 1,
        "polled_at": make_timestamp(seconds),
        **probe_fields,
        **connector_fields,
        **overrides,
    }


def sample(metric: str, seconds: float, value: float | None, **overrides) -> dict:
    return {
        "deployment_id": 1,
        "metric": metric,
        "labels": "",
        "ts": make_timestamp(seconds),
        "value": value,
        **overrides,
    }


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def table(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    return make_df(spark, schema, *(dict(zip(schema.names, row)) for row in rows))


def write_parquet_file(path: Path, schema: StructType, rows: list[dict]) -> str:
    """Write rows to a single Parquet file with timezone-naive timestamps."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        strip_timezones(pa.Table.from_pylist(rows, to_arrow_schema(schema))), path
    )
    return str(path)
