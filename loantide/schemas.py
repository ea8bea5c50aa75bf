"""Explicit schemas for the input tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(15, 2)
TEXT = StringType()
TIME = TimestampType()

# Metadata that tags a column as containing PII.
PII_METADATA = {"contains_pii": True}


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _loan_fields(amount_type: DataType) -> dict[str, DataType]:
    return {
        "name": TEXT,
        "status": TEXT,
        "funded_amount": amount_type,
        "loan_amount": amount_type,
        "activity": TEXT,
        "sector": TEXT,
        "country": TEXT,
        "town": TEXT,
        "posted_date": TIME,
    }


# Loan attributes, excluding the id and audit timestamps.
BUSINESS_COLUMNS = tuple(_loan_fields(MONEY))
AMOUNT_COLUMNS = ("funded_amount", "loan_amount")
TEXT_COLUMNS = ("name", "status", "activity", "sector", "country", "town")

API_PAGES = struct(
    run_id=LONG, page=INT, attempt=INT, fetched_at=TIME, http_status=INT, body=TEXT
)

SOURCE_LOANS = struct(id=LONG, **_loan_fields(MONEY), ingested_at=TIME, updated_at=TIME)

CHANGE_MESSAGES = struct(
    message_offset=LONG,
    topic_partition=INT,
    message_ts=TIME,
    message_key=TEXT,
    message_value=TEXT,
)

REJECTED_MESSAGES = struct(
    topic_partition=INT,
    message_offset=LONG,
    message_ts=TIME,
    message_key=TEXT,
    message_value=TEXT,
    reason=TEXT,
)

MESSAGE_REPAIRS = StructType([*struct(repair_id=LONG), *CHANGE_MESSAGES])

# topic_partition is null for versions that were loaded from files or written by a repair.
RAW_LOG = struct(
    id=LONG,
    **_loan_fields(DOUBLE),
    source_updated_at=TIME,
    _op=TEXT,
    is_deleted=INT,
    _version=LONG,
    message_ts=TIME,
    topic_partition=INT,
)
RAW_LOG["name"].metadata = PII_METADATA

MONITOR_POLLS = struct(
    deployment_id=LONG,
    polled_at=TIME,
    source_count=LONG,
    target_count=LONG,
    max_updated_at=TIME,
    lag_probe_ok=BOOLEAN,
    connector=TEXT,
    status_json=TEXT,
)

METRIC_SAMPLES = struct(
    deployment_id=LONG, metric=TEXT, labels=TEXT, ts=TIME, value=DOUBLE
)

ALERT_RULES = struct(
    rule_uid=TEXT,
    folder=TEXT,
    title=TEXT,
    metric=TEXT,
    reading=TEXT,
    comparison=TEXT,
    threshold=DOUBLE,
    for_seconds=INT,
    no_data_state=TEXT,
    error_state=TEXT,
    severity=TEXT,
)

INPUT_TABLES = {
    "api_pages": API_PAGES,
    "source_loans": SOURCE_LOANS,
    "source_loans_prior": SOURCE_LOANS,
    "change_messages": CHANGE_MESSAGES,
    "message_repairs": MESSAGE_REPAIRS,
    "loan_versions": RAW_LOG,
    "monitor_polls": MONITOR_POLLS,
    "metric_samples": METRIC_SAMPLES,
    "alert_rules": ALERT_RULES,
}
