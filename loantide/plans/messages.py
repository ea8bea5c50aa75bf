"""The wire format of change messages: one flat JSON object per change, with no embedded schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.functions.documents import (
    is_missing_or_null,
    is_integer,
    parse_json_object,
    json_type,
)
from loantide.functions.numbers import indicator
from loantide.functions.times import timestamp_literal
from loantide.operators.combine import union_by_name
from loantide.operators.ordered import Ordering, running_sum, scan
from loantide.plans.raw_log import to_raw_log_columns
from loantide.schemas import (
    AMOUNT_COLUMNS,
    CHANGE_MESSAGES,
    MONEY,
    RAW_LOG,
    SOURCE_LOANS,
    TEXT_COLUMNS,
    TIME,
)

MESSAGE_KEY = ("topic_partition", "message_offset")
ACCEPTED = "accepted"
TOMBSTONE = "tombstone"

# Numbers are read as VARIANT to preserve their JSON type: "7" and 7.5 are not valid ids.
WIRE_SCHEMA = """struct<
    id variant, name string, status string, funded_amount variant, loan_amount variant,
    activity string, sector string, country string, town string, posted_date variant,
    updated_at variant, __op string, __deleted string>"""
_WIRE_TIMESTAMP_COLUMNS = ("posted_date", "updated_at")


def get_topic_partition(loan_id: Column | str, num_partitions: int) -> Column:
    """Return a loan's topic partition. All its changes share that partition, so they are ordered by offset."""
    return F.pmod(F.hash(loan_id), F.lit(num_partitions))


def get_next_offsets(
    topic_df: DataFrame, log_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each partition's next offset, above both its last message offset and its loans' versions."""
    used_offsets_df = union_by_name(
        topic_df.select(*MESSAGE_KEY),
        log_df.select(
            get_topic_partition("id", num_partitions).alias("topic_partition"),
            F.col("_version").alias("message_offset"),
        ),
    )
    return (
        used_offsets_df.filter(F.col("topic_partition").between(0, num_partitions - 1))
        .groupBy("topic_partition")
        .agg((F.max("message_offset") + 1).alias("next_offset"))
    )


def encode_changes(
    changes_df: DataFrame, next_offsets: Sequence[int], captured_at: datetime | None
) -> DataFrame:
    """Encode source rows with an ``op``, one per id, as messages with consecutive offsets.

    A delete is immediately followed by its tombstone, a message with a key and a null value.
    ``next_offsets`` holds the first unused offset of each topic partition.
    """
    is_delete = F.col("op") == "d"
    capture_ts = timestamp_literal(captured_at)
    num_slices = int(changes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered_df = scan(
        changes_df.withColumn(
            "topic_partition", get_topic_partition("id", len(next_offsets))
        ),
        Ordering(
            ["topic_partition"], "id", F.pmod(F.xxhash64("id"), F.lit(num_slices))
        ),
        sent=running_sum(1 + indicator(is_delete)),
    )
    payload = F.struct(
        *(_to_wire_format(column.name, column.dataType) for column in SOURCE_LOANS),
        F.col("op").alias("__op"),
        F.unix_millis(capture_ts).alias("__ts_ms"),
        is_delete.cast("string").alias("__deleted"),
    )
    tombstone = F.col("tombstone")
    base_offset = F.lit(list(next_offsets)).cast("array<long>")[
        F.col("topic_partition")
    ]
    change_offset = base_offset + F.col("sent") - 1 - indicator(is_delete)
    return numbered_df.withColumn(
        "tombstone", F.explode(F.sequence(F.lit(0), indicator(is_delete)))
    ).select(
        (change_offset + tombstone).alias("message_offset"),
        "topic_partition",
        capture_ts.alias("message_ts"),
        F.concat(F.lit('{"id":'), "id", F.lit("}")).alias("message_key"),
        F.when(tombstone == 0, F.to_json(payload, {"ignoreNullFields": "false"})).alias(
            "message_value"
        ),
    )


def _to_wire_format(name: str, data_type) -> Column:
    """Encode decimals as doubles and timestamps as epoch microseconds."""
    if data_type == MONEY:
        return F.col(name).cast("double").alias(name)
    return F.unix_micros(name).alias(name) if data_type == TIME else F.col(name)


def unpack_messages(messages_df: DataFrame) -> DataFrame:
    """Parse well-formed messages into one column per field, exactly as a consumer would see them."""
    wire_types = {MONEY: "double", TIME: "bigint"}
    fields = [
        f"{c.name} {wire_types.get(c.dataType, c.dataType.simpleString())}"
        for c in SOURCE_LOANS[1:]
    ]
    schema = ", ".join([*fields, "__op string", "__ts_ms bigint", "__deleted string"])
    return messages_df.withColumn(
        "change", F.from_json("message_value", schema)
    ).select(
        F.from_json("message_key", "id bigint")["id"].alias("id"),
        F.col("message_value").isNull().alias("is_tombstone"),
        "message_key",
        "message_value",
        "change.*",
    )


def classify_messages(messages_df: DataFrame) -> DataFrame:
    """Add each message's ``outcome`` and, if it is 'accepted', its raw log row as ``landed``.

    The other outcomes are 'tombstone' and three rejection reasons: 'malformed' (not a single JSON
    object), 'no_key' (missing id) and 'bad_type' (wrong type in a numeric field). Supports streaming.
    """
    change = F.col("change")
    has_valid_types = is_integer(change["id"])
    for name in AMOUNT_COLUMNS:
        has_valid_types &= is_missing_or_null(change[name]) | (
            json_type(change[name]) == "number"
        )
    for name in _WIRE_TIMESTAMP_COLUMNS:
        has_valid_types &= is_missing_or_null(change[name]) | is_integer(change[name])
    outcome = (
        F.when(F.col("message_value").isNull(), TOMBSTONE)
        .when(change.isNull(), "malformed")
        .when(is_missing_or_null(change["id"]), "no_key")
        .when(has_valid_types, ACCEPTED)
        .otherwise("bad_type")
    )
    values = {
        **{name: change[name] for name in TEXT_COLUMNS},
        **{name: change[name].try_cast("double") for name in AMOUNT_COLUMNS},
        **{
            name: F.timestamp_micros(change[name].try_cast("long"))
            for name in _WIRE_TIMESTAMP_COLUMNS
        },
    }
    raw_log_row = F.struct(
        change["id"].try_cast("long").alias("id"),
        *to_raw_log_columns(values.__getitem__),
        F.coalesce(change["__op"], F.lit("")).alias("_op"),
        indicator(change["__deleted"] == "true").alias("is_deleted"),
        F.col("message_offset").alias("_version"),
        "message_ts",
        "topic_partition",
    )
    return (
        messages_df.withColumn(
            "change", parse_json_object("message_value", WIRE_SCHEMA)
        )
        .withColumns({"outcome": outcome, "landed": raw_log_row})
        .drop("change")
    )


def get_accepted_changes(classified_df: DataFrame) -> DataFrame:
    """Return the accepted messages as raw log rows, without deduplicating them."""
    return classified_df.filter(F.col("outcome") == ACCEPTED).select(
        *(f"landed.{name}" for name in RAW_LOG.names)
    )


def get_rejected_messages(classified_df: DataFrame) -> DataFrame:
    """Return the distinct rejected messages, unchanged, with the rejection ``reason``."""
    return (
        classified_df.filter(~F.col("outcome").isin(ACCEPTED, TOMBSTONE))
        .select(
            *MESSAGE_KEY, *CHANGE_MESSAGES.names[2:], F.col("outcome").alias("reason")
        )
        .distinct()
    )


def drop_accepted_payloads(
    classified_df: DataFrame, unless: Column | bool = False
) -> DataFrame:
    """Null the raw key and value of accepted messages to reduce cache size, except where ``unless`` is true."""
    keep_payload = (F.col("outcome") != ACCEPTED) | unless
    return classified_df.withColumns(
        {
            name: F.when(keep_payload, F.col(name))
            for name in ("message_key", "message_value")
        }
    )
