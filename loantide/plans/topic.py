"""Health checks for the change topic: completeness, throughput and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loantide.functions.documents import (
    parse_json_object,
    json_type,
    string_map_literal,
)
from loantide.functions.numbers import floor_div
from loantide.functions.times import MINUTE, trailing_window_steps
from loantide.plans.messages import ACCEPTED, MESSAGE_KEY, TOMBSTONE, classify_messages

# Expected fields of a change message and their JSON types.
EXPECTED_FIELDS = {
    "id": "number",
    "name": "string",
    "status": "string",
    "funded_amount": "number",
    "loan_amount": "number",
    "activity": "string",
    "sector": "string",
    "country": "string",
    "town": "string",
    "posted_date": "number",
    "ingested_at": "number",
    "updated_at": "number",
    "__op": "string",
    "__ts_ms": "number",
    "__deleted": "string",
}


def audit_partitions(messages_df: DataFrame, width: int = 1024) -> DataFrame:
    """Report message, duplicate and tombstone counts and offset gaps per topic partition.

    Aggregates in stages so that no task sorts a whole partition: first into buckets of ``width``
    offsets, then into buckets ``width`` times larger, and finally by partition.
    """
    offset = F.col("message_offset")
    buckets_df = messages_df.groupBy(*MESSAGE_KEY).agg(
        F.lit(1).alias("messages"),
        (F.count("*") - 1).alias("repeats"),
        F.max(F.col("message_value").isNull().cast("int")).alias("tombstones"),
        offset.alias("first_offset"),
        offset.alias("last_offset"),
        F.lit(0).alias("largest_gap"),
        F.max("message_ts").alias("newest_message"),
        offset.alias("stretch"),
    )
    for group_keys in (
        ["topic_partition", "stretch"],
        ["topic_partition", "stretch"],
        ["topic_partition"],
    ):
        prev_offset = F.lag("last_offset").over(
            Window.partitionBy(*group_keys).orderBy("first_offset")
        )
        first_offset = F.min("first_offset")
        last_offset = F.max("last_offset")
        buckets_df = (
            buckets_df.withColumn("stretch", floor_div(F.col("stretch"), width))
            .withColumn(
                "largest_gap",
                F.greatest("largest_gap", F.col("first_offset") - prev_offset - 1),
            )
            .groupBy(*group_keys)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("messages", "repeats", "tombstones")
                ),
                first_offset.alias("first_offset"),
                last_offset.alias("last_offset"),
                (last_offset - first_offset + 1 - F.sum("messages")).alias(
                    "missing_offsets"
                ),
                *(
                    F.max(name).alias(name)
                    for name in ("largest_gap", "newest_message")
                ),
            )
        )
    return buckets_df


def audit_keys(messages_df: DataFrame) -> DataFrame:
    """Audit accepted messages' keys and find the loan with the most messages per partition (lowest id breaks ties).

    Offsets only order a loan's changes if its key routes them all to one partition. Missing or
    mismatched keys put that guarantee at risk; ``split_loans`` counts loans that already span partitions.
    """
    key_id = F.from_json("message_key", "id bigint")["id"]
    loan_id = F.col("landed.id")
    count_exprs = {
        "messages": F.count("*"),
        "without_key": F.count_if(F.col("wrong_key").isNull()),
        "with_wrong_key": F.count_if("wrong_key"),
    }
    return (
        classify_messages(messages_df)
        .filter(F.col("outcome") == ACCEPTED)
        .select(*MESSAGE_KEY, loan_id, (key_id != loan_id).alias("wrong_key"))
        .distinct()
        .groupBy("id", "topic_partition")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        .withColumn("is_split", F.count("*").over(Window.partitionBy("id")) > 1)
        .groupBy("topic_partition")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.count("*").alias("loans"),
            F.count_if("is_split").alias("split_loans"),
            F.min_by("id", F.struct(-F.col("messages"), "id")).alias("busiest_loan"),
            F.max("messages").alias("busiest_loan_messages"),
        )
    )


def extract_message_metadata(messages_df: DataFrame) -> DataFrame:
    """Return each message's partition, offset, timestamp, outcome and size. Supports streaming DataFrames."""
    size_bytes = F.zeroifnull(F.octet_length("message_value")).alias("bytes")
    return classify_messages(messages_df).select(
        *MESSAGE_KEY, "message_ts", "outcome", size_bytes
    )


def compute_throughput(metadata_df: DataFrame, window_minutes: int) -> DataFrame:
    """Count distinct messages by outcome and sum their bytes over a trailing window ending at each ``step``."""
    outcome = F.col("outcome")
    accepted_count = F.count_if(outcome == ACCEPTED)
    return (
        metadata_df.distinct()
        .withColumn(
            "step",
            F.explode(trailing_window_steps("message_ts", window_minutes * MINUTE)),
        )
        .groupBy("step")
        .agg(
            accepted_count.alias("landed"),
            F.count_if(outcome == TOMBSTONE).alias("tombstones"),
            F.count_if(~outcome.isin(ACCEPTED, TOMBSTONE)).alias("rejected"),
            F.sum("bytes").alias("value_bytes"),
            (accepted_count / (window_minutes * MINUTE)).alias("rows_per_second"),
        )
    )


def with_json_fields(messages_df: DataFrame) -> DataFrame:
    """Add ``fields``, a map of the top-level JSON fields, or null if the value is not a JSON object."""
    return messages_df.withColumn(
        "fields", parse_json_object("message_value", "map<string, variant>")
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Check each field and JSON type against the expected schema, with message counts and first-seen times."""
    expected_types = string_map_literal(EXPECTED_FIELDS)
    field_name = F.col("field_name")
    actual_type = F.col("json_type")
    validation_status = (
        F.when(expected_types[field_name].isNull(), "unknown")
        .when(actual_type == "missing", "missing")
        .when(
            (actual_type == expected_types[field_name]) | (actual_type == "null"), "ok"
        )
        .otherwise("wrong_type")
    )
    return (
        with_json_fields(messages_df.drop("message_key").distinct())
        .withColumn(
            "field_name",
            F.explode(F.array_union(F.map_keys("fields"), F.map_keys(expected_types))),
        )
        .groupBy(
            field_name,
            F.coalesce(json_type(F.col("fields")[field_name]), F.lit("missing")).alias(
                "json_type"
            ),
        )
        .agg(F.count("*").alias("messages"), F.min("message_ts").alias("first_seen"))
        .select(
            field_name,
            actual_type,
            validation_status.alias("verdict"),
            "messages",
            "first_seen",
        )
    )
