"""Schema evolution for change messages.

Version 1 is the schema the landing job expects. Adding an optional field with any name is a
compatible change: the field is registered with its first observed type, and its value is stored as
JSON text in the raw log's ``added_fields`` map. The log therefore never gains columns, and numeric
precision is preserved. Omitting a field is also compatible. Changing a registered field's type is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loantide.functions.documents import json_type, string_map_literal
from loantide.functions.times import step_floor
from loantide.operators.combine import union_by_name
from loantide.operators.lookup import create_literal_df, materialise_join_side
from loantide.operators.ordered import Ordering, running_sum, scan
from loantide.plans.messages import ACCEPTED, MESSAGE_KEY
from loantide.plans.topic import EXPECTED_FIELDS, with_json_fields
from loantide.schemas import INT, TEXT, struct
from loantide.session import checkpoint_rows

# A registered field belongs to its schema version and to all later ones.
REGISTRY_SCHEMA = struct(schema_version=INT, field_name=TEXT, json_type=TEXT)


def create_initial_registry(spark: SparkSession) -> DataFrame:
    """Create a schema registry containing only the version 1 fields."""
    return create_literal_df(
        spark,
        [
            dict(zip(REGISTRY_SCHEMA.names, (1, *field)))
            for field in EXPECTED_FIELDS.items()
        ],
        REGISTRY_SCHEMA,
    )


def with_schema_deviations(messages: DataFrame) -> DataFrame:
    """Add ``deviations``: the name, JSON type and JSON text of each field that does not match version 1."""

    def is_deviation(entry: Column) -> Column:
        expected_type = string_map_literal(EXPECTED_FIELDS)[entry["key"]]
        return ~F.is_variant_null(entry["value"]) & ~json_type(
            entry["value"]
        ).eqNullSafe(expected_type)

    def to_deviation_struct(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        return F.struct(
            name.alias("field_name"),
            json_type(value).alias("found"),
            F.to_json(value).alias("json"),
        )

    deviations = F.transform(
        F.filter(F.map_entries("fields"), is_deviation), to_deviation_struct
    )
    return (
        with_json_fields(messages).withColumn("deviations", deviations).drop("fields")
    )


def detect_new_fields(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Return new registry rows for the unregistered fields in classified messages' ``deviations``.

    Only otherwise compatible messages are considered. Fields that first appear in the same message
    share a version, and versions are numbered in order of appearance.
    """
    position = F.struct("message_ts", *MESSAGE_KEY)
    compatible_deviations = _detect_schema_deviations(messages, registry).filter(
        F.isnull("changed")
    )
    versions = (
        compatible_deviations.select(position.alias("place"), F.inline("unknown"))
        .groupBy("field_name")
        .agg(F.min(F.struct("place", "found")).alias("first"))
        .groupBy(F.col("first.place").alias("place"))
        .agg(
            F.collect_list(
                F.struct("field_name", F.col("first.found").alias("json_type"))
            ).alias("fields")
        )
    )
    time_ordering = Ordering([], "place", step_floor("place.message_ts"))
    numbered_versions = scan(
        checkpoint_rows(versions), time_ordering, number=running_sum(F.lit(1))
    )
    version = registry.agg(F.max("schema_version")).scalar() + F.col("number")
    return numbered_versions.select(
        version.cast("int").alias("schema_version"), F.inline("fields")
    )


def check_schema_compatibility(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Set a ``type_changed`` outcome on accepted messages that change a registered field's type.

    ``registry`` must already include the rows from ``detect_new_fields``. Also adds
    ``schema_version``, the lowest version that covers each message.
    """
    deviations = materialise_join_side(
        _detect_schema_deviations(messages, registry).drop("message_ts", "unknown")
    )
    return messages.join(deviations, list(MESSAGE_KEY), "left").withColumns(
        {
            "outcome": F.coalesce(
                F.concat(F.lit("type_changed: "), "changed"), "outcome"
            ),
            "schema_version": F.coalesce("schema_version", F.lit(1)),
        }
    )


def get_compatible_changes(checked_messages: DataFrame) -> DataFrame:
    """Return compatible messages as deduplicated raw log rows with ``schema_version`` and ``added_fields``."""
    names = F.col("deviations.field_name")
    values = F.col("deviations.json")
    # A message may contain duplicate field names. Keep the last value, as the rest of the pipeline does.
    unique_names = F.array_distinct(names)
    last_values = F.transform(
        unique_names,
        lambda name: F.reverse(values)[F.array_position(F.reverse(names), name) - 1],
    )
    added_fields = F.map_from_arrays(
        unique_names, F.when(unique_names == names, values).otherwise(last_values)
    )
    changes = (
        checked_messages.filter(F.col("outcome") == ACCEPTED)
        .select("landed.*", "schema_version", "deviations")
        .distinct()
    )
    return changes.withColumn("added_fields", added_fields).drop("deviations")


def build_schema_version_report(
    log: DataFrame, rejects: DataFrame, registry: DataFrame
) -> DataFrame:
    """Report the row count and added fields per schema version, and the rejected message count per reason.

    Rows ingested before schemas were registered count as version 1.
    """
    fields = F.array_sort(F.collect_list(F.concat_ws(" ", "field_name", "json_type")))
    versions = registry.groupBy("schema_version").agg(
        F.array_join(fields, ", ").alias("detail")
    )
    landed_counts = log.groupBy(
        F.coalesce("schema_version", F.lit(1)).alias("schema_version")
    ).count()
    rejected_counts = rejects.groupBy(F.col("reason").alias("detail")).count()
    return union_by_name(
        versions.join(landed_counts, "schema_version", "left").withColumn(
            "outcome", F.lit("landed")
        ),
        rejected_counts.withColumn("outcome", F.lit("held_back")),
    ).select(
        "outcome", "schema_version", "detail", F.zeroifnull("count").alias("row_count")
    )


def _detect_schema_deviations(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare the deviations of accepted messages against the registry.

    Returns one row per deviating message, with a field whose type ``changed`` (if any), the
    ``unknown`` fields, and the highest ``schema_version`` among its registered fields.
    """
    message_cols = [*MESSAGE_KEY, "message_ts"]
    return (
        messages.filter(F.col("outcome") == ACCEPTED)
        .select(*message_cols, F.inline("deviations"))
        .join(registry, "field_name", "left")
        .groupBy(*message_cols)
        .agg(
            F.min(
                F.when(F.col("found") != F.col("json_type"), F.col("field_name"))
            ).alias("changed"),
            F.collect_set(
                F.when(F.isnull("json_type"), F.struct("field_name", "found"))
            ).alias("unknown"),
            F.max("schema_version").alias("schema_version"),
        )
    )
