"""Classify repairs of rejected messages and compute the effects of replaying them.

A repair reuses the original message's offset, so it never overrides a later change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loantide.operators.combine import full_outer_join_as_structs, union_by_name
from loantide.operators.lookup import semi_join_on_ids, semi_join_on_keys
from loantide.operators.ranking import first_per_key
from loantide.plans.messages import ACCEPTED, MESSAGE_KEY, TOMBSTONE, classify_messages
from loantide.plans.raw_log import VERSION_COLUMNS, get_latest_versions, newest_first
from loantide.schemas import BUSINESS_COLUMNS, MESSAGE_REPAIRS
from loantide.session import checkpoint_rows


def classify_repairs(
    repairs_df: DataFrame, topic_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Deduplicate repairs and classify them like messages. Only those to be written to the log are 'accepted'.

    Additional outcomes are 'superseded' by a later repair, 'not_rejected' if the topic has a valid message or
    tombstone at the same partition and offset, and 'already_landed'. The original may no longer be in the topic.
    """
    join_keys = list(MESSAGE_KEY)
    latest_repairs_df = repairs_df.groupBy(*join_keys).agg(
        F.max("repair_id").alias("last_repair")
    )
    parsed_df = checkpoint_rows(
        classify_messages(repairs_df.distinct().join(latest_repairs_df, join_keys))
    )
    originals_df = classify_messages(
        semi_join_on_keys(topic_df, parsed_df.select(*join_keys).distinct())
    )
    valid_df = originals_df.filter(F.col("outcome").isin(ACCEPTED, TOMBSTONE)).select(
        *join_keys, F.lit(True).alias("sound")
    )
    classified_df = parsed_df.withColumn("id", F.col("landed.id"))
    # Versions loaded from files have no topic partition, so they match any partition.
    versions_df = (
        semi_join_on_ids(log_df, classified_df.select("id").distinct())
        .groupBy("id", F.col("_version").alias("message_offset"))
        .agg(
            F.bool_or(F.isnull("topic_partition")).alias("loaded"),
            F.collect_set("topic_partition").alias("seen_in"),
        )
    )
    outcome = (
        F.when(F.col("repair_id") < F.col("last_repair"), "superseded")
        .when(F.col("outcome") != ACCEPTED, F.col("outcome"))
        .when(F.col("sound"), "not_rejected")
        .when(
            F.col("loaded") | F.array_contains("seen_in", F.col("topic_partition")),
            "already_landed",
        )
        .otherwise(ACCEPTED)
    )
    return (
        classified_df.join(valid_df.distinct(), join_keys, "left")
        .join(versions_df, ["id", "message_offset"], "left")
        .select(*MESSAGE_REPAIRS.names, outcome.alias("outcome"), "landed")
    )


def get_unresolved_rejects(
    rejects_df: DataFrame, classified_repairs_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return rejects with no matching accepted repair or log version, plus repairs that were not accepted."""
    is_accepted = F.col("outcome") == ACCEPTED
    accepted_keys_df = union_by_name(
        classified_repairs_df.filter(is_accepted),
        log_df.withColumnRenamed("_version", "message_offset"),
    ).select(*MESSAGE_KEY)
    resolved_keys_df = semi_join_on_keys(
        accepted_keys_df, rejects_df.select(*MESSAGE_KEY)
    )
    unapplied_repairs_df = (
        classified_repairs_df.filter(~is_accepted)
        .drop("landed")
        .withColumnRenamed("outcome", "reason")
    )
    return union_by_name(
        rejects_df.distinct().join(resolved_keys_df, list(MESSAGE_KEY), "left_anti"),
        unapplied_repairs_df,
    )


def compute_replay_effects(replayed_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return each replayed loan's latest version before and after the replay, and the resulting ``effect``.

    ``log_df`` is the post-replay log, with replayed versions flagged by ``is_new``. It is read once for both states.
    """
    counts_df = checkpoint_rows(
        replayed_df.groupBy("id").agg(F.count("*").alias("replayed"))
    )
    versions_df = semi_join_on_ids(log_df, counts_df.select("id")).select(
        *VERSION_COLUMNS, *BUSINESS_COLUMNS, "is_new"
    )
    after_df = checkpoint_rows(
        first_per_key(versions_df, ["id", "is_new"], newest_first())
    )
    before_df = after_df.filter(~F.col("is_new"))

    def get_latest_state(candidates_df: DataFrame) -> DataFrame:
        state = F.when(F.col("is_deleted") == 0, F.struct(*BUSINESS_COLUMNS)).alias(
            "state"
        )
        return get_latest_versions(candidates_df).select("id", "_version", state)

    old_state = F.col("before.state")
    new_state = F.col("after.state")
    effect = (
        F.when(old_state.eqNullSafe(new_state), "unchanged")
        .when(old_state.isNull(), "created")
        .when(new_state.isNull(), "deleted")
        .otherwise("updated")
    )
    return counts_df.join(
        full_outer_join_as_structs(
            "id", before=get_latest_state(before_df), after=get_latest_state(after_df)
        ),
        "id",
    ).select(
        "id",
        "replayed",
        F.col("before._version").alias("version_before"),
        F.col("after._version").alias("version_after"),
        effect.alias("effect"),
    )
