"""Jobs that consume the stream of change messages."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantide.jobs.replication import land, sifted
from loantide.ml import funding
from loantide.plans.features import build_loan_features
from loantide.plans.messages import get_accepted_changes, classify_messages
from loantide.plans.models import stage_loans
from loantide.plans.raw_log import is_live, get_latest_versions
from loantide.plans.series import with_ticks
from loantide.plans.topic import extract_message_metadata, compute_throughput
from loantide.schemas import RAW_LOG
from loantide.session import cached
from loantide.sources.table import KeyedTable
from loantide.streaming.kept import TimeBucketedTable
from loantide.streaming.runner import start
from loantide.warehouse import Warehouse

OPEN_STATUS = "fundraising"


def land_changes(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append every accepted message to the raw log. The job is stateless; readers deduplicate."""
    return start(
        warehouse,
        "landing",
        messages,
        partial(land, warehouse, keep_repeats=True),
        every,
    )


def track_current_loans(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per loan by bootstrapping from the raw log and upserting newer versions.

    Each batch only appends its own latest versions, without reading stored rows. Versions are merged on read.
    """
    loans_table = _get_current_loans_table(warehouse)
    rejects_table = warehouse.table("current_loans_rejects")
    loans_table.replace(
        get_latest_versions(warehouse.raw_log.read()).select(*RAW_LOG.names), "start"
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with sifted(rejects_table, batch_df, label) as changes_df:
            loans_table.append(get_latest_versions(changes_df), label)

    return start(warehouse, "current_loans", messages, upsert_batch, every)


def read_current_loans(warehouse: Warehouse) -> DataFrame:
    """Read the live loans maintained by :func:`track_current_loans`, in the staging schema plus ``_version``."""
    return stage_loans(_get_current_loans_table(warehouse).read(), "_version")


def score_open_loans(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each fundraising loan's probability of full funding, as predicted by the saved model."""
    model = funding.load(warehouse.funding_model)
    scores_table = _get_scores_table(warehouse)
    probability = model.probability() if model else F.lit(None).cast("double")
    passthrough_cols = ("id", "_version", "topic_partition", "is_open")

    def score_batch(changes_df: DataFrame, label: str) -> None:
        latest_df = get_latest_versions(changes_df).withColumn(
            "is_open", is_live() & (F.col("status") == OPEN_STATUS)
        )
        features_df = build_loan_features(latest_df, date.today(), *passthrough_cols)
        scores_table.append(
            features_df.select(*passthrough_cols, probability.alias("probability")),
            label,
        )

    return start(
        warehouse,
        "scores",
        get_accepted_changes(classify_messages(messages)),
        score_batch,
        every,
    )


def read_scores(warehouse: Warehouse) -> DataFrame:
    """Read the scores maintained by :func:`score_open_loans`."""
    return (
        _get_scores_table(warehouse)
        .read()
        .select(F.col("id").alias("loan_id"), "_version", "probability")
    )


def track_throughput(
    warehouse: Warehouse,
    messages: DataFrame,
    every: str | None = None,
    minutes: int = 5,
) -> StreamingQuery:
    """Maintain per-minute counts of rows landed, rejects and bytes received over a trailing ``minutes`` window."""
    history_table = TimeBucketedTable(
        warehouse, "throughput_receipts", "message_ts", hours=6
    )
    throughput_table = _get_throughput_table(warehouse)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            history_table.add(batch_df, label)
            affected_ranges_df = history_table.ranges_of(batch_df).withColumn(
                "to_step", F.col("to_step") + (minutes - 1)
            )
            steps_df = affected_ranges_df.select(
                F.explode(F.sequence("from_step", "to_step")).alias("step")
            )
            recomputed_df = compute_throughput(
                history_table.within(affected_ranges_df, minutes - 1), minutes
            )
            throughput_table.append(
                with_ticks(recomputed_df.join(steps_df, "step", "left_semi")), label
            )

    return start(
        warehouse, "throughput", extract_message_metadata(messages), write_batch, every
    )


def read_throughput(warehouse: Warehouse) -> DataFrame:
    """Read the windowed counts maintained by :func:`track_throughput`."""
    return _get_throughput_table(warehouse).read()


def keyed_tables(warehouse: Warehouse) -> list[KeyedTable]:
    """Return the tables written by these jobs that benefit from compaction."""
    return [
        _get_current_loans_table(warehouse),
        _get_scores_table(warehouse),
        _get_throughput_table(warehouse),
    ]


def _get_current_loans_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.loan_table("current_loans")


def _get_scores_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.loan_table("scores", removed=~F.col("is_open"))


def _get_throughput_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table("throughput", ["tick"])
