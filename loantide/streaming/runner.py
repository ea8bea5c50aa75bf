"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loantide.sources.table import KeyedTable, Table
from loantide.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that calls ``write`` with each micro-batch's new or updated rows and an idempotency label.

    A batch replayed after a restart gets the same label, so tables skip writes they have already
    committed. The label includes the query ID, so a stream with a fresh checkpoint is not mistaken for a replay.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write(batch_df, f"{name}-{query_id}-{batch_id}")

    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", warehouse.progress_folder(name))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def start_table_stream(
    warehouse: Warehouse,
    name: str,
    table: Table,
    write: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that calls ``write`` with the rows added by new commits to ``table``, including adopted files.

    The stream reads the commit log, so rows from uncommitted writes are never delivered. After a table
    rewrite all rows are delivered again, so consumers must handle duplicates.
    """

    def write_batch(commits_df: DataFrame, label: str) -> None:
        first_commit, last_commit = commits_df.agg(
            F.min("number"), F.max("number")
        ).first()
        if first_commit is not None:
            write(
                table.added(table.commit(first_commit - 1), table.commit(last_commit)),
                label,
            )

    return start(warehouse, name, table.commits.stream(), write_batch, every)


def start_aggregate_stream(
    warehouse: Warehouse,
    name: str,
    aggregate_df: DataFrame,
    table: KeyedTable,
    every: str | None,
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by appending the updated groups."""

    def write_batch(updated_df: DataFrame, label: str) -> None:
        # Omit the label: a replayed batch must run again for Spark to commit its state, and
        # upserting the same groups twice is idempotent.
        table.append(updated_df)

    return start(warehouse, name, aggregate_df, write_batch, every)
