"""Parquet tables with atomic writes.

Overwriting a Parquet directory in place loses the table if the job fails midway, and a retried append
duplicates rows. To avoid both, rows carry their write ID as a partition column, and a small commit file
records the highest committed write ID. Overwriting a table starts a new ``base`` directory::

    raw_log/base=0/posted_ym=202605/write=1/part-....parquet
    raw_log/base=0/posted_ym=202605/write=2/part-....parquet
    raw_log/commits/2.json

A write may carry a *label* as an idempotency key: it is skipped if that label is already committed,
which makes retries safe. Readers are isolated from writes. A table supports one writer at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loantide.functions.documents import string_map_literal
from loantide.operators.combine import union_by_name
from loantide.operators.lookup import semi_join_on_ids, create_literal_df
from loantide.operators.ranking import first_per_key
from loantide.schemas import INT, struct
from loantide.sources.commits import Commit, Commits
from loantide.sources.folder import Folder

_LANES = 8


@dataclass(frozen=True)
class Partitioning:
    """A non-null integer partition column and the expression that derives it from each row."""

    column: str
    value: Column


class Table:
    """A Parquet table at ``path``. If ``schema`` is given, it reads as empty until the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning
        self.sort_by = sort_by
        self.commits = Commits(spark, path)
        self._folder = Folder(spark, path)
        self._own_writes = set()

    def commit(self, number: int | None = None) -> Commit:
        """Return commit ``number``, or the latest by default. Commit 0 is the table before any write."""
        number = self.commits.newest() if number is None else number
        return (
            self.commits.load(number)
            if number
            else Commit(schema=self.schema.jsonValue() if self.schema else None)
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.commits.newest() > 0

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.commits.labelled(label) is not None

    def labels_pending_from(self, upstream: Table) -> list[str]:
        """Return the labels committed to ``upstream`` after the latest one both tables share, oldest first."""
        labels = filter(
            None,
            (
                upstream.commit(number).label
                for number in range(upstream.commits.newest(), 0, -1)
            ),
        )
        return list(itertools.takewhile(lambda label: not self.has(label), labels))[
            ::-1
        ]

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit``, or the latest commit by default."""
        return self.stored(commit)

    def stored(
        self, commit: Commit | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows as written. If ``partitions`` is given, only those partitions are listed and scanned."""
        return self._numbered(commit or self.commit(), partitions).drop("write")

    def marked(self, commit: Commit) -> DataFrame:
        """Read the stored rows as of ``commit``, with an ``is_new`` flag on the rows that commit wrote."""
        return (
            self._numbered(commit)
            .withColumn("is_new", F.col("write") == commit.write)
            .drop("write")
        )

    def added(self, from_commit: Commit, to_commit: Commit) -> DataFrame:
        """Read the rows appended between two commits without listing older files, or all rows after a rewrite."""
        if not to_commit.extends(from_commit):
            return self.stored(to_commit)
        return self._of_writes(
            to_commit, range(from_commit.write + 1, to_commit.write + 1)
        )

    def written_as(self, label: str | None = None) -> DataFrame:
        """Read the rows of the write with this label, or of the latest write by default."""
        commit = self.commit() if label is None else self.commits.labelled(label)
        if commit is None:
            raise LookupError(f"{self.path} has no write labelled {label!r}")
        return self._of_writes(commit, [commit.write])

    def adopt(self, path: str) -> None:
        """Initialise a new table from existing Parquet files without copying or modifying them."""
        if not self.exists():
            self.commits.publish(replace(self.commit(), number=1, adopted=path))
        elif self.commit(1).adopted != path:
            raise ValueError(f"{self.path} already holds other data")

    def append(self, df: DataFrame, label: str | None = None, **notes) -> None:
        """Append ``df``, merging schemas. Columns missing from existing or new rows read as null."""
        self._write(df, label, notes, replaced=())

    def replace(self, df: DataFrame, label: str | None = None, **notes) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, label, notes, replaced=None)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[int], **notes
    ) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``, emptying any partition that has none."""
        if self.commit().adopted:
            raise ValueError(
                f"{self.path} holds adopted files, which have no partitions to replace"
            )
        self._write(
            df.filter(self.partitioning.value.isin(list(partitions))),
            None,
            notes,
            replaced=partitions,
        )

    def replaced_folders(self) -> list[str]:
        """List the directories that still hold data from before the last overwrite, including adopted files."""
        adopted_path = self.commit(1).adopted if self.commit().base else None
        external_paths = (
            [adopted_path]
            if adopted_path and Folder(self.spark, adopted_path).exists(".")
            else []
        )
        return [
            *external_paths,
            *(f"{self.path}/base={base}" for base, _ in self._replaced_bases()),
        ]

    def discard_own_replaced(self) -> None:
        """Delete the superseded base directories whose files were all written by this instance."""
        for base, next_base in self._replaced_bases():
            if self._own_writes.issuperset(range(max(base, 1), next_base)):
                self._folder.remove(f"base={base}")

    def _replaced_bases(self) -> list[tuple[int, int]]:
        current_base = self.commit().base
        bases = (
            int(path.rpartition("=")[2]) for path in self._folder.matches("base=*")
        )
        return list(
            itertools.pairwise(
                [*sorted(base for base in bases if base < current_base), current_base]
            )
        )

    def _write(
        self,
        df: DataFrame,
        label: str | None,
        notes: Mapping,
        replaced: Collection[int] | None,
    ) -> None:
        """Write and commit ``df``. ``replaced`` lists the partitions to overwrite; None means the whole table."""
        if label is not None and self.has(label):
            return
        previous = self.commit()
        commit = previous.followed_by(self.commits.claim_write(previous), replaced)
        self._own_writes.add(commit.write)
        self._write_files(df, commit)
        schema = StructType.fromJson(commit.schema) if commit.schema else StructType()
        partition_cols = [self.partitioning.column] if self.partitioning else []
        for field in df.schema:
            if field.name not in schema.names + partition_cols:
                schema.add(field.name, field.dataType, metadata=field.metadata)
        self.commits.publish(
            replace(
                commit,
                label=label,
                schema=schema.jsonValue(),
                notes={**previous.notes, **notes},
            )
        )

    def _write_files(self, df: DataFrame, commit: Commit) -> None:
        base_path = f"{self.path}/base={commit.base}"
        if self.partitioning is None:
            sorted_df = df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            sorted_df.write.parquet(f"{base_path}/write={commit.write}")
            return
        partition_col = self.partitioning.column
        # Salt by input task to spread a skewed partition, even if all its rows are identical.
        # Rebalancing then splits large shuffle partitions further and coalesces small ones.
        salted_df = df.withColumns(
            {
                partition_col: self.partitioning.value,
                "_lane": F.spark_partition_id() % _LANES,
            }
        )
        rebalanced_df = (
            salted_df.withColumn("write", F.lit(commit.write))
            .hint("rebalance", partition_col, "_lane")
            .drop("_lane")
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            partition_col, "write", *self.sort_by
        )
        sorted_df.write.partitionBy(partition_col, "write").parquet(
            base_path, mode="append"
        )

    def _numbered(
        self, commit: Commit, partitions: Collection[int] | None = None
    ) -> DataFrame:
        if partitions is None:
            return self._scan(commit, [""])
        partition_col = self.partitioning.column
        df = self._scan(
            commit, [f"/{partition_col}={value}" for value in set(partitions)]
        )
        return df.filter(F.col(partition_col).isin(list(partitions)))

    def _of_writes(self, commit: Commit, write_ids: Sequence[int]) -> DataFrame:
        partition_glob = "/*=*" if self.partitioning else ""
        return self._scan(
            replace(commit, adopted=None),
            [f"{partition_glob}/write={write_id}" for write_id in write_ids],
        ).drop("write")

    def _scan(self, commit: Commit, patterns: Sequence[str]) -> DataFrame:
        """Read the adopted rows and the committed rows under these glob patterns, including the ``write`` column."""
        if commit.schema is None:
            raise LookupError(f"{self.path} has not been written yet")
        schema = StructType.fromJson(commit.schema)
        paths = [
            path
            for pattern in patterns
            for path in self._folder.matches(f"base={commit.base}{pattern}")
        ]
        dfs = [self._scan_paths(commit, paths, schema)] if paths else []
        if commit.adopted:
            dfs.append(
                self._as_stored(
                    self.spark.read.schema(schema)
                    .parquet(commit.adopted)
                    .select(*schema.names)
                )
            )
        return (
            union_by_name(*dfs)
            if dfs
            else self._as_stored(create_literal_df(self.spark, [], schema))
        )

    def _scan_paths(
        self, commit: Commit, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        partition_cols = (
            [self.partitioning.column, "write"] if self.partitioning else ["write"]
        )
        write_id = F.col("write")
        is_visible = (write_id <= commit.write) & ~write_id.isin(list(commit.abandoned))
        if commit.rewritten:
            min_write_ids = string_map_literal(
                {value: str(min_id) for value, min_id in commit.rewritten.items()}
            )
            is_visible &= write_id >= F.zeroifnull(
                min_write_ids[F.col(partition_cols[0]).cast("string")].cast("int")
            )
        reader = self.spark.read.schema(
            StructType([*schema, *struct(**dict.fromkeys(partition_cols, INT))])
        )
        df = reader.option("basePath", f"{self.path}/base={commit.base}").parquet(
            *paths
        )
        return df.filter(is_visible).select(*schema.names, *partition_cols)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        partition_exprs = (
            {self.partitioning.column: self.partitioning.value}
            if self.partitioning
            else {}
        )
        return df.withColumns({**partition_exprs, "write": F.lit(0)})


class KeyedTable(Table):
    """A merge-on-read table that deduplicates appended rows by key. Each write must have at most one row per key.

    Reads keep the first row per key by ``order``, with ties going to the latest write. If that row
    matches the ``removed`` condition, it is a tombstone and its key is excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[Column] = (),
        removed: Column | None = None,
        **table_options,
    ):
        super().__init__(spark, path, sort_by=keys, **table_options)
        self.keys = list(keys)
        self.order = order
        self.removed = removed

    def read(
        self, commit: Commit | None = None, ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row per key, excluding tombstones and optionally filtered to ``ids``."""
        df = self.resolved(commit, ids)
        return df if self.removed is None else df.filter(~self.removed)

    def resolved(
        self, commit: Commit | None = None, ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the same rows as ``read``, plus tombstones."""
        commit = commit or self.commit()
        df = (
            self._numbered(commit)
            if ids is None
            else semi_join_on_ids(self._numbered(commit), ids)
        )
        if commit.parts() > 1:
            df = first_per_key(df, self.keys, [*self.order, F.desc("write")])
        return df.drop("write")

    def compact(self) -> None:
        """Rewrite the table without superseded rows, range-partitioned by key.

        The ``compacted`` note tells downstream consumers which commit the new one is equivalent to.
        """
        commit = self.commit()
        if commit.parts() > 1:
            self.replace(
                self.resolved(commit).repartitionByRange(*self.keys),
                compacted=commit.number,
            )
