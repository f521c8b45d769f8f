"""Incrementally updated tables that stay consistent if a job fails at any point."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadcast.storage.journal import CommitLog
from loadcast.storage.paths import SharedPath

# A change name or a streaming batch ID. Batch IDs always increase, so only the latest is recorded.
ChangeId = str | int

# Compact a partition once it has this many directories of partial aggregates.
COMPACT_AT = 32


class VersionedTable:
    """Parquet directories written by Spark, with a commit log that tracks the current snapshot.

    Overwriting a partition in place loses data if the job fails mid-write. Instead, each change is
    written to a new directory and committed, together with its change ID, in a single log entry.
    Changes are idempotent by ID, and no files are ever deleted.

    `partition_by` is a low-cardinality integer expression, such as a row's day. `combine` reduces
    rows to one per key and must be associative and commutative. When it is set, each change stores
    only its own partial aggregates, which are merged on read.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType,
        partition_by: str | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._combine = combine
        self._journal = CommitLog(path / "_journal")

    @property
    def applied(self) -> list[ChangeId]:
        """The committed change IDs, oldest first. Only the latest streaming batch ID is retained."""
        return self._journal.latest["applied"] if self._journal.latest else []

    @property
    def partitions(self) -> list[int]:
        """The partitions that contain data."""
        return sorted({partition for partition, _ in self._contents})

    def folders(self, partitions: Iterable[int] | None = None) -> list[str]:
        """Return the current snapshot's data directories, for readers that bypass this class."""
        selected_partitions = set(self.partitions if partitions is None else partitions)
        return [
            str(self._path / name)
            for partition, name in self._contents
            if partition in selected_partitions
        ]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted directories, for cleanup while no job is running."""
        active_dirs = {name for _, name in self._contents}
        all_dirs = [name for name in self._path.names() if name.startswith("version-")]
        if self._partition_by is not None:
            all_dirs = [
                name for version in all_dirs for _, name in self._partitions_in(version)
            ]
        return [str(self._path / name) for name in all_dirs if name not in active_dirs]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions; later commits do not affect the result."""
        df = self._path.spark.read.schema(self._schema).parquet(
            *self.folders(partitions)
        )
        return self._combine(df) if self._combine else df

    def append(self, df: DataFrame, change_id: ChangeId) -> None:
        """Append rows at a cost independent of the table's size."""
        if self._combine:
            dir_counts = Counter(partition for partition, _ in self._contents)
            if to_compact := [
                partition
                for partition, count in dir_counts.items()
                if count >= COMPACT_AT
            ]:
                self.replace(self.read(to_compact), partitions=to_compact)
            df = self._combine(df)
        self.replace(df, change_id, partitions=())

    def replace(
        self,
        df: DataFrame,
        change_id: ChangeId | None = None,
        partitions: Iterable[int] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with `df`."""
        if change_id in self.applied:
            return
        replaced_partitions = set(self.partitions if partitions is None else partitions)
        retained_entries = [
            entry for entry in self._contents if entry[0] not in replaced_partitions
        ]
        previous_ids = [] if isinstance(change_id, int) else self.applied
        applied_ids = previous_ids if change_id is None else [*previous_ids, change_id]
        self._journal.record(
            {"contents": retained_entries + self._write(df), "applied": applied_ids}
        )

    @property
    def _contents(self) -> list[tuple[int, str]]:
        return self._journal.latest["contents"] if self._journal.latest else []

    def _write(self, df: DataFrame) -> list[tuple[int, str]]:
        version = f"version-{uuid.uuid4().hex}"
        version_dir = self._path / version
        if self._partition_by is None:
            df.selectExpr(*self._schema.names).write.parquet(str(version_dir))
            return [(0, version)]
        output_df = df.selectExpr(*self._schema.names, f"{self._partition_by} AS part")
        output_df.write.parquet(str(version_dir), partitionBy="part")
        return self._partitions_in(version)

    def _partitions_in(self, version: str) -> list[tuple[int, str]]:
        return [
            (int(name.removeprefix("part=")), f"{version}/{name}")
            for name in (self._path / version).names()
            if name.startswith("part=")
        ]
