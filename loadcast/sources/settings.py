"""Input source configuration."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from loadcast.schemas import TABLE_SCHEMAS
from loadcast.sources.field_maps import FieldMap
from loadcast.sources.job_database import JobDatabase
from loadcast.sources.metric_store import MetricStore


@dataclass(frozen=True)
class Sources:
    """A job's input sources. Inputs without an explicit source are read from `data_dir`.

    Attributes:
        data_dir: A directory with one Parquet file or directory `<table>.parquet` per table.
        metric_store: A live store to query for the measurements.
        use_saved_responses: Whether to decode the measurements from the store's saved responses.
        job_database: A database that holds the job history.
        csv_path: CSV files to read instead of the tables of CSV lines.
        models_path: A model table, as written by a training job, to read instead of `saved_models`.
        feed_dir: The landing directory for streaming jobs, with files under `<table>`. If unset,
            those jobs replay the exports.
        feed_batch_bytes: The maximum number of bytes to read from each feed per micro-batch.
        date_partition: The column, if any, that partitions the exported measurements by the UTC
            date of their `time`. Enables partition pruning of days outside a job's time range.
        fields: Per-table mappings from column to source field (by name or position), for sources
            that use different names. They apply to exports, feeds, the metric store and the database.
    """

    data_dir: str | None = None
    metric_store: MetricStore | None = None
    use_saved_responses: bool = False
    job_database: JobDatabase | None = None
    csv_path: str | None = None
    models_path: str | None = None
    feed_dir: str | None = None
    feed_batch_bytes: int = 32 * 2**30
    date_partition: str | None = None
    fields: Mapping[str, FieldMap] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for table, field_map in self.fields.items():
            known_columns = TABLE_SCHEMAS[table].names if table in TABLE_SCHEMAS else []
            if unknown_columns := [
                column for column in field_map if column not in known_columns
            ]:
                raise ValueError(
                    f"there is no column {table}.{unknown_columns[0]} to map a field to"
                )

    @classmethod
    def of(cls, source: Sources | str | os.PathLike) -> Sources:
        """Return a `Sources` instance unchanged, or build one from an export directory path."""
        return source if isinstance(source, cls) else cls(os.fspath(source))

    def export_path(self, table: str) -> str:
        if self.data_dir is None:
            raise ValueError(f"no source is given for the table {table}; set data_dir")
        return f"{self.data_dir.rstrip('/')}/{table}.parquet"
