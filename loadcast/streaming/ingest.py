"""Streaming ingestion of metric store responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from loadcast.schemas import HOST_CPU, HOST_MEM, NODE_MANAGER, RESOURCE_MANAGER
from loadcast.session import run_concurrently
from loadcast.sources import responses
from loadcast.sources.field_maps import FieldMap
from loadcast.storage.paths import SharedPath
from loadcast.storage.versioned import VersionedTable
from loadcast.storage.workspace import computed
from loadcast.streaming.sinks import run_until_drained, foreach_batch_writer

INGESTED_MEASUREMENTS = (HOST_CPU, HOST_MEM, NODE_MANAGER, RESOURCE_MANAGER)


class ResponseIngest:
    """Decodes responses into one typed table per measurement and quarantines undecodable records."""

    def __init__(
        self, output_dir: SharedPath, fields: Mapping[str, FieldMap] | None = None
    ) -> None:
        self._folder = output_dir
        self._fields = fields or {}
        self.quarantine = VersionedTable(
            output_dir / "quarantine", responses.QUARANTINE_SCHEMA
        )
        self.tables = {
            measurement.series: VersionedTable(
                output_dir / measurement.series,
                StructType(
                    [StructField("response_id", LongType()), *measurement.schema]
                ),
            )
            for measurement in INGESTED_MEASUREMENTS
        }

    def catch_up(self, stream_df: DataFrame) -> None:
        """Ingest the responses that have arrived since the last checkpoint."""
        parsed_df = responses.parse_responses(stream_df)
        run_until_drained(
            stream_df.sparkSession,
            foreach_batch_writer(parsed_df, self._folder / "checkpoint", self._store),
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each table records the batch ID separately, so a retry writes only to those that missed it.
        with computed(batch_df) as parsed_df:
            series_df = responses.explode_series(parsed_df)
            dfs_by_table = {
                self.tables[m.series]: responses.decode_points(
                    series_df, m, self._fields.get(m.table)
                )
                for m in INGESTED_MEASUREMENTS
            }
            dfs_by_table[self.quarantine] = responses.get_undecodable_records(parsed_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda table: table.append(dfs_by_table[table], batch_id),
                dfs_by_table,
            )
