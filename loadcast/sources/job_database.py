"""JDBC reader for the job history table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadcast.sources.exports import require_columns
from loadcast.sources.field_maps import FieldMap, select_fields


@dataclass(frozen=True)
class JobDatabase:
    """A JDBC table source, with a URL such as `jdbc:mysql://db.example:3306/cluster`.

    The JDBC driver JAR must be on Spark's classpath. Reads are partitioned into `connections`
    ranges of the numeric primary key `key`, which also limits the load on the database.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    table: str = "jobs_history"
    key: str = "execution_id"
    connections: int = 8
    fetch_size: int = 10000

    def read(
        self, spark: SparkSession, schema: StructType, field_map: FieldMap | None = None
    ) -> DataFrame:
        """Read the full table and conform it to `schema`, matching names case-insensitively."""
        options = {
            "user": self.user,
            "password": self.password,
            "fetchsize": self.fetch_size,
        }
        properties = {
            name: str(value) for name, value in options.items() if value is not None
        }
        # The first and last partitions are open-ended, so they cover keys added after this query.
        bounds_query = f"(SELECT min({self.key}) AS lo, max({self.key}) AS hi FROM {self.table}) bounds"
        min_key, max_key = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            self.table,
            column=self.key,
            lowerBound=min_key or 0,
            upperBound=(max_key or 0) + 1,
            numPartitions=self.connections,
            properties=properties,
        )
        source_name = f"database table {self.table}"
        normalized_map = {
            column: (
                source_field.lower() if isinstance(source_field, str) else source_field
            )
            for column, source_field in {
                "execution_id": self.key,
                **(field_map or {}),
            }.items()
        }
        require_columns(
            df.columns, set(schema.names) - normalized_map.keys(), source_name
        )
        return select_fields(
            df.toDF(*map(str.lower, df.columns)), schema, normalized_map, source_name
        )
