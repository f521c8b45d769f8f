"""Input schemas and the column groups shared across jobs.

Columns are always selected by name, so a field added upstream cannot misalign features.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Percent of host CPU time in the idle, wait, system and user states.
CPU_METRICS = ("cpu_m7", "cpu_m8", "cpu_m13", "cpu_m14")
# Percent of host memory available.
MEM_METRICS = ("mem_m3",)
# Container heap usage, millicores, CPU usage, CPU spread, memory usage and memory spread.
CONTAINER_METRICS = (
    "nm_m39",
    "nm_m44",
    "cpu_avg_pct",
    "nm_m57",
    "mem_avg_mb",
    "nm_m64",
)
# Cores and memory allocated to a container.
GRANT_COLUMNS = ("vcore_limit", "mem_limit_mb")
# Scheduler launch delay and number of active hosts.
CLUSTER_METRICS = ("rm_m32", "rm_m42")
# Memory and garbage-collection gauges of a Spark application's JVM.
JVM_METRICS = tuple(
    f"sp_m{n}" for n in (8, 17, 27, 29, 52, 53, 54, 55, 56, 58, 59, 60, 61, 62)
)
# Job ID, application master memory and cores, and execution duration.
JOB_COLUMNS = ("job_id", "am_memory", "am_vcores", "execution_duration")

CPU_LABEL = "cpu_avg_pct"
MEM_LABEL = "mem_avg_mb"
LABELS = (CPU_LABEL, MEM_LABEL)
PREDICTED = {CPU_LABEL: "predicted_cpu_pct", MEM_LABEL: "predicted_mem_mb"}

# Default model features, excluding both labels.
FEATURES = (
    *CPU_METRICS,
    *MEM_METRICS,
    "nm_m39",
    "nm_m44",
    "nm_m57",
    "nm_m64",
    "job_id",
)

HOST_KEY = ("time", "host")
SAMPLE_KEY = (*HOST_KEY, "container_id")
HOST_STATE_COLUMNS = (*CPU_METRICS, "user_name", *MEM_METRICS)
SAMPLE_COLUMNS = (*CONTAINER_METRICS, "container_id", "app_id")
HOST_SAMPLE_COLUMNS = (*HOST_KEY, *HOST_STATE_COLUMNS, *SAMPLE_COLUMNS)
WIDE_COLUMNS = (*HOST_SAMPLE_COLUMNS, *JOB_COLUMNS)

# Column order of the feature CSV export and of the legacy headerless exports.
FEATURE_CSV_CELLS = ("time", *HOST_STATE_COLUMNS, *SAMPLE_COLUMNS, *JOB_COLUMNS)
LEGACY_CSV_CELLS = ("time", *CPU_METRICS, *MEM_METRICS, *SAMPLE_COLUMNS, "job_id")


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Return a nullable field of `data_type` for each name."""
    return [StructField(name, data_type) for name in names]


RECEIVED_AT = StructField("received_at", TimestampType())


@dataclass(frozen=True)
class Measurement:
    """Definition of a measurement reported by the cluster.

    `table` names its export; `series` and `database` locate it in the metric store. `wanted` is
    the tag filter: it selects the points where each listed tag contains the given substring.
    """

    table: str
    series: str
    database: str
    tags: tuple[str, ...]
    metrics: tuple[str, ...]
    wanted: Mapping[str, str]

    @property
    def schema(self) -> StructType:
        """The point schema: time in epoch seconds, tags, metrics and arrival timestamp."""
        return StructType(
            fields(LongType(), "time")
            + fields(StringType(), *self.tags)
            + fields(DoubleType(), *self.metrics)
            + [RECEIVED_AT]
        )


HOST_CPU = Measurement(
    table="host_cpu",
    series="cpu",
    database="telegraf",
    tags=("host", "cpu", "user_name"),
    metrics=("cpu_m7", "cpu_m8", "cpu_m12", "cpu_m13", "cpu_m14"),
    wanted={"cpu": "cpu-total"},
)
HOST_MEM = Measurement(
    table="host_mem",
    series="mem",
    database="telegraf",
    tags=("host",),
    metrics=(*MEM_METRICS, "mem_total_mb"),
    wanted={},
)
NODE_MANAGER = Measurement(
    table="nodemanager",
    series="nodemanager",
    database="graphite",
    tags=("hostname", "source"),
    metrics=(*CONTAINER_METRICS, *GRANT_COLUMNS),
    wanted={"source": "container"},
)
RESOURCE_MANAGER = Measurement(
    table="resourcemanager",
    series="resourcemanager",
    database="graphite",
    tags=("hostname", "service", "source"),
    metrics=CLUSTER_METRICS,
    wanted={"service": "yarn", "source": "ClusterMetrics"},
)
SPARK_JVM = Measurement(
    table="spark_driver",
    series="spark",
    database="graphite",
    tags=("app_id", "service", "source"),
    metrics=JVM_METRICS,
    wanted={"source": "jvm", "service": "driver"},
)
MEASUREMENTS = {
    measurement.table: measurement
    for measurement in (HOST_CPU, HOST_MEM, NODE_MANAGER, RESOURCE_MANAGER, SPARK_JVM)
}

_CSV_LINES_SCHEMA = StructType(
    fields(LongType(), "line_id") + fields(StringType(), "file_name", "line")
)

TABLE_SCHEMAS = {
    **{table: measurement.schema for table, measurement in MEASUREMENTS.items()},
    "jobs_history": StructType(
        fields(LongType(), "execution_id")
        + fields(StringType(), "app_id")
        + fields(LongType(), *JOB_COLUMNS)
        + [RECEIVED_AT]
    ),
    "metric_responses": StructType(
        fields(LongType(), "response_id")
        + fields(StringType(), "db", "body")
        + [RECEIVED_AT]
    ),
    "feature_csv": _CSV_LINES_SCHEMA,
    "legacy_csv": _CSV_LINES_SCHEMA,
    "user_codes": StructType(
        fields(StringType(), "user_name") + fields(IntegerType(), "user_code")
    ),
}

WIDE_SCHEMA = StructType(
    fields(LongType(), "time")
    + fields(StringType(), "host")
    + fields(DoubleType(), *CPU_METRICS)
    + fields(StringType(), "user_name")
    + fields(DoubleType(), *MEM_METRICS, *CONTAINER_METRICS)
    + fields(StringType(), "container_id", "app_id")
    + fields(LongType(), *JOB_COLUMNS)
)
