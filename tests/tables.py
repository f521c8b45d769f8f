"""Helpers for building small input tables. All hosts, IDs and values are synthetic."""

from __future__ import annotations

import json
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadcast.schemas import FEATURE_CSV_CELLS, TABLE_SCHEMAS
from loadcast.time_range import DAY

# 4 August 2017 00:00 UTC, within the default time range.
T0 = 1501804800
HOST = "alpha.test"
APP = "application_1500000000000_0007"
CONTAINER = "ContainerResource_container_e01_1500000000000_0007_01_000001"

_STATIC_TABLES = ("saved_models", "user_codes")


def at(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def make_point(time: int = T0, delay: float = 1, **fields) -> dict:
    return {"time": time, "received_at": at(time) + timedelta(seconds=delay), **fields}


def sample(time: int = T0, **fields) -> dict:
    defaults = {
        "hostname": f"Hostname={HOST}",
        "source": CONTAINER,
        "nm_m39": 300.0,
        "nm_m44": 500.0,
    }
    defaults |= {
        "cpu_avg_pct": 40.5,
        "nm_m57": 3.0,
        "mem_avg_mb": 400.25,
        "nm_m64": 12.0,
    }
    return make_point(time, **defaults | fields)


def cpu(time: int = T0, **fields) -> dict:
    defaults = {"host": HOST, "cpu": "cpu-total", "user_name": "gridmon"}
    defaults |= {"cpu_m7": 80.0, "cpu_m8": 1.0, "cpu_m13": 4.0, "cpu_m14": 15.0}
    return make_point(time, **defaults | fields)


def mem(time: int = T0, **fields) -> dict:
    return make_point(
        time, **{"host": HOST, "mem_m3": 60.0, "mem_total_mb": 65536.0} | fields
    )


def job(execution_id: int, **fields) -> dict:
    defaults = {"app_id": APP, "job_id": 700, "am_memory": 1024, "am_vcores": 1}
    defaults |= {"execution_duration": 60000, "received_at": at(T0 + 600)}
    return {"execution_id": execution_id} | defaults | fields


def series(name: str, columns: list, *values: list) -> dict:
    return {"name": name, "columns": columns, "values": list(values)}


def body(*all_series: dict, **extra_fields) -> str:
    return json.dumps({"series": list(all_series), **extra_fields})


def responses(*bodies: str | None, first_id: int = 1) -> list[dict]:
    return [
        {
            "response_id": first_id + n,
            "db": "telegraf",
            "body": text,
            "received_at": at(T0 + n),
        }
        for n, text in enumerate(bodies)
    ]


def make_csv_line(columns=FEATURE_CSV_CELLS, **overrides: str) -> str:
    defaults = {
        "time": str(T0),
        "user_name": "gridmon",
        "container_id": CONTAINER,
        "app_id": APP,
    }
    return ",".join(
        (defaults | overrides).get(name, f"{index}.5")
        for index, name in enumerate(columns)
    )


def make_csv_file_rows(
    file_name: str, *lines: str, first_id: int = 1, step: int = 1
) -> list[dict]:
    return [
        {"line_id": first_id + n * step, "file_name": file_name, "line": line}
        for n, line in enumerate(lines)
    ]


def make_three_day_telemetry() -> dict[str, list[dict]]:
    """Build a few rows for each of three days, including a matching CPU row arriving a day late."""
    times = [T0 + day * DAY + 60 for day in range(3)]
    return {
        "nodemanager": [
            sample(t, cpu_avg_pct=float(t % 97 + n)) for t in times for n in (0, 0, 1)
        ],
        "host_cpu": [*map(cpu, times), cpu(times[0], delay=DAY)],
        "host_mem": list(map(mem, times)),
        "jobs_history": [job(1)],
        "metric_responses": responses(
            *(
                body(series("mem", ["time", "host"], [t, HOST], [None, HOST]))
                for t in times
            )
        ),
    }


def write_tables(
    output_dir: Path, source_dir: str, keep_rows: bool, **rows_by_table: list[dict]
) -> str:
    """Write all input tables using the schemas in `source_dir`, plus its rows if `keep_rows`."""
    for name in _STATIC_TABLES:
        shutil.copyfile(f"{source_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    for name in TABLE_SCHEMAS.keys() - set(_STATIC_TABLES):
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        new_rows = pa.Table.from_pylist(
            rows_by_table.get(name, []), source_table.schema
        )
        table = pa.concat_tables([source_table, new_rows]) if keep_rows else new_rows
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
