"""Synthetic cluster data whose usage correlates with its metrics, giving models a signal to learn."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loadcast.schemas import FEATURE_CSV_CELLS, LEGACY_CSV_CELLS
from loadcast.time_range import DEFAULT_CUTOFF
from tests import odd_rows
from tests.tables import cpu, make_csv_file_rows, make_csv_line, job, mem, sample

# Concurrent containers per host, skewed so that the first host has over a third of them.
HOSTS = {"busy.test": 7, "b.test": 4, "c.test": 3, "d.test": 3, "e.test": 1}
TIMES = range(DEFAULT_CUTOFF - 200 * 900, DEFAULT_CUTOFF + 200 * 900, 900)
SAMPLES_PER_CONTAINER = 20


def tables() -> dict[str, list[dict]]:
    """Generate rows for all input tables, including the edge cases a model should tolerate."""
    rng = np.random.default_rng(7)
    samples = list(_generate_samples(rng))
    time_host_pairs = [(time, host) for time in TIMES for host in HOSTS]
    app_numbers = range(len(TIMES) // SAMPLES_PER_CONTAINER)
    lines = [_to_csv_line(row, FEATURE_CSV_CELLS) for row in samples]
    generated = {
        "nodemanager": samples + samples[::50],
        "host_cpu": [
            cpu(time, host=host, cpu_m14=rng.uniform(0, 90))
            for time, host in time_host_pairs
        ],
        "host_mem": [
            mem(time, host=host, mem_m3=rng.uniform(10, 90))
            for time, host in time_host_pairs
        ],
        "jobs_history": [
            job(n, app_id=f"application_15_{n:04d}", job_id=n % 3) for n in app_numbers
        ],
        "feature_csv": [
            *make_csv_file_rows("long.csv", *lines[:2600]),
            *make_csv_file_rows("short.csv", *lines[2600:3400], first_id=5000),
        ],
        "legacy_csv": make_csv_file_rows(
            "old.csv", *(_to_csv_line(r, LEGACY_CSV_CELLS) for r in samples[:1300])
        ),
    }
    edge_cases = {name: odd_rows.TABLES[name] for name in generated}
    edge_cases["nodemanager"] = [
        row for row in edge_cases["nodemanager"] if row != odd_rows.OUTLIER_SAMPLE
    ]
    return {name: generated[name] + edge_cases[name] for name in generated}


def _generate_samples(rng: np.random.Generator) -> Iterator[dict]:
    slots = [host for host, count in HOSTS.items() for _ in range(count)]
    for step, time in enumerate(TIMES):
        app_number, sample_index = divmod(step, SAMPLES_PER_CONTAINER)
        if sample_index == 0:
            baselines = rng.uniform(50, 2000, 2) * rng.uniform(
                0.5, 1.5, (len(slots), 2)
            )
        for slot, host in enumerate(slots):
            cores, heap = baselines[slot] * rng.uniform(0.6, 1.4, 2)
            yield sample(
                time,
                hostname=f"Hostname={host}",
                source=f"ContainerResource_container_e01_15_{app_number:04d}_01_{slot:06d}",
                nm_m39=heap,
                nm_m44=cores,
                nm_m57=None if rng.random() < 0.05 else cores / 90,
                nm_m64=heap / 20,
                cpu_avg_pct=(
                    -1.0 if rng.random() < 0.02 else cores / 10 * rng.uniform(0.9, 1.1)
                ),
                mem_avg_mb=(
                    None if rng.random() < 0.02 else heap * rng.uniform(1.2, 1.4)
                ),
            )


def _to_csv_line(row: dict, columns: tuple[str, ...]) -> str:
    fields = {name: str(value) for name, value in row.items()}
    return make_csv_line(columns, container_id=row["source"], **fields)
