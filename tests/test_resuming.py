"""Incremental jobs produce the same rows when resumed after a crash at a commit boundary."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from loadcast.plans import discover_jobs
from loadcast.storage.paths import SharedPath
from tests.comparison import assert_same_rows, expected
from tests.tables import make_three_day_telemetry, write_tables

# Job name, output table, and whether the job crashes just before or after that table's second commit.
FAILURE_POINTS = [
    ("extract_metric_range", "nodemanager", "before"),
    ("upsert_container_points", "container_points", "before"),
    ("upsert_wide_table_range", "wide_table", "before"),
    ("backfill_late_arrivals", "wide_table", "before"),
    ("backfill_late_arrivals", "received/cpu", "before"),
    ("incremental_wide_table", "wide_table", "before"),
    ("stream_predict_utilization", "predictions", "after"),
    ("stream_ingest_responses", "quarantine", "before"),
    ("stream_host_windows", "host_windows", "after"),
    ("stream_container_state", "container_states", "after"),
    ("stream_feature_stddev", "metric_moments", "before"),
    ("stream_join_host_containers", "feeds", "before"),
    ("stream_join_host_containers", "host_containers", "after"),
    ("stream_join_host_containers", "waiting", "after"),
]


class SimulatedCrash(Exception):
    """Raised to simulate a node failure."""


@pytest.fixture(scope="module")
def tables(tmp_path_factory, small_dir) -> str:
    data_dir = tmp_path_factory.mktemp("three_days")
    return write_tables(
        data_dir, small_dir, keep_rows=False, **make_three_day_telemetry()
    )


@pytest.fixture(scope="module")
def planned_stops():
    """Yield a map from table directory to crash timing: "before" or "after" its second commit."""
    pending_failures = {}
    original_move = SharedPath.move_to

    def failing_move(source: SharedPath, destination: SharedPath) -> None:
        path = Path(str(destination))
        crash_timing = (
            pending_failures.pop(path.parents[1], None)
            if path.name.endswith("02.json")
            else None
        )
        if crash_timing != "before":
            original_move(source, destination)
        if crash_timing:
            raise SimulatedCrash("stopped on purpose")

    with mock.patch.object(SharedPath, "move_to", failing_move):
        yield pending_failures


@pytest.fixture(scope="module")
def resumed(spark, run_ahead, tmp_path_factory, tables, planned_stops):
    base_dir = tmp_path_factory.mktemp("resumed")

    def crash_and_resume(name: str, table: str, moment: str):
        job = discover_jobs()[name]
        output_dir = base_dir / f"{name}-{Path(table).name}"
        planned_stops[output_dir / table] = moment
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="on purpose"
        ):
            job(spark, tables, output_dir=str(output_dir))
        return job(spark, tables, output_dir=str(output_dir)).toArrow()

    return run_ahead(crash_and_resume)


@pytest.mark.parametrize(("name", "table", "moment"), FAILURE_POINTS)
def test_crashed_job_resumes_without_data_loss_or_duplicates(
    request, resumed, tables, name, table, moment
):
    assert_same_rows(resumed[request.node].result(), expected(tables, name))
