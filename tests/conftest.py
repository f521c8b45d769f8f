"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest

from loadcast.session import build_session, changed_settings
from loadcast.storage.paths import SharedPath
from tests import learnable_rows, odd_rows
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # On tables this small, codegen and file-open overhead dominate the runtime.
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory, small_dir) -> str:
    """Directory of synthetic tables with edge cases and enough rows to train a model."""
    data_dir = tmp_path_factory.mktemp("built")
    return write_tables(data_dir, small_dir, keep_rows=False, **learnable_rows.tables())


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    """Directory of the small tables with handwritten edge cases added."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), small_dir, True, **odd_rows.TABLES
    )


@pytest.fixture(scope="module")
def pool(spark):
    """Thread pool for running jobs concurrently, since jobs on small tables are mostly idle."""
    executor = ThreadPoolExecutor(4)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def run_ahead(request, pool):
    """Submit a function with the parameters of each selected test in the module; return futures by test."""
    selected = [item for item in request.session.items if item.module is request.module]
    return lambda func: {
        item: pool.submit(func, **item.callspec.params) for item in selected
    }


@pytest.fixture
def make_tables(tmp_path_factory, small_dir):
    """Build a directory of tables with only the given rows, plus the default models and codes."""
    return lambda **rows: write_tables(
        tmp_path_factory.mktemp("made"), small_dir, False, **rows
    )


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path)


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))
