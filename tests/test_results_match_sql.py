"""Every job with a reference SQL query must match that query's result exactly."""

import pytest

from loadcast.plans import discover_jobs, load_expected_sql
from tests.comparison import assert_same_rows, expected
from tests.tables import write_tables

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def folders(tmp_path_factory, small_dir, odd_dir) -> dict[str, str]:
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), small_dir, keep_rows=False
    )
    return {"edge_cases": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, run_ahead, folders):
    return run_ahead(lambda name, tables: JOBS[name](spark, folders[tables]).toArrow())


@pytest.mark.parametrize("tables", ["edge_cases", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if load_expected_sql(name)])
def test_result_matches_sql(request, results, folders, name, tables):
    expected_table = expected(folders[tables], name)
    assert len(expected_table) > 0 or tables == "empty"
    assert_same_rows(results[request.node].result(), expected_table)
