"""Each group is collected into one row; an oversized group raises an error that names its key."""

import pytest
from pyspark.errors import PySparkException

from loadcast.operators import collecting
from loadcast.plans.telemetry.projections import merge_by_key
from loadcast.plans.telemetry.scans import group_series
from tests.comparison import assert_same_rows, expected
from tests.tables import T0, sample


@pytest.fixture
def flooded(make_tables) -> str:
    """Write skewed input: groups of 23, 10, 5 and 1 rows, including duplicates and nulls."""
    return make_tables(
        nodemanager=[
            *[sample()] * 20,
            *(sample(cpu_avg_pct=cpu_pct) for cpu_pct in (None, 1.0, 99.0)),
            *(sample(hostname=None, mem_avg_mb=float(-n)) for n in range(10)),
            *[sample(hostname="exactly_full")] * 5,
            sample(T0 + 1, hostname="alone"),
        ]
    )


@pytest.mark.parametrize("job", [merge_by_key, group_series])
def test_returns_one_row_per_key_with_single_shuffle(spark, flooded, capsys, job):
    result_df = job(spark, flooded)
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert result_df.count() == 4
    assert_same_rows(result_df, expected(flooded, job.__name__))


@pytest.mark.parametrize(
    ("job", "row_bytes"), [(merge_by_key, 2000), (group_series, 500)]
)
def test_group_exceeding_max_row_size_raises_descriptive_error(
    spark, flooded, monkeypatch, job, row_bytes
):
    monkeypatch.setattr(collecting, "MAX_ROW_BYTES", row_bytes)
    with pytest.raises(PySparkException, match="alpha.test.* is too large for one row"):
        job(spark, flooded).collect()
