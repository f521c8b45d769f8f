import pyarrow.parquet as pq
import pytest

from loadcast import cli
from loadcast.plans import discover_jobs
from loadcast.time_range import NANOS_PER_SECOND
from tests.tables import T0, cpu


def test_job_runs_with_time_range_and_arguments_and_writes_result(
    spark, make_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = make_tables(host_cpu=[cpu(T0), cpu(T0 + 1), cpu(T0 + 2)])
    time_range_args = [
        "--time-range",
        str(T0 * NANOS_PER_SECOND),
        str((T0 + 2) * NANOS_PER_SECOND),
    ]
    path_args = ["--data-dir", data_dir, "--result", str(tmp_path / "result")]
    cli.main(
        ["scan_metrics", "--set", "measurement=host_cpu", *time_range_args, *path_args]
    )
    assert pq.read_table(tmp_path / "result")["time"].to_pylist() == [T0 + 1]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["wide_tables"], "there is no job 'wide_tables'"),
        (["scan_csv", "--time-range", "1", "2"], "scan_csv does not take time_range"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name}\n" in help_text for name in discover_jobs())
