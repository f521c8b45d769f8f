from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from loadcast.session import run_concurrently
from loadcast.storage import versioned
from loadcast.storage.journal import CommitLog
from loadcast.storage.paths import SharedPath
from loadcast.storage.versioned import VersionedTable
from loadcast.storage.workspace import (
    materialize,
    get_shared_dir,
    temporary_scratch,
    write_table,
)


def open_table(folder, combine=None) -> VersionedTable:
    return VersionedTable(
        folder / "table", StructType.fromDDL("id bigint"), "id div 10", combine
    )


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_named_commit_is_idempotent_after_reopening_table(spark, folder):
    assert ids(open_table(folder).read()) == []
    for commit_id in ("first", "first", "second"):
        open_table(folder).append(spark.range(2), commit_id)
    assert ids(open_table(folder).read()) == [0, 0, 1, 1]
    assert open_table(folder).applied == ["first", "second"]


def test_only_latest_streaming_batch_id_is_retained(spark, folder):
    for batch_id in (0, 1, 1, 2):
        open_table(folder).append(spark.range(batch_id, batch_id + 1), batch_id)
    assert (ids(open_table(folder).read()), open_table(folder).applied) == (
        [0, 1, 2],
        [2],
    )


def test_merges_partial_results_and_compacts_only_fragmented_partitions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AT", 2)
    table = open_table(folder, lambda df: df.distinct())
    table.append(spark.range(0, 30, 5), "start")
    table.append(spark.range(10, 12), "second")
    unchanged_dirs = table.folders([0, 2])
    fragmented_dirs = table.folders([1])
    snapshot_df = table.read()
    assert table.unused_folders() == []
    table.append(spark.range(11, 13), "third")
    assert ids(table.read()) == [0, 5, 10, 11, 12, 15, 20, 25]
    assert table.folders([0, 2]) == unchanged_dirs
    assert sorted(table.unused_folders()) == sorted(fragmented_dirs)
    assert ids(snapshot_df) == [0, 5, 10, 11, 15, 20, 25]


def test_failed_write_leaves_table_unchanged(spark, folder):
    open_table(folder).append(spark.range(3), "start")
    failing_df = spark.range(40).selectExpr(
        "if(id < 39, id, raise_error('lost executor')) AS id"
    )
    with pytest.raises(Exception, match="lost executor"):
        open_table(folder).replace(failing_df, "second")
    assert ids(open_table(folder).read()) == [0, 1, 2]
    assert open_table(folder).applied == ["start"]


def test_commit_log_ignores_uncommitted_files_and_rejects_concurrent_writer(folder):
    first_writer = CommitLog(folder)
    second_writer = CommitLog(folder)
    first_writer.record({"value": 0.1 + 0.2})
    (folder / "interrupted.draft").create_text('{"val')
    with pytest.raises(FileExistsError, match="another run"):
        second_writer.record({"value": 0})
    assert CommitLog(folder).latest == {"value": 0.1 + 0.2}


def test_results_are_never_overwritten(spark, folder):
    write_table(spark.range(1), folder / "result")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(2), folder / "result")


def test_scratch_uses_shared_dir_and_cleanup_preserves_other_files(
    spark, tmp_path: Path, configure
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "other").write_text("belongs to someone else")
    with temporary_scratch(spark):
        assert all(
            str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_scratch_cleanup_covers_own_concurrent_jobs_but_not_other_threads(spark, pool):
    with temporary_scratch(spark):
        [scoped_df] = run_concurrently(spark, materialize, [spark.range(2)])
        other_thread_df = pool.submit(materialize, spark.range(3)).result()
    assert not any(SharedPath(spark, path).exists() for path in scoped_df.inputFiles())
    assert ids(other_thread_df) == [0, 1, 2]


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
