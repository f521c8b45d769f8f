from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadcast import Sources
from loadcast.learning.model import load_models
from loadcast.operators.features import index_randomly
from loadcast.plans.streams.enrichment import (
    stream_join_host_containers,
    stream_train_regressor,
)
from loadcast.plans.streams.summaries import (
    stream_container_state,
    stream_host_windows,
    stream_ingest_responses,
)
from loadcast.schemas import FEATURES
from loadcast.storage.versioned import VersionedTable
from loadcast.streaming import joins, sinks
from loadcast.streaming.feeds import read_feed
from loadcast.streaming.ingest import ResponseIngest
from loadcast.streaming.summaries import ContainerStateAggregator
from loadcast.streaming.training import PER_DELIVERY_SCHEDULE, ContinualLearner
from loadcast.time_range import DAY, DEFAULT_CUTOFF, HOUR
from tests.comparison import assert_same_rows, expected, to_sorted_rows
from tests.tables import HOST, T0, cpu, mem, responses, sample, make_three_day_telemetry
from tests.textbook import ReferenceNetwork

FEEDS = ("nodemanager", "host_cpu", "host_mem")


def write_feeds(feed_dir: Path, **tables: list[dict]) -> Sources:
    for table, rows in tables.items():
        (feed_dir / table).mkdir(parents=True, exist_ok=True)
        file_index = len(list((feed_dir / table).iterdir()))
        pq.write_table(
            pa.Table.from_pylist(rows), feed_dir / table / f"{file_index}.parquet"
        )
    return Sources(feed_dir=str(feed_dir))


def test_all_queries_stop_when_one_fails(spark, tmp_path, folder):
    write_feeds(tmp_path / "feeds", nodemanager=[sample()])
    points = read_feed(folder / "feeds", "nodemanager")
    streams = {
        "failing": points.where("assert_true(time < 0) IS NULL"),
        "other": points.distinct(),
    }
    writers = [
        sinks.parquet_writer(df, folder / "checkpoint" / name, folder / name)
        for name, df in streams.items()
    ]
    with pytest.raises(StreamingQueryException):
        sinks.run_until_drained(spark, *writers)
    assert not spark.streams.active


@pytest.mark.parametrize("deliveries", [1, 7])
def test_windows_are_independent_of_micro_batch_boundaries(spark, odd_dir, deliveries):
    result = stream_host_windows(spark, odd_dir, deliveries=deliveries)
    assert_same_rows(result, expected(odd_dir, "stream_host_windows"))


def test_live_feed_backlog_is_processed_in_micro_batches(spark, tmp_path, folder):
    for second in range(3):
        feeds = write_feeds(tmp_path / "feeds", nodemanager=[sample(T0 + second)])
    result = stream_container_state(
        spark, replace(feeds, feed_batch_bytes=1), str(folder)
    )
    assert to_sorted_rows(result.select("n_samples", "last_time")) == [(3, T0 + 2)]
    assert ContainerStateAggregator(folder).table.applied == [2]


def test_sample_at_max_delay_is_counted_after_early_sample_advances_watermark(
    spark, tmp_path
):
    last_second = T0 + 299
    early_sample = sample(last_second + 2 * HOUR, delay=-HOUR)
    for rows in (
        [sample(T0), early_sample],
        [early_sample],
        [sample(last_second, delay=HOUR)],
    ):
        feeds = write_feeds(tmp_path / "feeds", nodemanager=rows)
        result = stream_host_windows(spark, feeds, str(tmp_path / "out"))
    assert [row[:3] for row in to_sorted_rows(result)] == [
        (HOST, T0, 2),
        (HOST, T0 + 2 * HOUR, 2),
    ]


@pytest.mark.parametrize("salts", [1, 3])
def test_join_buffers_unmatched_rows_and_quarantines_late_rows(spark, tmp_path, salts):
    early = {"time": T0 + 2 * HOUR, "delay": -HOUR}
    early_rows = [
        sample(**early, hostname="a"),
        cpu(**early, host="b"),
        mem(**early, host="c"),
    ]
    for feed, rows in zip(
        FEEDS, ([sample()], [cpu()], [mem(delay=HOUR), mem(delay=HOUR + 1)])
    ):
        batch = {name: [row] for name, row in zip(FEEDS, early_rows)}
        feeds = write_feeds(tmp_path / "feeds", **batch | {feed: batch[feed] + rows})
        result = stream_join_host_containers(
            spark, feeds, output_dir=str(tmp_path), salts=salts
        )
    assert to_sorted_rows(result.select("time", "host")) == [(T0, HOST)]
    late_df = spark.read.parquet(str(tmp_path / "unpunctual"))
    assert to_sorted_rows(late_df.select("feed", "time", "mem_m3")) == [
        ("host_mem", T0, 60.0)
    ]


def test_salting_spreads_duplicates_from_one_feed_file_across_tasks(spark, tmp_path):
    skewed_batch = dict(zip(FEEDS, ([sample()] * 1000, [cpu()], [mem()])))
    feeds = write_feeds(tmp_path / "feeds", **skewed_batch)
    result = stream_join_host_containers(
        spark, feeds, output_dir=str(tmp_path), salts=64
    )
    rows_per_task = result.groupBy("_metadata.file_name").count().toPandas()["count"]
    assert rows_per_task.sum() == 1000 and rows_per_task.max() < 400


@pytest.mark.parametrize("first", FEEDS)
def test_join_resumes_after_run_with_idle_feeds(spark, tmp_path, first):
    pending = dict(zip(FEEDS, ([sample()], [cpu()], [mem()])))
    for batch in ({first: pending.pop(first)}, pending):
        feeds = write_feeds(tmp_path / "feeds", **batch)
        result = stream_join_host_containers(spark, feeds, output_dir=str(tmp_path))
    assert to_sorted_rows(result.select("time", "host")) == [(T0, HOST)]


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (stream_join_host_containers, {"salts": 2 * joins.NUM_SALTS}),
        (stream_host_windows, {"max_delay": DAY}),
        (stream_train_regressor, {"model_name": "cpu_old"}),
    ],
)
def test_stream_rejects_restart_with_changed_settings(
    spark, small_dir, tmp_path, job, changed
):
    idle_feeds = Sources(small_dir, feed_dir=str(tmp_path / "feeds"))
    job(spark, idle_feeds, output_dir=str(tmp_path))
    with pytest.raises(ValueError, match="cannot resume"):
        job(spark, idle_feeds, output_dir=str(tmp_path), **changed)


def test_join_state_is_evicted_as_watermark_advances(spark, tmp_path, folder):
    joined_df = joins.join_live_feeds(
        *(read_feed(folder / "feeds", table) for table in FEEDS)
    )
    state_sizes = []
    for day in range(4):
        points = ([make_point(T0 + day * DAY)] for make_point in (sample, cpu, mem))
        write_feeds(tmp_path / "feeds", **dict(zip(FEEDS, points)))
        [query] = sinks.run_until_drained(
            spark, sinks.parquet_writer(joined_df, folder / "state", folder / "out")
        )
        state_sizes.append(
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )
    assert 0 < state_sizes[-1] <= 2 * state_sizes[0]


def test_join_buffers_only_most_recent_backlog_rows(spark, tmp_path, folder):
    for day in range(2):
        times = range(T0 + day * DAY, T0 + (day + 1) * DAY, HOUR)
        points = (list(map(make_point, times)) for make_point in (sample, cpu, mem))
        feeds = write_feeds(tmp_path / "feeds", **dict(zip(FEEDS, points)))
        result = stream_join_host_containers(spark, feeds, output_dir=str(tmp_path))
        buffered_df = VersionedTable(
            folder / "waiting", result.select("time").schema
        ).read()
        assert to_sorted_rows(buffered_df) == [
            (time,) for time in times[-3:] for _ in FEEDS
        ]
    assert to_sorted_rows(result.select("time")) == [
        (time,) for time in range(T0, T0 + 2 * DAY, HOUR)
    ]


def test_malformed_body_is_quarantined_without_stopping_stream(
    spark, make_tables, folder
):
    valid_body = make_three_day_telemetry()["metric_responses"][0]["body"]
    tables = make_tables(metric_responses=responses(valid_body[:20], valid_body))
    assert to_sorted_rows(stream_ingest_responses(spark, tables, str(folder)))[0][
        :3
    ] == ("mem", T0, 1)
    reasons = ResponseIngest(folder).quarantine.read().select("response_id", "reason")
    assert to_sorted_rows(reasons) == [(1, "malformed"), (2, "bad_time")]


def test_learner_processes_each_batch_once_and_resumes_from_saved_state(
    spark, small_dir, folder
):
    [initial_model] = load_models(
        spark, f"{small_dir}/saved_models.parquet", ["cpu_start"]
    )
    examples = spark.range(40).selectExpr(
        *(f"double(id) AS {f}" for f in (*FEATURES, "label"))
    )
    uninterrupted_learner = ContinualLearner(folder / "unbroken", initial_model)
    uninterrupted_learner.learn(examples, "first")
    first_batch_parameters = uninterrupted_learner.model.parameters
    uninterrupted_learner.learn(examples.where("label < 7"), "short")
    assert not np.array_equal(
        uninterrupted_learner.model.parameters, first_batch_parameters
    )
    for batch_id, size in (("first", 40), ("first", 40), ("empty", 0), ("short", 7)):
        learner = ContinualLearner(folder / "restarted", initial_model)
        learner.learn(examples.where(f"label < {size}"), batch_id)
    restored_model = ContinualLearner(folder / "restarted", initial_model).model
    assert np.array_equal(
        restored_model.parameters, uninterrupted_learner.model.parameters
    )
    assert not np.array_equal(restored_model.parameters, initial_model.parameters)


def test_learner_trains_on_final_partial_mini_batch(spark, small_dir, folder):
    [initial_model] = load_models(
        spark, f"{small_dir}/saved_models.parquet", ["cpu_start"]
    )
    examples = spark.range(19).selectExpr(
        *(f"double(id) AS {f}" for f in (*FEATURES, "label"))
    )
    learner = ContinualLearner(folder, initial_model)
    learner.learn(examples, "first")

    shuffled = (
        index_randomly(examples, FEATURES, PER_DELIVERY_SCHEDULE.seed)
        .rows.sort("ordinal")
        .toPandas()
    )
    inputs = shuffled[list(FEATURES)] / initial_model.scaling.divisors
    reference = ReferenceNetwork(initial_model.layers)
    for batch in [slice(10), slice(10, 19)] * PER_DELIVERY_SCHEDULE.epochs:
        reference.adam_step(inputs[batch].to_numpy(), shuffled.label[batch].to_numpy())
    np.testing.assert_allclose(learner.model.parameters, reference.flat(), rtol=1e-8)


def test_stream_trained_model_beats_mean_baseline_on_held_out_samples(spark, built_dir):
    wide = expected(built_dir, "wide_table").to_pandas().query("cpu_avg_pct != -1")
    train = wide[wide.time < DEFAULT_CUTOFF]
    test = wide[wide.time >= DEFAULT_CUTOFF]
    result = stream_train_regressor(spark, built_dir).toPandas()
    assert sorted(zip(result.time, result.label)) == sorted(
        zip(test.time, test.cpu_avg_pct)
    )
    mse = ((result.prediction - result.label) ** 2).mean(skipna=False)
    assert mse < 0.8 * ((result.label - train.cpu_avg_pct.mean()) ** 2).mean()
