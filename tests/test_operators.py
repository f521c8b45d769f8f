"""Hand-computed test cases for the join, encoding, scaling and evaluation operators."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from loadcast.operators import evaluation, features, quality, scaling
from loadcast.plans.examples.features import features_from_metrics
from loadcast.plans.examples.scaling import scale_by_stddev
from loadcast.plans.reports.quality import collection_gaps
from loadcast.plans.reports.usage import recommend_container_sizes
from loadcast.plans.tables.joins import join_cpu_mem, join_left
from loadcast.plans.tables.wide import wide_table_nearest_state
from loadcast.schemas import LABELS
from loadcast.storage.workspace import create_small_dataframe
from loadcast.time_range import TimeRange
from tests.comparison import to_sorted_rows
from tests.tables import T0, cpu, make_csv_file_rows, make_csv_line, job, mem, sample


def test_duplicate_join_keys_fan_out_and_null_keys_never_match(spark, make_tables):
    data_dir = make_tables(
        host_cpu=[cpu(), cpu(), cpu(host=None), cpu(T0 + 1)],
        host_mem=[mem(), mem(), mem(), mem(host=None)],
    )
    assert join_cpu_mem(spark, data_dir).count() == 6
    assert join_left(spark, data_dir).filter("mem_m3 IS NULL").count() == 2


def test_sample_joins_nearest_complete_state_preferring_earlier_on_tie(
    spark, make_tables
):
    state_times = (T0, T0 + 4)
    data_dir = make_tables(
        nodemanager=[sample(T0 + second) for second in range(8)],
        host_cpu=[*map(cpu, state_times), cpu(T0 + 1)],
        host_mem=[mem(time, mem_m3=float(time - T0)) for time in state_times],
        jobs_history=[job(1)],
    )
    df = wide_table_nearest_state(
        spark, data_dir, TimeRange.between_seconds(T0, T0 + 60)
    )
    actual = to_sorted_rows(df.selectExpr(f"time - {T0}", "mem_m3", "clock_offset"))
    assert actual == [(1, 0, 1), (2, 0, 2), (3, 4, -1), (4, 4, 0), (5, 4, 1), (6, 4, 2)]


def test_gaps_must_exceed_threshold_and_trailing_gap_is_open_ended(spark, make_tables):
    data_dir = make_tables(
        host_mem=[mem(T0 + second) for second in (1, 1, 299, 599, 900, 901)]
    )
    gaps_df = collection_gaps(spark, data_dir, TimeRange.between_seconds(T0, T0 + 2001))
    actual = to_sorted_rows(gaps_df.select("last_time", "next_time", "silent_seconds"))
    assert actual == [(T0 + 599, T0 + 900, 301), (T0 + 901, None, 1099)]


def test_recommended_size_covers_peak_usage_and_is_null_if_unmeasured(
    spark, make_tables
):
    usage = [
        (4096.0, 95.0, 900.0),
        (4096.0, 20.0, 940.0),
        (512.0, 0.0, -1.0),
        (None, None, 0.0),
    ]
    data_dir = make_tables(
        nodemanager=[
            sample(mem_limit_mb=limit, cpu_avg_pct=c, mem_avg_mb=m)
            for limit, c, m in usage
        ],
        jobs_history=[job(1), job(2)],
    )
    sizes_df = recommend_container_sizes(spark, data_dir).select(
        "mem_limit_mb", "n_containers", "recommended_vcores", "recommended_mem_mb"
    )
    assert to_sorted_rows(sizes_df) == [
        (None, 1, None, 512),
        (512, 1, 1, None),
        (4096, 1, 2, 1536),
    ]


def test_unknown_names_get_sentinel_code_or_raise_in_strict_mode(spark):
    df = create_small_dataframe(
        spark, [("known",), ("Known",), (None,)], "user_name string"
    )
    assert to_sorted_rows(features.encode(df, {"known": 1})) == [
        (None, -1),
        ("Known", -1),
        ("known", 1),
    ]
    assert to_sorted_rows(features.encode(df.limit(1), {"known": 1}, strict=True)) == [
        ("known", 1)
    ]
    with pytest.raises(PySparkException, match="no user_code for the user_name Known"):
        features.encode(df, {"known": 1}, strict=True).collect()


def test_features_include_labels_only_when_requested(spark, small_dir):
    assert not set(LABELS) & set(features_from_metrics(spark, small_dir).columns)
    assert set(LABELS) < set(
        features_from_metrics(spark, small_dir, keep_labels=True).columns
    )


def test_population_stddev_is_stable_under_large_offset(spark):
    df = spark.range(1, 5).selectExpr("double(id) AS plain", "id + 1e9 AS shifted")
    for row in scaling.compute_moments(df, df.columns).collect():
        assert row.stddev == pytest.approx(math.sqrt(1.25))


def test_constant_feature_stays_unscaled_despite_rounding(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("if(id < 0, 0D, 0.1D) AS constant")
    assert scaling.compute_moments(df, ["constant"]).first().stddev == 0
    assert scaling.summarize_features(df, ["constant"]).divisors == (1.0,)


def test_divisors_are_fit_on_train_split_only_and_saved(spark, make_tables, tmp_path):
    lines = [
        make_csv_line(nm_m44=value)
        for value in ("edge", "2", "6", "1000", "-1", "edge")
    ]
    data_dir = make_tables(feature_csv=make_csv_file_rows("a.csv", *lines))
    scaled_df = scale_by_stddev(spark, data_dir, str(tmp_path)).select(
        "line_id", "nm_m44"
    )
    assert to_sorted_rows(scaled_df) == [(2, 1.0), (3, 3.0), (4, 500.0), (5, -0.5)]
    saved_divisors = dict(to_sorted_rows(pq.read_table(tmp_path / "divisors")))
    assert (
        saved_divisors.pop("nm_m44") == 2 and list(saved_divisors.values()) == [1] * 9
    )


def test_correlation_is_null_for_constant_column_and_skips_missing_values(spark):
    df = spark.range(0, 100, 1, 7).selectExpr(
        "if(id = 0, -1, 5 - id * 1e-9) AS falling",
        "if(id < 0, 0D, 0.1D) AS constant",
        "id AS y",
    )
    assert to_sorted_rows(
        quality.compute_correlations(df, ["constant", "falling"], ["y"])
    ) == [
        ("constant", "y", 100, None),
        ("falling", "y", 99, pytest.approx(-1)),
    ]


def make_scored_batch(spark, predictions, labels):
    rows = [(0, n, n, *pair) for n, pair in enumerate(zip(predictions, labels))]
    schema = "batch_id int, slot int, id int, prediction double, label double"
    return create_small_dataframe(spark, rows, schema)


def test_pairwise_loss_is_nonzero_for_perfect_predictions(spark):
    assert to_sorted_rows(
        evaluation.compute_batch_losses(make_scored_batch(spark, [1, 3], [1, 3]))
    ) == [(0, 0, 2)]


def test_peak_ties_resolve_to_first_row(spark):
    batch_df = make_scored_batch(spark, [5, 5, 1], [9, 2, 3])
    assert to_sorted_rows(evaluation.compute_peak_matches(batch_df, "id")) == [
        (0, 0, 0, 1)
    ]


def test_cross_entropy_stays_finite_for_huge_logits(spark):
    rows = [("huge", [1e300, 0.0, -1e300], 1), ("tied", [7.0, 7.0, 7.0], 0)]
    df = create_small_dataframe(
        spark, rows, "name string, logits array<double>, label int"
    )
    assert to_sorted_rows(
        evaluation.compute_classification_metrics(df, ["name"], 3)
    ) == [
        ("huge", 1, 1e300, 0.0),
        ("tied", 1, pytest.approx(math.log(3)), 1.0),
    ]
