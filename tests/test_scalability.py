"""Check the query plan properties that keep jobs fast on datasets far larger than the test data."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from loadcast.learning.model import load_models, predict_targets
from loadcast.operators import features, joins, quality, skew
from loadcast.operators.cleaning import Telemetry
from loadcast.operators.grouping import aggregate, union_all
from loadcast.plans import discover_jobs
from loadcast.plans.inputs import Inputs
from loadcast.schemas import (
    CLUSTER_METRICS,
    CONTAINER_METRICS,
    CPU_METRICS,
    JOB_COLUMNS,
    JVM_METRICS,
)
from loadcast.sources.exports import repartition_for_parsing
from loadcast.storage import sizes
from loadcast.storage.workspace import materialize
from loadcast.time_range import DEFAULT_RANGE
from tests.comparison import to_sorted_rows

# With auto-broadcast disabled, kilobytes of test data behave like gigabytes on a cluster.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(joins.wide_rows(Inputs(spark, small_dir).telemetry(DEFAULT_RANGE)))
    assert plan.count(f"GreaterThanOrEqual(time,{DEFAULT_RANGE.first_second})") == 3
    assert (
        "StringContains(source,container)" in plan
        and "StringContains(cpu,cpu-total)" in plan
    )
    assert not re.search("job_args|received_at|vcore_limit|cpu_m12|mem_total_mb", plan)
    assert plan.count("regexp_extract") == 1


def test_scoring_runs_in_jvm_without_extra_shuffle(spark, small_dir, plan_of):
    inputs = Inputs(spark, small_dir)
    wide_df = joins.wide_rows(inputs.telemetry(DEFAULT_RANGE))
    models = load_models(spark, inputs.models_path, ["cpu_live", "mem_live"])
    plan = plan_of(predict_targets(wide_df, models))
    assert "Python" not in plan
    assert plan.count("Exchange") == plan_of(wide_df).count("Exchange")


def test_layers_are_excluded_from_whole_stage_codegen(
    spark, small_dir, configure, plan_of
):
    # Disable AQE so the plan shows whole-stage codegen markers (*) before execution.
    configure({"spark.sql.adaptive.enabled": "false"})
    inputs = Inputs(spark, small_dir)
    plan = plan_of(inputs.model("cpu_live").transform(inputs.wide_rows(DEFAULT_RANGE)))
    layer_prefixes = [
        line.split("Project")[0] for line in plan.splitlines() if "greatest" in line
    ]
    assert (
        len(layer_prefixes) == 3
        and "*(" in plan
        and "*(" not in "".join(layer_prefixes)
    )


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("assemble_features", "from_csv("),
        ("validate_csv_files", "from_csv("),
        ("decode_series", "from_json("),
        ("union_series", "from_json("),
        ("response_layout_drift", "from_json("),
    ],
)
def test_text_is_parsed_once(spark, small_dir, plan_of, name, parser):
    assert plan_of(discover_jobs()[name](spark, small_dir)).count(parser) == 1


@pytest.mark.parametrize(
    "name",
    [
        "wide_table_keep_unmatched",
        "join_loss_by_host",
        "squared_error_loss",
        "l2_normalize",
    ],
)
def test_plan_has_no_cartesian_product_or_single_partition(
    spark, small_dir, plan_of, name
):
    plan = plan_of(discover_jobs()[name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


def make_high_entropy_name(id_expr: str) -> str:
    """Return a SQL expression for a host or application name that compresses poorly, like a real one."""
    return f"hex(xxhash64(bigint({id_expr})))"


def make_skewed_telemetry(spark) -> Telemetry:
    """Build telemetry where a third of the samples share an app_id and another third a (host, time) key."""

    def make_df(n_rows: int, key_exprs: list[str], metrics):
        return spark.range(0, n_rows, 1, 16).selectExpr(
            *key_exprs,
            *(f"double(xxhash64(id, '{name}')) AS {name}" for name in metrics),
        )

    host_key = ["id AS time", f"{make_high_entropy_name('time')} AS host"]
    sample_keys = [
        "if(id % 3 = 0, 0, id % 20000) AS time",
        f"{make_high_entropy_name('time')} AS host",
        "string(id) AS container_id",
        f"{make_high_entropy_name('if(id % 3 = 1, 0, id % 19997)')} AS app_id",
    ]
    return Telemetry(
        make_df(60000, sample_keys, CONTAINER_METRICS),
        make_df(20000, [*host_key, "'' AS user_name"], CPU_METRICS),
        make_df(20000, host_key, ["mem_m3"]),
        make_df(20000, [f"{make_high_entropy_name('id')} AS app_id"], JOB_COLUMNS),
    )


def with_all_sources(telemetry: Telemetry):
    """Join all sources, assigning the hot timestamp to the hot application to also skew the JVM join key."""
    samples_df = telemetry.samples.withColumn(
        "app_id", expr(f"if(time = 0, {make_high_entropy_name('0')}, app_id)")
    )
    cluster_df = telemetry.mem.selectExpr(
        "time", "host", *(f"1D AS {m}" for m in CLUSTER_METRICS)
    )
    jvm_df = telemetry.jobs.selectExpr(
        "0L AS time", "app_id", *(f"1D AS {m}" for m in JVM_METRICS)
    )
    return joins.join_all_sources(
        telemetry._replace(samples=samples_df), cluster_df, jvm_df
    )


@pytest.mark.parametrize(
    ("build", "skewed_joins"),
    [
        (joins.wide_rows, 2),
        (joins.wide_rows_with_gaps, 2),
        (with_all_sources, 4),
        (quality.join_outcomes, 1),
        (quality.count_join_stages, 1),
        (lambda telemetry: joins.wide_rows(telemetry).groupBy("app_id").sum(), 2),
    ],
)
def test_aqe_splits_every_skewed_join(spark, configure, plan_of, build, skewed_joins):
    configure(CLUSTER_LIKE_CONF)
    result = build(make_skewed_telemetry(spark))
    result.toArrow()
    assert plan_of(result).count("skew=true") == skewed_joins


@pytest.mark.parametrize(
    "name", ["approx_usage_quantiles", "recommend_container_sizes"]
)
def test_samples_are_aggregated_before_any_shuffle(
    spark, small_dir, configure, plan_of, name
):
    configure(CLUSTER_LIKE_CONF)
    plan_above_scan = plan_of(discover_jobs()[name](spark, small_dir)).split(
        "nodemanager.parquet"
    )[0]
    first_stage = plan_above_scan.split("Exchange")[-1]
    assert "partial_" in first_stage and "Join" not in first_stage


@pytest.mark.parametrize(
    ("build", "copies"),
    [
        (joins.wide_rows, {"samples": 30000}),
        (joins.wide_rows, {"cpu": 30000}),
        (joins.wide_rows, {"jobs": 30000}),
        (joins.wide_rows, {"samples": 1500, "mem": 1500}),
        (joins.wide_rows_with_gaps, {"samples": 30000}),
        (joins.wide_rows_with_gaps, {"mem": 30000}),
        (with_all_sources, {"samples": 30000}),
    ],
)
def test_duplicates_in_one_file_are_salted_without_changing_result(
    spark, configure, monkeypatch, build, copies
):
    configure({**CLUSTER_LIKE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    telemetry = make_skewed_telemetry(spark)
    key_exprs = {
        "time": "7L",
        "host": make_high_entropy_name("time"),
        "app_id": f"if(id % 4 = 0, NULL, {make_high_entropy_name('8')})",
    }
    for name, count in copies.items():
        df = getattr(telemetry, name)
        columns = [
            f"{key_exprs[column]} AS {column}"
            for column in key_exprs
            if column in df.columns
        ]
        duplicates_df = materialize(spark.range(0, count, 1, 1).selectExpr(*columns))
        telemetry = telemetry._replace(**{name: union_all([df, duplicates_df])})

    def compute_partition_sizes_and_checksum() -> tuple[list[int], int]:
        hashed_df = build(telemetry).selectExpr(
            "spark_partition_id() AS task", "hash(*) AS checksum"
        )
        _, counts, checksums = zip(
            *aggregate(hashed_df, ["task"], "count(*)", "sum(checksum)").collect()
        )
        return counts, sum(checksums)

    unsalted_sizes, unsalted_checksum = compute_partition_sizes_and_checksum()
    monkeypatch.setattr(sizes, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.05)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    salted_sizes, salted_checksum = compute_partition_sizes_and_checksum()
    assert (sum(salted_sizes), salted_checksum) == (
        sum(unsalted_sizes),
        unsalted_checksum,
    )
    assert max(unsalted_sizes) > 20000 and max(salted_sizes) < 0.4 * max(unsalted_sizes)


def test_large_application_is_salted_without_sorting_the_samples(
    spark, configure, monkeypatch, plan_of
):
    configure({**CLUSTER_LIKE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr(sizes, "SMALL_BYTES", 0)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.05)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(joins, "with_host_state", lambda df, *_: df)
    monkeypatch.setattr(joins, "WIDE_COLUMNS", ())
    telemetry = make_skewed_telemetry(spark)
    telemetry = telemetry._replace(samples=telemetry.samples.filter("time > 0"))

    joined_df = joins.wide_rows(telemetry, "spark_partition_id() AS task")
    assert "monotonically_increasing_id" not in plan_of(joined_df)
    _, partition_sizes = zip(*aggregate(joined_df, ["task"], "count(*)").collect())
    assert (
        sum(partition_sizes) == telemetry.samples.count()
        and max(partition_sizes) < 5000
    )


def test_salt_count_scales_with_frequency_and_hot_key_limit_is_per_join_key(
    spark, configure, monkeypatch
):
    configure(CLUSTER_LIKE_CONF)
    for name, value in {
        "SAMPLE_FRACTION": 1,
        "HOT_KEY_ROWS": 100,
        "MAX_HOT_KEYS": 2,
    }.items():
        monkeypatch.setattr(skew, name, value)
    key_expr = "CASE WHEN id < 500 THEN -1 WHEN id < 600 THEN -2 ELSE id END AS key"
    df = materialize(spark.range(0, 3000, 1, 1).selectExpr("id % 3 AS app", key_expr))
    [profile] = skew.profile_keys((df, [["app"], ["key"]]))
    assert (profile.n_rows, sorted(profile.hot.values())) == (
        3000,
        [100, 500, 1000, 1000],
    )

    lookup_df = df.select("key").distinct()
    joined_df = skew.skew_safe_join(
        df, lookup_df, ["key"], "inner", profile.hot, skew.NO_HOT_KEYS
    )
    partitions_per_key = Counter(
        key for key, _ in set(joined_df.select("key", spark_partition_id()).collect())
    )
    assert 10 < partitions_per_key[-1] <= 20 and 1 < partitions_per_key[-2] <= 4


def test_row_salt_is_independent_of_input_order(spark):
    df = spark.range(0, 500, 1, 1).selectExpr("id % 7 AS value", "id")
    asc_df, desc_df = (
        materialize(df.sort("id", ascending=ascending).drop("id"))
        for ascending in (1, 0)
    )
    assert to_sorted_rows(skew.with_salt_seed(asc_df)) == to_sorted_rows(
        skew.with_salt_seed(desc_df)
    )


def test_large_dictionary_is_not_broadcast(spark, configure, monkeypatch, plan_of):
    configure(CLUSTER_LIKE_CONF)
    names_df = spark.range(3).selectExpr("string(id) AS user_name")
    assert "Broadcast" in plan_of(features.encode(names_df, {"1": 7}))
    monkeypatch.setattr(sizes, "SMALL_BYTES", 0)
    encoded_df = features.encode(names_df, {"1": 7})
    assert "Broadcast" not in plan_of(encoded_df)
    assert to_sorted_rows(encoded_df) == [("0", -1), ("1", 7), ("2", -1)]


def test_table_with_many_row_groups_is_not_repartitioned(
    spark, small_dir, tmp_path: Path
):
    lines = pq.read_table(f"{small_dir}/feature_csv.parquet")
    pq.write_table(lines, tmp_path / "many.parquet", row_group_size=1)
    df = spark.read.parquet(str(tmp_path / "many.parquet"))
    assert repartition_for_parsing(df, df, rows_per_task=1) is df
