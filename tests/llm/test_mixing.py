"""Test that data mixing meets per-source targets using exponentially tilted sampling rates."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from loadcast.llm import jobs, mixing
from loadcast.llm.support import tables
from tests.llm.corpus import to_multiset, table

DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def taken(rows, weight_column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row.size * row[weight_column]
    return totals


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 1000, "c": 70, None: 0}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}
    assert mixing.allocate_by_weight(sizes, weights, 300) == {
        "a": 20,
        "b": 140,
        "c": 140,
        None: 0,
    }
    assert mixing.allocate_by_weight(sizes, {"a": 1}, 300) == {
        "a": 20,
        "b": 0,
        "c": 0,
        None: 0,
    }


def test_tilted_rates_meet_targets_before_and_after_rounding(spark):
    rng = random.Random(10)
    sources = ["up", "down", "nearly all", "all", "little", "unwanted", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1.2)), sources[n % 7]) for n in range(1400)
    ]
    stats = mixing.compute_corpus_stats(table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA))
    factors = dict(zip(sources, [1.4, 0.5, 1.995, 2, 0.01, 0, 1]))
    targets = {
        source: factors[source] * size for source, size in stats.source_sizes.items()
    }
    plan = mixing.plan_mix(stats, targets).collect()
    tilts = mixing.solve_tilts(stats, targets)

    assert taken(plan, "rate") == pytest.approx(targets, abs=0.5)
    assert taken(plan, "copies") == pytest.approx(targets, abs=20)
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in plan
    )
    for row in (row for row in plan if row.size):
        assert row.rate == pytest.approx(
            math.exp(min(tilts[row.source] * row.size, math.log(2)))
        )

    reordered_plan_df = mixing.plan_mix(
        mixing.compute_corpus_stats(
            table(spark, rows[::-1], DOCUMENT_WITH_SOURCE_SCHEMA, 5)
        ),
        targets,
    )
    assert to_multiset(
        reordered_plan_df.select("doc_id", "copies").collect()
    ) == to_multiset((r.doc_id, r.copies) for r in plan)


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, -1])
def test_edge_cases_and_heavily_duplicated_documents(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(n, "a b c", "copies") for n in range(600)] + [
        (700, "a b", "repeats")
    ] * 400
    rows += [(None, None, "blank"), (801, "", "blank"), (802, "w " * 200_000, "long")]
    docs_df = table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA).selectExpr(
        "*", "'x' AS size", "1 AS copies", "2 AS `a.b`"
    )
    resampled_df = mixing.resample_corpus(
        mixing.compute_corpus_stats(docs_df),
        {"copies": 2400, "repeats": 200, "long": 10**9},
    )
    assert resampled_df.columns == docs_df.columns
    counts = Counter(
        (row.source, row.size) for row in resampled_df.drop("text").collect()
    )
    assert counts.pop(("repeats", "x")) == pytest.approx(100, abs=6)
    assert counts == {("copies", "x"): 800, ("blank", "x"): 2, ("long", "x"): 2}


def test_resampling_meets_target_with_one_duplicate_per_partition(spark):
    docs_df = spark.range(0, 40, 1, 40).selectExpr(
        "7L AS doc_id", "'a b' AS text", "'s' AS source"
    )
    assert mixing.resample_corpus(
        mixing.compute_corpus_stats(docs_df), {"s": 120}
    ).count() == pytest.approx(60, abs=2)


def test_supports_custom_size_column(spark):
    docs_df = table(
        spark,
        [(1, "", "a"), (None, "", "a"), (-4, "", "b"), (5, "", "a")],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    assert mixing.compute_corpus_stats(docs_df, col("doc_id")).source_sizes == {
        "a": 6,
        "b": 0,
    }


def test_empty_table(spark):
    stats = mixing.compute_corpus_stats(table(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA))
    assert mixing.plan_mix(stats, jobs.compute_source_targets(stats)).collect() == []


def test_job_assigns_weights_in_source_name_order(spark, folder):
    rows = [(n, "w " * 10, ["B", "a", "é", None][n % 4]) for n in range(40)]
    table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    totals_df = (
        jobs.mix_sources(spark, str(folder))
        .groupBy(col("doc_id") % 4, "source_size", "target")
        .sum("taken")
    )
    expected = [
        (0, 100, 200, 200),
        (1, 100, 200 / 3, 70),
        (2, 100, 400 / 3, 130),
        (3, 100, 200, 200),
    ]
    assert sorted(totals_df.collect()) == [pytest.approx(row) for row in expected]
