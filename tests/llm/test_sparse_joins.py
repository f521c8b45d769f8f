"""Joins with a table too large to broadcast keep all matches and shuffle few unmatched rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from loadcast.llm.support import sparse_joins, tables

KEYS = ["id", "name"]


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(monkeypatch, configure):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def rows(spark):
    return spark.range(-50_000, 50_000).selectExpr(
        "id", "string(nullif(id, 0)) AS name"
    )


def test_dense_bloom_filter_keeps_all_matches_with_few_false_positives(
    rows, monkeypatch
):
    # With 16 rows, the Bloom filter has about 10 bits per key.
    monkeypatch.setattr(sparse_joins, "_ROW_BITS", 4)
    right_df = rows.filter("id % 16 = 0")
    matching_ids = set(range(-50_000, 50_000, 16)) - {0}

    candidate_ids = {
        row.id for row in sparse_joins.likely_matches(rows, right_df, KEYS).collect()
    }
    assert matching_ids < candidate_ids and len(candidate_ids - matching_ids) < 3000
    joined_df = sparse_joins.join_sparse(rows, right_df, KEYS, "semi")
    assert sorted(row.id for row in joined_df.collect()) == sorted(matching_ids)


@pytest.mark.parametrize(
    ("module", "limit", "value"),
    [
        (tables, "BROADCAST_BYTES", 2**20),
        (sparse_joins, "_ROW_BITS", 4),
        (sparse_joins, "_SATURATING_KEYS", 0),
    ],
)
def test_anti_join_drops_exactly_the_matches_across_size_thresholds(
    rows, monkeypatch, module, limit, value
):
    monkeypatch.setattr(module, limit, value)
    left_df = rows.selectExpr(
        "'x' AS filter_row", "*", "1 AS filter_blocks", "2 AS _key0"
    )
    join_keys = {name: col(name) for name in KEYS}
    unmatched_df = sparse_joins.anti_join(
        left_df, rows.filter("id % 16 = 0"), join_keys
    )
    assert unmatched_df.columns == left_df.columns
    assert sorted(unmatched_df.toArrow()["id"].to_pylist()) == [
        n for n in range(-50_000, 50_000) if n % 16
    ]


def test_anti_join_does_not_shuffle_bloom_filter_misses(rows):
    left_df = rows.withColumn("home", spark_partition_id())
    unmatched_df = sparse_joins.anti_join(
        left_df, rows.filter("id % 16 = 0"), {"id": col("id")}
    )
    assert (
        unmatched_df.withColumn("now", spark_partition_id())
        .filter("now != home")
        .count()
        < 100
    )


def test_empty_right_table_yields_no_candidates(rows):
    assert sparse_joins.likely_matches(rows, rows.limit(0), KEYS).isEmpty()


def test_rejects_left_join(rows):
    with pytest.raises(ValueError, match="not 'left'"):
        sparse_joins.join_sparse(rows, rows, KEYS, "left")
