"""The shard lookup table is balanced and stable, and shard assignment needs no shuffle."""

from collections import Counter

import pytest
from pyspark.sql.functions import pmod, xxhash64

from loadcast.llm import sharding
from tests.llm.corpus import to_multiset, get_executed_plan, table


def test_slots_are_assigned_round_robin_in_preference_order():
    preferences = [list(sharding.preference_order(shard, 11)) for shard in range(3)]
    assert all(sorted(order) == list(range(11)) for order in preferences)
    shard_by_slot = {}
    for i in range(11):
        shard_by_slot[
            next(slot for slot in preferences[i % 3] if slot not in shard_by_slot)
        ] = (i % 3)
    assert sharding.build_lookup_table(range(3), 11) == [
        shard_by_slot[slot] for slot in range(11)
    ]


def test_slots_are_balanced_and_few_are_reassigned_on_shard_removal():
    before = sharding.build_lookup_table(range(64))
    after = sharding.build_lookup_table(set(range(64)) - {7})
    assert set(Counter(before).values()) == {1024, 1025}
    assert sum(old not in (7, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "size"), [(3, 9), (0, 7), (8, 7), (1, 1)])
def test_rejects_invalid_shard_count_or_table_size(shards, size):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(range(shards), size)


def test_assigns_shards_from_lookup_table_with_broadcast_join(spark):
    docs_df = spark.range(-500, 500).selectExpr("id AS doc_id", "'same' AS text")
    sharded_df = sharding.assign_shards(docs_df, range(5), 101)
    lookup_table = sharding.build_lookup_table(range(5), 101)
    rows = sharded_df.select("shard", pmod(xxhash64("doc_id"), 101)).collect()
    assert len(rows) == 1000 and all(
        shard == lookup_table[slot] for shard, slot in rows
    )
    assert "BroadcastHashJoin" in get_executed_plan(sharded_df)
    assert not any(
        node in get_executed_plan(sharded_df)
        for node in ("hashpartitioning", "Python", "Arrow", "RDD")
    )


def test_edge_case_rows_round_trip_through_shard_partitions(spark, folder):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (3, "b"), (4, "w " * 500_000)]
    rows += [(None, f"text {n}") for n in range(40)] + [(None, None)]
    docs_df = table(spark, rows).selectExpr("*", "7 AS slot", "'x' AS shard")
    stored_df = sharding.write_shards(
        sharding.assign_shards(docs_df, range(4)), str(folder / "out")
    )
    actual = stored_df.collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*row, 7) for row in rows
    )
    assert len({row.shard for row in actual if row.doc_id == 3}) == 1
    assert {row.shard for row in actual if row.doc_id is None} == {0, 1, 2, 3}
    assert {f"shard={n}" for n in range(4)} <= set((folder / "out").names())


def test_empty_table(spark, folder):
    stored_df = sharding.write_shards(
        sharding.assign_shards(table(spark, [])), str(folder / "out")
    )
    assert stored_df.columns == ["doc_id", "text", "shard"] and stored_df.isEmpty()
