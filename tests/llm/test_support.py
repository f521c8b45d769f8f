"""Tests for word splitting, skewed groups and connected components."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit, spark_partition_id

from loadcast.llm.support import arrays, groups, tables
from loadcast.llm.support.components import EDGES_SCHEMA, connected_components
from loadcast.llm.support.words import shingle_sets, split_words, extract_words
from loadcast.storage.workspace import materialize
from tests.llm.corpus import get_executed_plan, find_connected_components, table, words

TEXTS = st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = split_words(*arrays.from_binary(pa.array(texts, pa.string())))
    expected = [word for text in texts for word in words(text)]
    assert list(tokenized.offsets) == list(
        arrays.lengths_to_offsets([len(words(text)) for text in texts])
    )
    assert (
        len(set(zip(tokenized.hashes, expected)))
        == len(set(tokenized.hashes))
        == len(set(expected))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, shingle_size):
    def compute_shingles(batch):
        tokenized = split_words(*arrays.from_binary(pa.array(batch, pa.string())))
        return arrays.to_lists(*shingle_sets(tokenized, shingle_size)).to_pylist()

    assert compute_shingles(texts) == [compute_shingles([text])[0] for text in texts]


def test_sql_word_extraction_matches_reference(spark):
    texts = [None, "", " A\x0bb\xa0c É\n"]
    rows = (
        table(spark, enumerate(texts))
        .select("text", extract_words(col("text")))
        .collect()
    )
    assert dict(rows) == {text: words(text) for text in texts}


def test_connected_components_across_many_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-20, 20), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (7000, 7000),
    ] * 2
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table(spark, edges, EDGES_SCHEMA, 6), edges_per_task=5
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_salting_spreads_skewed_group_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = materialize(
        spark.range(0, 9000, 1, 1).selectExpr("id", "if(id < 6000, -1, id) AS key")
    )
    joined_df = groups.with_group_totals(
        groups.with_salt(skewed_df, "id"), ["key"], count("*").alias("n")
    )
    actual = joined_df.select("n", spark_partition_id()).collect()
    assert Counter(n for n, _ in actual) == {6000: 6000, 1: 3000}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 1500


def test_tiles_cover_each_pair_with_an_inner_row_exactly_once(spark):
    tiled_df = groups.replicate_to_tiles(
        spark.range(20), col("id") < 9, lit(3), lit(2), col("id")
    )
    pair_counts = Counter(
        frozenset((a.id, b.id))
        for a, b in combinations(tiled_df.collect(), 2)
        if [a.left_block, a.right_block]
        == [b.left_block, b.right_block]
        == sorted([a.block, b.block])
    )
    assert pair_counts == {
        frozenset(pair): 1 for pair in combinations(range(20), 2) if min(pair) < 9
    }


def test_broadcasts_only_tables_within_size_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(10)
    assert "Broadcast" in get_executed_plan(
        df.join(tables.broadcast_if_small(df), "id")
    )
    large_df = tables.broadcast_if_small(df, tables.BROADCAST_BYTES)
    assert "Broadcast" not in get_executed_plan(df.join(large_df, "id"))
