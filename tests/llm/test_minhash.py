"""Test MinHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from loadcast.llm import minhash
from loadcast.llm.support import arrays, tables
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    is_similar,
    generate_text,
    find_connected_components,
    table,
    words,
)


def shingles(text, shingle_size):
    tokens = words(text)
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def brute_force_dedup(rows, shingle_size):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    pairs = combinations(doc_shingles, 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if None not in (a, b) and is_similar(x, y)
    ]
    component_ids = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]


def generate_near_duplicate_clusters(rng):
    """Generate variants around the similarity threshold, so many bucket members don't match their centre."""
    texts = []
    for num_words in (40, 120, 300):
        base_text = mutated_text = generate_text(rng, num_words)
        texts += [
            replace_random_words(rng, base_text, rng.randint(0, num_words // 12))
            for _ in range(50)
        ]
        texts += [
            mutated_text := replace_random_words(rng, mutated_text, num_words // 40)
            for _ in range(15)
        ]
    texts += [texts[0]] * 90 + [generate_text(rng, 30) for _ in range(30)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(("size", "block_size"), [(2, 1000), (2, 6), (5, 1000)])
def test_clusters_match_brute_force(spark, size, block_size):
    rows = generate_near_duplicate_clusters(random.Random(size + block_size))
    config = minhash.MinHashConfig(shingle_words=size, block_size=block_size)
    result_df = minhash.cluster_near_duplicates(table(spark, rows), config)
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_dedup(rows, size)
    )


def test_clusters_similar_members_when_neither_matches_bucket_centre(
    spark, monkeypatch
):
    def make_constant_sketches(hashes, offsets, donors):
        return np.zeros((len(offsets) - 1, len(donors)), np.uint8)

    monkeypatch.setattr(minhash, "one_permutation_sketches", make_constant_sketches)
    rows = generate_near_duplicate_clusters(random.Random(8))
    result_df = minhash.cluster_near_duplicates(
        table(spark, rows), minhash.MinHashConfig(2, block_size=40)
    )
    assert to_multiset(result_df.collect()) == to_multiset(brute_force_dedup(rows, 2))


def test_edge_cases_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    rng = random.Random(9)
    long_text = generate_text(rng, 100_000)
    suffix = generate_text(rng, 50_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Word"),
        (6, "word\t"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (10, "a b c d e"),
        (11, "a b c d e f"),
        (12, "a b c d"),
        (None, "a b c d e"),
    ]
    rows += [(20, "same row"), (20, "same row"), (21, "same row"), (21, "word")]
    rows += [
        (30, long_text),
        (31, replace_random_words(rng, long_text, 99)),
        (32, f"{long_text} {suffix}"),
    ]
    docs_df = table(spark, rows).selectExpr(
        "*", "'x' AS component_id", "1 AS text_key", "2 AS salt"
    )
    result_df = minhash.cluster_near_duplicates(
        docs_df, minhash.MinHashConfig(shingle_words=2)
    )
    assert to_multiset(result_df.collect()) == to_multiset(brute_force_dedup(rows, 2))


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, -1])
def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (None, "c"),
        (None, "d"),
    ]
    docs_df = table(spark, rows).selectExpr("*", "7 AS count", "8 AS `a.b`")
    deduped_df = minhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.collect()) == to_multiset(
        (*row, 7, 8) for row in [rows[0], *rows[3:]]
    )


def test_empty_table(spark):
    result_df = minhash.cluster_near_duplicates(table(spark, []))
    assert (
        result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result_df.isEmpty()
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_estimate_jaccard_similarity(size):
    donors = minhash.densification_order(240)
    estimates = []
    for trial in range(60):
        hashes = arrays.mix64(np.arange(size + size // 4) + trial * 10**6)
        pair_hashes = np.concatenate([np.sort(hashes[:size]), np.sort(hashes[-size:])])
        left, right = minhash.one_permutation_sketches(
            pair_hashes, np.arange(3) * size, donors
        )
        estimates.append(np.mean(left == right))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.02)
    assert np.std(estimates) < 0.06
