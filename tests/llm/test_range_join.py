"""Test the range join against a brute-force pairwise comparison."""

import math
from itertools import combinations

import numpy as np
import pytest

from loadcast.llm.range_join import (
    RangeJoinConfig,
    cluster_near_duplicate_vectors,
    find_candidate_cells,
)
from loadcast.llm.support import tables
from tests.llm.corpus import to_multiset, find_connected_components, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows, min_cosine):
    def is_near_duplicate(a, b):
        cosine = np.dot(a[1], b[1]) / math.sqrt(np.dot(a[1], a[1]) * np.dot(b[1], b[1]))
        return a[2] == b[2] and cosine >= min_cosine

    edges = [(a[0], b[0]) for a, b in combinations(rows, 2) if is_near_duplicate(a, b)]
    component_ids = find_connected_components([row[0] for row in rows], edges)
    return [
        (n, sum(n in edge for edge in edges), component_ids[n], component_ids[n] == n)
        for n, _, _ in rows
    ]


@pytest.mark.parametrize(
    ("settings", "broadcast_bytes"),
    [
        (RangeJoinConfig(), tables.BROADCAST_BYTES),
        (RangeJoinConfig(cell_size=8, block_size=7), tables.BROADCAST_BYTES),
        (RangeJoinConfig(cell_size=8, block_size=7), -1),
    ],
)
def test_matches_brute_force_regardless_of_cell_and_block_size(
    spark, monkeypatch, settings, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(240, 4))
    dense_cluster = 1 + 0.12 * rng.normal(size=(80, 4))
    points = [*scattered, *dense_cluster, *[dense_cluster[0]] * 60]
    rows = [
        (int(n), point.tolist(), int(n % 5 == 0))
        for n, point in zip(rng.permutation(380), points)
    ]
    result_df = cluster_near_duplicate_vectors(
        table(spark, rows, VECTOR_SCHEMA), ["label"], settings
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_dedup(rows, 0.98)
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [(30, [1e300, 0.0], 1), (31, [1e-300, 0.0], 1), (32, [1.0, 0.0, 0.0], 1)]
    # Cosine similarity to vector 40 is exactly 0.6 for vector 41 and just below that for 42.
    rows += [(40, [1.0, 0.0], 2), (41, [3.0, 4.0], 2), (42, [3.0, -4.000000001], 2)]
    rows += [(50, [1.0] * 5000, 3)] * 2
    vectors_df = table(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS n_links", "1 AS salt", "2 AS node"
    )
    result_df = cluster_near_duplicate_vectors(
        vectors_df, ["label"], RangeJoinConfig(0.6, cell_size=1)
    )
    expected = [(n, 0, n, True) for n in (*range(12), 20, 21, None, 32, 42)]
    expected += [(50, 1, 50, True)] * 2
    expected += [
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_empty_table(spark):
    result_df = cluster_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )


def test_only_points_near_a_boundary_have_multiple_candidate_cells():
    angles = np.radians([0, 30, 40, 50])
    nearest_cells, candidate_mask = find_candidate_cells(
        np.c_[np.cos(angles), np.sin(angles)], np.eye(2), 0.2
    )
    assert nearest_cells.tolist() == [0, 0, 0, 1]
    assert candidate_mask.all(axis=1).tolist() == [False, False, True, True]
