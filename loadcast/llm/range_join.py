"""Near-duplicate detection for embeddings using an exact metric-space range join.

For unit vectors, cosine similarity >= t is equivalent to Euclidean distance <= sqrt(2 - 2t).

1. Deduplicate identical vectors, keeping a count of the copies.
2. Assign each vector to its home cell, that of its nearest pivot. Larger groups use more pivots.
3. Replicate it to the cells that the triangle inequality cannot prune. Replication between two
   cells goes in one direction only, so each candidate pair is compared exactly once.
4. Join each cell independently using matrix products, splitting large cells into tiles. A tile
   emits a neighbour count and one edge per vector instead of all matching pairs.

Pivots affect only partitioning, never the result. As with any exact method, pruning works best on
clustered embeddings and saves little on high-dimensional uniform noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    first,
    forall,
    lit,
    posexplode,
    size,
    xxhash64,
)

from loadcast.llm.support import arrays, groups
from loadcast.llm.support.components import connected_components, find_component_roots
from loadcast.llm.support.tables import broadcast_if_small, lookup_join
from loadcast.storage.workspace import materialize

_DIGEST_KEY = ["digest_high", "digest_low"]
_CELL_KEY = ["group_high", "group_low", "pivot"]
_LINKS_SCHEMA = "digest_high long, digest_low long, n_near long, node long, parent long"

# Tolerance well above the double-precision rounding error of a cosine or distance.
_EPSILON = 1e-7
_DISTANCES_PER_BATCH = 2**20


@dataclass(frozen=True)
class RangeJoinConfig:
    """Cosine similarity threshold, plus tuning parameters that do not affect the result.

    Each group uses one pivot per `cell_size` vectors, from a shared sample of up to `max_pivots`.
    A task compares two blocks of about `block_size` vectors at a time.
    """

    min_cosine: float = 0.98
    cell_size: int = 500
    max_pivots: int = 4096
    block_size: int = 1500

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine <= 1:
            raise ValueError(
                f"a cosine lies between -1 and 1, not at {self.min_cosine}"
            )
        if min(self.cell_size, self.max_pivots, self.block_size) < 1:
            raise ValueError("cell_size, max_pivots and block_size must be positive")

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine)


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    group_cols: Sequence[str] = (),
    config: RangeJoinConfig = RangeJoinConfig(),
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`) rows into connected components of near-duplicates.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Vectors with the same
    dimension and `group_cols` values are linked if their cosine similarity is >= `min_cosine`.
    `n_links` counts the other directly linked rows, `component_id` is the smallest id in the
    component, and `kept` is true for the vector with that id.

    A row has no links if its id or a `group_cols` value is null, or if its vector is null, empty,
    all zeros, or contains a null, NaN or infinity. Rows with a null id have a null `component_id`
    and are kept. Duplicate rows are linked to each other, and rows that share an id share a
    component.
    """
    salted = groups.with_salt(_with_digests(vectors, group_cols), "vec_id")
    distinct = salted.filter("is_usable").groupBy(
        *_DIGEST_KEY, "group_high", "group_low"
    )
    distinct = materialize(
        distinct.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("n_copies"),
            first("embedding").alias("embedding"),
            groups.collect_salts(),
        )
    )
    links = materialize(_join_cells(_assign_cells(distinct, config), config))

    degrees = links.groupBy(*_DIGEST_KEY).agg(F.sum("n_near").alias("n_near"))
    canonical = distinct.join(degrees, _DIGEST_KEY, "left").selectExpr(
        *_DIGEST_KEY,
        groups.SALT,
        "node AS parent",
        "n_copies - 1 + coalesce(n_near, 0) AS n_links",
    )
    ids = salted.select("vec_id", *_DIGEST_KEY, groups.SALT)
    link_counts = materialize(
        groups.salted_join(ids, canonical, _DIGEST_KEY, "left").drop(*_DIGEST_KEY)
    )
    edges = links.select("node", "parent").union(link_counts.select("vec_id", "parent"))
    clustered = lookup_join(
        link_counts.selectExpr("vec_id", "coalesce(n_links, 0) AS n_links"),
        broadcast_if_small(connected_components(edges)),
        {"node": col("vec_id")},
        lambda match: {"component_id": coalesce(match.parent, "vec_id")},
    )
    return clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest pivot and a mask of the cells that may contain a neighbour.

    By the triangle inequality, a neighbour in pivot p's cell requires
    d(x, p) <= d(x, home) + 2 * radius. In Euclidean space, x must also lie within `radius` of the
    hyperplane that bisects the two pivots.
    """
    sq_distances = _squared_distances(points, pivots)
    home_cells = sq_distances.argmin(axis=1)
    min_sq_distances = sq_distances.min(axis=1, keepdims=True)
    margin = 2 * radius + _EPSILON
    in_triangle_bound = np.sqrt(sq_distances) <= np.sqrt(min_sq_distances) + margin
    pivot_distances = np.sqrt(_squared_distances(pivots[home_cells], pivots))
    in_hyperplane_bound = (
        sq_distances - min_sq_distances <= margin * pivot_distances + _EPSILON
    )
    return home_cells, in_triangle_bound & in_hyperplane_bound


def _with_digests(vectors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add 128-bit digests of each row's group key and of its vector within that group."""
    embedding = col("embedding")
    is_usable = forall(embedding, lambda x: F.abs(x) < math.inf) & exists(
        embedding, lambda x: x != 0
    )
    for name in ("vec_id", *group_cols):
        is_usable &= col(name).isNotNull()
    is_usable = coalesce(is_usable, lit(False))
    group_key = [size(embedding), *group_cols]
    return vectors.select(
        col("vec_id").cast("long"),
        embedding,
        is_usable.alias("is_usable"),
        *(
            xxhash64(lit(half), *cols).alias(f"{name}_{half}")
            for name, cols in (
                ("group", group_key),
                ("digest", [*group_key, is_usable, embedding]),
            )
            for half in ("high", "low")
        ),
    )


def _assign_cells(distinct: DataFrame, config: RangeJoinConfig) -> DataFrame:
    """Return one row per vector and assigned cell, with `is_home` false for replicas."""
    sample = (
        distinct.orderBy(*_DIGEST_KEY)
        .limit(config.max_pivots)
        .select("embedding")
        .toArrow()
    )
    pivots = [vector.values.to_numpy() for vector in sample["embedding"]]
    with_counts = groups.with_materialized_totals(
        groups.with_salt(distinct, *_DIGEST_KEY),
        ["group_high", "group_low"],
        ceil(F.count("*") / config.cell_size).alias("n_pivots"),
    )
    pivots_bc = distinct.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("array<long>")
    def cell_ids(embeddings: pa.Array, n_pivots: pa.Array) -> pa.Array:
        return _compute_cell_ids(
            embeddings, n_pivots.to_numpy(), pivots_bc, config.radius
        )

    with_cells = with_counts.withColumn(
        "cells", cell_ids("embedding", "n_pivots")
    ).drop("n_pivots")
    assignments = materialize(with_cells).select(
        "*", posexplode("cells").alias("nth", "pivot")
    )
    return assignments.withColumn("is_home", col("nth") == 0).drop("cells", "nth")


def _compute_cell_ids(
    embeddings: pa.Array, n_pivots: np.ndarray, pivots_bc: Broadcast, radius: float
) -> pa.Array:
    """Return each vector's home cell, followed by the cells it is replicated to."""
    dims = embeddings.value_lengths().to_numpy()
    n_pivots = np.minimum(n_pivots, len(pivots_bc.value))
    row_chunks = [np.empty(0, np.int64)]
    cell_chunks = [np.empty(0, np.int64)]
    for dim, count in set(zip(dims.tolist(), n_pivots.tolist())):
        pivots = _l2_normalize(
            np.stack([np.resize(pivot, dim) for pivot in pivots_bc.value[:count]])
        )
        indices = np.flatnonzero((dims == dim) & (n_pivots == count))
        for rows in np.array_split(
            indices, math.ceil(len(indices) * count / _DISTANCES_PER_BATCH)
        ):
            points = _l2_normalize(arrays.to_matrix(embeddings.take(rows), dim))
            home_cells, is_candidate = find_candidate_cells(points, pivots, radius)
            point_idx, target = np.nonzero(is_candidate)
            source = home_cells[point_idx]
            # Choose the direction by parity so each cell receives replicas from half of the others.
            is_replica = (target != source) & (
                (target > source) == ((target + source) % 2 == 0)
            )
            row_chunks += [rows, rows[point_idx[is_replica]]]
            cell_chunks += [home_cells, target[is_replica]]
    row_idx = np.concatenate(row_chunks)
    offsets = arrays.lengths_to_offsets(np.bincount(row_idx, minlength=len(embeddings)))
    return arrays.to_lists(
        np.concatenate(cell_chunks)[row_idx.argsort(kind="stable")], offsets
    )


def _join_cells(assignments: DataFrame, config: RangeJoinConfig) -> DataFrame:
    is_home = col("is_home")
    with_counts = groups.with_materialized_totals(
        groups.with_salt(assignments, *_DIGEST_KEY),
        _CELL_KEY,
        ceil(count_if(is_home) / config.block_size).alias("home_blocks"),
        ceil(count_if(~is_home) / config.block_size).alias("visitor_blocks"),
        having="home_blocks > 0",
    )
    tiles = groups.replicate_to_tiles(
        with_counts,
        is_home,
        col("home_blocks"),
        col("visitor_blocks"),
        col("digest_low"),
    )
    compare = partial(_join_tiles, config.min_cosine)
    return groups.map_groups(
        tiles, [*_CELL_KEY, *groups.TILE_KEY], compare, _LINKS_SCHEMA
    )


def _join_tiles(
    min_cosine: float, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    embeddings = tiles["embedding"]
    n_copies = tiles["n_copies"].to_numpy()
    dims = embeddings.value_lengths().to_numpy()
    n_near = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for left, right in groups.iter_tile_blocks(tiles, offsets):
        blocks = (
            arrays.to_matrix(embeddings.take(side), dims[left[0]])
            for side in (left, right)
        )
        is_match = _meets_cosine_threshold(*blocks, min_cosine)
        if left[0] == right[0]:
            is_match = np.triu(is_match, 1)
        if is_match.any():
            n_near[left] += is_match @ n_copies[right]
            n_near[right] += n_copies[left] @ is_match
            start, stop = min(left[0], right[0]), max(left[-1], right[-1]) + 1
            endpoints = (
                (side - start)[i]
                for side, i in zip((left, right), np.nonzero(is_match))
            )
            roots[start:stop] = start + find_component_roots(stop - start, *endpoints)
    columns = {name: tiles[name] for name in _DIGEST_KEY}
    columns |= {
        "n_near": n_near,
        "node": tiles["node"],
        "parent": tiles["node"].take(roots),
    }
    yield pa.record_batch(columns).filter(n_near > 0)


def _meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the row pairs whose cosine similarity is at least `min_cosine`.

    Matrix product rounding depends on shape, so borderline pairs are recomputed individually.
    """
    cosines = _l2_normalize(left) @ _l2_normalize(right).T
    is_match = cosines >= min_cosine + _EPSILON
    borderline = np.argwhere(~is_match & (cosines > min_cosine - _EPSILON))
    for pairs in np.array_split(
        borderline, len(borderline) * left.shape[1] // _DISTANCES_PER_BATCH + 1
    ):
        a = _rescale_rows(left[pairs[:, 0]])
        b = _rescale_rows(right[pairs[:, 1]])
        norm_products = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        is_match[pairs[:, 0], pairs[:, 1]] = (a * b).sum(
            axis=1
        ) / norm_products >= min_cosine
    return is_match


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Rescale each row by a power of two (an exact operation) to avoid overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_rows(vectors)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), _EPSILON)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_norm_sums = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1)
    return np.maximum(sq_norm_sums - 2 * left @ right.T, 0)
