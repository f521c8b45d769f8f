"""Near-duplicate document detection with one-permutation MinHash and LSH.

1. Compute a sketch per text: hash its shingles once, keep the minimum hash in each bin, and fill
   empty bins using optimal densification (Shrivastava, 2017).
2. Deduplicate documents with identical shingle sets, so exact duplicates skip the later stages.
3. Split sketches into bands and bucket them by band value. Compare each member only with the
   bucket's centre, giving a star graph of n - 1 edges instead of n(n - 1) / 2 pairs.
4. Members can be similar to each other but not to the centre. If a bucket still spans several
   components, compare each member outside the largest with the rest, prefiltering by sketch.

Every edge is verified against the full sets of 64-bit shingle hashes. With the default settings,
the LSH false negative rate for a pair exactly at the threshold is about five in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from loadcast.llm.support import arrays, groups
from loadcast.llm.support.components import EDGES_SCHEMA, connected_components
from loadcast.llm.support.similarity import threshold_to_fraction, meets_threshold
from loadcast.llm.support.sparse_joins import join_sparse, anti_join
from loadcast.llm.support.tables import (
    broadcast_if_small,
    document_key,
    lookup_join,
    alias_columns,
)
from loadcast.llm.support.words import shingle_sets, split_text_batches, split_words
from loadcast.storage.workspace import materialize

_DOCUMENT_KEY = ["doc_id", "text_key"]
_SHINGLE_SET_KEY = ["n_shingles", "digest_high", "digest_low"]
_SKETCHES_SCHEMA = "doc_id long, text_key long, n_shingles long, digest_high long, digest_low long, sketch binary"
# Documents with the same `cell` go to one task, which compares each with its `partners`.
_STARS_SCHEMA = (
    "cell long, doc_id long, text_key long, component long, partners array<long>"
)

# Prune a pair only if its matching bin count is this many standard deviations below the count
# expected at the threshold.
_PREFILTER_STDDEVS = 6
# A document uses one slot in a block, plus one more for every this many shingles.
_SHINGLES_PER_SLOT = 2000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_bins) ** bands, so a
    lower `threshold` needs shorter bands. `block_size` limits how many documents a task holds in
    memory at once and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_bins: int = 6
    block_size: int = 1000

    def __post_init__(self) -> None:
        threshold_to_fraction(self.threshold)
        if min(self.shingle_words, self.bands, self.band_bins, self.block_size) < 1:
            raise ValueError(
                "shingle_words, bands, band_bins and block_size must be positive"
            )

    @property
    def bins(self) -> int:
        return self.bands * self.band_bins

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching bins for a pair to qualify for an exact comparison."""
        expected = self.bins * self.threshold
        return expected - _PREFILTER_STDDEVS * math.sqrt(
            expected * (1 - self.threshold)
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least the threshold.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    A text shorter than a shingle counts as one shingle; a text with no words matches nothing.
    Rows that share an id are treated as one document with the edges of all its texts. A row with a
    null id matches nothing, has a null `component_id` and is kept.
    """
    sketches, components = _sketch_and_link(docs, settings)
    clusters = lookup_join(
        sketches.select("doc_id", "n_shingles"),
        broadcast_if_small(components),
        {"node": col("doc_id")},
        lambda matched: {"component_id": coalesce(matched.parent, "doc_id")},
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    sketches, components = _sketch_and_link(docs, settings)
    retained = anti_join(docs, components, {"node": col("doc_id").cast("long")})

    duplicate_ids = materialize(sketches.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return retained
    duplicate_ids = broadcast_if_small(duplicate_ids)
    same_id = retained["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    deduplicated = retained.join(duplicate_ids, same_id, "semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return retained.join(duplicate_ids, same_id, "anti").union(deduplicated)


def one_permutation_sketches(
    hashes: np.ndarray, offsets: np.ndarray, probe_order: np.ndarray
) -> np.ndarray:
    """Compute a sketch of one byte per bin for each sorted hash set; see `densification_order`."""
    sizes, bins = np.diff(offsets), len(probe_order)
    bin_ids = arrays.segment_ids(sizes) * bins + (
        (hashes >> 32) * np.uint64(bins) >> 32
    ).view(np.int64)
    starts = arrays.run_starts(bin_ids)
    min_hashes = np.zeros(len(sizes) * bins, np.uint64)
    is_filled = np.repeat(sizes == 0, bins)
    min_hashes[bin_ids[starts]], is_filled[bin_ids[starts]] = hashes[starts], True

    empty, n_probed = np.flatnonzero(~is_filled), 0
    while empty.size:
        attempts = max(1, min(n_probed, 2**20 // empty.size))
        local_bin = empty % bins
        probes = (empty - local_bin)[:, None] + probe_order[
            local_bin, n_probed : n_probed + attempts
        ]
        source_bin = probes[np.arange(empty.size), is_filled[probes].argmax(axis=1)]
        found = is_filled[source_bin]
        min_hashes[empty[found]] = min_hashes[source_bin[found]]
        empty = empty[~found]
        n_probed = n_probed + attempts
    # Rehash with the bin index so a value copied to many bins yields an independent byte in each.
    salted_hashes = min_hashes.reshape(-1, bins) + arrays.mix64(np.arange(bins))
    return (arrays.mix64(salted_hashes) >> 56).astype(np.uint8)


def densification_order(bins: int) -> np.ndarray:
    """Return each bin's pseudorandom probe sequence, used to fill the bin when it is empty."""
    return arrays.mix64(np.arange(bins * bins)).reshape(bins, bins).argsort(axis=1)


def _sketch_and_link(
    docs: DataFrame, settings: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(*alias_columns(document_key()), "text")
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, settings), _SKETCHES_SCHEMA)
    )
    distinct_docs, duplicate_edges = _collapse_exact_duplicates(sketches)
    members = _find_candidate_buckets(distinct_docs, settings)

    candidates = materialize(members.select(*_DOCUMENT_KEY).distinct())
    texts = materialize(
        join_sparse(texts, candidates, _DOCUMENT_KEY, "semi").dropDuplicates(
            _DOCUMENT_KEY
        )
    )
    components = connected_components(
        _verify_edges(_build_centre_edges(members), texts, settings)
    )
    cross_edges = _verify_edges(
        _build_cross_component_edges(members, components, distinct_docs, settings),
        texts,
        settings,
    )
    return sketches, connected_components(
        components.union(cross_edges).union(duplicate_edges)
    )


def _compute_sketches(
    settings: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probe_order = densification_order(settings.bins)
    for batch in split_text_batches(batches):
        hashes, offsets = _compute_shingles(batch, settings)
        sketches = one_permutation_sketches(hashes, offsets, probe_order).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": np.diff(offsets),
                "digest_high": arrays.segment_sums(hashes.view(np.int64), offsets),
                "digest_low": arrays.segment_sums(
                    arrays.mix64(hashes).view(np.int64), offsets
                ),
                "sketch": arrays.to_binary(
                    sketches, np.arange(len(offsets)) * settings.bins
                ),
            }
        )


def _compute_shingles(
    batch: pa.RecordBatch, settings: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(
        split_words(*arrays.from_binary(batch["text"])), settings.shingle_words
    )


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per shingle set, and the edges linking its duplicates to it."""
    valid_docs = groups.with_salt(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), "doc_id"
    )
    distinct_docs = valid_docs.groupBy(*_SHINGLE_SET_KEY).agg(
        F.min(struct(*_DOCUMENT_KEY, "sketch")).alias("first"),
        count("*").alias("n_copies"),
        groups.collect_salts(),
    )
    distinct_docs = materialize(distinct_docs.select("*", "first.*").drop("first"))
    canonical_docs = distinct_docs.filter("n_copies > 1").selectExpr(
        *_SHINGLE_SET_KEY, groups.SALT, "doc_id AS parent"
    )
    duplicate_edges = groups.salted_join(
        valid_docs, canonical_docs, _SHINGLE_SET_KEY
    ).selectExpr("doc_id AS node", "parent")
    return distinct_docs.select(*_DOCUMENT_KEY, "n_shingles", "sketch"), duplicate_edges


def _document_cost() -> Column:
    return col("n_shingles") + _SHINGLES_PER_SLOT


def _block_count(cost: Column, settings: MinHashConfig) -> Column:
    return ceil(cost / (settings.block_size * _SHINGLES_PER_SLOT))


def _find_candidate_buckets(
    distinct_docs: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the members of LSH buckets with multiple documents, with each bucket's `centre`."""
    banded = distinct_docs.withColumn("band", explode(lit(list(range(settings.bands)))))
    band_value = substring(
        "sketch", col("band") * settings.band_bins + 1, settings.band_bins
    )
    bucketed = banded.select(
        *_DOCUMENT_KEY,
        "n_shingles",
        "band",
        xxhash64("band", band_value).alias("bucket"),
    )
    members = groups.with_group_totals(
        groups.with_salt(bucketed, *_DOCUMENT_KEY),
        ["bucket"],
        F.min(struct(*_DOCUMENT_KEY, "n_shingles")).alias("centre"),
        count("*").alias("n_members"),
        _block_count(F.sum(_document_cost()), settings).alias("n_blocks"),
        having="n_members > 1",
    )
    return materialize(members.drop("n_members"))


def _build_centre_edges(members: DataFrame) -> DataFrame:
    """Build the distinct edges between each bucket's centre and its members, as `_STARS_SCHEMA`."""
    cell = xxhash64("bucket", pmod("text_key", "n_blocks"))
    edges = (
        members.filter("text_key != centre.text_key")
        .groupBy(*_DOCUMENT_KEY, "centre")
        .agg(min_by(cell, "band").alias("cell"))
    )
    endpoints = edges.selectExpr(
        "cell",
        "stack(2, doc_id, text_key, array(centre.text_key),"
        " centre.doc_id, centre.text_key, CAST(array() AS ARRAY<LONG>))"
        " AS (doc_id, text_key, partners)",
    )
    return endpoints.distinct().withColumn("component", col("doc_id"))


def _build_cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    distinct_docs: DataFrame,
    settings: MinHashConfig,
) -> DataFrame:
    """Build candidate edges between different components within a bucket, as `_STARS_SCHEMA`."""
    non_centres = lookup_join(
        members.filter("text_key != centre.text_key").drop("centre", "n_blocks"),
        broadcast_if_small(components),
        {"node": col("doc_id")},
        lambda matched: {"component": coalesce(matched.parent, "doc_id")},
    )
    non_centres = groups.with_salt(non_centres, *_DOCUMENT_KEY)
    component_costs = non_centres.groupBy("bucket", "component").agg(
        F.sum(_document_cost()).alias("room"), groups.collect_salts()
    )
    salts = posexplode(groups.SALT).alias("nth_salt", groups.SALT)
    total_cost = F.sum(when(col("nth_salt") == 0, col("room")))
    buckets = (
        component_costs.select("bucket", "component", "room", salts)
        .groupBy("bucket")
        .agg(
            F.max(struct("room", "component")).alias("largest"),
            (total_cost - F.max("room")).alias("stray_room"),
            groups.collect_salts(),
        )
    )
    candidates = groups.salted_join(
        non_centres, buckets.filter("stray_room > 0"), ["bucket"]
    )
    tiles = groups.replicate_to_tiles(
        candidates.join(distinct_docs.drop("n_shingles"), _DOCUMENT_KEY),
        is_inner=col("component") != col("largest.component"),
        inner_blocks=_block_count(col("stray_room"), settings),
        outer_blocks=_block_count(col("largest.room"), settings),
        row_hash=col("text_key"),
    )
    tiles = tiles.withColumn("cell", xxhash64("bucket", *groups.TILE_KEY))
    tiles = tiles.drop("largest", "stray_room")
    return groups.map_groups(
        tiles,
        ["bucket", *groups.TILE_KEY],
        partial(_prefilter_edges, settings),
        _STARS_SCHEMA,
    )


def _prefilter_edges(
    settings: MinHashConfig, tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Filter cross-component candidate pairs by set size ratio and sketch similarity."""
    threshold = threshold_to_fraction(settings.threshold)
    sketch = arrays.from_binary(tiles["sketch"])[0].reshape(
        -1, settings.bands, settings.band_bins
    )
    size, component, band, key = (
        tiles[name].to_numpy()
        for name in ("n_shingles", "component", "band", "text_key")
    )
    partners = [key[:0]] * len(tiles)
    is_endpoint = np.zeros(len(tiles), bool)
    for left_rows, right_rows in groups.iter_tile_blocks(tiles, offsets):
        for row in left_rows:
            candidates = (
                right_rows[right_rows > row]
                if left_rows[0] == right_rows[0]
                else right_rows
            )
            sizes = size[candidates], size[row]
            has_similar_size = meets_threshold(
                np.minimum(*sizes), np.maximum(*sizes), threshold
            )
            candidates = candidates[
                has_similar_size & (component[candidates] != component[row])
            ]
            if not candidates.size:
                continue
            bin_matches = sketch[candidates] == sketch[row]
            is_similar = (
                bin_matches.sum(axis=(1, 2), dtype=np.int32) >= settings.least_agreement
            )
            # A pair that shares several buckets is emitted only for its first matching band.
            candidates = candidates[is_similar][
                bin_matches[is_similar].all(axis=2).argmax(axis=1) == band[row]
            ]
            if candidates.size:
                partners[row] = key[candidates]
                is_endpoint[row] = is_endpoint[candidates] = True
    adjacency = tiles.select(["cell", *_DOCUMENT_KEY, "component"])
    adjacency = adjacency.append_column(
        "partners", pa.array(partners, pa.list_(pa.int64()))
    )
    yield adjacency.filter(is_endpoint)


def _verify_edges(
    adjacency: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    compare = partial(_compare_shingle_sets, settings)
    return groups.map_groups(
        adjacency.join(texts, _DOCUMENT_KEY), ["cell"], compare, EDGES_SCHEMA
    )


def _compare_shingle_sets(
    settings: MinHashConfig, cells: pa.RecordBatch, _offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Verify edges by exact Jaccard similarity, using union-find to skip connected pairs."""
    threshold = threshold_to_fraction(settings.threshold)
    hash_sets = []
    for batch in split_text_batches([cells]):
        hashes, offsets = _compute_shingles(batch, settings)
        hash_sets += np.split(hashes, offsets[1:-1])
    row_by_key = {key: row for row, key in enumerate(cells["text_key"].to_pylist())}
    components = cells["component"].to_pylist()
    parents = {component: component for component in components}

    def find_root(row: int) -> int:
        node = components[row]
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for row, partners in enumerate(cells["partners"]):
        for other in map(row_by_key.get, partners.values.to_numpy().tolist()):
            if find_root(row) != find_root(other):
                left, right = hash_sets[row], hash_sets[other]
                n_shared = np.count_nonzero(
                    right.take(right.searchsorted(left), mode="clip") == left
                )
                if meets_threshold(
                    n_shared, len(left) + len(right) - n_shared, threshold
                ):
                    parents[find_root(row)] = find_root(other)
    yield pa.record_batch({"node": list(parents), "parent": list(parents.values())})
