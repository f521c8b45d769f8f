"""Candidate filtering and verification for the line similarity join, run on each task's batches.

With tokens sorted in one global order, rarest first, two lines of sizes x <= y can reach a Jaccard
similarity t only if they pass all of these filters (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008; Sandes et al., "Bitmap Filter", 2020):

    prefix     they share one of the first n - ceil(t n) + 1 tokens of each
    length     t y <= x
    position   each has at least t (x + y) / (1 + t) tokens from their first shared token onward
    bitmap     the Hamming distance between their bitmaps, in which each token flips one bit, is
               at most the number of tokens by which the lines may differ

A posting is one prefix token of one line. There are about ten per line, so they are packed for the
shuffle: each row holds all postings from one batch for one bucket, with a binary column per field.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from loadcast.llm.support import arrays
from loadcast.llm.support.similarity import meets_threshold
from loadcast.llm.support.words import split_text_batches, split_words

# Size of the token count hash table, which bounds every broadcast. Colliding tokens share a count.
# Any global token order is valid, so collisions can slow the join but do not affect correctness.
SLOTS = 2**21

# Lines are keyed by `doc_id` and `place` (text hash in the high bits, line number in the low bits).
LINE_BITS = 32
LINES_SCHEMA = (
    "digest_high long, digest_low long, doc_id long, place long, size int, prefix binary,"
    " bitmap binary"
)
# Role flags: LISTED lines are indexed and can be matched; ASKS lines probe for an earlier match.
LISTED, ASKS = 1, 2
_IS_SPLIT = 4
_POSTING_DTYPES = {
    "token": np.uint32,
    "size": np.int32,
    "tokens_left": np.int32,
    "role": np.uint8,
    "doc_id": np.int64,
    "place": np.int64,
    "bitmap": np.uint64,
}
POSTINGS_SCHEMA = "bucket long, " + ", ".join(
    f"{name} binary" for name in _POSTING_DTYPES
)
CANDIDATES_SCHEMA = (
    "doc_id long, place long, distance long, match_doc_id long, match_place long"
)
# A cell is verified as a group: each probe line is compared with all earlier lines in the cell.
CELLS_SCHEMA = "cell long, doc_id long, place long, asks boolean"

# A token's sort key packs its line index, its quantized frequency and the low bits of its hash.
_HASH_BITS = 43
_RARITY_BITS = 8
_LINES_AT_ONCE = 2**13
_TOKENS_PER_BITMAP_WORD = 80
_MAX_BITMAP_WORDS = 64
_POSTINGS_PER_BATCH = _PAIRS_AT_ONCE = 2**18
_NO_CANDIDATE = 2**30


def word_slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the hash slots of all words in a batch of texts."""
    for chunk in split_text_batches([batch]):
        yield split_words(*arrays.from_binary(chunk["text"])).hashes.view(
            np.int64
        ) & SLOTS - 1


def prefix_slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the hash slots of all prefix tokens in a `LINES_SCHEMA` batch."""
    yield arrays.from_binary(batch["prefix"], np.uint32)[0] & SLOTS - 1


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte on a logarithmic scale."""
    return np.minimum(6 * np.log2(1 + counts), 2**_RARITY_BITS - 1).astype(np.uint8)


def describe_lines(
    rarity: Broadcast, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert texts (`doc_id`, `text_key`, `text`) to `LINES_SCHEMA` rows, skipping blank lines."""
    for batch in split_text_batches(batches):
        data, offsets = arrays.from_binary(batch["text"])
        newlines = np.flatnonzero(data == ord("\n"))
        n_lines = np.diff(np.searchsorted(newlines, offsets)) + 1
        words = split_words(data, np.sort(np.concatenate([newlines + 1, offsets])))
        non_blank = np.flatnonzero(np.diff(words.offsets))
        text_keys = batch["text_key"].to_numpy().astype(np.int64)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_lines)[non_blank]
        places = arrays.concat_ranges(text_keys << LINE_BITS, n_lines)[non_blank]
        word_offsets = np.append(words.offsets[non_blank], len(words.hashes))
        for chunk in arrays.batch_slices(
            word_offsets, len(words.hashes), _LINES_AT_ONCE
        ):
            bounds = word_offsets[chunk.start : chunk.stop + 1]
            hashes = words.hashes[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            columns = {
                "digest_high": arrays.segment_sums(hashes.view(np.int64), bounds),
                "digest_low": arrays.segment_sums(
                    arrays.mix64(hashes).view(np.int64), bounds
                ),
                "doc_id": doc_ids[chunk],
                "place": places[chunk],
            }
            yield pa.record_batch(
                columns | _compute_signatures(hashes, bounds, rarity.value, threshold)
            )


def _compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, rarity: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    shifted_line_ids = (
        arrays.segment_ids(np.diff(offsets)).view(np.uint64) << _RARITY_BITS
    )
    keys = (
        shifted_line_ids | rarity.take(hashes.view(np.int64) & SLOTS - 1)
    ) << _HASH_BITS
    keys |= hashes & np.uint64(2**_HASH_BITS - 1)
    keys.sort()
    keys = keys[arrays.run_starts(keys)]
    starts = arrays.run_starts(keys >> _HASH_BITS + _RARITY_BITS)
    sizes = np.diff(starts, append=len(keys))

    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = sizes - min_overlap + 1
    prefix = keys[arrays.concat_ranges(starts, prefix_lengths)].astype(np.uint32)

    n_bits = 64 * _bitmap_word_counts(sizes)
    bit_offsets = arrays.lengths_to_offsets(n_bits)
    bit_idx = (keys.view(np.int64) >> 31) & np.repeat(n_bits - 1, sizes)
    flips = np.bincount(
        bit_idx + np.repeat(bit_offsets[:-1], sizes), minlength=bit_offsets[-1]
    )
    return {
        "size": pa.array(sizes, pa.int32()),
        "prefix": arrays.to_binary(prefix, arrays.lengths_to_offsets(prefix_lengths)),
        "bitmap": arrays.to_binary(
            np.packbits(flips.astype(np.uint8) & 1), bit_offsets // 8
        ),
    }


def _bitmap_word_counts(sizes: np.ndarray) -> np.ndarray:
    """Return bitmap widths in 64-bit words. Powers of two let wide bitmaps fold onto narrow ones."""
    min_words = np.clip(np.ceil(sizes / _TOKENS_PER_BITMAP_WORD), 1, _MAX_BITMAP_WORDS)
    return 1 << np.ceil(np.log2(min_words)).astype(np.int64)


def pack_postings(
    listed_blocks: Broadcast,
    asking_blocks: Broadcast,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert `LINES_SCHEMA` rows with a `role` column to packed `POSTINGS_SCHEMA` rows.

    Each token's postings are partitioned into a grid, with the row and column counts for its slot
    given by `listed_blocks` and `asking_blocks`. Index-only lines are replicated across a row and
    probe-only lines across a column. Lines with both roles go to a single cell.
    """
    for batch in batches:
        tokens, offsets = arrays.from_binary(batch["prefix"], np.uint32)
        bitmaps, bitmap_offsets = arrays.from_binary(batch["bitmap"], np.uint64)
        lines = {
            name: batch[name].to_numpy() for name in ("size", "role", "doc_id", "place")
        }
        line_hashes = _hash_lines(lines)
        line_ids = arrays.segment_ids(np.diff(offsets))
        n_rows, n_columns = (
            table.value[tokens & SLOTS - 1] for table in (listed_blocks, asking_blocks)
        )
        role = lines["role"][line_ids]
        n_replicas = np.select([role == LISTED, role == ASKS], [n_columns, n_rows], 1)
        for chunk in arrays.batch_slices(
            arrays.lengths_to_offsets(n_replicas), _POSTINGS_PER_BATCH
        ):
            idx = chunk.start + arrays.segment_ids(n_replicas[chunk])
            replica = arrays.concat_ranges(0, n_replicas[chunk])
            salt = line_hashes[line_ids[idx]]
            row = np.where(role[idx] & LISTED, salt % n_rows[idx], replica)
            column = np.where(role[idx] & ASKS, salt % n_columns[idx], replica)
            cell = arrays.mix64(arrays.mix64(row << 32 | column) ^ tokens[idx])
            bucket = (cell >> 32).view(np.int64) % n_buckets

            order = np.argsort(bucket << 32 | np.arange(len(idx)))
            idx, line, bucket = idx[order], line_ids[idx[order]], bucket[order]
            fields = {name: values[line] for name, values in lines.items()}
            fields["role"] |= _IS_SPLIT * (n_rows[idx] > 1)
            fields |= {
                "token": cell[order],
                "tokens_left": fields["size"] - (idx - offsets[line]),
            }
            widths = np.diff(bitmap_offsets)[line]
            fields["bitmap"] = bitmaps[
                arrays.concat_ranges(bitmap_offsets[line], widths)
            ]

            bucket_offsets = np.append(arrays.run_starts(bucket), len(bucket))
            packed = {"bucket": bucket[bucket_offsets[:-1]]}
            for name, dtype in _POSTING_DTYPES.items():
                bounds = (
                    arrays.lengths_to_offsets(widths)[bucket_offsets]
                    if name == "bitmap"
                    else bucket_offsets
                )
                packed[name] = arrays.to_binary(
                    fields[name].astype(dtype, copy=False), bounds
                )
            yield pa.record_batch(packed)


def nearest_candidates(
    threshold: Fraction, buckets: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each posting's nearest earlier line by bitmap distance, among those passing all filters.

    A posting with no candidate is paired with itself if it probed only part of its posting list.
    """
    for postings in _unpack_postings(buckets, offsets):
        best = _NO_CANDIDATE << 32 | np.arange(len(postings["token"]))
        for later, distance, earlier in _find_candidate_pairs(postings, threshold):
            np.minimum.at(best, later, distance << 32 | earlier)
        later = np.flatnonzero(
            (best >> 32 < _NO_CANDIDATE) | (postings["role"] & _IS_SPLIT > 0)
        )
        distance, earlier = np.divmod(best[later], 2**32)
        key_columns = ("doc_id", "place")
        yield pa.record_batch(
            {name: postings[name][later] for name in key_columns}
            | {"distance": distance}
            | {f"match_{name}": postings[name][earlier] for name in key_columns}
        )


def contested_cells(
    threshold: Fraction, buckets: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each token, yield the lines in any pair that passes all filters, as `CELLS_SCHEMA` rows.

    Emitting one row per line avoids a quadratic number of pairs. The cell id is a hash of its
    lines, so tokens that group the same lines produce identical rows.
    """
    for postings in _unpack_postings(buckets, offsets):
        is_candidate = np.zeros(len(postings["token"]), bool)
        for later, _, earlier in _find_candidate_pairs(postings, threshold):
            is_candidate[later] = is_candidate[earlier] = True
        lines = {name: postings[name][is_candidate] for name in ("doc_id", "place")}
        tokens, cell_idx = np.unique(
            postings["token"][is_candidate], return_inverse=True
        )
        cell_hashes = np.zeros(len(tokens), np.int64)
        np.add.at(cell_hashes, cell_idx, _hash_lines(lines))
        is_probe = postings["role"][is_candidate] & ASKS > 0
        yield pa.record_batch(
            {"cell": cell_hashes[cell_idx], **lines, "asks": is_probe}
        )


def verify_cells(
    threshold: Fraction, cells: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield keys of probe lines that match an earlier line in their cell by exact Jaccard similarity.

    `cells` has the `CELLS_SCHEMA` columns plus the `line` text.
    """
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(cells["line"]))
    )
    encoded = words.flatten().dictionary_encode()
    keys = np.sort(
        words.value_parent_indices().to_numpy() << 32 | encoded.indices.to_numpy()
    )
    line_ids, tokens = np.divmod(keys[arrays.run_starts(keys)], 2**32)
    sizes = np.bincount(line_ids)
    bounds = arrays.lengths_to_offsets(sizes)
    rank = np.lexsort(
        [cells[name].to_numpy() for name in ("place", "doc_id")]
    ).argsort()

    in_probe = np.zeros(len(encoded.dictionary), np.int64)
    is_matched = np.zeros(len(cells), bool)
    probe_lines = np.flatnonzero(cells["asks"])
    for line, cell in zip(probe_lines, np.searchsorted(offsets, probe_lines, "right")):
        start = offsets[cell - 1]
        stop = offsets[cell]
        probe_tokens = tokens[bounds[line] : bounds[line + 1]]
        in_probe[probe_tokens] = 1
        is_shared = in_probe[tokens[bounds[start] : bounds[stop]]]
        in_probe[probe_tokens] = 0
        overlap = np.add.reduceat(is_shared, bounds[start:stop] - bounds[start])
        is_similar = meets_threshold(
            overlap, sizes[start:stop] + len(probe_tokens) - overlap, threshold
        )
        is_matched[line] = (rank[start:stop][is_similar] < rank[line]).any()
    yield cells.select(["doc_id", "place"]).filter(is_matched)


def _hash_lines(lines: dict[str, np.ndarray]) -> np.ndarray:
    return arrays.mix64(
        arrays.mix64(lines["doc_id"]) + lines["place"].astype(np.uint64)
    ).view(np.int64)


def _unpack_postings(
    buckets: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[dict[str, np.ndarray]]:
    for start, stop in zip(offsets[:-1], offsets[1:]):
        rows = buckets[start:stop]
        yield {
            name: arrays.from_binary(rows[name], dtype)[0]
            for name, dtype in _POSTING_DTYPES.items()
        }


def _find_candidate_pairs(
    postings: dict[str, np.ndarray], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (later index, bitmap distance, earlier index) for posting pairs that pass all filters."""
    overlap_ratio = threshold / (1 + threshold)
    distance_ratio = (1 - threshold) / (1 + threshold)
    bitmap_offsets = arrays.lengths_to_offsets(_bitmap_word_counts(postings["size"]))
    keys = postings["token"].astype(np.int64) << 31 | postings["size"]
    order = keys.argsort()
    keys = keys[order]
    tokens_left = postings["tokens_left"][order].astype(np.int64)
    size = keys % 2**31
    folded_bitmaps = np.bitwise_xor.reduceat(postings["bitmap"], bitmap_offsets[:-1])[
        order
    ]

    # In size order, the candidates allowed by a posting's length and position directly follow it.
    max_size = tokens_left * overlap_ratio.denominator // overlap_ratio.numerator - size
    start = np.arange(1, len(keys) + 1)
    stop = np.searchsorted(keys, keys - size + np.clip(max_size, 0, 2**31 - 1), "right")
    n_candidates = np.maximum(stop - start, 0)
    for chunk in arrays.batch_slices(
        arrays.lengths_to_offsets(n_candidates), _PAIRS_AT_ONCE
    ):
        small = chunk.start + arrays.segment_ids(n_candidates[chunk])
        large = arrays.concat_ranges(start[chunk], n_candidates[chunk])
        total_size = size[small] + size[large]
        max_distance = (
            total_size * distance_ratio.numerator // distance_ratio.denominator
        )
        mask = meets_threshold(tokens_left[large], total_size, overlap_ratio)
        mask &= (
            np.bitwise_count(folded_bitmaps[small] ^ folded_bitmaps[large])
            <= max_distance
        )
        small = order[small[mask]]
        large = order[large[mask]]
        max_distance = max_distance[mask]

        distance = _bitmap_distance(postings["bitmap"], bitmap_offsets, small, large)
        is_small_first = _precedes(postings, small, large)
        earlier, later = np.where(is_small_first, [small, large], [large, small])
        mask = (distance <= max_distance) & _precedes(postings, earlier, later)
        mask &= (postings["role"][later] & ASKS > 0) & (
            postings["role"][earlier] & LISTED > 0
        )
        yield later[mask], distance[mask], earlier[mask]


def _bitmap_distance(
    bitmaps: np.ndarray, offsets: np.ndarray, small: np.ndarray, large: np.ndarray
) -> np.ndarray:
    widths = offsets[small + 1] - offsets[small]
    difference = bitmaps[arrays.concat_ranges(offsets[small], widths)]
    idx = arrays.concat_ranges(offsets[large], widths)
    stop = np.repeat(offsets[large + 1], widths)
    while (in_bounds := idx < stop).any():
        difference[in_bounds] ^= bitmaps[idx[in_bounds]]
        idx += np.repeat(widths, widths)
    return arrays.segment_sums(
        np.bitwise_count(difference), arrays.lengths_to_offsets(widths)
    )


def _precedes(
    postings: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    doc_id = postings["doc_id"]
    place = postings["place"]
    return np.where(doc_id[a] == doc_id[b], place[a] < place[b], doc_id[a] < doc_id[b])
