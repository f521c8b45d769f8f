"""Remove near-duplicate lines across a corpus with an exact set-similarity join.

1. Count word frequencies over the corpus to order each line's tokens, rarest first.
2. Deduplicate lines with identical words, keeping the first occurrence.
3. Self-join lines on their prefix tokens and prune the pairs with the `line_postings` filters.
   One earlier match is enough, so only a line's nearest candidate is verified on the actual words.
   Long posting lists are split into blocks, so large groups of near-duplicates resolve locally.
4. Lines whose candidate failed verification, or that probed only one block of a list, then probe
   their full posting lists and are verified against all candidates, block by block. No match is
   missed, no task holds an entire long list, and no table exceeds one row per line and prefix token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
)

from loadcast.llm import line_postings as postings
from loadcast.llm.support import arrays
from loadcast.llm.support.groups import map_groups
from loadcast.llm.support.similarity import threshold_to_fraction
from loadcast.llm.support.sparse_joins import join_sparse
from loadcast.llm.support.tables import (
    broadcast_if_small,
    let,
    lookup_join,
    alias_columns,
    unique_column_name,
)
from loadcast.llm.support.words import WORD_PATTERN
from loadcast.operators.skew import NO_HOT_KEYS, skew_safe_join
from loadcast.session import get_shuffle_partitions
from loadcast.storage.workspace import materialize

THRESHOLD = 0.8
BLOCK_LINES = 2048

_LINE_KEY = ["doc_id", "place"]
_MATCH_KEY = ["match_doc_id", "match_place"]
_POSTINGS_PER_BUCKET = 200_000
_SLOTS_PER_CHUNK = 2**12
_SLOT_COUNTS_SCHEMA = "shelf int, slots binary, counts binary"


def remove_similar_lines(
    docs: DataFrame, threshold: float = THRESHOLD, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Deduplicate lines in `text`, adding the original `n_lines` and zero-based `removed_lines`.

    Lines are split on line feeds and ordered by `doc_id` and line number. A line is removed if the
    Jaccard similarity between its word set and that of any earlier line, removed or not, is at
    least `threshold`. Lines without words are always kept. Null text stays null and has no lines.

    Rows with the same id and text are treated as one document and get the same result. Different
    texts that share an id are ordered by hash. Rows with a null id pass through unchanged.
    `block_lines` limits the work per token in a task and does not affect the result.
    """
    min_similarity = threshold_to_fraction(threshold)
    texts = docs.select(*alias_columns(_document_key()), "text").filter(
        "doc_id IS NOT NULL"
    )
    lines = _distinct_lines(texts, min_similarity)
    retained = lines.join(
        _find_matched_lines(lines, texts, min_similarity, block_lines),
        _LINE_KEY,
        "anti",
    )

    result_col = unique_column_name(docs, "cleaned")
    retained = broadcast_if_small(_group_by_document(retained), _line_numbers_bytes())
    cleaned = lookup_join(
        docs,
        retained,
        _document_key(),
        lambda match: {result_col: _keep(match.numbers)},
    )
    fields = ("text", "n_lines", "removed_lines")
    return cleaned.withColumns({name: col(result_col)[name] for name in fields}).drop(
        result_col
    )


def _document_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "text_key": F.hash("text")}


def _count_slots(
    df: DataFrame, extract_slots: Callable[[pa.RecordBatch], Iterator[np.ndarray]]
) -> np.ndarray:
    """Count occurrences of each hash slot. Partial counts are shuffled as one packed row per chunk."""

    def pack_counts(counts: np.ndarray) -> pa.RecordBatch:
        slots = np.flatnonzero(counts).astype(np.int32)
        chunk_ids, starts = np.unique(slots // _SLOTS_PER_CHUNK, return_index=True)
        columns = (
            arrays.to_binary(x, np.append(starts, len(slots)))
            for x in (slots, counts[slots])
        )
        return pa.record_batch([chunk_ids, *columns], ["shelf", "slots", "counts"])

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(postings.SLOTS, np.int64)
        for batch in batches:
            slots, _ = arrays.from_binary(batch["slots"], np.int32)
            np.add.at(counts, slots, arrays.from_binary(batch["counts"], np.int64)[0])
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(postings.SLOTS, np.int64)
        for batch in batches:
            for slots in extract_slots(batch):
                np.add.at(counts, slots, 1)
        yield pack_counts(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pack_counts(sum_counts(batches))

    chunks = (
        df.mapInArrow(count_partition, _SLOT_COUNTS_SCHEMA)
        .repartition("shelf")
        .mapInArrow(merge_counts, _SLOT_COUNTS_SCHEMA)
    )
    return sum_counts(chunks.toArrow().to_batches())


def _distinct_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    counts = _count_slots(texts.select("text"), postings.word_slots)
    rarity = texts.sparkSession.sparkContext.broadcast(postings.quantize_counts(counts))
    lines = texts.mapInArrow(
        partial(postings.describe_lines, rarity, threshold), postings.LINES_SCHEMA
    )
    first = F.min(struct(*_LINE_KEY, "size", "prefix", "bitmap")).alias("first")
    return materialize(
        lines.groupBy("digest_high", "digest_low").agg(first).select("first.*")
    )


def _find_matched_lines(
    lines: DataFrame, texts: DataFrame, threshold: Fraction, block_lines: int
) -> DataFrame:
    """Return the `_LINE_KEY` of every line that matches an earlier line."""
    spark = lines.sparkSession

    def broadcast_block_counts(counts: np.ndarray) -> Broadcast:
        return spark.sparkContext.broadcast(-(-counts // block_lines).astype(np.int32))

    posting_counts = _count_slots(lines.select("prefix"), postings.prefix_slots)
    index_blocks = broadcast_block_counts(posting_counts)
    n_buckets = max(
        int(posting_counts.sum()) // _POSTINGS_PER_BUCKET,
        8 * get_shuffle_partitions(spark),
    )

    def join_on_prefix(
        df: DataFrame, probe_counts: np.ndarray, match_fn: Callable, schema: str
    ) -> DataFrame:
        pack = partial(
            postings.pack_postings,
            index_blocks,
            broadcast_block_counts(probe_counts),
            n_buckets,
        )
        packed = df.mapInArrow(pack, postings.POSTINGS_SCHEMA)
        return map_groups(packed, ["bucket"], partial(match_fn, threshold), schema)

    first_pass_lines = lines.withColumn("role", lit(postings.LISTED | postings.ASKS))
    unit_counts = np.ones_like(posting_counts)
    nearest = join_on_prefix(
        first_pass_lines,
        unit_counts,
        postings.nearest_candidates,
        postings.CANDIDATES_SCHEMA,
    )
    nearest = nearest.groupBy(*_LINE_KEY).agg(
        F.min(struct("distance", *_MATCH_KEY)).alias("best")
    )
    nearest = materialize(nearest.select(*_LINE_KEY, "best.*"))
    pairs = nearest.filter(struct(*_LINE_KEY) != struct(*_MATCH_KEY)).selectExpr(
        "xxhash64(doc_id, place) AS cell",
        "stack(2, doc_id, place, true, match_doc_id, match_place, false) AS (doc_id, place, asks)",
    )
    matched = _verify_candidates(pairs, texts, threshold)

    unresolved = broadcast_if_small(
        materialize(nearest.select(*_LINE_KEY).join(matched, _LINE_KEY, "anti"))
    )
    probe_lines = materialize(lines.join(unresolved, _LINE_KEY, "semi"))
    second_pass_lines = lines.withColumn("role", lit(postings.LISTED)).unionByName(
        probe_lines.withColumn("role", lit(postings.ASKS))
    )
    probe_counts = _count_slots(probe_lines.select("prefix"), postings.prefix_slots)
    cells = materialize(
        join_on_prefix(
            second_pass_lines,
            probe_counts,
            postings.contested_cells,
            postings.CELLS_SCHEMA,
        ).distinct()
    )
    return broadcast_if_small(
        matched.union(_verify_candidates(cells, texts, threshold))
    )


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join `CELLS_SCHEMA` rows to their line text and return the keys of verified matches."""
    base_place = shiftleft(col("text_key").cast("long"), postings.LINE_BITS)

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda i: struct((base_place + i).alias("place"), lines[i].alias("line")),
        )

    candidate_docs = join_sparse(
        texts,
        _group_by_document(cells),
        [*_document_key()],
        "inner",
        _line_numbers_bytes(),
    )
    candidate_lines = candidate_docs.select(
        "doc_id", inline(let(split("text", "\n"), select_lines))
    )
    cells_with_text = skew_safe_join(
        cells, candidate_lines.distinct(), _LINE_KEY, hot_right=NO_HOT_KEYS
    )
    verify = partial(postings.verify_cells, threshold)
    return materialize(
        map_groups(
            cells_with_text, ["cell"], verify, "doc_id long, place long"
        ).distinct()
    )


def _group_by_document(lines: DataFrame) -> DataFrame:
    """Collect the distinct line `numbers` for each `_document_key`."""
    text_key = shiftright("place", postings.LINE_BITS).cast("int").alias("text_key")
    line_number = pmod("place", 2**postings.LINE_BITS).cast("int")
    grouped = lines.groupBy("doc_id", text_key).agg(
        collect_set(line_number).alias("numbers")
    )
    return materialize(grouped)


def _line_numbers_bytes() -> Column:
    return 4 * size("numbers")


def _keep(line_numbers: Column) -> Column:
    """Build the result struct for a text, keeping only blank lines and the given line numbers."""

    def filter_lines(lines: Column) -> Column:
        all_numbers = sequence(lit(0), size(lines) - 1)
        candidates = array_except(all_numbers, coalesce(line_numbers, array()))
        duplicates = F.filter(
            candidates,
            lambda i: col("doc_id").isNotNull() & lines[i].rlike(WORD_PATTERN),
        )

        def build_result(removed: Column) -> Column:
            retained = transform(array_except(all_numbers, removed), lambda i: lines[i])
            return struct(
                array_join(retained, "\n").alias("text"),
                coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
                coalesce(removed, array()).alias("removed_lines"),
            )

        return let(duplicates, build_result)

    return let(split("text", "\n"), filter_lines)
