"""Words of texts: runs of anything but ASCII white space, with A-Z folded to lower case.

They come in two forms that agree: SQL expressions, and arrays for a whole batch inside a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
)

from loadcast.llm.support.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A task works on so much text at a time, which keeps its arrays small enough for the CPU's cache.
BATCH_BYTES = 2**19
BATCH_ROWS = 2**12

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """The words of a text as an array, which is empty for null."""
    folded = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(folded, lit(pattern), 0)


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """The number of words in a text; 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(pattern)).cast("long")


def text_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Runs of whole texts that are small enough to work on at once."""
    return batch_slices(from_binary(texts)[1], max_bytes, BATCH_ROWS)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a task's batches into the `text_portions` of their column `text`."""
    for batch in batches:
        for portion in text_batch_slices(batch["text"], max_bytes):
            yield batch[portion]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class Words(NamedTuple):
    """The words of several texts, as ragged arrays of their byte lengths and 64-bit hashes."""

    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find and hash the words of UTF-8 texts that are given as a ragged array."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = ~is_space(data)
    before, after = in_word[:-1], in_word[1:]
    is_edge = before != after
    is_edge[offsets] = True
    starts = np.flatnonzero(is_edge & after)
    lengths = np.flatnonzero(is_edge & before) - starts
    return Words(
        lengths, _hash_words(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    folded = np.zeros(len(data) + 8, np.uint8)
    folded[:-8] = data + (data - np.uint8(ord("A")) < 26) * np.uint8(
        ord("a") - ord("A")
    )
    eight_bytes_at = np.ndarray(len(data), "<u8", folded, strides=(1,))

    def hash_part(start: np.ndarray, left: np.ndarray) -> np.ndarray:
        part = eight_bytes_at[start] & _LOW_BYTE_MASKS.take(left, mode="clip")
        return mix64(part + left.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_part(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    n_parts = (lengths[long] - 1) // 8
    skipped = 8 * concat_ranges(1, n_parts)
    word = np.repeat(long, n_parts)
    parts = hash_part(starts[word] + skipped, lengths[word] - skipped)
    hashes[long] = mix64(
        hashes[long] + segment_sums(parts, lengths_to_offsets(n_parts), np.uint64)
    )
    return hashes


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct hashes of each text's runs of `size` words, as a ragged array.

    A shorter text has its whole sequence as one shingle, and a text without words has none.
    """
    counts = np.diff(words.offsets)
    words_left = np.repeat(words.offsets[1:], counts) - np.arange(len(words.hashes))
    combined = words.hashes.copy()
    for step in range(1, size):
        combined *= GOLDEN_GAMMA
        combined[:-step] += words.hashes[step:] * (words_left[:-step] > step)
    n_shingles = np.maximum(counts - size + 1, counts > 0)
    hashes = mix64(combined[concat_ranges(words.offsets[:-1], n_shingles)])

    offsets = lengths_to_offsets(n_shingles)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    distinct = np.flatnonzero(is_new[:-1])
    return hashes[distinct], np.searchsorted(distinct, offsets)
