"""Language-agnostic document features for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from loadcast.llm.support import arrays
from loadcast.llm.support.words import (
    Words,
    shingle_sets,
    split_words,
    text_batch_slices,
)

# ASCII character classes whose ratios are used as features. Unlisted ASCII characters are symbols.
# Non-ASCII bytes count as lowercase letters to avoid penalizing non-Latin scripts.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t",
    "line_break": "\r\n",
    "punctuation": ".,;:'\"()-",
    "exclamation": "!?",
    "separator": "|/\\",
    "symbol": "",
}
SHINGLE_SIZES = (1, 2, 5)
FEATURES = (
    "log_words",
    "log_word_length",
    "one_letter_words",
    "very_long_words",
    "doubled_words",
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    *(f"repeated_{size}_grams" for size in SHINGLE_SIZES),
)

_VERY_LONG_WORD_BYTES = 24


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. Values are finite, even for null or empty texts."""
    batches = [
        _compute_features(*arrays.from_binary(texts[span]))
        for span in text_batch_slices(texts)
    ]
    return np.concatenate([np.empty((0, len(FEATURES))), *batches])


def _compute_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words = split_words(data, offsets)
    n_words = np.diff(words.offsets)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(values, words.offsets) / np.maximum(n_words, 1)

    repeats_previous = np.zeros(len(words.hashes) + 1, bool)
    repeats_previous[1:-1] = words.hashes[1:] == words.hashes[:-1]
    repeats_previous[words.offsets] = False
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(mean_per_word(words.lengths)),
            mean_per_word(words.lengths == 1),
            mean_per_word(words.lengths >= _VERY_LONG_WORD_BYTES),
            mean_per_word(repeats_previous[:-1]),
            # The square root stabilizes variance across rare and common character classes.
            np.sqrt(_character_class_ratios(data, offsets)),
            *(_repeated_shingle_ratio(words, size) for size in SHINGLE_SIZES),
        ]
    )


def _character_class_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_classes = len(CHARACTER_CLASSES)
    lengths = np.diff(offsets)
    byte_to_class = np.where(np.arange(256) < 128, n_classes - 1, 0)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    bin_ids = np.repeat(
        np.arange(len(lengths)) * n_classes, lengths
    ) + byte_to_class.take(data)
    counts = np.bincount(bin_ids, minlength=len(lengths) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _repeated_shingle_ratio(words: Words, size: int) -> np.ndarray:
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - size + 1, n_words > 0)
    return (n_shingles - np.diff(shingle_sets(words, size)[1])) / np.maximum(
        n_shingles, 1
    )
