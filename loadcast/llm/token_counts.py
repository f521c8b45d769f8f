"""Exact token counting with finite-state transducers, without materializing the tokens.

The tokenizer's merge rules are broadcast, and each worker compiles the `transducers` lazily as its
input requires. No shuffle is needed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
)

from loadcast.llm.support import arrays
from loadcast.llm.support.workers import cache_per_worker
from loadcast.llm.tokenizer_files import is_plain_byte_bpe, read_tokenizer
from loadcast.llm.transducers import BREAK, BpeMerger, PreTokenizer

_BYTES_PER_BATCH = 2**20
# Whitespace after a visible character always starts a pre-token, so it is a safe split point.
_END_OF_WORD = re.compile(rb"(?<=[!-~])\s")


def with_token_counts(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns; both are 0 for null or empty text.

    Counts match the `tokenizers` library without BOS or EOS tokens. A special token that appears
    in the text counts as one token, and invalid UTF-8 is counted as replacement characters. The
    tokenizer must be a byte-level BPE; see `tokenizer_files` for the default.
    """
    merge_rules = parse_merge_rules(read_tokenizer(tokenizer_path))
    get_counter = cache_per_worker(docs_df.sparkSession, TokenCounter, **merge_rules)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (pa.array(get_counter().count(texts)) for texts in batches)

    text = coalesce("text", lit(""))
    n_bytes = octet_length(text).cast("long")
    return docs_df.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_tokens(make_valid_utf8(text))}
    )


def parse_merge_rules(definition: str) -> dict:
    """Parse a tokenizer's JSON definition into keyword arguments for `TokenCounter`."""
    config = json.loads(definition)
    if not is_plain_byte_bpe(config):
        raise ValueError("only a byte-level BPE without normalizer can be compiled")
    # The file stores printable bytes as themselves and maps the rest to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=256)
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for merge in config["model"]["merges"]
        for pair in [merge.split(" ") if isinstance(merge, str) else merge]
    ]
    tokens = map(b"".join, merges)
    return {
        "ranks": {pair: rank for rank, pair in enumerate(merges)},
        "prefixes": {
            token[:length] for token in tokens for length in range(1, len(token))
        },
        "added_tokens": [token["content"].encode() for token in config["added_tokens"]],
    }


class TokenCounter:
    """Counts tokens by running size-limited batches through `PreTokenizer` and `BpeMerger`."""

    def __init__(
        self,
        ranks: dict[tuple[bytes, bytes], int],
        prefixes: set[bytes],
        added_tokens: list[bytes],
    ) -> None:
        self._splitter = PreTokenizer()
        self._merger = BpeMerger(ranks, prefixes)
        longest_first = sorted(added_tokens, key=len, reverse=True) or [bytes([BREAK])]
        self._added = re.compile(b"|".join(map(re.escape, longest_first)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null, valid UTF-8."""
        segments_by_text = [
            list(self._passages(text))
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        segments = [
            segment for text_segments in segments_by_text for segment in text_segments
        ]
        offsets = arrays.lengths_to_offsets([len(segment) + 1 for segment in segments])
        counts = np.zeros(len(segments), np.int64)
        for batch in arrays.batch_slices(offsets, _BYTES_PER_BATCH):
            data = np.frombuffer(bytes([BREAK]).join([*segments[batch], b""]), np.uint8)
            bounds = offsets[batch.start : batch.stop + 1] - offsets[batch.start]
            counts[batch] = (
                self._merger.count(data, self._splitter.piece_starts(data), bounds) - 1
            )
        return arrays.segment_sums(
            counts, arrays.lengths_to_offsets(list(map(len, segments_by_text)))
        )

    def _passages(self, text: bytes) -> Iterator[bytes]:
        text = self._added.sub(bytes([BREAK]), text)
        start = 0
        while boundary := _END_OF_WORD.search(text, start + _BYTES_PER_BATCH):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]
