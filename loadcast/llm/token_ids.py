"""Batch text encoding with the `tokenizers` library.

A byte-level BPE never merges across word boundaries, and most words repeat. Texts are therefore
split into fragments at those boundaries, and only uncached fragments are sent to the tokenizer.
The token ids are identical to those from encoding the full texts. Other tokenizer types fall back
to encoding the full texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadcast.llm.support import arrays
from loadcast.llm.support.words import is_space, text_batch_slices
from loadcast.llm.tokenizer_files import is_plain_byte_bpe

_MAX_CACHE_BYTES = 24 * 2**20
_FRAGMENTS_PER_STRING, _BYTES_PER_CALL = 64, 2048


class TextEncoder:
    """Encodes text as token ids without BOS or EOS tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_fragment = is_plain_byte_bpe(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]

        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 2**16 else "<u4")
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token, content in zip(config["added_tokens"], self._added):
            self._token_bytes[token["id"]] = len(content)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts as a ragged array of token ids, treating null as empty."""
        if not self._by_fragment:
            encoded = [self._ask_library(text or "") for text in texts.to_pylist()]
            return self._joined(encoded), arrays.lengths_to_offsets(
                list(map(len, encoded))
            )
        data, offsets = arrays.from_binary(texts)
        boundaries = self._fragment_offsets(data, offsets)
        fragments = arrays.to_binary(data, boundaries).dictionary_encode()
        cache_idx = self._remember(fragments.dictionary)[fragments.indices.to_numpy()]
        starts = self._offsets[cache_idx]
        lengths = self._offsets[cache_idx + 1] - starts
        ids = self._ids[arrays.concat_ranges(starts, lengths)]
        return (
            ids,
            arrays.lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _fragment_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return safe split offsets: a conservative subset of the pre-token boundaries."""
        is_ascii = data < 0x80
        is_whitespace = is_space(data)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # Two-byte characters from U+00C0 onward are never whitespace.
        not_space = is_ascii & ~is_whitespace
        not_space[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            not_space[:-1] & is_whitespace[1:]
            | is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
        )
        raw_bytes = data.tobytes()
        for content in self._added:
            pos = -1
            while (pos := raw_bytes.find(content, pos + 1)) >= 0:
                is_boundary[pos + 1 : pos + len(content)] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _remember(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct fragment, encoding and caching any misses."""
        if self._fragments.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_idx = (
            pc.index_in(self._fragments, value_set=fragments).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(fragments), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached = fragments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._fragments) + np.arange(len(uncached))

        ids, lengths = self._encode_fragments(uncached)
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        self._offsets = np.append(self._offsets, len(self._ids) + np.cumsum(lengths))
        self._ids = np.append(self._ids, ids)
        return cache_idx

    def _encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each fragment.

        The tokenizer is faster on longer strings, so adjacent fragments stay concatenated where
        it would split them anyway.
        """
        data, offsets = arrays.from_binary(fragments)
        needs_split = ~np.isin(offsets, self._fragment_offsets(data, offsets[:0]))
        needs_split[::_FRAGMENTS_PER_STRING] = True
        texts = arrays.to_binary(data, offsets[needs_split]).cast(pa.string())
        ids = self._joined(
            self._ask_library(texts[batch_slice].to_pylist())
            for batch_slice in text_batch_slices(texts, _BYTES_PER_CALL)
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return ids, np.diff(np.searchsorted(token_offsets, offsets))

    def _ask_library(self, text: str | list[str]) -> list[int]:
        """Encode a single text, or each fragment of a list independently."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids

    def _joined(self, id_lists: Iterable[list[int]]) -> np.ndarray:
        return np.fromiter(chain.from_iterable(id_lists), self.id_type)

    def _forget(self) -> None:
        self._fragments = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, self.id_type), np.zeros(1, np.int64)
