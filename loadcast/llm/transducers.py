"""A byte-level BPE tokenizer compiled into two deterministic transducers that count its tokens.

The `Splitter` reads characters and marks where the tokenizer's pattern starts a new piece. The
`Merger` reads the bytes of those pieces, and each of its transitions carries the number of tokens
that it emits.

Neither runs through a text from left to right. The text is cut into chunks that all advance
together, each chunk yields a map from the state in which it is entered to the state in which it is
left, and a prefix scan composes the maps (Mytkowicz, Musuvathi and Schulte, "Data-Parallel
Finite-State Machines", 2014).
"""

from __future__ import annotations

from enum import IntEnum
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Regex, normalizers

from loadcast.llm.support import arrays

CHUNK_BYTES = 128

# Sentinel byte that never occurs in UTF-8. It ends the preceding piece and counts as one token.
BREAK = 0xFF

Kind = IntEnum(
    "Kind",
    "LETTER S_T_M_D R_V E L DIGIT APOSTROPHE SYMBOL SPACE WHITE BREAK UNKNOWN",
    start=0,
)
Place = IntEnum(
    "Place",
    "FRESH LETTERS DIGITS SYMBOLS SPACE WHITE APOSTROPHE BEFORE_E BEFORE_L",
    start=0,
)

# The literals and character classes used by the pre-tokenizer regex:
#   's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
# Any other character is classified as a symbol.
_PATTERN_BY_KIND = {
    Kind.LETTER: r"\p{L}",
    Kind.DIGIT: r"\p{N}",
    Kind.WHITE: r"\s",
    Kind.SPACE: " ",
    Kind.APOSTROPHE: "'",
    Kind.S_T_M_D: "stmd",
    Kind.R_V: "rv",
    Kind.E: "e",
    Kind.L: "l",
}
# Pre-tokenizer output flags: a piece starts at the current character, or at the previous one.
_CUT_HERE, _CUT_BEFORE = 1, 2


def compute_entry_states(state_maps: np.ndarray) -> np.ndarray:
    """Return the entry state of each chunk, given that the first chunk starts in state 0.

    `state_maps[c, s]` is the exit state of chunk c for entry state s. This is a Blelloch scan: the
    up-sweep composes adjacent maps level by level, and the down-sweep propagates the states.
    """
    if len(state_maps) == 1:
        return np.zeros(1, np.intp)
    n_pairs = len(state_maps) // 2
    left = state_maps[0 : 2 * n_pairs : 2]
    right = state_maps[1::2]
    composed = np.concatenate(
        [np.take_along_axis(right, left, axis=1), state_maps[2 * n_pairs :]]
    )
    entry_states = np.empty(len(state_maps), np.intp)
    entry_states[0::2] = compute_entry_states(composed)
    entry_states[1::2] = left[np.arange(n_pairs), entry_states[0 : 2 * n_pairs : 2]]
    return entry_states


class PreTokenizer:
    """The pre-tokenizer regex as a nine-state transducer with at most one character of delay."""

    def __init__(self) -> None:
        table = np.array(
            [[_split_transition(state, kind) for state in Place] for kind in Kind],
            np.uint8,
        )
        self._next, self._cuts = table.reshape(-1, 2).T.copy()
        self._kind_of = np.full(0x110000, Kind.UNKNOWN, np.uint8)
        self._kind_of_byte = np.full(256, Kind.UNKNOWN, np.uint8)
        self._kind_of_byte[:128], self._kind_of_byte[BREAK] = (
            self._kinds(np.arange(128)),
            Kind.BREAK,
        )

    def piece_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a piece in UTF-8 text with `BREAK` sentinels."""
        is_lead_byte = data & 0xC0 != 0x80
        kinds = self._kind_of_byte.take(data[is_lead_byte])
        non_ascii = data[(data >= 0x80) & (data != BREAK)].tobytes().decode()
        code_points = np.frombuffer(non_ascii.encode("utf-32-le"), "<u4")
        kinds[kinds == Kind.UNKNOWN] = self._kinds(code_points)

        padded = np.pad(
            kinds, (0, -len(kinds) % CHUNK_BYTES), constant_values=Kind.BREAK
        )
        steps = np.ascontiguousarray(padded.reshape(-1, CHUNK_BYTES).T) * np.uint8(
            len(Place)
        )
        state_maps = np.arange(len(Place), dtype=np.uint8)[:, None]
        for step in steps:
            state_maps = self._next.take(state_maps + step)
        states = compute_entry_states(state_maps.T)
        split_flags = np.empty_like(steps)
        for i, step in enumerate(steps):
            split_flags[i], states = self._cuts.take(states + step), self._next.take(
                states + step
            )

        split_flags = split_flags.T.ravel()[: len(kinds)]
        char_starts_piece = split_flags & _CUT_HERE != 0
        char_starts_piece[:-1] |= split_flags[1:] & _CUT_BEFORE != 0
        starts_piece = np.zeros(len(data), bool)
        starts_piece[is_lead_byte] = char_starts_piece
        return starts_piece

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with the tokenizer's regex engine to match its Unicode version."""
        unclassified = np.unique(
            code_points[self._kind_of[code_points] == Kind.UNKNOWN]
        )
        if unclassified.size:
            self._kind_of[unclassified] = Kind.SYMBOL
            for kind, pattern in _PATTERN_BY_KIND.items():
                char_filter = normalizers.Replace(Regex(f"[^{pattern}]"), "")
                matching_chars = char_filter.normalize_str(
                    "".join(map(chr, unclassified))
                )
                self._kind_of[list(map(ord, matching_chars))] = kind
        return self._kind_of[code_points]


def _split_transition(state: Place, kind: Kind) -> tuple[Place, int]:
    """Return the pre-tokenizer's next state and output flags."""
    run_state = {
        Kind.DIGIT: Place.DIGITS,
        Kind.APOSTROPHE: Place.SYMBOLS,
        Kind.SYMBOL: Place.SYMBOLS,
        Kind.SPACE: Place.SPACE,
        Kind.WHITE: Place.WHITE,
        Kind.BREAK: Place.FRESH,
    }.get(kind, Place.LETTERS)
    new_piece_state = Place.APOSTROPHE if kind == Kind.APOSTROPHE else run_state
    match state, kind:
        case Place.SPACE | Place.WHITE, Kind.SPACE | Kind.WHITE:
            return run_state, 0
        case Place.SPACE | Place.WHITE, Kind.BREAK:
            return new_piece_state, _CUT_HERE
        case Place.SPACE, _:
            return run_state, _CUT_BEFORE
        case Place.WHITE, _:
            return new_piece_state, _CUT_BEFORE | _CUT_HERE
        case (
            (Place.APOSTROPHE, Kind.S_T_M_D)
            | (Place.BEFORE_E, Kind.E)
            | (Place.BEFORE_L, Kind.L)
        ):
            return Place.FRESH, 0
        case Place.APOSTROPHE, Kind.R_V:
            return Place.BEFORE_E, 0
        case Place.APOSTROPHE, Kind.L:
            return Place.BEFORE_L, 0
        case Place.APOSTROPHE, _:
            return _split_transition(Place.SYMBOLS, kind)
        case Place.BEFORE_E | Place.BEFORE_L, _:
            next_state, split_flags = _split_transition(Place.LETTERS, kind)
            return next_state, split_flags | _CUT_BEFORE
    return (
        (run_state, 0)
        if state == run_state != Place.FRESH
        else (new_piece_state, _CUT_HERE)
    )


class BpeMerger:
    """A BPE merge transducer whose state is the pending bytes that later input could retokenize.

    A transition emits the tokens that no further input can change, and the end of a piece flushes
    the rest. The state space is finite but too large to enumerate, so transitions are compiled on
    first use, as in a regex engine's lazy DFA. The table is reset once it exceeds `max_states`.
    """

    # A transition is packed into one integer, high to low: state and byte, next state, token count.
    _KEY_SHIFT, _STATE_SHIFT, _COUNT_MASK, _STATE_MASK = 32, 9, 2**9 - 1, 2**23 - 1
    _TABLE_BITS = 21

    def __init__(
        self,
        ranks: dict[tuple[bytes, bytes], int],
        prefixes: set[bytes],
        max_states: int = 250_000,
    ) -> None:
        """`ranks` gives merge priorities; `prefixes` holds all non-empty proper token prefixes."""
        self._ranks = ranks
        self._prefixes = prefixes
        self._max_states = max_states
        self._start_anew()

    def count(
        self, data: np.ndarray, starts_piece: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the token count of each text. Texts must be non-empty."""
        if len(self._pending) > self._max_states:
            self._start_anew()
        chunk_offsets = _chunk_offsets(starts_piece, offsets)
        state_maps, n_emitted = self._chunk_maps(data, starts_piece, chunk_offsets)
        tokens_per_chunk = n_emitted[
            np.arange(len(state_maps)), compute_entry_states(state_maps)
        ]
        return arrays.segment_sums(
            tokens_per_chunk, np.searchsorted(chunk_offsets, offsets)
        )

    def _chunk_maps(
        self, data: np.ndarray, starts_piece: np.ndarray, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's exit state and emitted token count for every candidate entry state.

        An entry state is the pending bytes just before the chunk, so its length identifies it. No
        bytes are pending at the start of a piece. Within a long piece, every chunk is run with
        every pending length that any chunk of that piece produces, until a fixed point is reached.
        """
        starts = chunk_offsets[:-1]
        lengths = np.diff(chunk_offsets)
        ends_piece = np.append(starts_piece[1:], True)
        is_first_chunk = starts_piece[starts]
        piece_ids = np.cumsum(is_first_chunk) - 1
        first_inner_chunk = np.flatnonzero(is_first_chunk) + 1
        n_inner_chunks = np.bincount(piece_ids) - 1

        chunk_idx = np.arange(len(starts))
        entry_lens = np.zeros_like(starts)
        visited = piece_ids << 32
        runs = []
        while chunk_idx.size:
            entries = zip(starts[chunk_idx].tolist(), entry_lens.tolist())
            states = np.array(
                [n and self._state(bytes(data[pos - n : pos])) for pos, n in entries]
            )
            states, counts = self._run(
                data, ends_piece, starts[chunk_idx], lengths[chunk_idx], states
            )
            exit_lens = np.array(
                [len(self._pending[state]) for state in states.tolist()]
            )
            runs.append((chunk_idx, entry_lens, exit_lens, counts))
            unvisited = np.setdiff1d(piece_ids[chunk_idx] << 32 | exit_lens, visited)
            visited, (pieces, pending_lens) = np.append(visited, unvisited), np.divmod(
                unvisited, 2**32
            )
            chunk_idx = arrays.concat_ranges(
                first_inner_chunk[pieces], n_inner_chunks[pieces]
            )
            entry_lens = np.repeat(pending_lens, n_inner_chunks[pieces])

        chunk_idx, entry_lens, exit_lens, counts = map(np.concatenate, zip(*runs))
        pending_lens = np.union1d(entry_lens, exit_lens)
        state_maps, n_emitted = np.zeros((2, len(starts), len(pending_lens)), np.intp)
        cells = chunk_idx, np.searchsorted(pending_lens, entry_lens)
        state_maps[cells], n_emitted[cells] = (
            np.searchsorted(pending_lens, exit_lens),
            counts,
        )
        return state_maps, n_emitted

    def _run(
        self,
        data: np.ndarray,
        ends_piece: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep, longest first, and return exit states and token counts."""
        order = np.argsort(-lengths, kind="stable")
        starts, states, counts = starts[order], states[order], np.zeros_like(states)
        active_per_step = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        for step, n_active in enumerate(active_per_step.tolist()):
            pos = starts[:n_active] + step
            transitions = self._transitions(states[:n_active] << 8 | data.take(pos))
            next_states = transitions >> self._STATE_SHIFT & self._STATE_MASK
            is_end = ends_piece.take(pos)
            counts[:n_active] += (
                transitions & self._COUNT_MASK
            ) + self._unemitted.take(next_states) * is_end
            states[:n_active] = next_states * ~is_end
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * arrays.GOLDEN_GAMMA >> 64 - self._TABLE_BITS
        ).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries >> self._KEY_SHIFT != keys)
        if misses.size:
            cache = self._compiled
            entries[misses] = [
                cache.get(key) or self._compile(key) for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = entries[misses]
        return entries

    def _compile(self, key: int) -> int:
        """Compile and cache the transition for a packed (state, byte) key.

        A token that extends into later input can only start where the remaining bytes are a token
        prefix, so boundaries common to all such starts are final.
        """
        text = self._pending[key >> 8] + bytes([key & 0xFF])
        final_mask = self._boundaries(text)
        for start in range(len(text)):
            if text[start:] in self._prefixes:
                final_mask &= self._boundaries(text[:start])
        state = self._state(text[final_mask.bit_length() - 1 :])
        n_emitted = final_mask.bit_count() - 1
        self._compiled[key] = (
            key << self._KEY_SHIFT | state << self._STATE_SHIFT | n_emitted
        )
        return self._compiled[key]

    def _state(self, pending: bytes) -> int:
        if (state := self._states.get(pending)) is None:
            state = self._states[pending] = len(self._pending)
            self._pending.append(pending)
            self._unemitted[state] = self._boundaries(pending).bit_count() - 1
        return state

    def _boundaries(self, text: bytes) -> int:
        """Apply BPE merges to a complete piece and return its token boundaries as a bitmask."""
        if (boundary_mask := self._merged.get(text)) is None:
            tokens = [text[pos : pos + 1] for pos in range(len(text))]
            no_merge_rank = len(self._ranks)
            ranks = [self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)]
            while (min_rank := min(ranks, default=no_merge_rank)) != no_merge_rank:
                pos = ranks.index(min_rank)
                tokens[pos] += tokens.pop(pos + 1)
                del ranks[pos]
                for pair in range(max(pos - 1, 0), min(pos + 1, len(ranks))):
                    ranks[pair] = self._ranks.get(
                        (tokens[pair], tokens[pair + 1]), no_merge_rank
                    )
            ends = accumulate(map(len, tokens), initial=0)
            boundary_mask = self._merged[text] = sum(1 << end for end in ends)
        return boundary_mask

    def _start_anew(self) -> None:
        self._pending, self._states, self._compiled, self._merged = [], {}, {}, {}
        self._table = np.full(2**self._TABLE_BITS, -1)
        self._unemitted = np.zeros(self._STATE_MASK + 1, np.int16)
        self._state(b"")


def _chunk_offsets(starts_piece: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets at text boundaries and roughly every `CHUNK_BYTES` bytes.

    Offsets are aligned to the start of a piece when one is nearby.
    """
    piece_starts = np.flatnonzero(starts_piece)
    targets = np.arange(0, len(starts_piece), CHUNK_BYTES)
    aligned = piece_starts[np.searchsorted(piece_starts, targets, "right") - 1]
    return np.union1d(
        np.where(targets - aligned < CHUNK_BYTES, aligned, targets), offsets
    )
