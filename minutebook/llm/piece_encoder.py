"""Vectorized BPE encoding that merges a batch of pre-tokens together as rows of one array."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from minutebook.llm.arrays import (
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
)
from minutebook.llm.byte_pairs import MergeRules

# Pieces are bucketed by length. Merging a row is quadratic in its length, so pieces longer than
# the last width fall back to the heap-based merge.
_ROW_WIDTHS = (1, 6, 10, 16, 48)
_NO_RANK = np.iinfo(np.int32).max
_REMOVED = -1


class _PairRankTable:
    """A linear-probing hash table from token id pairs to merge ranks, with vectorized lookups."""

    def __init__(
        self, ranks: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> None:
        self._bits = len(ranks).bit_length() + 2
        keys = (left_ids << 32) + right_ids
        order = np.argsort(self._home(keys))
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys[order]) - indices) + indices
        self._keys = np.zeros((1 << self._bits) + len(keys), np.int64)
        self._ranks = np.full(len(self._keys), _NO_RANK, np.int32)
        self._keys[slots], self._ranks[slots] = keys[order], ranks[order]

    def of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = (left_ids.astype(np.int64) << 32) + right_ids
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_slots = slots[pending]
            is_collision = (self._keys[probed_slots] != keys[pending]) & (
                self._ranks[probed_slots] < _NO_RANK
            )
            pending = pending[is_collision]
            slots[pending] += 1
        return self._ranks[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * 0x2545F4914F6CDD1D) >> (64 - self._bits)) & (
            (1 << self._bits) - 1
        )


class PieceEncoder:
    """A BPE encoder that uses the rank of a pair's concatenated bytes as its merge priority and id."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        rules = [
            (rank, ranks[token[:split]], ranks[token[split:]])
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pair_ranks = _PairRankTable(*np.array(rules, np.int64).reshape(-1, 3).T)
        self._merges = MergeRules(
            (rank, left, right, rank) for rank, left, right in rules
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(list(ranks))
        self._token_ids = np.array(list(ranks.values()))

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        data, offsets = to_bytes_and_offsets(pieces)
        symbols = self._byte_ids[data]
        lengths = np.diff(offsets)
        vocab_idx = pc.index_in(pieces.cast(pa.binary()), value_set=self._tokens)
        in_vocab = np.asarray(vocab_idx.is_valid())
        symbols[np.repeat(in_vocab, lengths)] = _REMOVED
        symbols[offsets[:-1][in_vocab]] = self._token_ids[
            vocab_idx.drop_null().to_numpy()
        ]
        lengths[in_vocab] = 0
        for prev_width, width in pairwise(_ROW_WIDTHS):
            selected_idx = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            is_filled = np.arange(width + 1) < lengths[selected_idx, None]
            positions = (offsets[selected_idx, None] + np.arange(width + 1))[is_filled]
            rows = np.full(is_filled.shape, _REMOVED, np.int32)
            rows[is_filled] = symbols[positions]
            self._merge_rows(rows)
            symbols[positions] = rows[is_filled]
        for piece_idx in np.flatnonzero(lengths > _ROW_WIDTHS[-1]):
            piece_symbols = symbols[offsets[piece_idx] : offsets[piece_idx + 1]]
            self._merges.apply(merged := piece_symbols.tolist())
            piece_symbols[:] = [
                _REMOVED if symbol is None else symbol for symbol in merged
            ]
        is_retained = symbols != _REMOVED
        return to_list_array(
            symbols[is_retained], np.diff(lengths_to_offsets(is_retained)[offsets])
        )

    def _merge_rows(self, rows: np.ndarray) -> None:
        """Repeatedly merge each row's lowest-rank pair in place. Every row must end in padding."""
        symbols, width = rows.reshape(-1), rows.shape[1]
        prev_links = np.arange(len(symbols)) - 1
        next_links = np.arange(len(symbols)) + 1
        ranks = self._pair_ranks.of(symbols, np.roll(symbols, -1))
        active_rows = np.arange(len(rows))
        while len(active_rows):
            pos = active_rows * width + ranks.reshape(rows.shape)[active_rows].argmin(
                axis=1
            )
            can_merge = ranks[pos] < _NO_RANK
            active_rows = active_rows[can_merge]
            pos = pos[can_merge]
            prev_pos = prev_links[pos]
            right_pos = next_links[pos]
            next_pos = next_links[pos] = next_links[right_pos]
            prev_links[next_pos] = pos
            symbols[pos], symbols[right_pos], ranks[right_pos] = (
                ranks[pos],
                _REMOVED,
                _NO_RANK,
            )
            ranks[pos] = self._pair_ranks.of(symbols[pos], symbols[next_pos])
            ranks[prev_pos] = self._pair_ranks.of(symbols[prev_pos], symbols[pos])
