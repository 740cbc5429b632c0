"""Vectorized word splitting and n-gram fingerprinting for batches of texts."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from minutebook.llm.arrays import to_bytes_and_offsets, expand_run_lengths

# The shifts and multipliers of the SplitMix64 finaliser, and the golden ratio in 64 bits.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], dtype=np.uint64)


def _mix64(values: np.ndarray) -> np.ndarray:
    return reduce(
        lambda x, step: (x ^ (x >> step[0])) * np.uint64(step[1]), _MIX_STEPS, values
    )


def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, dtype=np.uint64))


class WordIndex:
    """Word offsets for a batch of non-null texts, with words indexed across the whole batch.

    A word is a maximal run of characters other than U+0020 and U+0009 to U+000D. Word ``i`` is
    ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]`` and has ``counts[t]``
    words, starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        space_terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.data, self.offsets = to_bytes_and_offsets(space_terminated)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def single_spaced(self) -> tuple[memoryview, np.ndarray]:
        """Return all words, each followed by one space, and their offsets plus the end offset."""
        keep_mask = self._in_word.copy()
        keep_mask[self.ends] = True
        normalized = np.where(self._in_word, self.data, np.uint8(0x20))[keep_mask]
        return normalized.data, np.concatenate(
            [[0], np.cumsum(self.ends - self.starts + 1)]
        )


class Fingerprints:
    """64-bit word n-gram fingerprints, each computed in O(1) with a polynomial rolling hash."""

    def __init__(self, words: WordIndex) -> None:
        hashes = self._of_single_words(words)
        terms = hashes * _powers(_GOLDEN_GAMMA, len(hashes))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._unshift = _powers(pow(_GOLDEN_GAMMA, -1, 1 << 64), len(hashes))

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return fingerprints for the n-grams of ``length`` words at word indices ``starts``."""
        polynomial = (self._sums[starts + length] - self._sums[starts]) * self._unshift[
            starts
        ]
        return _mix64(polynomial).view(np.int64)

    @staticmethod
    def _of_single_words(words: WordIndex) -> np.ndarray:
        """Hash each word by mixing its 8-byte chunks with their positions and summing them."""
        padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
        word_idx, chunk_idx = expand_run_lengths((words.ends - words.starts + 7) >> 3)
        start = words.starts[word_idx] + 8 * chunk_idx
        remaining_bytes = words.ends[word_idx] - start
        chunk_hashes = _mix64(
            uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        positional_hashes = _mix64(
            chunk_hashes + remaining_bytes.view(np.uint64) * np.uint64(_GOLDEN_GAMMA)
        )
        return np.add.reduceat(positional_hashes, np.flatnonzero(chunk_idx == 0))
