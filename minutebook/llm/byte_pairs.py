"""The two steps of byte-level BPE: pre-tokenization and byte-pair merging."""

import os
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise

import regex
import tokenizers

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class PreTokenizer:
    """Splits text losslessly into pre-tokens using ``SPLIT_PATTERN``.

    The ``regex`` module supports a newer Unicode version than the tokenizer libraries. To match
    their output, letters and digits that they do not recognize are treated as symbols.
    """

    def __init__(self) -> None:
        self._pattern = regex.compile(SPLIT_PATTERN)
        alnum_pattern = r"[\p{L}\p{N}]+"
        alnums = "".join(
            regex.findall(alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1))))
        )
        remove_supported = tokenizers.normalizers.Replace(
            tokenizers.Regex(alnum_pattern), ""
        )
        unsupported_chars = remove_supported.normalize_str(alnums) + chr(sys.maxunicode)
        self._as_symbols = dict.fromkeys(map(ord, unsupported_chars), "#")
        self._may_be_newer = re.compile(
            f"[{unsupported_chars[0]}-{unsupported_chars[-1]}]"
        )

    def split(self, text: str) -> list[str]:
        """Return the pre-tokens of ``text`` in order."""
        if text.isascii() or not self._may_be_newer.search(text):
            return self._pattern.findall(text, concurrent=False)
        lengths = map(len, self._pattern.findall(text.translate(self._as_symbols)))
        return [
            text[start:end] for start, end in pairwise(accumulate(lengths, initial=0))
        ]


class MergeRules:
    """Ranked BPE merge rules, each replacing two adjacent integer symbols with one."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]) -> None:
        self._ranks: dict[int, dict[int, int]] = defaultdict(dict)
        self._results: dict[int, int] = {}
        for rank, left, right, result in rules:
            self._ranks[left][right] = rank
            self._results[rank] = result

    def apply(self, symbols: list[int | None]) -> int:
        """Merge ``symbols`` in place until no rule applies and return the number of merges.

        The lowest-ranked pair is merged first, with ties broken left to right. A doubly linked
        list of symbols and a heap of candidate pairs give ``O(n log n)`` time for ``n`` symbols.
        Each merge writes its result to the left position and ``None`` to the right.
        """
        ranks = self._ranks
        results = self._results
        size = len(symbols)
        prev_indices = list(range(-1, size))
        next_indices = list(range(1, size + 1))
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)] + [
            None
        ]
        heap = [
            (rank, index) for index, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        merge_count = 0
        while heap:
            rank, index = heappop(heap)
            if pair_ranks[index] != rank:
                continue
            merge_count += 1
            right_index = next_indices[index]
            symbol = symbols[index] = results[rank]
            symbols[right_index] = pair_ranks[right_index] = pair_ranks[index] = None
            prev_index = prev_indices[index]
            next_index = next_indices[index] = next_indices[right_index]
            prev_indices[next_index] = index
            if next_index < size:
                rank = pair_ranks[index] = ranks[symbol].get(symbols[next_index])
                if rank is not None:
                    heappush(heap, (rank, index))
            if prev_index >= 0:
                rank = pair_ranks[prev_index] = ranks[symbols[prev_index]].get(symbol)
                if rank is not None:
                    heappush(heap, (rank, prev_index))
        return merge_count


class BoundedCache(dict):
    """Memoizes ``compute`` for short strings, using at most about 200 MB.

    When the cache is full, the newest half is evicted, since frequent words tend to appear first.
    """

    MAX_ENTRIES = 1_300_000
    MAX_KEY_CHARS = 64

    def __init__(self, compute: Callable[[str], object]) -> None:
        self._compute = compute

    def __missing__(self, text: str) -> object:
        result = self._compute(text)
        if len(self) >= self.MAX_ENTRIES:
            for _ in range(len(self) // 2):
                self.popitem()
        if len(text) <= self.MAX_KEY_CHARS:
            self[text] = result
        return result
