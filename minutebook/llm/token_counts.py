"""Byte-level BPE token counts, computed as bytes minus merges without materializing the tokens."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)
from minutebook.llm.byte_pairs import BoundedCache, MergeRules, PreTokenizer
from minutebook.llm.frames import (
    broadcast_with_code,
    limit_arrow_batch_size,
    sanitized_text,
)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns with the size of each row's full ``text``.

    ``tokenizer_file`` is a byte-level BPE in the JSON format of the ``tokenizers`` library. Counts
    match that library's with no tokens added and no truncation; a special token in the text counts
    as one. Only the driver reads the file, and the merge rules are broadcast.

    Null text is treated as empty. Rows are counted independently, regardless of id or length, so
    duplicates are kept and there is no shuffle. Existing columns with these names are overwritten.
    """
    counter = broadcast_with_code(documents.sparkSession, TokenCounter(tokenizer_file))

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(texts))

    return limit_arrow_batch_size(documents).withColumns(
        {
            "n_bytes": F.octet_length(sanitized_text()).cast("long"),
            "n_tokens": count_tokens_udf(sanitized_text()),
        }
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to byte values. Printable non-space bytes represent themselves."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + i): byte for i, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _validate_byte_level_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or tokenizer["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in tokenizer["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _find_ascii_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the pre-token boundaries detectable from ASCII alone.

    A pre-token starts at a space next to a visible character, and wherever a run of letters ends.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    has_visible_neighbor = is_visible[:-2] | (is_visible[2:] & ~is_boundary[2:-1])
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & has_visible_neighbor
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary)


class TokenCounter:
    """Counts tokens in a batch of texts, applying BPE merges only once per distinct word."""

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _validate_byte_level_tokenizer(tokenizer)
        symbols = _byte_alphabet()
        pairs = [
            p.split(" ") if isinstance(p, str) else p
            for p in tokenizer["model"]["merges"]
        ]
        self._merges = MergeRules(
            (
                rank,
                *[symbols.setdefault(token, len(symbols)) for token in (a, b, a + b)],
            )
            for rank, (a, b) in enumerate(pairs)
        )
        special_tokens = [token["content"] for token in tokenizer["added_tokens"]]
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._pre_tokenizer = PreTokenizer()
        self._counts = BoundedCache(self._count_word)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if not self._special:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._special)
        counts_with_separator = self._count_ordinary(parts.flatten()) + 1
        return (
            np.diff(lengths_to_offsets(counts_with_separator)[parts.offsets.to_numpy()])
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = _find_ascii_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self._counts.__getitem__, distinct_words), np.int64)
        running_total = lengths_to_offsets(counts[words.indices.to_numpy()])
        return np.diff(running_total[np.searchsorted(boundaries, offsets)])

    def _count_word(self, word: str) -> int:
        is_all_letters = word.removeprefix(" ").isalpha()
        if (
            not is_all_letters
            and len(pre_tokens := self._pre_tokenizer.split(word)) > 1
        ):
            return sum(map(self._counts.__getitem__, pre_tokens))
        symbols = list(word.encode())
        return len(symbols) - self._merges.apply(symbols)
