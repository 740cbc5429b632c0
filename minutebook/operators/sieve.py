"""Pre-filter wide rows for a join or window with a Bloom filter, without shuffling them.

The filter is a broadcast table of 64-bit words with a bounded size, in which each key sets three
bits of one word. It has no false negatives, but its false positive rate grows as it fills, so an
exact step must follow. A saturated filter only costs the shuffle it would otherwise have avoided.
Null is treated as a regular key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.workspace import Store

# Maximum words per column and number of columns, which cap the filter at 64 MB.
MAX_WORDS = 2**19
MAX_COLUMNS = 16
# This load gives a false positive rate of about 1%.
_KEYS_PER_WORD = 4

_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (40, 46, 52)
)


def _hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings so that equal integers of different widths get the same hash."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys]).alias("_hash")


def _word() -> Column:
    return F.pmod("_hash", F.lit(MAX_WORDS)).alias("_word")


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter on the ``keys`` columns. Rows with the same key always get the same result."""

    keys: Sequence[str]
    hashes: DataFrame
    columns: int = 1

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from all keys in ``rows``."""
        return cls(keys, rows.select(_hash(keys)))

    @classmethod
    def of_repeated(
        cls, rows: DataFrame, keys: Sequence[str], more_than: int = 1
    ) -> "Sieve":
        """Build a filter from the keys whose row count exceeds ``more_than``."""
        counts = rows.groupBy(_hash(keys)).count()
        return cls(keys, counts.filter(F.col("count") > more_than))

    @classmethod
    def of_shared(
        cls, rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
    ) -> "Sieve":
        """Build a filter from the keys present in both DataFrames, for splitting ``rows``.

        Keys found only in ``other_df`` are harmless unless they saturate the filter, so ``rows``
        is scanned to exclude them only in that case.
        """
        if other_df.count() <= _KEYS_PER_WORD * MAX_WORDS:
            return cls.of(other_df, keys)
        left_hashes, right_hashes = (
            df.select(_hash(keys)).distinct() for df in (rows, other_df)
        )
        return cls(
            keys, left_hashes.join(right_hashes.hint("merge"), "_hash", "left_semi")
        )

    def kept_in(self, materialise: Store) -> "Sieve":
        """Return a copy materialised for reuse across actions and sized for its key count."""
        hashes = materialise(self.hashes.select("_hash"))
        num_columns = math.ceil(hashes.count() / (_KEYS_PER_WORD * MAX_WORDS))
        return Sieve(self.keys, hashes, min(max(num_columns, 1), MAX_COLUMNS))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches.

        Each result scans ``rows`` separately, so it should be materialised or cached.
        """
        column_index_sql = f"(shiftright(_hash, 24) & 65535) % {self.columns}"
        column_indices = range(self.columns)
        bitsets = [
            F.expr(
                f"bit_or(IF({column_index_sql} = {n}, {_BIT_MASK_SQL}, 0L)) AS _set{n}"
            )
            for n in column_indices
        ]
        bloom_df = self.hashes.groupBy(_word()).agg(*bitsets)
        hashed_df = rows.select("*", _hash(self.keys)).select("*", _word())
        joined_df = hashed_df.join(F.broadcast(bloom_df), "_word", "left")
        when_clauses = " ".join(f"WHEN {n} THEN _set{n}" for n in column_indices)
        might_contain = F.expr(
            f"(nvl(CASE {column_index_sql} {when_clauses} END, 0L) & ({_BIT_MASK_SQL})) = ({_BIT_MASK_SQL})"
        )
        return joined_df.filter(might_contain).select(rows.columns), joined_df.filter(
            ~might_contain
        ).select(rows.columns)
