"""Best-fit decreasing packing of documents into training sequences of several permitted lengths.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024), for best-fit packing, and
Friesen and Langston, "Variable Sized Bin Packing" (1986), for choosing and shrinking bin sizes.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.frames import deduplicate_by_id
from minutebook.workspace import written

# Training cost per sequence length, in tokens: a fixed overhead, the tokens themselves (including
# padding), and attention, which is quadratic in the length.
SEQUENCE_COSTS = {
    size: 128 + size + size**2 / 32_768 for size in (512, 1024, 2048, 4096, 8192)
}

_PLACEMENT_SCHEMA = "doc_id long, token_start long, n_tokens long, bin_id long, bin_capacity long, bin_offset long"


def pack_documents(
    lengths_df: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into bins of the sizes in ``costs``.

    Only documents longer than the largest bin size are split, into pieces of that size plus a
    remainder. The result has one row per piece: ``n_tokens`` tokens of ``doc_id`` starting at
    ``token_start``, placed at ``bin_offset`` in bin ``bin_id``, which holds ``bin_capacity`` tokens.

    Pieces are assigned longest first to the open bin with the tightest fit. If none has room, a new
    bin is opened at the size with the lowest expected cost per token. Finally, each bin is shrunk
    to the cheapest size that fits its contents. Pieces are hash-partitioned into shards of about
    ``shard_pieces``, which are packed independently; this wastes at most a few bins per shard.

    Ties are broken by the smaller id and size, so the result does not depend on partitioning.
    A document with a null or non-positive length gets one row with zero tokens and null bin columns.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError("at least one size is needed, and all must be positive")
    costs, max_capacity = dict(sorted(costs.items())), max(costs)
    typed_df = lengths_df.selectExpr(
        "bigint(doc_id) AS doc_id", "greatest(n_tokens, 0L) AS length"
    )
    documents = written(deduplicate_by_id(typed_df, "doc_id"))
    pieces = (
        documents.filter("length > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, length - 1, {max_capacity}L)) AS token_start"
        )
        .selectExpr(
            "doc_id",
            "token_start",
            f"least(length - token_start, {max_capacity}) AS n_tokens",
        )
    )
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    packed_df = (
        pieces.withColumn(
            "shard", F.pmod(F.xxhash64("doc_id", "token_start"), F.lit(n_shards))
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, costs), _PLACEMENT_SCHEMA)
    )
    empty_documents = documents.filter("length = 0").selectExpr(
        "doc_id", "0L token_start", "0L n_tokens"
    )
    return packed_df.unionByName(empty_documents, allowMissingColumns=True)


def _pack_shard(shard: pa.Table, costs: dict[int, float]) -> pa.Table:
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("token_start", "ascending"),
    ]
    pieces = shard.sort_by(sort_keys)
    bin_ids, offsets, loads = _best_fit_decreasing(
        pieces["n_tokens"].to_pylist(), costs
    )
    capacities = [
        min((size for size in costs if size >= load), key=costs.get) for load in loads
    ]
    return pa.table(
        {
            **{name: pieces[name] for name in ("doc_id", "token_start", "n_tokens")},
            "bin_id": (pieces["shard"].to_numpy() << 32) + bin_ids,
            "bin_capacity": np.array(capacities)[bin_ids],
            "bin_offset": offsets,
        }
    )


def _best_fit_decreasing(
    lengths: list[int], costs: dict[int, float]
) -> tuple[list[int], ...]:
    """Pack descending ``lengths`` and return each piece's bin id and offset, and each bin's load."""
    ascending_lengths = lengths[::-1]
    prefix_sums = list(accumulate(ascending_lengths, initial=0))

    def choose_bin_size(length: int, n_remaining: int) -> int:
        def cost_per_token(size: int) -> float:
            eligible_tokens = prefix_sums[
                bisect_right(ascending_lengths, size - length, hi=n_remaining)
            ]
            return costs[size] / min(size, length + eligible_tokens)

        return min((size for size in costs if size >= length), key=cost_per_token)

    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    bin_ids, offsets, loads = [], [], []
    for n_seen, length in enumerate(lengths, start=1):
        best_fit_idx = bisect_left(free_capacities, length)
        if best_fit_idx < len(free_capacities):
            free_capacity = free_capacities[best_fit_idx]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_idx]
        else:
            free_capacity = choose_bin_size(length, len(lengths) - n_seen)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return bin_ids, offsets, loads
