"""Build each document's set of word n-grams, globally ordered by ascending document frequency.

A shingle is a 58-bit fingerprint prefixed with a 5-bit frequency level (log document frequency), so
numeric order matches the global order. Frequencies are counted over the whole corpus. To keep that
shuffle small, each shard pre-aggregates and emits each distinct shingle once, as a four-byte key in
a packed block. Even a shingle found in every document costs only one entry per shard. Shingles
whose keys collide are counted together, which can only move them later in the order.
"""

import hashlib
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    expand_run_lengths,
    to_list_array,
    lengths_to_offsets,
)
from minutebook.llm.words import Fingerprints, WordIndex

_PRINT_BITS, _KEY_BITS, _TOP_LEVEL = 58, 32, 31
_ROW_BYTES = 64
_SET_SCHEMA = "doc_id long, n_shingles long, shingles array<long>, digest binary, commonness double"


def build_ordered_sets(
    df: DataFrame, shingle_size: int, threshold_percent: int, shard_bytes: int
) -> DataFrame:
    """Return each ``doc_id`` with its set size ``n_shingles``, set ``digest`` and sorted ``shingles``.

    Shingles unique to a document are counted but omitted from ``shingles``. If they alone rule out
    a similarity of ``threshold_percent`` with any other document, the list is empty. ``commonness``
    is the mean log document frequency, which is highest for the original among near-duplicates.
    """
    (total_bytes,) = df.agg(
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
    ).first()
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)
    # A slot is an aggregation bucket id (about one bucket per shard) followed by the key bits.
    slot_shift = max(_PRINT_BITS - _KEY_BITS - n_shards.bit_length(), 0)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).alias("shard")

    def group_by_shard():
        return df.select(shard, *[F.col(c).alias(c) for c in df.columns]).groupBy(
            "shard"
        )

    partial_counts = group_by_shard().applyInArrow(
        lambda documents: _count_document_frequencies(
            documents, shingle_size, slot_shift
        ),
        "shard long, bucket long, keys binary, counts binary",
    )
    levels = partial_counts.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, "shard long, bucket long, keys binary, levels binary"
    )
    return (
        group_by_shard()
        .cogroup(levels.groupBy("shard"))
        .applyInArrow(
            lambda left, right: _order_shard_shingles(
                left, right, shingle_size, slot_shift, threshold_percent
            ),
            _SET_SCHEMA,
        )
    )


def _hash_shingles(
    documents: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct fingerprints, concatenated, and the count per document."""
    results = []
    for texts in documents["text"].chunks:
        words = WordIndex(pc.ascii_lower(texts))
        width = np.minimum(words.counts, shingle_size)
        counts = np.where(words.counts > 0, words.counts - width + 1, 0)
        doc_idx, positions = expand_run_lengths(counts)
        fingerprints = Fingerprints(words).of(
            words.first[doc_idx] + positions, width[doc_idx]
        )
        fingerprints &= (1 << _PRINT_BITS) - 1
        for start, end in pairwise(lengths_to_offsets(counts)):
            fingerprints[start:end].sort()
        is_first = (positions == 0) | (fingerprints != np.roll(fingerprints, 1))
        results.append(
            (
                fingerprints[is_first],
                np.bincount(doc_idx[is_first], minlength=len(texts)),
            )
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _pack_arrays(values: np.ndarray, dtype: type, offsets: np.ndarray) -> pa.Array:
    downcast = values.astype(dtype)
    return to_binary_array(downcast.view(np.uint8), offsets * downcast.itemsize)


def _unpack_arrays(
    blocks: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_bytes_and_offsets(blocks.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _count_document_frequencies(
    documents: pa.Table, shingle_size: int, slot_shift: int
) -> pa.Table:
    """Count the documents per key in one shard, returning one packed row per bucket."""
    fingerprints, _ = _hash_shingles(documents, shingle_size)
    slots, counts = np.unique(fingerprints >> slot_shift, return_counts=True)
    buckets, sizes = np.unique(slots >> _KEY_BITS, return_counts=True)
    return pa.table(
        {
            "shard": np.full(len(buckets), documents["shard"][0].as_py()),
            "bucket": buckets,
            "keys": _pack_arrays(slots, np.uint32, lengths_to_offsets(sizes)),
            "counts": _pack_arrays(counts, np.uint32, lengths_to_offsets(sizes)),
        }
    )


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per shard, the levels of keys in multiple documents."""
    keys, offsets = _unpack_arrays(tallies["keys"], np.uint32)
    counts, _ = _unpack_arrays(tallies["counts"], np.uint32)
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    frequencies = np.bincount(key_ids, weights=counts)[key_ids]
    shared_idx = np.flatnonzero(frequencies > 1)
    levels = np.minimum(np.ceil(np.log2(frequencies[shared_idx])), _TOP_LEVEL)
    offsets = np.searchsorted(shared_idx, offsets)
    return pa.table(
        {
            "shard": tallies["shard"],
            "bucket": tallies["bucket"],
            "keys": _pack_arrays(keys[shared_idx], np.uint32, offsets),
            "levels": _pack_arrays(levels, np.uint8, offsets),
        }
    )


def _lookup_frequency_levels(slots: np.ndarray, level_table: pa.Table) -> np.ndarray:
    """Return the frequency level of each slot, or 0 if it occurs in only one document."""
    if not len(level_table):
        return np.zeros(len(slots), np.int64)
    keys, offsets = _unpack_arrays(level_table["keys"], np.uint32)
    shared_slots = (
        np.repeat(level_table["bucket"].to_numpy(), np.diff(offsets)) << _KEY_BITS
    ) | keys
    levels = pa.array(_unpack_arrays(level_table["levels"], np.uint8)[0])
    matched_levels = levels.take(pc.index_in(slots, value_set=pa.array(shared_slots)))
    return matched_levels.fill_null(0).to_numpy().astype(np.int64)


def _order_shard_shingles(
    documents: pa.Table,
    level_table: pa.Table,
    shingle_size: int,
    slot_shift: int,
    threshold_percent: int,
) -> pa.Table:
    fingerprints, sizes = _hash_shingles(documents, shingle_size)
    levels = _lookup_frequency_levels(fingerprints >> slot_shift, level_table)
    offsets = lengths_to_offsets(sizes)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    is_candidate = (sizes > 0) & (100 * n_shared >= threshold_percent * sizes)
    is_retained = (levels > 0) & np.repeat(is_candidate, sizes)
    shingles = (levels[is_retained] << _PRINT_BITS) | fingerprints[is_retained]
    for start, end in pairwise(lengths_to_offsets(n_shared[is_candidate])):
        shingles[start:end].sort()
    digests = [
        hashlib.sha256(fingerprints[start:end]).digest() if needs_digest else None
        for needs_digest, (start, end) in zip(
            is_candidate, pairwise(offsets), strict=True
        )
    ]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_shingles": sizes,
            "shingles": to_list_array(shingles, n_shared * is_candidate),
            "digest": pa.array(digests, pa.binary()),
            "commonness": np.diff(lengths_to_offsets(levels)[offsets])
            / np.maximum(sizes, 1),
        }
    )
