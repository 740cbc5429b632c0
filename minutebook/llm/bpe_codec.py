"""Byte-level BPE encoding in overlapping chunks, so a long text can be encoded in parallel.

A chunk starts at an arbitrary character, so its first pre-tokens may be wrong. The split pattern
has no lookbehind, so adjacent chunks agree from their first common boundary onward. That boundary
is their stitch point, and each chunk encodes the pre-tokens between its two stitch points.
"""

import base64
from collections.abc import Iterable
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)
from minutebook.llm.byte_pairs import PreTokenizer
from minutebook.llm.frames import (
    broadcast_with_code,
    limit_arrow_batch_size,
    select_unique_documents,
)
from minutebook.llm.piece_encoder import PieceEncoder
from minutebook.workspace import written

# A chunk may end inside a contraction such as 'll, which makes its last boundaries unreliable.
_UNSTABLE_BOUNDARIES = 2


def encode(
    documents: DataFrame,
    ranks_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 512,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``, matching tiktoken's encoding of each full ``text``.

    ``ranks_file`` is in tiktoken format and is read only on the driver. There are no special
    tokens. Each chunk has ``chunk_chars`` characters plus the first ``overlap_chars`` of the next
    chunk; neither setting affects the result. Texts that fit in one chunk are not shuffled. If a
    pre-token extends past the overlap and leaves no stitch point, the text is encoded as one chunk.

    Null text is treated as empty and produces no tokens. Rows with a null id are dropped, the rest
    are deduplicated by id (see ``deduplicate_by_id``), and other columns are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder = broadcast_with_code(
        documents.sparkSession, _Encoder(_read_ranks(ranks_file))
    )
    texts = select_unique_documents(documents)
    fits_one_chunk = F.length("text") <= chunk_chars + overlap_chars
    chunks = _split_into_chunks(
        texts.filter(~fits_one_chunk), chunk_chars, overlap_chars
    )
    chunks = written(_with_boundaries(chunks.repartition("doc_id", "start"), encoder))
    stitch_points = written(_find_stitch_points(chunks, chunk_chars, overlap_chars))
    stitched = chunks.join(stitch_points.filter("in_step"), ["doc_id", "start"])
    text_after_overlap = F.expr(
        f"if(start = 0, text, substring(text, {overlap_chars + 1}))"
    )
    unaligned_texts = (
        chunks.join(stitch_points.filter("NOT in_step"), ["doc_id", "start"])
        .groupBy("doc_id")
        .agg(F.array_join(_collect_in_order(text_after_overlap), "").alias("text"))
    )
    single_chunks = texts.filter(fits_one_chunk).unionByName(unaligned_texts)
    return _encode_whole(single_chunks, encoder).unionByName(
        _encode_stitched(stitched, encoder)
    )


def decode(encoded_docs: DataFrame, ranks_file: str) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of each row's ``token_ids``.

    The column is binary because a partial sequence may not be valid UTF-8. It is null if the array
    is null or contains a null or unknown id. Duplicate rows are kept, and an existing ``decoded``
    column is overwritten.
    """
    tokens_by_rank = {rank: token for token, rank in _read_ranks(ranks_file).items()}
    unknown_id = max(tokens_by_rank) + 1
    vocabulary = pa.array(map(tokens_by_rank.get, range(unknown_id + 1)), pa.binary())

    @F.arrow_udf("binary")
    def decode_tokens(sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(unknown_id).to_numpy()
        tokens = vocabulary.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        token_offsets = lengths_to_offsets(
            sequences.value_lengths().fill_null(0).to_numpy()
        )
        data, byte_offsets = to_bytes_and_offsets(tokens)
        unknown_counts = np.diff(
            lengths_to_offsets(np.asarray(tokens.is_null()))[token_offsets]
        )
        is_invalid = (unknown_counts > 0) | np.asarray(sequences.is_null())
        row_indices = pa.array(np.arange(len(sequences)), mask=is_invalid)
        return to_binary_array(data, byte_offsets[token_offsets]).take(row_indices)

    return limit_arrow_batch_size(encoded_docs).withColumn(
        "decoded", decode_tokens("token_ids")
    )


def _read_ranks(path: str) -> dict[bytes, int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class _Encoder:
    """Pre-tokenizer and piece encoder for a vocabulary, broadcast to executors."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.pre_tokenizer = PreTokenizer()
        self._pieces = PieceEncoder(ranks)

    def encode(self, texts: Iterable[list[str]]) -> pa.Array:
        """Encode each list of pre-tokens as token ids, encoding each distinct pre-token once."""
        piece_arrays = [pa.array(pieces, pa.string()) for pieces in texts]
        pieces = pa.concat_arrays(piece_arrays).dictionary_encode()
        ids = self._pieces.encode(pieces.dictionary).take(pieces.indices)
        piece_offsets = lengths_to_offsets(
            [len(piece_array) for piece_array in piece_arrays]
        )
        return pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)


def _split_into_chunks(
    texts: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into overlapping chunks with ``doc_id``, ``start`` and ``text`` columns.

    Slices in Python because Spark's ``substring`` would rescan the text from the start per chunk.
    """

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows, starts, chunks = [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for start in range(0, len(text) - overlap_chars, chunk_chars):
                    rows.append(row)
                    starts.append(start)
                    chunks.append(text[start : start + chunk_chars + overlap_chars])
            columns = [
                batch["doc_id"].take(rows),
                pa.array(starts, pa.int32()),
                pa.array(chunks),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "text"])

    return texts.mapInArrow(chunk_batches, "doc_id long, start int, text string")


def _with_boundaries(chunks: DataFrame, encoder: Broadcast) -> DataFrame:
    """Add each chunk's pre-token ``boundaries`` as character offsets into the full text."""

    @F.arrow_udf("array<int>")
    def find_boundaries(starts: pa.Array, texts: pa.Array) -> pa.Array:
        split = encoder.value.pre_tokenizer.split
        boundaries = [
            list(accumulate(map(len, split(text)), initial=start))
            for start, text in zip(starts.to_pylist(), texts.to_pylist(), strict=True)
        ]
        return pa.array(boundaries, pa.list_(pa.int32()))

    return chunks.withColumn("boundaries", find_boundaries("start", "text"))


def _find_stitch_points(
    chunks: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Find the ``first`` and ``last`` boundary of the span that each chunk should encode.

    ``in_step`` is true if every pair of adjacent chunks in the document has a stitch point. Only
    the overlaps are shuffled.
    """
    start = F.col("start")
    boundaries = F.col("boundaries")
    stable_boundaries = F.slice(
        boundaries, 1, F.size(boundaries) - _UNSTABLE_BOUNDARIES
    )
    overlaps = chunks.select(
        "doc_id",
        "start",
        F.array_max(boundaries).alias("end"),
        F.filter(boundaries, lambda offset: offset <= start + overlap_chars).alias(
            "head"
        ),
        F.filter(stable_boundaries, lambda offset: offset >= start + chunk_chars).alias(
            "tail"
        ),
    )
    doc_window = Window.partitionBy("doc_id")
    ordered_window = doc_window.orderBy("start")
    stitch_point = F.array_min(
        F.array_intersect(F.lag("tail").over(ordered_window), F.col("head"))
    )
    return overlaps.withColumn(
        "first", F.when(start == 0, 0).otherwise(stitch_point)
    ).select(
        "doc_id",
        "start",
        "first",
        F.coalesce(F.lead("first").over(ordered_window), F.col("end")).alias("last"),
        F.every(F.col("first").isNotNull()).over(doc_window).alias("in_step"),
    )


def _encode_whole(texts: DataFrame, encoder: Broadcast) -> DataFrame:
    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(
            map(encoder.value.pre_tokenizer.split, texts.to_pylist())
        )

    # Mark the UDF nondeterministic so Spark does not rerun it for each expression using the ids.
    return texts.select(
        "doc_id", encode_texts.asNondeterministic()("text").alias("token_ids")
    )


def _encode_stitched(chunks: DataFrame, encoder: Broadcast) -> DataFrame:
    @F.arrow_udf("array<int>")
    def encode_chunks(texts: pa.Array, chunk_offsets: pa.Array) -> pa.Array:
        return encoder.value.encode(
            [text[start:end] for start, end in pairwise(offsets)]
            for text, offsets in zip(
                texts.to_pylist(), chunk_offsets.to_pylist(), strict=True
            )
        )

    doc_offsets = F.filter(
        "boundaries", lambda x: x.between(F.col("first"), F.col("last"))
    )
    chunk_offsets = F.transform(doc_offsets, lambda x: x - F.col("start"))
    return (
        chunks.select(
            "doc_id", "start", encode_chunks("text", chunk_offsets).alias("token_ids")
        )
        .groupBy("doc_id")
        .agg(F.flatten(_collect_in_order(F.col("token_ids"))).alias("token_ids"))
    )


def _collect_in_order(column: Column) -> Column:
    """Collect ``column`` across a document's chunks into an array ordered by start offset."""
    return F.sort_array(F.collect_list(F.struct("start", column.alias("part"))))["part"]
