"""Exact substring deduplication using a compacted de Bruijn graph of word windows.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a
document is a walk along such edges. A repeated passage is a path traversed more than once.

1. Equal windows have the same anchor (minimizer), the word n-gram with the smallest fingerprint.
   Only windows whose anchor occurs more than once enter the graph, which prunes most of the text
   without missing any duplicates (Chikhi et al., "Compacting de Bruijn graphs from sequencing data
   quickly and in low memory", 2016).
2. A self-join of the repeated edges finds the branch points. The edges between two branch points
   form one path, regardless of length, and a second join gives the positions of its occurrences.
3. The words at those positions are reread from the source. A span is a duplicate only if another
   has the same SHA-256, so a fingerprint collision never removes a word.

Every step is an aggregation with map-side partial aggregation, or a join that Spark can split on
skew, so a passage may occur in any fraction of the documents.
"""

import hashlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.arrays import expand_run_lengths
from minutebook.llm.frames import (
    hint_merge_join,
    deduplicate_by_id,
    unused_column_name,
    select_unique_documents,
    sanitized_text,
    with_text,
)
from minutebook.llm.words import Fingerprints, WordIndex
from minutebook.operators.joins import lookup_join
from minutebook.workspace import Store, scratch_tables, written

WINDOW_WORDS = 35

_SEGMENT_SCHEMA = "doc_id long, start int, width int, anchor long, content long"
_WALK_SCHEMA = "doc_id long, start int, width int, edge long, previous long"
_SPAN_SCHEMA = "doc_id long, start int, end int, digest binary"


def find_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``digest`` for each repeated span.

    Words are runs of characters other than ASCII whitespace. Positions are zero-based word indices
    and ``end`` is exclusive. Spans may overlap. Together they cover exactly the windows of
    ``window_words`` words that also occur elsewhere, in the same document or another.
    """
    return _find_repeated_spans(select_unique_documents(documents), window_words)


def remove_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` per document.

    Every occurrence of a repeated passage is removed, including the first, so no tie-breaking is
    needed. The remaining text keeps its whitespace. Null text is treated as empty, and long texts
    are never truncated. Rows with a null id are dropped and the rest are deduplicated by id first
    (see ``deduplicate_by_id``), so duplicate rows do not count as repeats. Other columns are ignored.
    """
    texts = select_unique_documents(documents)
    spans = _group_by_document(
        _find_repeated_spans(texts, window_words), "start", "end"
    )
    cleaned = _remove_spans(F.col("text"), F.col("parts"))
    joined = texts.join(hint_merge_join(spans), "doc_id", "left")
    return joined.select("doc_id", cleaned.alias("cut")).select("doc_id", "cut.*")


def drop_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove repeated passages as ``remove_repeated_spans`` does, preserving the input columns.

    Documents that lose all their words are dropped. Text that loses none, even null, is unchanged.
    """
    deduplicated = deduplicate_by_id(documents, "doc_id")
    temp_col = unused_column_name(documents, "spans")
    spans = _group_by_document(
        find_repeated_spans(deduplicated, window_words), "start", "end"
    )
    spans = hint_merge_join(spans.select(F.struct("doc_id", "parts").alias(temp_col)))
    joined = deduplicated.join(
        spans, F.col("doc_id") == F.col(temp_col)["doc_id"], "left"
    )
    cleaned = joined.withColumn(
        temp_col, _remove_spans(sanitized_text(), F.col(temp_col)["parts"])
    )
    n_words, n_removed, cleaned_text = (
        F.col(temp_col)[field] for field in ("n_words", "n_removed", "text")
    )
    retained = cleaned.filter((n_removed == 0) | (n_removed < n_words))
    return with_text(
        retained, F.when(n_removed > 0, cleaned_text).otherwise(F.col("text"))
    ).drop(temp_col)


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")

    def map_batches(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
        return rows.mapInArrow(
            lambda batches: (func(b, window) for b in batches), schema
        )

    def join_source_text(rows: DataFrame) -> DataFrame:
        return texts.join(hint_merge_join(rows), "doc_id")

    with scratch_tables(texts.sparkSession) as materialize:
        candidates = materialize(
            _filter_shared_anchors(
                materialize(map_batches(texts, _build_segments, _SEGMENT_SCHEMA))
            )
        )
        walks = materialize(
            map_batches(join_source_text(candidates), _build_walks, _WALK_SCHEMA)
        )
        paths = materialize(_compact_walks(walks, materialize))
        spans = materialize(
            map_batches(join_source_text(paths), _walks_to_spans, _SPAN_SCHEMA)
        )
        duplicate_digests = spans.groupBy("digest").count().filter("count > 1")
        return written(lookup_join(spans, duplicate_digests, ["digest"]).drop("count"))


def _group_by_document(rows: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's ``parts`` in text order. Its word count bounds the array size."""
    parts = F.sort_array(F.collect_list(F.struct(*fields)))
    return rows.groupBy("doc_id").agg(parts.alias("parts"))


def _build_segments(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Build segments of ``width`` consecutive windows that share an anchor position."""
    words = WordIndex(batch["text"])
    fingerprints = Fingerprints(words)
    anchor_words = (window + 2) // 3
    anchors = fingerprints.of(
        np.arange(len(words.starts) - anchor_words + 1), anchor_words
    )
    doc_idx, start = expand_run_lengths(np.maximum(words.counts - window + 1, 0))
    first_word = words.first[doc_idx] + start
    anchor_positions = _sliding_argmin(anchors, window - anchor_words + 1)[first_word]
    segment_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    width = np.diff(segment_starts, append=len(anchor_positions))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx[segment_starts]),
            "start": start[segment_starts].astype(np.int32),
            "width": width.astype(np.int32),
            "anchor": anchors[anchor_positions[segment_starts]],
            "content": fingerprints.of(first_word[segment_starts], width + window - 1),
        }
    )


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, using window doubling."""
    indices = np.arange(len(values), dtype=np.int32)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_size += step
    return indices


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Collect each document's segments whose anchor occurs more than once.

    ``is_uniform`` is true when all segments with that anchor have the same content fingerprint.
    """
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("count"),
        (F.min("content") == F.max("content")).alias("is_uniform"),
    )
    shared = lookup_join(
        segments.drop("content"), anchors.filter("count > 1"), ["anchor"]
    )
    return _group_by_document(shared, "start", "width", "is_uniform")


def _build_walks(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Emit one row per step of a document's walk, with its ``edge`` and the ``previous`` edge.

    The windows of a uniform segment cannot branch, so they are one step of ``width`` edges. A step
    with no predecessor uses the bitwise complement of its edge as a sentinel that matches nothing.
    """
    words = WordIndex(batch["text"])
    parts = batch["parts"]
    segment_starts, width, is_uniform = map(np.asarray, parts.flatten().flatten())
    segment_idx, offset = expand_run_lengths(np.where(is_uniform, 1, width))
    doc_idx = expand_run_lengths(parts.value_lengths().to_numpy())[0][segment_idx]
    start = segment_starts[segment_idx] + offset
    width = np.where(is_uniform, width, 1)[segment_idx]
    edge = Fingerprints(words).of(words.first[doc_idx] + start, window)
    has_predecessor = (doc_idx == np.roll(doc_idx, 1)) & (
        start == np.roll(start + width, 1)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start.astype(np.int32),
            "width": width.astype(np.int32),
            "edge": edge,
            "previous": np.where(has_predecessor, np.roll(edge, 1), ~edge),
        }
    )


def _compact_walks(walks: DataFrame, materialize: Store) -> DataFrame:
    """Return the first and last window of each non-branching repeated path, per document.

    An edge extends another if that is its only predecessor and both have the same traversal count.
    A path starts at an edge that extends no other, and ends at an edge that no other extends.
    """
    has_single_predecessor = F.min("previous") == F.max("previous")
    predecessor = F.when(has_single_predecessor, F.min("previous")).otherwise(
        F.bitwise_not("edge")
    )
    edges = walks.groupBy("edge").agg(
        F.count("*").alias("count"), predecessor.alias("joint")
    )
    repeated_edges = materialize(edges.filter("count > 1"))
    predecessor_edges = repeated_edges.selectExpr(
        "edge AS joint", "count", "edge AS before"
    )
    endpoints = (
        repeated_edges.join(predecessor_edges, ["joint", "count"], "full")
        .filter("edge IS NULL OR before IS NULL")
        .selectExpr("nvl(edge, before) AS edge", "before IS NULL AS opens")
    )
    return (
        lookup_join(walks.drop("previous"), endpoints, ["edge"])
        .groupBy("doc_id")
        .agg(
            F.expr("sort_array(collect_list(start) FILTER (WHERE opens)) AS firsts"),
            F.expr(
                "sort_array(collect_list(start + width - 1) FILTER (WHERE NOT opens)) AS lasts"
            ),
        )
    )


def _walks_to_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Convert each path traversal to a word span with its SHA-256 digest."""
    words = WordIndex(batch["text"])
    doc_idx, _ = expand_run_lengths(batch["firsts"].value_lengths().to_numpy())
    start = batch["firsts"].flatten().to_numpy()
    end = batch["lasts"].flatten().to_numpy() + window
    normalized, offsets = words.single_spaced()
    byte_ranges = offsets[words.first[doc_idx] + np.array([start, end])].T.tolist()
    digests = [
        hashlib.sha256(normalized[low:high]).digest() for low, high in byte_ranges
    ]
    columns = [
        batch["doc_id"].take(doc_idx),
        start,
        end,
        pa.array(digests, pa.binary()),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "end", "digest"])


def _merge_spans(spans: Iterable[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span["end"])
        else:
            merged.append([span["start"], span["end"]])
    return merged


def _remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("n_words long, n_removed long, text string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = WordIndex(texts)
        cleaned_texts = texts.cast(pa.binary()).to_pylist()
        n_removed = np.zeros(len(texts), np.int64)
        for row in np.flatnonzero(spans.is_valid()):
            source, chunks, cursor = cleaned_texts[row], [], 0
            starts = (
                words.starts[words.first[row] : words.first[row + 1]]
                - words.offsets[row]
            )
            for start, end in _merge_spans(spans[row].as_py()):
                n_removed[row] += end - start
                chunks.append(source[cursor : starts[start]])
                cursor = starts[end] if end < len(starts) else None
            prefix = b"".join(chunks)
            cleaned_texts[row] = (
                prefix.rstrip() if cursor is None else prefix + source[cursor:]
            )
        fields = [
            words.counts,
            n_removed,
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "n_removed", "text"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on a result field.
    return remove_spans_udf.asNondeterministic()(text, spans)
