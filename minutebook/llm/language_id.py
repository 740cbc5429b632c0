"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 values. Each bit splits the languages into two
classes and is predicted by a linear classifier on byte n-grams. The predicted language is the one
whose codeword has the lowest loss against the predicted bits, with each bit weighted by its
accuracy for that language. See Dietterich and Bakiri (1995), and Escalera et al., "Loss-Weighted
Decoding for Error-Correcting Output Coding" (2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.llm.arrays import to_bytes_and_offsets
from minutebook.llm.frames import (
    limit_arrow_batch_size,
    sanitized_text,
    with_struct_fields,
)

UNDETERMINED = "und"
MIN_SCORE = 0.1

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 4
_RIDGE_PENALTY = 0.1
_TEXTS_AT_ONCE, _BYTES_AT_ONCE = 128, 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    ``codewords`` and ``loss_weights`` have shape (languages, bits); ``weights`` is (features, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest language index and its confidence relative to the next nearest."""
        if len(self.languages) < 2:
            return np.zeros(len(margins), int), np.ones(len(margins))
        losses = np.exp(-2 * margins[:, None, :] * self.codewords)
        distances = (losses * self.loss_weights).sum(axis=2)
        nearest, second_nearest = np.partition(distances, 1, axis=1)[:, :2].T
        return distances.argmin(axis=1), 1 - nearest / second_nearest


def codewords(n_languages: int) -> np.ndarray:
    """Build codewords from Hadamard matrix rows, so any two differ in more than half of their bits.

    For up to seven languages this is the exhaustive code, with one bit per possible binary split.
    """
    order = 1 << max(min(n_languages - 1, 6), (n_languages - 1).bit_length())
    rows = np.array(sorted(range(order), key=int.bit_count)[:n_languages], dtype=int)
    return 1.0 - 2.0 * (np.bitwise_count(rows[:, None] & np.arange(1, order)) % 2)


def fit_language_model(documents: DataFrame, sample_size: int = 2000) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``sample_size`` documents.

    The sample is hash-based, roughly balanced across languages, and drawn from all labeled rows
    that contain a letter. If there are no such rows, the model has no languages. Each bit's
    classifier is a ridge regression, whose closed-form leave-one-out predictions determine the loss
    weights. Memory usage is quadratic in ``sample_size``.
    """

    @F.arrow_udf("binary")
    def extract_packed_features(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for batch in _extract_features_in_batches(texts)
            for row in batch.astype(np.float16)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    sample = _balanced_sample(limit_arrow_batch_size(documents), sample_size)
    rows = sorted(sample.select("lang", extract_packed_features("text")).collect())
    languages = sorted({language for language, _ in rows})
    labels = np.array([languages.index(language) for language, _ in rows], dtype=int)
    features = np.empty((len(rows), 1 << _FEATURE_BITS), np.float32)
    for row in reversed(features):
        row[:] = np.frombuffer(rows.pop()[1], np.float16)

    code_matrix = codewords(len(languages))
    target_bits = code_matrix[labels]
    kernel = features @ features.T
    kernel[np.diag_indices_from(kernel)] += _RIDGE_PENALTY
    inverse = np.linalg.inv(kernel)
    dual_coef = inverse @ target_bits.astype(np.float32)
    is_correct = (target_bits - dual_coef / np.diag(inverse)[:, None]) * target_bits > 0
    correct_counts = 1 + np.eye(len(languages))[labels].T @ is_correct
    loss_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages), code_matrix, features.T @ dual_coef, loss_weights
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` columns, based only on each row's full ``text``.

    The score ranges from 0 to 1. A tie between two codewords scores 0 and resolves to the first
    language alphabetically. Scores below ``min_score`` are flagged as ``ambiguous``, which is typical
    of mixed-language or very short text. If the text is null or has no letters, or the model has no
    languages, the row is labeled ``und`` with score 0 and flagged as ambiguous.

    Rows are classified independently, regardless of id or length, so duplicates are preserved and
    there is no shuffle. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        limit_arrow_batch_size(documents), _predict_language(model, min_score)
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``identify_languages`` would not flag as ambiguous, unchanged."""
    return limit_arrow_batch_size(documents).filter(
        ~_predict_language(model, min_score)["ambiguous"]
    )


def _predict_language(model: LanguageModel, min_score: float) -> Column:
    labels = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        decoded = [
            model.decode(batch @ model.weights)
            for batch in _extract_features_in_batches(texts)
        ]
        label_indices, confidence = map(np.concatenate, zip(*decoded, strict=True))
        is_classifiable = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN)
        ) & bool(model.languages)
        language = labels.take(
            np.where(is_classifiable, label_indices, len(model.languages))
        )
        # Round off floating-point differences that depend on which texts share a batch.
        score = np.where(is_classifiable, confidence.round(4), 0.0)
        fields = [language, score, ~is_classifiable | (score < min_score)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "ambiguous"])

    return predict(sanitized_text())


def _balanced_sample(documents: DataFrame, size: int) -> DataFrame:
    """Assign each row a pseudorandom rank within its language and keep the lowest ranks.

    Higher ranks are filtered out during the scan, so the sort input does not grow with the corpus.
    """
    labeled = documents.select("doc_id", "lang", sanitized_text()).filter(
        "lang IS NOT NULL"
    )
    counts = labeled.groupBy("lang").count().limit(size + 1).collect()
    if len(counts) > size:
        raise ValueError(f"a sample of {size} documents cannot hold every language")
    if not counts:
        return labeled
    n_rows = F.create_map(*[F.lit(value) for row in counts for value in row])[
        F.col("lang")
    ]
    rank = (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5) * n_rows
    candidates = labeled.filter(F.col("text").rlike(_LETTER_PATTERN)).withColumn(
        "place", rank
    )
    return candidates.filter(F.col("place") < size).orderBy("place", "lang").limit(size)


def _extract_features_in_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        yield _extract_features(texts.slice(start, _TEXTS_AT_ONCE))


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of the relative frequencies of hashed byte n-grams per lowercased text."""
    context_bytes = _MAX_NGRAM_LENGTH - 1
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(" " * context_bytes, lowercased, " ", "")
    )
    counts = np.zeros((len(texts), 1 << _FEATURE_BITS), np.int64)
    for chunk_start in range(context_bytes, len(data), _BYTES_AT_ONCE):
        buckets = _hash_ngrams(
            data[chunk_start - context_bytes : chunk_start + _BYTES_AT_ONCE]
        )
        starts = np.clip(
            offsets[:-1] + context_bytes - chunk_start, 0, buckets.shape[1]
        )
        ends = np.clip(offsets[1:] - chunk_start, 0, buckets.shape[1])
        for text_index in np.flatnonzero(starts < ends):
            text_buckets = buckets[:, starts[text_index] : ends[text_index]]
            counts[text_index] += np.bincount(
                text_buckets.ravel(), minlength=counts.shape[1]
            )
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True), dtype=np.float32)


def _hash_ngrams(data: np.ndarray) -> np.ndarray:
    """Return hash buckets by n-gram length and end position, skipping the leading context bytes."""
    hashes = np.zeros(len(data), np.uint32)
    buckets = []
    for _ in range(_MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes, 1) + data + 1) * np.uint32(0x9E3779B1)
        buckets.append(hashes[_MAX_NGRAM_LENGTH - 1 :] >> (32 - _FEATURE_BITS))
    return np.array(buckets)
