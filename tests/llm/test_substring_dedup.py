"""Test substring deduplication against a brute-force n-gram count in Python."""

from collections import Counter
from hashlib import sha256

import pytest

from minutebook.llm import queries, substring_dedup
from minutebook.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_spans,
    find_repeated_spans,
)
from minutebook.llm.words import Fingerprints
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    read_document_texts,
    create_df,
    words,
)
from tests.support.compare import assert_rows, rows


def brute_force(texts: dict[int, str | None], window: int = 35) -> list[tuple]:
    """Return (doc_id, word count, removed word count, remaining words) for each document."""
    tokens_by_doc = {doc_id: words(text) for doc_id, text in texts.items()}
    ngrams_by_doc = {
        doc_id: [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for doc_id, tokens in tokens_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    result = []
    for doc_id, tokens in tokens_by_doc.items():
        starts = [
            i for i, ngram in enumerate(ngrams_by_doc[doc_id]) if counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
        result.append((doc_id, len(tokens), len(removed_indices), remaining_words))
    return result


@pytest.mark.parametrize("window", [35, 8, 1])
def test_matches_reference_for_duplicate_overlapping_and_periodic_texts(spark, window):
    passage = words(random_text(1, 120))
    base_text = random_text(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * count for count in (34, 35)),
        *("b " * 36, "c d e " * 30, "f g " * 18, f"{random_text(3, 40)}\n" * 3),
        *(
            f"{random_text(n, 9)} {' '.join(passage[n : 2 * n])}\t{random_text(-n, 9)}"
            for n in range(30, 40)
        ),
        *(apply_random_edits(base_text, seed, seed % 6) for seed in range(20)),
        *(random_text(seed, 100, vocabulary=3) for seed in range(100, 110)),
        *[random_text(4, 200)] * 3,
        f"{random_text(5, 60_000)} {random_text(5, 50)}",
    ]
    result_rows = sorted(rows(remove_repeated_spans(documents(spark, texts), window)))
    actual = [(*counts, words(text)) for *counts, text in result_rows]
    assert actual == brute_force(dict(enumerate(texts)), window)


def test_repeated_passage_splits_into_spans_only_at_graph_branches(spark):
    passage = words(random_text(1, 200))
    texts = [
        " ".join(["x", *passage]),
        " ".join(passage),
        " ".join([*passage[:100], "y"]),
    ]
    spans_df = find_repeated_spans(documents(spark, texts))
    assert_rows(
        spans_df.select("doc_id", "start", "end"),
        [(0, 1, 101), (1, 0, 100), (2, 0, 100), (0, 67, 201), (1, 66, 200)],
    )
    assert sorted(Counter(rows(spans_df, "digest")).values()) == [2, 3]


def test_fingerprint_collisions_cause_no_false_positives(spark, monkeypatch):
    class CollidingFingerprints(Fingerprints):
        def of(self, first, length):
            return super().of(first, length) % 64

    monkeypatch.setattr(substring_dedup, "Fingerprints", CollidingFingerprints)
    assert (
        find_repeated_spans(
            documents(spark, [random_text(seed, 200) for seed in range(9)])
        ).count()
        == 0
    )


def test_preserves_columns_and_whitespace(spark):
    passage = random_text(1, 40)
    unique_text_row = (4, f" {random_text(2, 50)}\n", None, "mine")
    input_df = create_df(
        spark,
        [
            (1, f"Für  dich.\n{passage}\n\nThe\tend. ", 0, "mine"),
            (2, f"Start:\n{passage}\n", 0, None),
            (3, passage, 0, "mine"),
            unique_text_row,
            unique_text_row,
            (5, None, 0, "mine"),
            (None, unique_text_row[1], 0, "mine"),
        ],
        "doc_id long, text string, n_chars long, spans_0 string",
    )
    deduplicated_df = drop_repeated_passages(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows(
        deduplicated_df,
        [
            (1, "Für  dich.\nThe\tend. ", 20, "mine"),
            (2, "Start:", 6, None),
            (4, unique_text_row[1], len(unique_text_row[1]), "mine"),
            (5, None, None, "mine"),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    expected = [
        (*counts, sha256(" ".join(remaining_words).encode()).hexdigest())
        for *counts, remaining_words in brute_force(read_document_texts(sample_dir))
    ]
    assert_rows(queries.substring_dedup(spark, sample_dir), expected)
