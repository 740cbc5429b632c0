"""Test the Jaccard join against a brute-force pairwise comparison of Python sets."""

import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from minutebook.llm import queries
from minutebook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from minutebook.llm.prefix_tree import PrefixTree, SortedSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    read_document_texts,
    create_df,
    words,
)
from tests.support.compare import assert_rows

SMALL_TASKS = SimilarityConfig(shard_bytes=20_000, block_shingles=4000)


def shingles(text: str | None) -> frozenset:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - 4, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + 5]) for start in starts)


def brute_force(texts: dict[int, str | None]) -> tuple[list[tuple], list[tuple]]:
    """Compute the expected rows of ``find_near_duplicate_groups`` and ``find_similar_pairs``."""
    sets = {doc_id: shingles(texts[doc_id]) for doc_id in sorted(texts)}
    min_id_by_set = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(sets.items())
        if shingle_set
    }
    set_ids = {
        doc_id: min_id_by_set.get(shingle_set, doc_id)
        for doc_id, shingle_set in sets.items()
    }
    roots, pairs = dict(set_ids), []
    for a, b in combinations(sorted(min_id_by_set.values()), 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if 100 * intersection_size >= 75 * union_size:
            pairs.append((a, b, intersection_size / union_size))
            low, high = sorted([roots[a], roots[b]])
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(sets[doc_id]), roots[doc_id], set_ids[doc_id]) for doc_id in sets
    ], pairs


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base_text = random_text(1, 120)
    chain_words = words(random_text(2, 200))
    footer = random_text(3, 40)
    threshold_words = words(random_text(4, 16))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("ONE", "ÉA", "éa", "a a a a a", "a a a a a a a", "a a a a"),
        *(" ".join(threshold_words[:length]) for length in (16, 13, 10)),
        *(
            apply_random_edits(base_text, seed, seed % 7, vocabulary=3)
            for seed in range(90)
        ),
        *(" ".join(chain_words[start : start + 60]) for start in range(140, 0, -7)),
        *(f"{random_text(seed, seed % 12)} {footer}" for seed in range(100, 140)),
        *(random_text(seed, 50, vocabulary=2) for seed in range(200, 240)),
    ]


elements = st.lists(
    st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=8
)


@settings(deadline=None, max_examples=200)
@given(elements, elements, st.sampled_from([1, 50, 75, 100]), st.integers(0, 1))
def test_prefix_tree_matches_brute_force(
    indexed_sets, probe_sets, threshold_pct, n_omitted
):
    def to_sorted_sets(sets):
        sizes = np.array([len(items) + n_omitted for items in sets])
        return SortedSets([np.array(sorted(items)) for items in sets], sizes)

    matches = PrefixTree(to_sorted_sets(indexed_sets)).matches(
        to_sorted_sets(probe_sets), threshold_pct
    )
    actual = [(i, j, n) for i, js, ns in matches for j, n in zip(js, ns, strict=True)]
    assert sorted(actual) == [
        (i, j, len(a & b))
        for i, a in enumerate(indexed_sets)
        for j, b in enumerate(probe_sets)
        if 100 * len(a & b) >= threshold_pct * (len(a | b) + 2 * n_omitted)
    ]


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SMALL_TASKS])
def test_near_duplicate_groups_match_brute_force(spark, texts, similarity):
    groups, _ = brute_force(dict(enumerate(texts)))
    assert_rows(find_near_duplicate_groups(documents(spark, texts), similarity), groups)


def test_finds_all_similar_pairs_across_blocks(spark, texts):
    _, pairs = brute_force(dict(enumerate(texts)))
    assert any(jaccard == 0.75 for _, _, jaccard in pairs)
    assert_rows(find_similar_pairs(documents(spark, texts), SMALL_TASKS), pairs)


def test_deduplication_keeps_one_document_per_group(spark):
    long_text = random_text(1, 150_000)
    canonical_row = ("x", -5, long_text)
    unique_rows = [(None, 7, None), ("x", 8, None), ("x", 9, "alone")]
    dropped_rows = [
        canonical_row,
        ("x", 2**62, apply_random_edits(long_text, 1, 500)),
        ("x", None, "no id"),
    ]
    df = create_df(
        spark,
        [canonical_row, *unique_rows, *dropped_rows],
        "component_id string, doc_id long, text string",
    )
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    assert_rows(deduplicated, [canonical_row, *unique_rows])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    groups, _ = brute_force(read_document_texts(sample_dir))
    assert_rows(queries.jaccard_join(spark, sample_dir), groups)
