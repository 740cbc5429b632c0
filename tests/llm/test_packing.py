"""Test sequence packing against hand-computed cases and the invariants every plan must satisfy."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest

from minutebook.llm import queries
from minutebook.llm.packing import SEQUENCE_COSTS, pack_documents
from tests.llm.support import create_df
from tests.support.compare import assert_rows, records, rows


def create_lengths_df(spark, lengths):
    return create_df(spark, list(enumerate(lengths)), "doc_id long, n_tokens long")


def expand_bins(plan) -> list[tuple[int, list[int]]]:
    """Return each bin's capacity and chunk lengths, ordered by bin ID and offset."""
    bins = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: (chunk["bin_id"], chunk["bin_offset"])):
        contents = bins[chunk["bin_id"], chunk["bin_capacity"]]
        assert chunk["bin_offset"] == sum(contents)
        contents.append(chunk["n_tokens"])
    return [(capacity, contents) for (_, capacity), contents in bins.items()]


def assert_packing_dense_and_complete(
    plan: list[dict], doc_lengths: dict[int, int], min_fill: float
) -> None:
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(plan, key=lambda chunk: chunk["token_start"]):
        chunks_by_doc[chunk["doc_id"]].append((chunk["token_start"], chunk["n_tokens"]))
    assert chunks_by_doc.keys() == doc_lengths.keys()
    for doc_id, length in doc_lengths.items():
        starts, sizes = zip(*chunks_by_doc[doc_id], strict=True)
        assert [*starts, length] == list(accumulate(sizes, initial=0))
        assert set(sizes[:-1]) <= {max(SEQUENCE_COSTS)}
    bins = expand_bins(plan)
    for capacity, contents in bins:
        assert capacity == min(size for size in SEQUENCE_COSTS if size >= sum(contents))
    assert sum(doc_lengths.values()) >= min_fill * sum(capacity for capacity, _ in bins)


@pytest.mark.parametrize(
    ("values", "costs", "expected"),
    [
        # Best fit, not first fit: the 1-token chunk goes to the bin with the least free space.
        ([7, 5, 4, 1], {10: 10}, [(10, [7]), (10, [5, 4, 1])]),
        # The larger bin is cheaper per token as long as enough tokens remain to fill it.
        ([4, 4, 4, 4, 4], {4: 5, 8: 8}, [(8, [4, 4]), (8, [4, 4]), (4, [4])]),
        # An expensive bin is opened only for a chunk that requires it, then accepts other chunks.
        ([6, 4, 4, 2], {4: 4, 8: 20}, [(8, [6, 2]), (4, [4]), (4, [4])]),
        # The second bin is sized to also fit the 3-token chunk, then shrinks as that goes elsewhere.
        ([7, 6, 3], {6: 8, 10: 10}, [(10, [7, 3]), (6, [6])]),
        ([25, 5], {10: 10}, [(10, [10]), (10, [10]), (10, [5, 5])]),
    ],
)
def test_packing_matches_hand_computed_bins(spark, values, costs, expected):
    assert (
        expand_bins(records(pack_documents(create_lengths_df(spark, values), costs)))
        == expected
    )


def test_sharded_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [1 + int(rng.lognormvariate(6, 1.2)) for _ in range(4000)] + [
        8192,
        8193,
        10**6,
    ]
    df = create_lengths_df(spark, lengths)
    plan = records(pack_documents(df, shard_pieces=1000))
    assert_packing_dense_and_complete(plan, dict(enumerate(lengths)), 0.99)
    assert_rows(pack_documents(df.repartition(5), shard_pieces=1000), plan)


def test_handles_edge_case_inputs(spark):
    df = create_df(
        spark,
        [
            (1, 5, "x"),
            (1, 5, "x"),
            (2, None, None),
            (3, 0, "x"),
            (4, -1, "x"),
            (None, 9, "x"),
        ],
        "doc_id int, n_tokens int, bin_id string",
    )
    unassigned_rows = [(doc_id, 0, 0, None, None, None) for doc_id in (2, 3, 4)]
    assert_rows(pack_documents(df), [(1, 0, 5, 0, 512, 0), *unassigned_rows])
    assert pack_documents(df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="size"):
        pack_documents(df, {})


def test_query_packs_sample_data_densely(spark, sample_dir):
    doc_lengths = dict(
        rows(queries.token_counts(spark, sample_dir), "doc_id", "n_tokens")
    )
    assert_packing_dense_and_complete(
        records(queries.best_fit_packing(spark, sample_dir)), doc_lengths, 0.97
    )
