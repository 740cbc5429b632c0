"""Exact Jaccard similarity self-join of documents on word n-grams, using prefix trees.

1. Convert each document to a globally ordered set of shingles, and deduplicate identical sets.
2. Generate candidates by prefix filtering: similar sets share a shingle in their prefixes (Xiao et
   al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). The leader of each prefix
   shingle is the set containing it with the highest ``commonness``, and each set is assigned to the
   groups of its shingles' leaders. Near-duplicates share the same few leaders, so a set is shuffled
   a few times rather than once per shingle.
3. Split each group into blocks of bounded size, and join the blocks using a prefix tree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.llm.frames import (
    hint_merge_join,
    deduplicate_by_id,
    select_unique_documents,
)
from minutebook.llm.prefix_tree import PrefixTree, SortedSets
from minutebook.llm.shingle_sets import build_ordered_sets
from minutebook.llm.tiles import cogroup_in_tiles
from minutebook.operators.components import connected_components
from minutebook.operators.joins import lookup_join
from minutebook.workspace import Store, scratch_tables, written

# Fixed weight added to each set's shingle count, which limits the number of small sets per block.
_SET_OVERHEAD_WEIGHT = 256
_EDGE_SCHEMA = "node long, root long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents with a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words, and a shorter text is a single shingle. Words
    are split on ASCII whitespace, with A to Z lowercased. ``shard_bytes`` and ``block_shingles``
    limit task memory and do not affect the results.
    """

    shingle_words: int = 5
    percent: int = 75
    shard_bytes: int = 4 << 20
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``set_id`` is the
    smallest id with an identical shingle set. Tasks return spanning trees rather than all pairs.
    A large group's leader is replicated to all of its blocks, which connects most near-duplicates;
    only sets outside the group's largest component are then compared with every block. No edge
    between two components is missed.

    Text that is null or has no words produces an empty set and matches nothing. Text is never
    truncated. Rows with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_by_id``), and other columns are ignored.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        doc_set_ids, sets = _build_distinct_sets(documents, similarity, materialize)
        members = materialize(_build_candidate_groups(sets, similarity, materialize))
        roots = connected_components(
            materialize(_find_edges_within_blocks(members, sets, similarity))
        )
        large_groups = members.filter("blocks > 1")
        if not large_groups.isEmpty():
            cross_edges = materialize(
                _find_cross_component_edges(
                    large_groups, sets, roots, similarity, materialize
                )
            )
            if not cross_edges.isEmpty():
                roots = connected_components(roots.unionByName(cross_edges))
        with_roots = lookup_join(
            doc_set_ids, roots.toDF("set_id", "root"), ["set_id"], "left"
        )
        component_id = F.coalesce("root", "set_id").alias("component_id")
        return written(
            with_roots.select("doc_id", "n_shingles", component_id, "set_id")
        )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct sets as ``left_id`` < ``right_id`` and ``jaccard``.

    The ids are ``set_id`` values from ``find_near_duplicate_groups``, so exact duplicates add no
    pairs. Near-duplicates do, so prefer that function unless the pairs themselves are needed.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        _, sets = _build_distinct_sets(documents, similarity, materialize)
        members = materialize(
            _build_candidate_groups(sets, similarity, materialize).join(
                hint_merge_join(sets), "id"
            )
        )
        pairs = cogroup_in_tiles(
            members, members, "leader", similarity.block_shingles, materialize
        ).applyInArrow(
            lambda left, right: _score_pairs(left, right, similarity.percent),
            "left_id long, right_id long, jaccard double",
        )
        return written(pairs.distinct())


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_near_duplicate_groups`` group."""
    unique_docs = deduplicate_by_id(documents, "doc_id")
    duplicates = find_near_duplicate_groups(unique_docs, similarity).filter(
        "doc_id != component_id"
    )
    duplicate_ids = hint_merge_join(duplicates.select(F.col("doc_id").alias("doc_id")))
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_distinct_sets(
    documents: DataFrame, similarity: SimilarityConfig, materialize: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``set_id``, and the distinct sets that could match, keyed by that id."""
    settings = similarity.shingle_words, similarity.percent, similarity.shard_bytes
    all_sets = materialize(
        build_ordered_sets(select_unique_documents(documents), *settings)
    )
    candidates = all_sets.filter("digest IS NOT NULL")
    canonical_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    duplicates = lookup_join(
        candidates.select("doc_id", "digest"), canonical_ids, ["digest"]
    )
    duplicates = materialize(duplicates.filter("doc_id != set_id").drop("digest"))
    doc_set_ids = all_sets.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "n_shingles", "nvl(set_id, doc_id) AS set_id"
    )
    sets = candidates.join(hint_merge_join(duplicates), "doc_id", "left_anti")
    columns = "doc_id AS id", "n_shingles", "shingles", "commonness"
    return doc_set_ids, materialize(
        sets.selectExpr(*columns, f"size(shingles) + {_SET_OVERHEAD_WEIGHT} AS weight")
    )


def _build_candidate_groups(
    sets: DataFrame, similarity: SimilarityConfig, materialize: Store
) -> DataFrame:
    """Return one row per group member: ``leader``, ``id`` and the group's number of ``blocks``.

    Any two matching sets are both in the group of the first shingle that they share.
    """
    percent = similarity.percent
    prefix_length = f"size(shingles) - ({percent} * n_shingles + 99) div 100 + 1"
    prefixes = sets.selectExpr(
        "id",
        "n_shingles",
        "commonness",
        "size(shingles) AS n_listed",
        f"posexplode(slice(shingles, 1, int({prefix_length}))) AS (place, shingle)",
    )
    shingle_leaders = prefixes.groupBy("shingle").agg(
        F.max(F.struct("commonness", "id"))["id"].alias("leader"),
        F.min("n_shingles").alias("smallest"),
        F.sum("n_shingles").alias("total"),
    )
    positional_filter = (
        f"{100 + percent}L * (n_listed - place) >= {percent} * (n_shingles + smallest)"
    )
    # Exclude a long document from the groups of all the short documents that it quotes.
    size_filter = f"100 * (total - n_shingles) >= {percent} * n_shingles"
    candidates = lookup_join(
        prefixes, shingle_leaders.filter("total > smallest"), ["shingle"]
    )
    candidates = candidates.filter(f"{positional_filter} AND {size_filter}")
    members = materialize(candidates.select("leader", "id", "n_listed").distinct())
    weight = F.sum(F.col("n_listed") + _SET_OVERHEAD_WEIGHT)
    n_blocks = F.least(F.ceil(weight / similarity.block_shingles), F.count("*"))
    groups = members.groupBy("leader").agg(
        n_blocks.alias("blocks"), F.count("*").alias("size")
    )
    return lookup_join(members, groups.filter("size > 1"), ["leader"]).select(
        "leader", "id", "blocks"
    )


def _find_edges_within_blocks(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    block_ids = (
        "if(id = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(id), blocks)))"
    )
    return (
        members.join(hint_merge_join(sets), "id")
        .selectExpr(
            "leader",
            f"explode({block_ids}) AS block",
            "id AS node",
            "n_shingles",
            "shingles",
        )
        .groupBy("leader", "block")
        .applyInArrow(
            lambda block: _find_spanning_edges(block, block, similarity.percent),
            _EDGE_SCHEMA,
        )
    )


def _find_cross_component_edges(
    members: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
    materialize: Store,
) -> DataFrame:
    """Find edges between the current components in groups that span multiple blocks."""
    with_roots = members.join(roots.toDF("id", "root"), "id", "left")
    components = with_roots.selectExpr("leader", "id", "nvl(root, id) AS node")
    component_sizes = components.groupBy("leader", "node").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "node"))["node"].alias("core")
    )
    all_members = materialize(
        lookup_join(components, largest, ["leader"]).join(hint_merge_join(sets), "id")
    )
    non_core = all_members.filter("node != core")
    return cogroup_in_tiles(
        non_core, all_members, "leader", similarity.block_shingles, materialize
    ).applyInArrow(
        lambda left, right: _find_spanning_edges(left, right, similarity.percent),
        _EDGE_SCHEMA,
    )


def _find_matches(indexed: pa.Table, probes: pa.Table, percent: int):
    def to_sorted_sets(block: pa.Table) -> SortedSets:
        return SortedSets(
            list(block["shingles"].to_numpy()), block["n_shingles"].to_numpy()
        )

    if len(indexed) and len(probes):
        yield from PrefixTree(to_sorted_sets(indexed)).matches(
            to_sorted_sets(probes), percent
        )


def _find_spanning_edges(indexed: pa.Table, probes: pa.Table, percent: int) -> pa.Table:
    """Match two blocks and return edges from each ``node`` to the smallest node in its component."""
    all_nodes = np.concatenate([indexed["node"].to_numpy(), probes["node"].to_numpy()])
    nodes, node_indices = np.unique(all_nodes, return_inverse=True)
    roots = np.arange(len(nodes))
    for indexed_row, probe_rows, _ in _find_matches(indexed, probes, percent):
        matched_roots = roots[
            node_indices[np.append(len(indexed) + probe_rows, indexed_row)]
        ]
        if matched_roots.min() < matched_roots.max():
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})


def _score_pairs(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    pair_batches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    left_ids = left["id"].to_numpy()
    right_ids = right["id"].to_numpy()
    left_sizes = left["n_shingles"].to_numpy()
    right_sizes = right["n_shingles"].to_numpy()
    for left_row, right_rows, overlaps in _find_matches(left, right, percent):
        jaccard = overlaps / (left_sizes[left_row] + right_sizes[right_rows] - overlaps)
        has_larger_id = right_ids[right_rows] > left_ids[left_row]
        matched_ids = right_ids[right_rows[has_larger_id]]
        pair_batches.append(
            (
                np.full(len(matched_ids), left_ids[left_row]),
                matched_ids,
                jaccard[has_larger_id],
            )
        )
    columns = map(np.concatenate, zip(*pair_batches, strict=True))
    return pa.table(list(columns), names=["left_id", "right_id", "jaccard"])
