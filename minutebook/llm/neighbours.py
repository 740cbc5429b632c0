"""Approximate nearest neighbour search in Euclidean distance, using multi-probe p-stable LSH.

Each hash table projects a vector onto random Gaussian directions and quantizes each projection into
slots, which together form the bucket key. A query probes its own bucket and the adjacent ones, most
probable first, until the estimated recall reaches the target. Candidates are deduplicated and
ranked by exact distance. See Datar et al. (SoCG 2004) and Lv et al., "Multi-Probe LSH"
(VLDB 2007).
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.llm.arrays import expand_run_lengths, to_list_array
from minutebook.llm.frames import limit_arrow_batch_size, deduplicate_by_id
from minutebook.llm.tiles import cogroup_in_tiles
from minutebook.workspace import Store, scratch_tables, written

# Indexed vector components per task, and the weight of a query relative to an indexed vector.
_TILE_COMPONENTS, _QUERY_WEIGHT = 1 << 20, 8
_SLOT_WIDTH_RADII = 4.0
_BUCKET_ROWS = 64
_MAX_PROJECTIONS = 32
# Approximate results are accepted if the k-th neighbour is within this multiple of the radius.
_TRUSTED_RADII = 1.1


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 12,
    sample_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vectors`` for each query, or all if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the exact distance in double precision. Ties are broken by the smaller
    id, and a query never matches the row with its own id.

    Each row is indexed in ``tables`` hash tables. Only the slot width is fitted on a sample: the
    exact neighbours of ``sample_size`` rows set the radius within which a neighbour should be found
    with probability ``recall``. Queries with fewer than ``k`` matches within roughly that radius
    fall back to exact search. Bucket size is not capped; skewed buckets are split across tasks.

    Vectors are dropped if they are null, all zero, contain a null or non-finite component, or do
    not have the most common dimension. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored, and an empty input produces an empty result.
    """
    if not (k > 0 and tables > 0 and 0 < recall < 1):
        raise ValueError(
            "k and tables must be positive, and recall must lie between 0 and 1"
        )
    with scratch_tables(vectors.sparkSession) as materialize:
        corpus_df, query_df = _prepare_vectors(vectors, queries, materialize)
        sample_df = materialize(
            corpus_df.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample_size)
        )
        exact_df = _search_brute_force(corpus_df, sample_df, k, materialize)
        kth_distances = exact_df.groupBy("query_id").max("score").collect()
        if not kth_distances:
            return written(_search_brute_force(corpus_df, query_df, k, materialize))
        lsh = PStableHashes(
            _to_matrix(sample_df.toArrow()["vector"]),
            [d for _, d in kth_distances],
            corpus_df.count(),
            tables,
            seed,
        )
        approx_df = materialize(
            _search_buckets(corpus_df, query_df, lsh, recall, k, materialize)
        )
        kth_within_radius = (F.col("rank") == k) & (
            F.col("score") <= _TRUSTED_RADII * lsh.radius
        )
        resolved_ids = approx_df.filter(kth_within_radius).select("query_id")
        unresolved_df = materialize(
            query_df.join(resolved_ids.toDF("id"), "id", "left_anti")
        )
        if unresolved_df.isEmpty():
            return written(approx_df)
        accepted_df = approx_df.join(resolved_ids, "query_id", "left_semi")
        return written(
            accepted_df.unionByName(
                _search_brute_force(corpus_df, unresolved_df, k, materialize)
            )
        )


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run a tiled brute-force search, as ground truth for the recall of ``nearest_neighbours``."""
    with scratch_tables(vectors.sparkSession) as materialize:
        return written(
            _search_brute_force(
                *_prepare_vectors(vectors, queries, materialize), k, materialize
            )
        )


class PStableHashes:
    """LSH functions for all hash tables, calibrated on a sample and its k-th neighbour distances."""

    def __init__(
        self,
        sample: np.ndarray,
        kth_distances: list[float],
        n_rows: int,
        n_tables: int,
        seed: int,
    ) -> None:
        median_distance = float(
            np.median(np.linalg.norm(sample - np.roll(sample, 1, axis=0), axis=1))
        )
        p95_kth_distance = float(np.quantile(kth_distances, 0.95, method="lower"))
        self.radius = min(max(p95_kth_distance, median_distance / 1000) or 1.0, 1e300)
        self.n_cells = math.ceil(n_rows * n_tables * sample.shape[1] / _TILE_COMPONENTS)
        slot_width = _SLOT_WIDTH_RADII * self.radius
        # Use enough projections to leave only a few dozen unrelated rows per bucket.
        collision_prob = _collision_probability(
            max(slot_width / max(median_distance, self.radius), 1e-3)
        )
        min_projections = math.log(max(n_rows / _BUCKET_ROWS, 2)) / -math.log(
            collision_prob
        )
        shape = (n_tables, min(math.ceil(min_projections), _MAX_PROJECTIONS))
        rng = np.random.default_rng(seed)
        self._directions = rng.standard_normal((sample.shape[1], *shape)) / slot_width
        self._shifts = rng.random(shape)
        # A bucket key is a random linear combination of slots, so an adjacent key takes one addition.
        self._steps = rng.integers(1 << 63, size=shape)
        self._table_keys = rng.integers(1 << 63, size=n_tables)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each hash table."""
        slots = np.floor(self._positions(vectors)).astype(np.int64)
        return (slots * self._steps).sum(axis=-1) + self._table_keys

    def probes(self, vector: np.ndarray, recall: float) -> np.ndarray:
        """Return the bucket keys needed to reach ``recall``, in descending order of hit probability."""
        slot_offsets = self._positions(vector) % 1
        p_below = _normal_tail(slot_offsets * _SLOT_WIDTH_RADII)
        p_above = _normal_tail((1 - slot_offsets) * _SLOT_WIDTH_RADII)
        p_same = 1 - p_below - p_above
        table_ids = np.arange(len(p_same))
        min_prob = p_same.prod(axis=1).max()
        while True:
            min_prob /= 4
            table_idx = table_ids
            keys = self.buckets(vector)
            probs = p_same.prod(axis=1)
            for axis in range(p_same.shape[1]):
                prob_ratios = (
                    np.array([p_below[table_idx, axis], p_above[table_idx, axis]])
                    / p_same[table_idx, axis]
                )
                side, parent_idx = np.nonzero(probs * prob_ratios >= min_prob)
                key_deltas = (2 * side - 1) * self._steps[table_idx[parent_idx], axis]
                keys = np.append(keys, keys[parent_idx] + key_deltas)
                probs = np.append(
                    probs, probs[parent_idx] * prob_ratios[side, parent_idx]
                )
                table_idx = np.append(table_idx, table_idx[parent_idx])
            order = np.argsort(-probs, kind="stable")[
                : np.count_nonzero(probs >= min_prob)
            ]
            recall_by_table = np.cumsum(
                probs[order, None] * (table_idx[order, None] == table_ids), axis=0
            )
            cutoffs = np.flatnonzero(1 - (1 - recall_by_table).prod(axis=1) >= recall)
            if len(cutoffs) or not min_prob:
                return keys[order[: cutoffs[0] + 1 if len(cutoffs) else None]]

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projected = np.tensordot(vectors, self._directions, axes=1) + self._shifts
        return np.clip(np.nan_to_num(projected), -(2.0**52), 2.0**52)


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc)(z_scores / math.sqrt(2)) / 2


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a slot, where ``ratio`` is slot width / distance."""
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - correction


def _prepare_vectors(
    vectors: DataFrame, queries: DataFrame, materialize: Store
) -> list[DataFrame]:
    """Project both inputs to ``id`` and ``vector``, drop invalid rows and deduplicate by id."""
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    corpus_df, query_df = (
        limit_arrow_batch_size(df)
        .selectExpr("bigint(vec_id) id", "embedding vector")
        .filter(is_valid)
        for df in (vectors, queries)
    )
    dim_counts = corpus_df.groupBy(F.size("vector").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    has_expected_dim = F.size("vector") == (most_common["length"] if most_common else 0)
    return [
        materialize(deduplicate_by_id(df.filter(has_expected_dim), "id"))
        for df in (corpus_df, query_df)
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)


def _search_buckets(
    corpus_df: DataFrame,
    query_df: DataFrame,
    lsh: PStableHashes,
    recall: float,
    k: int,
    materialize: Store,
) -> DataFrame:
    """Hash-partition the buckets into cells and search only the cells that each query probes."""

    @F.arrow_udf("array<long>")
    def compute_bucket_keys(vectors: pa.Array) -> pa.Array:
        keys = lsh.buckets(_to_matrix(vectors))
        return to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_id, vector in zip(
                batch["id"].to_numpy(), _to_matrix(batch["vector"]), strict=True
            ):
                keys = lsh.probes(vector, recall)
                cells, counts = np.unique(keys % lsh.n_cells, return_counts=True)
                keys_by_cell = to_list_array(
                    keys[np.argsort(keys % lsh.n_cells, kind="stable")], counts
                )
                ids = np.full(len(cells), query_id)
                yield pa.record_batch(
                    {"id": ids, "cell": cells, "buckets": keys_by_cell}
                )

    hashed_df = materialize(
        corpus_df.withColumn("buckets", compute_bucket_keys("vector"))
    )
    index_df = hashed_df.select("id", "vector", F.explode("buckets").alias("bucket"))
    index_df = index_df.withColumn("cell", F.pmod("bucket", F.lit(lsh.n_cells)))
    probe_df = materialize(
        query_df.mapInArrow(generate_probes, "id long, cell long, buckets array<long>")
    )
    return _search(index_df, probe_df.join(query_df, "id"), k, materialize)


def _search_brute_force(
    corpus_df: DataFrame, query_df: DataFrame, k: int, materialize: Store
) -> DataFrame:
    """Search exhaustively by putting all vectors of equal dimension in one bucket, split into tiles."""
    cell_expr = "size(vector) AS cell"
    index_df = corpus_df.selectExpr("*", cell_expr, "0L AS bucket")
    return _search(
        index_df,
        query_df.selectExpr("*", cell_expr, "array(0L) AS buckets"),
        k,
        materialize,
    )


def _search(
    index_df: DataFrame, probe_df: DataFrame, k: int, materialize: Store
) -> DataFrame:
    """Return each query's ``k`` nearest vectors among the buckets it probes."""
    candidates = cogroup_in_tiles(
        index_df.withColumn("weight", F.size("vector")),
        probe_df.withColumn(
            "weight", F.size("vector") * _QUERY_WEIGHT + F.size("buckets")
        ),
        "cell",
        _TILE_COMPONENTS,
        materialize,
    ).applyInArrow(
        lambda left, right: _rank_tile(left, right, k),
        "query_id long, vec_id long, score double",
    )
    # Rank before deduplicating, so each task can prune to the top k per query before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k).distinct()


def _rank_tile(index: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(index) and len(probes):
        index = index.sort_by("bucket")
        keys = index["bucket"].to_numpy()
        ids, first_row, row_to_vector = np.unique(
            index["id"].to_numpy(), return_index=True, return_inverse=True
        )
        vectors = _to_matrix(index["vector"].take(first_row))
        query_columns = (
            probes["id"].to_numpy(),
            _to_matrix(probes["vector"]),
            probes["buckets"],
        )
        for query_id, query_vector, buckets in zip(*query_columns, strict=True):
            probe_keys = buckets.values.to_numpy()
            starts = np.searchsorted(keys, probe_keys)
            bucket_idx, offsets = expand_run_lengths(
                np.searchsorted(keys, probe_keys, side="right") - starts
            )
            is_candidate = np.zeros(len(ids), bool)
            is_candidate[row_to_vector[starts[bucket_idx] + offsets]] = True
            candidate_idx = np.flatnonzero(is_candidate & (ids != query_id))
            diffs = vectors[candidate_idx]
            diffs -= query_vector
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidate_idx[top_k]],
                    distances[top_k],
                )
            )
    columns = map(np.concatenate, zip(*results, strict=True))
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])
