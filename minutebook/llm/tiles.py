"""Cogrouping two DataFrames by key with bounded task sizes, regardless of key skew."""

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from minutebook.operators.joins import lookup_join
from minutebook.workspace import Store


def cogroup_in_tiles(
    left: DataFrame, right: DataFrame, key: str, capacity: int, materialize: Store
) -> PandasCogroupedOps:
    """Cogroup two DataFrames so each left-right row pair sharing a ``key`` is in exactly one group.

    Both must also have an ``id`` and a positive ``weight``. For each key, both sides are
    hash-partitioned by id into blocks with a total weight of about ``capacity``. A tile pairs one
    left block with one right block, so a key within capacity is a single tile.

    The block counts, one row per key, are materialized first so that Spark knows their size. If
    they fit the broadcast threshold, each side is shuffled once; otherwise the join adds a shuffle.
    """

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        n_blocks = F.least(F.ceil(F.sum("weight") / capacity), F.count("*"))
        return df.groupBy(key).agg(n_blocks.alias(f"{side}_blocks"))

    block_counts = materialize(
        count_blocks(left, "left").join(count_blocks(right, "right"), key)
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        tiled = lookup_join(df, block_counts, [key]).select(
            *[F.col(name).alias(name) for name in df.columns],
            F.pmod(F.xxhash64("id"), F.col(f"{side}_blocks")).alias(f"{side}_block"),
            F.expr(f"explode(sequence(0L, {other_side}_blocks - 1))").alias(
                f"{other_side}_block"
            ),
        )
        return tiled.groupBy(key, "left_block", "right_block")

    return group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )
