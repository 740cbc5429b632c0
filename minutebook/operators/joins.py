"""Null-safe joins to lookup tables, such as per-group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, using null-safe equality.

    Use this instead of a window over a potentially huge group. A null-safe join adds its own
    shuffle on both sides, the plan shape that adaptive query execution (AQE) needs to split a hot
    key across tasks. Spark may instead broadcast a small enough ``lookup_df``, but never ``df``.
    """
    if how == "inner":
        return _inner_lookup_join(df, lookup_df, keys)
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    num_salts: int = 16,
) -> DataFrame:
    """Run a salted ``lookup_join``, for a ``lookup_df`` small enough to replicate cheaply.

    Each key is split into ``num_salts`` buckets by hashing the ``salt_by`` column, which spreads a
    hot key even when it is below the AQE skew join threshold.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _inner_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emulate an inner join with a left join, followed by ``inline`` to drop unmatched rows.

    In a plain inner join, Spark broadcasts whichever side it estimates to be smaller. The estimate
    uses compressed file sizes, so it can broadcast millions of rows and join them to a few groups
    in a single task.
    """
    lookup_values = F.struct(*[name for name in lookup_df.columns if name not in keys])
    joined_df = lookup_join(
        df, lookup_df.select(*keys, lookup_values.alias("_match")), keys, "left"
    )
    match = F.col("_match")
    return joined_df.select(
        "*", F.inline(F.when(match.isNotNull(), F.array(match)))
    ).drop("_match")
