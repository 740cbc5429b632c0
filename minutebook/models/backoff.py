"""Prediction from smoothed group means, backing off to broader groups where data is sparse.

CI jobs repeat, so a job's own history is its best predictor, followed by the history of similar
jobs. Fitting is a single aggregation, and prediction takes one join per level on the distinct
feature combinations.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.operators.joins import lookup_join


class Level(NamedTuple):
    """Grouping keys and the prior weight, in rows, given to the estimate from broader levels."""

    keys: tuple[str, ...]
    prior_rows: float


def backoff_means(
    training_df: DataFrame,
    target: Column,
    scoring_df: DataFrame,
    levels: Sequence[Level],
    default: float,
) -> DataFrame:
    """Add ``estimate``, the expected value of ``target``, to ``scoring_df``.

    The estimate starts as the mean over ``training_df``, or ``default`` if that is empty. Each
    level, broadest first, shrinks it towards the row's group mean, giving larger groups more weight.
    """
    features = list(dict.fromkeys(key for level in levels for key in level.keys))
    base_stats = training_df.groupBy(*features).agg(
        F.sum(target).alias("_sum"), F.count("*").alias("_n")
    )
    global_mean = base_stats.agg(F.sum("_sum") / F.sum("_n")).scalar()

    estimates = scoring_df.select(*features).distinct()
    estimates = estimates.withColumn(
        "estimate", F.coalesce(global_mean, F.lit(default))
    )
    for keys, prior_rows in levels:
        level_stats = base_stats.groupBy(*keys).agg(
            F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
        )
        smoothed_mean = (F.col("_sum") + prior_rows * F.col("estimate")) / (
            F.col("_n") + prior_rows
        )
        estimates = lookup_join(estimates, level_stats, keys, "left").select(
            *features, F.coalesce(smoothed_mean, "estimate").alias("estimate")
        )
    return lookup_join(scoring_df, estimates, features, "left")
