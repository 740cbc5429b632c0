"""Usage and duration statistics per group of jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.runners import billed_minutes
from minutebook.operators.histograms import median, rank_cells


def duration_counts(jobs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the job count ``n`` per group and ``duration_sec``."""
    return jobs.groupBy(*keys, "duration_sec").agg(F.count("*").alias("n"))


def stats_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``duration_stats`` from the pre-aggregated output of ``duration_counts``."""
    n, seconds = F.col("n"), F.col("duration_sec")
    return (
        rank_cells(counts, keys, "duration_sec")
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("job_runs"),
            F.sum(n * billed_minutes(seconds)).alias("billed_min"),
            F.sum(F.when(seconds.isNotNull(), n)).alias("timed_runs"),
            F.sum(n * seconds).alias("total_sec"),
            F.max(seconds).alias("max_sec"),
            median("duration_sec").alias("median_sec"),
        )
    )


def duration_stats(jobs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``job_runs`` and ``billed_min`` per group, plus ``timed_runs``, ``total_sec``,
    ``max_sec`` and the exact ``median_sec`` over the jobs with a non-null duration.
    """
    return stats_from_counts(duration_counts(jobs, keys), keys)


def pivot_stats(
    stats: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    false_alias: str,
    true_alias: str,
) -> DataFrame:
    """Pivot ``stats`` on the boolean ``pivot_col``, keeping only groups that have both values.

    The statistics for each value become the struct columns ``false_alias`` and ``true_alias``.
    """
    metrics = F.struct(
        *[name for name in stats.columns if name not in (*keys, pivot_col)]
    )
    return (
        stats.groupBy(*keys)
        .agg(
            F.min_by(metrics, pivot_col).alias(false_alias),
            F.max_by(metrics, pivot_col).alias(true_alias),
            F.count("*").alias("_sides"),
        )
        .filter(F.col("_sides") == 2)
        .drop("_sides")
    )
