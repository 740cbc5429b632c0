"""Approximate reports for very large histories: sketches, heavy hitters and a weighted sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.amounts import micros_to_usd
from minutebook.functions.clock import utc_date, utc_month
from minutebook.functions.nulls import all_not_null
from minutebook.operators.ordered import (
    group_total,
    partition_ordered_groups,
    count_before,
)
from minutebook.prices import LIST_PRICES, Prices, with_cost
from minutebook.reports.standard import with_month
from minutebook.schemas import RUN_KEYS

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, for a standard error of 0.8 percent.
_SKETCH_BITS = 14

_OVERVIEW_COUNTS = {
    "repos": "repo",
    "workflows": "workflow_name",
    "unique_jobs": "job_name",
    "runs": "run_id",
    "job_runs": "job_id",
}
_ACTIVITY_COUNTS = ("active_repos", "active_branches", "runs")


def _union_estimate(sketch: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(sketch)


def approx_overview(typed_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, for ``undated`` rows, and overall (``all``).

    Sketches ignore duplicates, so the typed input rows need no deduplication. Only a few sketches
    per task are shuffled, and the total is the union of the monthly sketches.
    """
    month = F.coalesce(utc_month("run_started_at"), F.lit("undated")).alias("month")
    sketches = typed_df.groupBy(month).agg(
        *[
            F.hll_sketch_agg(col, _SKETCH_BITS).alias(name)
            for name, col in _OVERVIEW_COUNTS.items()
        ]
    )
    estimates = sketches.rollup("month").agg(*map(_union_estimate, _OVERVIEW_COUNTS))
    return estimates.fillna({"month": "all"})


def daily_activity_sketches(typed_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of repositories, branches and runs per UTC day from typed rows.

    Each day takes at most 50 KB regardless of volume. Sketches can be stored, appended to as
    batches arrive, and merged over any date range; a value in several sketches is counted once.
    """
    branch_hash = F.when(all_not_null("branch"), F.xxhash64("repo", "branch"))
    metrics = zip(
        _ACTIVITY_COUNTS, (F.col("repo"), branch_hash, F.col("run_id")), strict=True
    )
    return (
        typed_df.filter(all_not_null("run_started_at"))
        .groupBy(utc_date("run_started_at").alias("day"))
        .agg(
            *[F.hll_sketch_agg(col, _SKETCH_BITS).alias(name) for name, col in metrics]
        )
    )


def approx_rolling_activity(sketches: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate activity over the ``window_days`` ending on each day that has a sketch."""
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(F.min("age").alias("youngest"), *map(_union_estimate, _ACTIVITY_COUNTS))
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def approx_duration_quantiles(jobs: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate duration percentiles per runner label and month, within ``1 / accuracy`` in rank."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_sec", [p / 100 for p in percentiles], accuracy
    )
    return (
        with_month(jobs.filter(all_not_null("duration_sec")))
        .groupBy("runner_label", "month")
        .agg(F.count("*").alias("job_runs"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_sec": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def heavy_job_names(jobs: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return job names with at least ``min_percent`` of all billed minutes across repositories.

    Map-side aggregation makes per-name sums no more expensive than a sketch, so the reported
    estimate is exact.
    """
    name_totals = (
        jobs.filter(all_not_null("job_name"))
        .groupBy("job_name")
        .agg(F.sum("billed_min").alias("est_billed_min"))
    )
    return name_totals.withColumn(
        "total_billed_min", name_totals.agg(F.sum("est_billed_min")).scalar()
    ).filter(100 * F.col("est_billed_min") >= min_percent * F.col("total_billed_min"))


def sample_runs(
    jobs: DataFrame, prices: Prices = LIST_PRICES, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample one in ``one_in`` runs per repository, rounding the sample size up.

    The sum of ``weight`` times ``cost_usd`` is an unbiased estimate of total cost. Runs are
    selected in seeded hash order, so the sample is independent of row order and task retries.
    """
    runs = (
        with_cost(jobs.filter(all_not_null("run_id")), prices)
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("job_runs"),
            micros_to_usd(F.sum("cost")).alias("cost_usd"),
        )
        .withColumn("lot", F.xxhash64(F.lit(seed), *RUN_KEYS))
    )
    ranked_runs = partition_ordered_groups(runs, ["repo"], ["lot", "run_id"]).scan(
        drawn_before=count_before(), runs=group_total(F.lit(1))
    )
    sample_size = F.ceil(F.col("runs") / one_in)
    return ranked_runs.rows.filter(F.col("drawn_before") < sample_size).select(
        *RUN_KEYS, "job_runs", "cost_usd", (F.col("runs") / sample_size).alias("weight")
    )
