"""Reliability reports: flaky jobs, failure streaks, duration outliers and change points."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.amounts import sum_if, micros_to_usd
from minutebook.functions.clock import seconds_between
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import failed, succeeded
from minutebook.operators.durations import duration_stats, pivot_stats
from minutebook.operators.histograms import histogram, median, rank_cells
from minutebook.operators.joins import lookup_join, salted_lookup_join
from minutebook.operators.ordered import (
    group_total,
    partition_ordered_groups,
    count_before,
    sum_before,
)
from minutebook.prices import LIST_PRICES, Prices, with_cost
from minutebook.schemas import DEFINITION_KEYS, DEFINITION_RUNNER_KEYS


def flaky_jobs(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Find job definitions that failed and then passed in the same run, with the failures' cost."""
    job_run_keys = (*DEFINITION_KEYS, "run_id")
    started_at = F.col("job_started_at")
    pass_fail_jobs = jobs.filter(
        (succeeded() | failed()) & all_not_null("run_id", "job_name", "job_started_at")
    )
    runs = pass_fail_jobs.groupBy(*job_run_keys).agg(
        F.min(F.when(failed(), started_at)).alias("first_failure"),
        F.max(F.when(succeeded(), started_at)).alias("last_success"),
    )
    is_flaky = F.col("first_failure") < F.col("last_success")
    flaky_stats = runs.groupBy(*DEFINITION_KEYS).agg(
        F.count("*").alias("runs"),
        F.count("first_failure").alias("failed_runs"),
        F.count_if(is_flaky).alias("flaky_runs"),
        (F.count_if(is_flaky) / F.count("*")).alias("flaky_share"),
    )
    flaky_costs = (
        lookup_join(
            with_cost(pass_fail_jobs.filter(failed()), prices),
            runs.filter(is_flaky),
            job_run_keys,
        )
        .filter(started_at < F.col("last_success"))
        .groupBy(*DEFINITION_KEYS)
        .agg(micros_to_usd(F.sum("cost")).alias("flaky_cost_usd"))
    )
    return lookup_join(flaky_stats, flaky_costs, DEFINITION_KEYS)


def failure_streaks(
    jobs: DataFrame, prices: Prices = LIST_PRICES, branch: str = "main"
) -> DataFrame:
    """Find each job's streaks of consecutive failures on ``branch``, with the time to recovery.

    Uses gaps and islands: a streak and the success that ends it share a count of prior successes.
    """
    order_cols = ("job_completed_at", "job_id")
    pass_fail_jobs = jobs.filter(
        (F.col("branch") == branch)
        & (succeeded() | failed())
        & all_not_null(*order_cols)
    )
    results = with_cost(pass_fail_jobs, prices).select(
        *DEFINITION_KEYS, *order_cols, "conclusion", "cost"
    )
    history = partition_ordered_groups(results, DEFINITION_KEYS, order_cols).scan(
        earlier_successes=sum_before(succeeded().cast("int"))
    )
    return (
        history.rows.groupBy(*DEFINITION_KEYS, "earlier_successes")
        .agg(
            F.min_by("job_id", F.struct(*order_cols)).alias("first_job_id"),
            F.min("job_completed_at").alias("broken_at"),
            F.count_if(failed()).alias("failures"),
            micros_to_usd(sum_if(failed(), F.col("cost"))).alias("cost_usd"),
            F.max(F.when(succeeded(), F.col("job_completed_at"))).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
        .withColumn("recovery_sec", seconds_between("broken_at", "recovered_at"))
        .drop("earlier_successes")
    )


def duration_outliers(
    jobs: DataFrame,
    prices: Prices = LIST_PRICES,
    min_runs: int = 10,
    min_excess_sec: int = 60,
    deviations: int = 6,
) -> DataFrame:
    """Find jobs that ran unusually long for their definition and runner, such as hung jobs.

    The threshold is measured in median absolute deviations (``mad_sec``), which are robust to
    the outliers themselves. Both medians are computed from the duration histogram.
    """
    keys = DEFINITION_RUNNER_KEYS
    window = Window.partitionBy(*keys)
    executed_jobs = jobs.filter(all_not_null("job_id") & (F.col("duration_sec") > 0))
    excess_sec = F.col("duration_sec") - F.col("median_sec")
    deviation_bins = (
        histogram(executed_jobs, keys, "duration_sec")
        .withColumns(
            {
                "median_sec": median("duration_sec", window),
                "runs": F.sum("n").over(window),
            }
        )
        .filter(F.col("runs") >= min_runs)
        .withColumn("distance", F.abs(excess_sec))
    )
    outlier_bins = (
        rank_cells(deviation_bins, keys, "distance")
        .withColumn("mad_sec", median("distance", window))
        .filter(
            (excess_sec > min_excess_sec) & (excess_sec > deviations * F.col("mad_sec"))
        )
    )
    cost_usd = micros_to_usd(F.col("cost")).alias("cost_usd")
    return lookup_join(
        with_cost(executed_jobs, prices), outlier_bins, [*keys, "duration_sec"]
    ).select("job_id", *keys, "duration_sec", cost_usd, "median_sec", "mad_sec")


def duration_shifts(
    jobs: DataFrame, min_runs: int = 10, min_factor: float = 1.25
) -> DataFrame:
    """Detect the change point where a job became consistently slower or faster on the same runner.

    Each history is split into the two segments of at least ``min_runs`` jobs that minimize squared
    error. The split is reported if their medians differ by a factor of at least ``min_factor``.
    """
    keys = DEFINITION_RUNNER_KEYS
    order_cols = ("job_started_at", "job_id")
    successful_jobs = jobs.filter(
        succeeded() & all_not_null(*order_cols) & (F.col("duration_sec") > 0)
    )
    history = partition_ordered_groups(
        successful_jobs.select(*keys, *order_cols, "duration_sec"), keys, order_cols
    )
    running_totals = history.scan(
        runs_before=count_before(),
        sec_before=sum_before("duration_sec"),
        runs=group_total(F.lit(1)),
        sec=group_total("duration_sec"),
    )

    # Minimizing the within-segment sum of squares is equivalent to maximizing the between-segment
    # sum of squares, which can be computed from running totals.
    runs_before = F.col("runs_before")
    runs_after = F.col("runs") - F.col("runs_before")
    exact_type = "decimal(38,0)"
    imbalance = (
        F.col("sec_before").cast(exact_type) * F.col("runs")
        - F.col("sec").cast(exact_type) * runs_before
    )
    split_score = F.pow(imbalance, 2) / (runs_before.cast("double") * runs_after)
    best_splits = (
        running_totals.rows.filter(F.least(runs_before, runs_after) >= min_runs)
        .groupBy(*keys)
        .agg(
            F.max_by(F.struct(*order_cols), F.struct(split_score, -runs_before)).alias(
                "split"
            )
        )
    )

    split = F.col("split")
    segmented_jobs = salted_lookup_join(
        history.rows, best_splits, keys, "job_id"
    ).withColumns(
        {
            "shifted_at": split["job_started_at"],
            "is_after": F.struct(*order_cols) >= split,
        }
    )
    shift_keys = (*keys, "shifted_at")
    stats = duration_stats(segmented_jobs, [*shift_keys, "is_after"])
    median_cols = ("before.median_sec", "after.median_sec")

    def build_metrics(period: str) -> list[Column]:
        return [
            F.col(period)["job_runs"].alias(f"{period}_runs"),
            F.col(period)["median_sec"].alias(f"{period}_median_sec"),
        ]

    return (
        pivot_stats(stats, shift_keys, "is_after", "before", "after")
        .filter(F.greatest(*median_cols) >= min_factor * F.least(*median_cols))
        .select(*shift_keys, *build_metrics("before"), *build_metrics("after"))
    )
