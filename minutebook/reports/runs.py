"""Reports on workflow runs and attempts: outcomes, queue times and superseded runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.amounts import micros_to_usd
from minutebook.functions.clock import seconds_between, utc_date
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import failed_or_timed_out, has_positive_duration
from minutebook.operators.deduplication import first_per_key
from minutebook.operators.histograms import histogram, percentile
from minutebook.operators.joins import lookup_join
from minutebook.operators.ordered import (
    next_row,
    partition_ordered_groups,
    count_before,
)
from minutebook.prices import LIST_PRICES, Prices, with_cost
from minutebook.schemas import ATTEMPT_KEYS, RUN_KEYS
from minutebook.workspace import checkpoint


def run_summary(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Aggregate jobs to one row per run attempt, with its cost, elapsed time and ``outcome``.

    The outcome is the worst among its jobs: ``unfinished``, ``failure``, ``cancelled`` or
    ``success``. ``attempt_no`` numbers only the collected attempts, starting at 1.
    """
    conclusion = F.col("conclusion")
    outcome = (
        F.when(F.bool_or(conclusion.isNull()), "unfinished")
        .when(F.bool_or(failed_or_timed_out()), "failure")
        .when(F.bool_or(conclusion == "cancelled"), "cancelled")
        .otherwise("success")
    )
    metrics = {
        "job_runs": F.count("*"),
        "billed_min": F.sum("billed_min"),
        "cost_usd": micros_to_usd(F.sum("cost")),
        "elapsed_sec": seconds_between("run_started_at", F.max("job_completed_at")),
        "outcome": outcome,
    }
    attempts = (
        with_cost(jobs.filter(all_not_null(*ATTEMPT_KEYS)), prices)
        .groupBy(*ATTEMPT_KEYS)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    numbered_attempts = partition_ordered_groups(
        attempts, RUN_KEYS, ["run_started_at"]
    ).scan(earlier=count_before())
    attempt_no = (F.col("earlier") + 1).cast("int").alias("attempt_no")
    return numbered_attempts.rows.select(*ATTEMPT_KEYS, attempt_no, *metrics)


def start_delay_percentiles(jobs: DataFrame) -> DataFrame:
    """Compute exact queue time percentiles per runner label and week.

    Only each attempt's first job is used, because later jobs also wait for their dependencies.
    """
    executed_jobs = jobs.filter(
        all_not_null(*ATTEMPT_KEYS, "job_id", "job_started_at")
        & (F.col("duration_sec") > 0)
    )
    delays = first_per_key(
        executed_jobs, ATTEMPT_KEYS, ["job_started_at", "job_id"]
    ).select(
        "runner_label",
        F.trunc(utc_date("run_started_at"), "week").alias("week_start"),
        F.greatest(seconds_between("run_started_at", "job_started_at"), F.lit(0)).alias(
            "delay"
        ),
    )
    keys = ("runner_label", "week_start")
    return (
        histogram(delays, keys, "delay")
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("attempts"),
            *[
                percentile("delay", percent).alias(f"p{percent}_sec")
                for percent in (50, 90, 99)
            ],
            F.max("delay").alias("max_sec"),
        )
    )


def superseded_runs(jobs: DataFrame) -> DataFrame:
    """Find pull request attempts that kept running after a newer one started on the same branch.

    ``avoidable_sec`` is the runner time that cancelling at ``superseded_at`` would have saved.
    """
    concurrency_keys = ("repo", "workflow_file", "branch")
    attempt_keys = (*concurrency_keys, "run_id", "run_started_at")
    start_keys = (*concurrency_keys, "run_started_at")
    pr_jobs = jobs.filter(
        (F.col("event") == "pull_request")
        & all_not_null(*attempt_keys)
        & has_positive_duration()
    )
    pr_jobs = checkpoint(
        pr_jobs.select(*attempt_keys, "job_started_at", "job_completed_at")
    )

    run_intervals = pr_jobs.groupBy(*start_keys).agg(
        F.max("job_completed_at").alias("ended_at")
    )
    superseded_attempts = (
        partition_ordered_groups(run_intervals, concurrency_keys, ["run_started_at"])
        .scan(newer=next_row("run_started_at"))
        .rows.filter(F.col("ended_at") > F.col("newer.run_started_at"))
        .select(*start_keys, F.col("newer.run_started_at").alias("superseded_at"))
    )
    avoidable_sec = seconds_between(
        F.greatest("superseded_at", "job_started_at"), "job_completed_at"
    )
    return (
        lookup_join(pr_jobs, superseded_attempts, start_keys)
        .filter(F.col("job_completed_at") > F.col("superseded_at"))
        .groupBy(*attempt_keys, "superseded_at")
        .agg(
            F.count("*").alias("late_jobs"), F.sum(avoidable_sec).alias("avoidable_sec")
        )
    )
