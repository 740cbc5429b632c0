"""Slim runner migration planning: priorities, slowdown scenarios, timeout risk and adoption."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.amounts import sum_if, micros_to_usd
from minutebook.functions.runners import (
    SLIM_LIMIT_SEC,
    billed_minutes,
    is_linux_job,
    succeeded,
)
from minutebook.functions.text import repo_owner
from minutebook.operators.durations import duration_stats
from minutebook.operators.histograms import discrete_percentile, histogram
from minutebook.operators.joins import lookup_join
from minutebook.operators.ordered import rank_by_amount
from minutebook.prices import LIST_PRICES, Prices
from minutebook.reports.standard import (
    candidates_from_stats,
    is_migration_eligible,
    with_month,
)
from minutebook.schemas import DEFINITION_KEYS, DEFINITION_RUNNER_KEYS


def candidate_savings(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return unsorted slim candidates with ``saving`` in micros, assuming unchanged durations."""
    stats = duration_stats(jobs.filter(is_migration_eligible()), DEFINITION_RUNNER_KEYS)
    saving = F.col("current_billed_min") * (prices.standard_rate() - prices.slim_rate())
    return candidates_from_stats(stats, prices).withColumn("saving", saving)


def slim_savings_plan(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Build a prioritised migration plan from the slim candidates.

    A candidate is marked ``moved`` if its latest successful Linux job ran on slim, ``too_long`` if
    it ever exceeded the slim time limit, and ``ready`` otherwise. Ready candidates get their saving
    and a ``priority`` starting at 1; equal savings share a rank.
    """
    latest_runners = (
        jobs.filter(is_linux_job() & succeeded())
        .groupBy(*DEFINITION_KEYS)
        .agg(
            F.max_by("is_slim", F.struct("job_started_at", "job_id")).alias("now_slim")
        )
    )
    verdict = (
        F.when(F.col("now_slim"), "moved")
        .when(F.col("max_sec") > SLIM_LIMIT_SEC, "too_long")
        .otherwise("ready")
    )
    plan = lookup_join(
        candidate_savings(jobs, prices), latest_runners, DEFINITION_KEYS
    ).select(
        *DEFINITION_RUNNER_KEYS,
        "max_sec",
        verdict.alias("verdict"),
        F.when(verdict == "ready", F.col("saving")).alias("saving"),
    )
    return rank_by_amount(plan, "saving").select(
        *DEFINITION_RUNNER_KEYS,
        "max_sec",
        "verdict",
        micros_to_usd(F.coalesce("saving", F.lit(0))).alias("saving_usd"),
        (F.col("rows_above") + 1).alias("priority"),
    )


def slim_slowdown_scenarios(
    jobs: DataFrame,
    prices: Prices = LIST_PRICES,
    time_percents: Sequence[int] = (100, 150, 200, 300, 400),
) -> DataFrame:
    """Estimate whether each standard Linux job is cheaper on slim at ``time_pct`` of its duration.

    Billed minutes are recomputed for every historical job at its scaled duration, because rounding
    to minutes determines the result. ``pays`` is false if any job would exceed the slim time limit.
    """

    def aggregate_scenario(percent: int) -> Column:
        scaled_sec = F.col("duration_sec").cast("bigint") * percent / 100
        return F.struct(
            F.lit(percent).alias("time_pct"),
            F.sum(billed_minutes(scaled_sec)).alias("slim_billed_min"),
            F.count_if(scaled_sec > SLIM_LIMIT_SEC).alias("over_limit"),
        )

    current_cost = F.col("billed_min") * prices.standard_rate()
    slim_cost = F.col("slim_billed_min") * prices.slim_rate()
    return (
        jobs.filter(is_migration_eligible() & F.col("duration_sec").isNotNull())
        .groupBy(*DEFINITION_KEYS)
        .agg(
            F.count("*").alias("job_runs"),
            F.sum("billed_min").alias("billed_min"),
            F.array(*map(aggregate_scenario, time_percents)).alias("scenarios"),
        )
        .select("*", F.inline("scenarios"))
        .select(
            *DEFINITION_KEYS,
            "time_pct",
            "job_runs",
            micros_to_usd(current_cost).alias("current_cost_usd"),
            "slim_billed_min",
            micros_to_usd(slim_cost).alias("slim_cost_usd"),
            "over_limit",
            ((F.col("over_limit") == 0) & (slim_cost < current_cost)).alias("pays"),
        )
    )


def slim_limit_risk(jobs: DataFrame, near_sec: int = 720) -> DataFrame:
    """Classify the timeout risk of each job on the slim runner.

    ``risk`` is ``hit`` if a job has reached the limit, ``near`` if the 95th percentile is at least
    ``near_sec``, and ``safe`` otherwise.
    """
    slim_jobs = jobs.filter(
        is_linux_job() & F.col("is_slim") & (F.col("duration_sec") > 0)
    )
    risk = (
        F.when(F.col("at_limit") > 0, "hit")
        .when(F.col("p95_sec") >= near_sec, "near")
        .otherwise("safe")
    )
    return (
        histogram(slim_jobs, DEFINITION_KEYS, "duration_sec")
        .groupBy(*DEFINITION_KEYS)
        .agg(
            F.sum("n").alias("job_runs"),
            discrete_percentile("duration_sec", 95).alias("p95_sec"),
            F.max("duration_sec").alias("max_sec"),
            sum_if(F.col("duration_sec") >= SLIM_LIMIT_SEC, F.col("n")).alias(
                "at_limit"
            ),
        )
        .withColumn("risk", risk)
    )


def slim_adoption(jobs: DataFrame) -> DataFrame:
    """Compute slim's share of Linux usage and its adoption counts per organisation and month.

    ``newly_slim`` counts the job definitions first seen on slim in the month. ``ever_slim`` is its
    running total, including definitions later rolled back. Both windows hold one row per month.
    """
    is_slim = F.col("is_slim")
    first_slim_month = F.min(F.when(F.col("slim_runs") > 0, F.col("month")))
    by_definition = (
        with_month(jobs.filter(is_linux_job()))
        .groupBy(*DEFINITION_KEYS, "month")
        .agg(
            F.count("*").alias("linux_runs"),
            F.count_if(is_slim).alias("slim_runs"),
            F.sum("billed_min").alias("minutes"),
            sum_if(is_slim, F.col("billed_min")).alias("slim_minutes"),
        )
        .withColumn(
            "moved_in", first_slim_month.over(Window.partitionBy(*DEFINITION_KEYS))
        )
    )
    cumulative_window = Window.partitionBy("owner").orderBy("month")
    return (
        by_definition.groupBy(repo_owner(F.col("repo")).alias("owner"), "month")
        .agg(
            F.sum("linux_runs").alias("linux_runs"),
            F.sum("slim_runs").alias("slim_runs"),
            (F.sum("slim_minutes") / F.sum("minutes")).alias("slim_minute_share"),
            F.count_if(F.col("moved_in") == F.col("month")).alias("newly_slim"),
        )
        .withColumn("ever_slim", F.sum("newly_slim").over(cumulative_window))
    )
