"""The six standard reports and common drill-downs.

Names are compared as exact strings, and null is treated as a distinct value. Ranked reports break
ties by their keys, so their order is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.amounts import (
    MICROS_PER_USD,
    exact_ratio,
    nearest_integer,
    percent_change,
    ratio,
    micros_to_usd,
)
from minutebook.functions.clock import HOUR, utc_month
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import failed, is_linux_job, succeeded
from minutebook.functions.text import matches_like
from minutebook.operators.durations import duration_stats, pivot_stats
from minutebook.prices import LIST_PRICES, Prices
from minutebook.schemas import DEFINITION_RUNNER_KEYS

TREND_KEYS = ("month", "os_category", "is_slim")


def _ranked(report: DataFrame, measure: str, *keys: str) -> DataFrame:
    return report.orderBy(F.desc(measure), *map(F.asc_nulls_last, keys))


def overview(jobs: DataFrame) -> DataFrame:
    """Summarise the history in one row, deduplicating workflow and job names across repos."""
    return jobs.agg(
        F.count_distinct("repo").alias("repos"),
        F.count_distinct("workflow_name").alias("workflows"),
        F.count_distinct("job_name").alias("unique_jobs"),
        F.count("*").alias("total_job_runs"),
        F.sum("duration_sec").alias("total_duration_sec"),
        ratio(F.sum("duration_sec"), HOUR, 1).alias("total_hours"),
        F.sum("billed_min").alias("total_billed_min"),
    )


def repo_summary(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Aggregate Linux usage per repository, sorted by billed minutes descending.

    Slim minutes are also priced at the standard rate, to show the baseline Linux cost without any
    migration. The costs therefore don't reconcile with ``monthly_trend``.
    """
    summary = (
        jobs.filter(is_linux_job())
        .groupBy("repo")
        .agg(
            F.count_distinct("job_name").alias("unique_jobs"),
            F.count("*").alias("job_runs"),
            ratio(F.sum("duration_sec"), HOUR, 1).alias("hours"),
            F.sum("billed_min").alias("billed_min"),
            micros_to_usd(F.sum("billed_min") * prices.standard_rate(), 2).alias(
                "est_cost_usd"
            ),
        )
    )
    return _ranked(summary, "billed_min", "repo")


def runner_usage(jobs: DataFrame) -> DataFrame:
    """Aggregate job counts, minutes and durations per runner label, by minutes descending."""
    keys = ("runner_label", "os_category", "is_slim")
    usage = duration_stats(jobs, keys).select(
        *keys,
        "job_runs",
        "billed_min",
        ratio(F.col("total_sec"), F.col("timed_runs"), 1).alias("avg_sec"),
        "median_sec",
    )
    return _ranked(usage, "billed_min", *keys)


def is_migration_eligible() -> Column:
    """Return a predicate for jobs that succeeded on a standard Linux runner."""
    return is_linux_job() & ~F.col("is_slim") & succeeded()


def candidates_from_stats(
    stats: DataFrame,
    prices: Prices = LIST_PRICES,
    max_median_sec: int = 60,
    min_runs: int = 3,
) -> DataFrame:
    """Build the unsorted ``slim_candidates`` rows from the duration statistics of eligible jobs."""
    minutes = F.col("billed_min")
    return stats.filter(
        (F.col("job_runs") >= min_runs) & (F.col("median_sec") <= max_median_sec)
    ).select(
        *DEFINITION_RUNNER_KEYS,
        F.col("job_runs").alias("run_count"),
        nearest_integer(F.col("median_sec")).alias("median_sec"),
        "max_sec",
        minutes.alias("current_billed_min"),
        micros_to_usd(minutes * prices.standard_rate(), 2).alias("current_cost"),
        micros_to_usd(minutes * prices.slim_rate(), 2).alias("slim_cost_same_time"),
    )


def slim_candidates(
    jobs: DataFrame,
    prices: Prices = LIST_PRICES,
    max_median_sec: int = 60,
    min_runs: int = 3,
) -> DataFrame:
    """Find short, recurring jobs that could migrate to slim, sorted by billed minutes descending.

    A job that typically takes under a minute is billed for the full minute, so it has headroom to
    run slower on the cheaper runner. The slim cost assumes unchanged durations, and ``max_sec`` is
    reported but not used as a filter; ``slim_savings_plan`` applies the runner's time limit.
    """
    stats = duration_stats(jobs.filter(is_migration_eligible()), DEFINITION_RUNNER_KEYS)
    candidates = candidates_from_stats(stats, prices, max_median_sec, min_runs)
    return _ranked(candidates, "current_billed_min", *DEFINITION_RUNNER_KEYS)


def migration_comparison(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Compare duration and cost per job for each job name that succeeded on both Linux runners.

    Jobs are aggregated across a repository's workflows, regardless of which runner was used first.
    The percent change is computed from the rounded medians in the output, and costs use the mean
    billed minutes rounded to two decimals.
    """
    keys = ("repo", "job_name")
    successful_jobs = jobs.filter(
        is_linux_job() & succeeded() & all_not_null("job_name")
    )
    stats = duration_stats(successful_jobs, [*keys, "is_slim"])
    pivoted = pivot_stats(stats, keys, "is_slim", "std", "slim")

    def median_sec(runner: str) -> Column:
        return nearest_integer(F.col(runner)["median_sec"])

    def duration_columns(runner: str) -> list[Column]:
        metrics = F.col(runner)
        return [
            metrics["job_runs"].alias(f"{runner}_runs"),
            ratio(metrics["total_sec"], metrics["timed_runs"], 1).alias(
                f"{runner}_avg_sec"
            ),
            median_sec(runner).alias(f"{runner}_median_sec"),
        ]

    def cost_per_job(runner: str, rate: Column) -> Column:
        avg_minutes = exact_ratio(
            F.col(runner)["billed_min"], F.col(runner)["job_runs"], 2
        )
        hundredths = (avg_minutes * 100).cast("bigint")
        return ratio(hundredths * rate, 100 * MICROS_PER_USD, 4).alias(
            f"{runner}_cost_per_job"
        )

    return pivoted.select(
        *keys,
        *duration_columns("std"),
        *duration_columns("slim"),
        percent_change(median_sec("std"), median_sec("slim")).alias(
            "duration_change_pct"
        ),
        cost_per_job("std", prices.standard_rate()),
        cost_per_job("slim", prices.slim_rate()),
    ).orderBy(*keys)


def with_month(jobs: DataFrame) -> DataFrame:
    """Add the UTC ``month`` of ``run_started_at``, dropping jobs where it is null."""
    return jobs.filter(all_not_null("run_started_at")).withColumn(
        "month", utc_month("run_started_at")
    )


def with_estimated_cost(totals: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Add the cost of aggregated ``billed_min`` by OS and runner type, rounded once to cents."""
    return totals.withColumn(
        "est_cost_usd", micros_to_usd(F.col("billed_min") * prices.rate(), 2)
    )


def monthly_trend(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return job counts, minutes and cost, grouped and sorted by month, OS and runner type."""
    totals = (
        with_month(jobs)
        .groupBy(*TREND_KEYS)
        .agg(F.count("*").alias("job_runs"), F.sum("billed_min").alias("billed_min"))
    )
    return with_estimated_cost(totals, prices).orderBy(*TREND_KEYS)


def standard_reports(
    jobs: DataFrame, prices: Prices = LIST_PRICES
) -> dict[str, DataFrame]:
    """Return the six standard reports keyed by name, in display order."""
    return {
        "overview": overview(jobs),
        "repo_summary": repo_summary(jobs, prices),
        "runner_usage": runner_usage(jobs),
        "slim_candidates": slim_candidates(jobs, prices),
        "migration_comparison": migration_comparison(jobs, prices),
        "monthly_trend": monthly_trend(jobs, prices),
    }


def workflow_detail(jobs: DataFrame, workflow_file: str = "ci.yml") -> DataFrame:
    """Return a workflow's run count and median duration per job and runner, most runs first."""
    keys = ("job_name", "runner_label")
    stats = duration_stats(jobs.filter(F.col("workflow_file") == workflow_file), keys)
    detail = stats.select(*keys, F.col("job_runs").alias("runs"), "median_sec")
    return _ranked(detail, "runs", *keys)


def failure_rates(jobs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Rank job names by failure rate, aggregated across repositories.

    All jobs count towards the total; timeouts and cancellations are not failures.
    """
    rates = (
        jobs.groupBy("job_name")
        .agg(F.count("*").alias("total"), F.count_if(failed()).alias("failures"))
        .filter(F.col("total") >= min_runs)
        .withColumn("fail_pct", ratio(100 * F.col("failures"), F.col("total"), 1))
    )
    return _ranked(rates, "fail_pct", "job_name")


def search_jobs(jobs: DataFrame, name_like: str) -> DataFrame:
    """Filter to jobs whose name matches a case-sensitive SQL LIKE pattern, keeping all columns."""
    return jobs.filter(matches_like(F.col("job_name"), name_like))
