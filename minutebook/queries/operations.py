"""Operational queries: start delays, runner load, flaky jobs and duration regressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from minutebook.queries import inputs
from minutebook.reports import capacity, critical_path, reliability, runs


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed time, cost and outcome of each run attempt."""
    return runs.run_summary(inputs.jobs(spark, data_dir))


def start_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the delay before a run's first job, per runner label and week."""
    return runs.start_delay_percentiles(inputs.jobs(spark, data_dir))


def superseded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pull request runs that continued after a newer run started."""
    return runs.superseded_runs(inputs.jobs(spark, data_dir))


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain of jobs that determined each run's duration."""
    return critical_path.run_critical_path(inputs.jobs(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent jobs per runner label and day."""
    return capacity.peak_concurrency(inputs.jobs(spark, data_dir))


def hourly_runner_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load on each runner group per clock hour."""
    return capacity.hourly_runner_load(inputs.jobs(spark, data_dir))


def api_request_budget(
    spark: SparkSession,
    data_dir: str,
    explicit_repos: Sequence[str] = inputs.EXPLICIT_REPOS,
) -> DataFrame:
    """Return the API requests and hours of rate limit quota needed to fetch each day's pages."""
    repos = inputs.repos(spark, data_dir, explicit_repos)
    return capacity.api_request_budget(inputs.jobs(spark, data_dir), repos)


def flaky_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs that fail and then pass on a retry of the same run."""
    return reliability.flaky_jobs(inputs.jobs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's periods of consecutive failures on the main branch."""
    return reliability.failure_streaks(inputs.jobs(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return job runs that took far longer than the job's typical duration."""
    return reliability.duration_outliers(inputs.jobs(spark, data_dir))


def duration_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained changes in a job's duration on the same runner."""
    return reliability.duration_shifts(inputs.jobs(spark, data_dir))
