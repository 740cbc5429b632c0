"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators.jobs import valid_rows
from minutebook.queries import inputs
from minutebook.reports import estimates
from minutebook.sources.tables import read_table, store_table
from minutebook.workspace import new_folder


def approx_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct counts directly from the raw rows."""
    return estimates.approx_overview(
        valid_rows(read_table(spark, data_dir, "job_rows"))
    )


def approx_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate activity over a trailing four-week window."""
    daily_sketches = estimates.daily_activity_sketches(
        valid_rows(read_table(spark, data_dir, "job_rows"))
    )
    stored_sketches = store_table(daily_sketches, new_folder(spark, "daily-sketches"))
    return estimates.approx_rolling_activity(stored_sketches)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail duration quantiles per runner label and month."""
    return estimates.approx_duration_quantiles(inputs.jobs(spark, data_dir))


def approx_heavy_job_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job names that account for at least one percent of all billed minutes."""
    return estimates.heavy_job_names(inputs.jobs(spark, data_dir))


def sample_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 10 percent sample of runs, stratified by repository."""
    return estimates.sample_runs(inputs.jobs(spark, data_dir))
