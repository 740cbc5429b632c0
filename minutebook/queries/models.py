"""Queries for model predictions, forecasts and fitted effects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from minutebook.models import forecast, predictions, profiles, runner_speed
from minutebook.queries import inputs

# Models are trained on runs before these dates and evaluated on the rest. Migrations to slim are
# rare, so that model uses a longer holdout period.
CUTOFF = date(2025, 5, 1)
SLIM_CUTOFF = date(2025, 3, 1)


def predict_slim_duration(
    spark: SparkSession, data_dir: str, cutoff: date = SLIM_CUTOFF
) -> DataFrame:
    """Predict slim runner durations for jobs that have not yet migrated."""
    return predictions.predict_slim_duration(inputs.jobs(spark, data_dir), cutoff)


def predict_job_duration(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each job in the holdout set."""
    return predictions.predict_job_duration(inputs.jobs(spark, data_dir), cutoff)


def predict_job_failure(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the failure probability and actual outcome of each job in the holdout set."""
    return predictions.predict_job_failure(inputs.jobs(spark, data_dir), cutoff)


def forecast_daily_cost(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return four weeks of forecast and actual daily cost per operating system."""
    return forecast.forecast_daily_cost(inputs.jobs(spark, data_dir), cutoff)


def cluster_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster jobs into six profiles by frequency, duration and reliability."""
    return profiles.cluster_job_profiles(inputs.jobs(spark, data_dir))


def runner_speed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the relative speed of each runner label, controlling for job mix."""
    return runner_speed.runner_speed_factors(inputs.jobs(spark, data_dir))
