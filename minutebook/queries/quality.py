"""Data quality and completeness checks for the collected history."""

from pyspark.sql import DataFrame, SparkSession

from minutebook.plans import maintain
from minutebook.queries import inputs
from minutebook.reports import quality
from minutebook.sources.batches import read_batch_records, list_files
from minutebook.sources.pages import job_records, run_records
from minutebook.sources.tables import read_table
from minutebook.workspace import new_folder


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and list them for refetching."""
    landing = inputs.landing(spark, data_dir)
    return maintain.quarantine_pages(landing, new_folder(spark, "quarantine"))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows rejected during loading and list every invalid value."""
    raw_df = read_table(spark, data_dir, "job_rows")
    return maintain.quarantine_rows(raw_df, new_folder(spark, "quarantine"))


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift and malformed records in each merged CSV batch."""
    return quality.audit_csv_files(
        read_batch_records(spark, read_table(spark, data_dir, "batch_files"))
    )


def conflicting_job_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs with conflicting duplicates in overlapping batches."""
    return quality.conflicting_job_copies(read_table(spark, data_dir, "job_rows"))


def batch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges missing from each team's batches."""
    archive = read_table(spark, data_dir, "batch_files")
    return quality.batch_coverage_gaps(list_files(spark, archive))


def missing_run_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncollected runs from gaps in each workflow's run numbers."""
    return quality.missing_run_numbers(inputs.jobs(spark, data_dir))


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs with missing, incomplete or orphaned jobs in the landing zone."""
    landing = inputs.landing(spark, data_dir)
    return quality.incomplete_runs(
        run_records(landing.run_pages), job_records(landing.job_pages)
    )
