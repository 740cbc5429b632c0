"""Queries that parse landed pages and collect them into CSV batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.clock import parse_timestamp
from minutebook.operators import collection
from minutebook.periods import Day, Period
from minutebook.plans import collect
from minutebook.queries import inputs
from minutebook.queries.inputs import END, EXPLICIT_REPOS, START
from minutebook.schemas import RUN_KEYS
from minutebook.sources.pages import job_records, run_records
from minutebook.sources.tables import read_table
from minutebook.workspace import new_folder


def read_repo_list(
    spark: SparkSession, data_dir: str, named: Sequence[str] = EXPLICIT_REPOS
) -> DataFrame:
    """Return the repositories to collect and the number of times each is listed."""
    return inputs.repos(spark, data_dir, named)


def read_run_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed pages into typed run records."""
    return run_records(read_table(spark, data_dir, "run_pages")).drop("private")


def read_job_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed pages into typed job records."""
    return job_records(read_table(spark, data_dir, "job_pages")).drop("total_count")


def select_runs(
    spark: SparkSession,
    data_dir: str,
    start: Day = START,
    end: Day = END,
    status: str = "success",
    named: Sequence[str] = EXPLICIT_REPOS,
) -> DataFrame:
    """Return the deduplicated runs whose job pages must be fetched for a collection."""
    runs, _ = inputs.landing(spark, data_dir).records(
        inputs.repos(spark, data_dir, named)
    )
    runs = collection.select_runs(runs, Period.of(start=start, end=end), status)
    return collection.deduplicate_runs(runs).select(*RUN_KEYS, *collection.RUN_FIELDS)


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all landed pages into job rows without filtering by repository, date or status."""
    return collection.flatten(
        read_run_pages(spark, data_dir), read_job_pages(spark, data_dir)
    )


def collect_batch(
    spark: SparkSession,
    data_dir: str,
    start: Day = START,
    end: Day = END,
    status: str = "completed",
    named: Sequence[str] = EXPLICIT_REPOS,
) -> DataFrame:
    """Collect one batch for the listed repositories and return the merged rows."""
    landing = inputs.landing(spark, data_dir)
    repos = inputs.repos(spark, data_dir, named)
    outdir = new_folder(spark, "batches")
    return collect.collect_batch(
        landing, repos, outdir, start=start, end=end, status=status
    ).rows


def collect_failed_runs(
    spark: SparkSession, data_dir: str, named: Sequence[str] = EXPLICIT_REPOS
) -> DataFrame:
    """Collect a batch of all jobs from failed runs and return the merged rows."""
    return collect_batch(spark, data_dir, status="failure", named=named)


def refetch_batch(
    spark: SparkSession,
    data_dir: str,
    refetched_at: str = "2025-07-10T00:00:00Z",
    named: Sequence[str] = EXPLICIT_REPOS,
) -> DataFrame:
    """Collect a batch from the first fetch, then again from the second; return the merged rows."""
    landing = inputs.landing(spark, data_dir)
    repos = inputs.repos(spark, data_dir, named)
    outdir = new_folder(spark, "batches")
    is_first_fetch = F.col("fetched_at") < parse_timestamp(F.lit(refetched_at))
    for predicate in (is_first_fetch, ~is_first_fetch):
        pages = collect.Landing(
            landing.run_pages.filter(predicate), landing.job_pages.filter(predicate)
        )
        batch = collect.collect_batch(pages, repos, outdir, start=START, end=END)
    return batch.rows


def collect_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    start: Day = "2025-05-28",
    end: Day = "2025-07-02",
    named: Sequence[str] = EXPLICIT_REPOS,
) -> DataFrame:
    """Backfill a date range as one batch per day and return statistics for each batch."""
    landing = inputs.landing(spark, data_dir)
    repos = inputs.repos(spark, data_dir, named)
    return collect.backfill(
        landing, repos, new_folder(spark, "batches"), start=start, end=end
    )


def ingest_counts(
    spark: SparkSession,
    data_dir: str,
    start: Day = START,
    end: Day = END,
    status: str = "completed",
    named: Sequence[str] = EXPLICIT_REPOS,
) -> DataFrame:
    """Count the runs and jobs a collection would ingest per repository, without writing a batch."""
    repos = inputs.repos(spark, data_dir, named)
    runs, jobs = inputs.landing(spark, data_dir).records(repos)
    runs = collection.select_runs(runs, Period.of(start=start, end=end), status)
    return collection.ingest_counts(repos, runs, collection.flatten(runs, jobs))
