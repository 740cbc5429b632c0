"""Shared input readers and default settings for the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from minutebook.operators.jobs import build_jobs
from minutebook.plans.collect import Landing
from minutebook.sources.repo_list import repo_list
from minutebook.sources.tables import read_table

# Default date range for collection.
START, END = "2025-06-01", "2025-06-30"

# Repositories collected in addition to the repository list. Override with a query's ``named``.
EXPLICIT_REPOS = ("tazmirra-labs/mobile", "vorquell/monorepo")


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the jobs table from the raw rows without writing it."""
    return build_jobs(read_table(spark, data_dir, "job_rows"))


def landing(spark: SparkSession, data_dir: str) -> Landing:
    """Read the landing tables for run pages and job pages."""
    return Landing(
        read_table(spark, data_dir, "run_pages"),
        read_table(spark, data_dir, "job_pages"),
    )


def repos(
    spark: SparkSession, data_dir: str, explicit_repos: Sequence[str]
) -> DataFrame:
    """Return the repositories to collect: the repository list plus ``explicit_repos``."""
    return repo_list(spark, read_table(spark, data_dir, "repo_lines"), explicit_repos)
