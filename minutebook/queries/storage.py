"""Queries that load the jobs table and maintain stored batches."""

from pyspark.sql import DataFrame, SparkSession

from minutebook.plans import load, maintain
from minutebook.queries.collection import flatten_pages
from minutebook.sources.batches import read_batches
from minutebook.sources.tables import read_table
from minutebook.workspace import new_folder


def load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rows into the jobs table and return the table."""
    return load.load_jobs(
        read_table(spark, data_dir, "job_rows"), new_folder(spark, "jobs")
    )


def load_csv_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV batches into the jobs table and return the table."""
    raw_df = read_batches(spark, read_table(spark, data_dir, "batch_files"))
    return load.load_jobs(raw_df, new_folder(spark, "jobs"))


def upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the jobs table, upsert the landed pages, and return each job's upsert outcome."""
    table_path = new_folder(spark, "jobs")
    load.load_jobs(read_table(spark, data_dir, "job_rows"), table_path)
    return load.upsert_jobs(flatten_pages(spark, data_dir), table_path)


def merge_repo_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-repository files of interrupted collections and return the merged files."""
    archive = read_table(spark, data_dir, "batch_files")
    return maintain.merge_repo_files(spark, archive, new_folder(spark, "merged"))


def compact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each team's batches into one per month and return their sizes."""
    archive = read_table(spark, data_dir, "batch_files")
    return maintain.compact_batches(spark, archive, new_folder(spark, "compacted"))
