"""Maintenance tasks: import listings, merge and compact batches, and quarantine invalid input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.clock import format_month, utc_date
from minutebook.operators.jobs import (
    deduplicate_jobs,
    classify,
    from_text,
    to_text,
    valid_rows,
)
from minutebook.plans.collect import Landing
from minutebook.reports import quality
from minutebook.sources import batches
from minutebook.sources.batches import LOCATION_COLUMNS, BatchSource
from minutebook.sources.csv_records import select_by_position
from minutebook.sources.filesystem import FileSystem
from minutebook.sources.pages import JOB_LIST, RUN_LIST, pieces_to_pages, split_listings
from minutebook.sources.tables import store_table
from minutebook.workspace import checkpoint, written


def _get_partition_columns(source: BatchSource) -> tuple[str, ...]:
    """Return the output partition columns. An archive is also partitioned by ``outdir``."""
    return LOCATION_COLUMNS if isinstance(source, DataFrame) else ("batch",)


def merge_repo_files(
    spark: SparkSession, source: BatchSource, target: str
) -> DataFrame:
    """Complete collections interrupted after writing their ``jobs_<owner>_<name>.csv`` files.

    Merges each batch's per-repository files into a new ``jobs_all.csv`` under ``target``, which may
    be the source directory. Existing merged files are ignored, so reruns are idempotent. Records
    are copied verbatim, so audits can still detect malformed ones. Returns the records in the
    written files that have 18 fields.
    """
    repo_files = batches.list_files(spark, source, batches.PLAIN_REPO_FILES)
    records = batches.read_batch_records(
        spark, source, "*", batches.PLAIN_REPO_FILES, verbatim=True
    )
    merged_files = batches.copy_into_merged(
        records, repo_files, target, _get_partition_columns(source)
    )
    return select_by_position(
        batches.read_file_records(spark, merged_files), LOCATION_COLUMNS
    )


def compact_batches(spark: SparkSession, source: BatchSource, target: str) -> DataFrame:
    """Compact each outdir's overlapping batches into monthly batches under ``target``.

    The new batches are deduplicated and produce the same jobs table when loaded. Runs with no start
    time go to the ``undated`` batch. The source is not modified. Returns the job count, repository
    count and billed minutes for each written file.
    """
    if (
        isinstance(source, str)
        and FileSystem(spark, source).root == FileSystem(spark, target).root
    ):
        raise ValueError("compaction needs a target folder other than its source")

    valid_df = valid_rows(batches.read_batches(spark, source), keep=["outdir"])
    run_date = utc_date("run_started_at")
    monthly_batch = F.concat(
        format_month(run_date), F.lit("-01_"), F.last_day(run_date).cast("string")
    )
    jobs = deduplicate_jobs(valid_df, within=["outdir"]).withColumn(
        "batch", F.coalesce(monthly_batch, F.lit("undated"))
    )
    text_df = to_text(jobs.hint("rebalance", *LOCATION_COLUMNS), keep=LOCATION_COLUMNS)
    stored_df = batches.read_merged(
        spark, batches.write_merged(text_df, target, _get_partition_columns(source))
    )
    return (
        classify(from_text(stored_df, keep=LOCATION_COLUMNS))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.count("*").alias("job_runs"),
            F.count_distinct("repo").alias("repos"),
            F.sum("billed_min").alias("billed_min"),
        )
    )


def import_listings(
    run_files: DataFrame, job_files: DataFrame, target: str
) -> DataFrame:
    """Split saved listings (see ``read_listings``) into the page tables that collection reads.

    Overwrites ``run_pages.parquet`` and ``job_pages.parquet`` in ``target`` with the pages, and
    ``quarantine.parquet`` with any fragments that are not valid pages. Returns all fragments.
    """
    sources = {"run_pages": (run_files, RUN_LIST), "job_pages": (job_files, JOB_LIST)}
    run_fragments, job_fragments = (
        split_listings(*listings).withColumn("source", F.lit(source))
        for source, listings in sources.items()
    )
    fragments = written(run_fragments.unionByName(job_fragments))
    is_page = F.col("state") == "page"
    for source in sources:
        pages = pieces_to_pages(fragments.filter(is_page & (F.col("source") == source)))
        store_table(pages, f"{target}/{source}.parquet")
    result_df = fragments.select(
        "source", "file_id", "piece_no", "repo", "state", "records", "body"
    )
    store_table(result_df.filter(~is_page), f"{target}/quarantine.parquet")
    return result_df


def quarantine_pages(landing: Landing, table_path: str) -> DataFrame:
    """Quarantine unusable pages with their body and reason, and return the pages to refetch."""
    unusable_df = quality.unusable_pages(landing.run_pages, landing.job_pages)
    return store_table(unusable_df, table_path).drop("body")


def quarantine_rows(raw_df: DataFrame, table_path: str) -> DataFrame:
    """Quarantine the full rows dropped on load, with their errors; return all invalid fields."""
    invalid_df = checkpoint(quality.find_invalid_rows(raw_df))
    store_table(
        invalid_df.filter(F.array_contains("faults.effect", quality.ROW_DROPPED)),
        table_path,
    )
    return quality.explode_invalid_fields(invalid_df)
