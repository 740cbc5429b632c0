"""Collection pipeline: convert landed pages for the listed repositories into dated CSV batches."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.clock import utc_date
from minutebook.operators.collection import (
    flatten,
    filter_by_repos,
    ingest_counts,
    select_runs,
)
from minutebook.operators.jobs import from_text, to_text
from minutebook.periods import Day, Period
from minutebook.session import run_concurrently
from minutebook.sources import batches
from minutebook.sources.filesystem import FileSystem
from minutebook.sources.pages import job_records, run_records
from minutebook.sources.tables import repartition_if_small, store_table
from minutebook.workspace import cached

SHORT_LIST_LIMIT = 100


class Landing(NamedTuple):
    """The landing tables for run pages and job pages."""

    run_pages: DataFrame
    job_pages: DataFrame

    def records(self, repos: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the run and job records for ``repos``, filtering pages before parsing them.

        A short repository list is pushed down to the scan as a predicate; a longer one uses a semi
        join. Raises ``ValueError`` if ``repos`` is empty.
        """
        repo_names = [row["repo"] for row in repos.take(SHORT_LIST_LIMIT + 1)]
        if not repo_names:
            raise ValueError("no repositories to collect")

        def filter_pages(pages: DataFrame) -> DataFrame:
            if len(repo_names) > SHORT_LIST_LIMIT:
                return filter_by_repos(pages, repos)
            return pages.filter(F.col("repo").isin(repo_names))

        return run_records(filter_pages(self.run_pages)), job_records(
            filter_pages(repartition_if_small(self.job_pages))
        )


class Collection(NamedTuple):
    """A collected batch, with its merged file's typed ``rows`` and this ingestion's ``counts``."""

    batch: str
    merged_path: str
    rows: DataFrame
    counts: DataFrame


def collect_batch(
    landing: Landing,
    repos: DataFrame,
    outdir: str,
    *,
    day: Day | None = None,
    start: Day | None = None,
    end: Day | None = None,
    status: str = "completed",
) -> Collection:
    """Collect the runs created on one day (default: today in UTC) or within a date range.

    Writes one file per repository, the merged ``jobs_all.csv``, and the ingested run and job counts
    per repository. Rerunning a batch overwrites only the repositories that return rows, so a failed
    fetch never erases previously collected data. Invalid options raise ``ValueError`` before
    anything is written.
    """
    spark = repos.sparkSession
    period = Period.of(day, start, end)
    runs, jobs = landing.records(repos)
    runs = select_runs(runs, period, status)

    batch_dir = f"{outdir}/{period.batch}"
    is_new_batch = not FileSystem(spark, outdir).exists(batch_dir)
    with cached(runs), cached(to_text(flatten(runs, jobs))) as text_df:

        def write_rows() -> str:
            batches.write_repos(text_df, outdir, period.batch)
            stored_df = (
                text_df
                if is_new_batch
                else batches.read_repos(spark, outdir, period.batch)
            )
            batch_df = stored_df.withColumn("batch", F.lit(period.batch))
            return batches.write_merged(batch_df, outdir, always=[(period.batch,)])[0]

        def write_counts() -> DataFrame:
            return store_table(
                ingest_counts(repos, runs, text_df),
                f"{batch_dir}/ingest_counts.parquet",
            )

        merged_path, counts = run_concurrently(
            spark, {"rows": write_rows, "counts": write_counts}
        ).values()
    return Collection(
        period.batch,
        merged_path,
        from_text(batches.read_merged(spark, [merged_path])),
        counts,
    )


def backfill(
    landing: Landing,
    repos: DataFrame,
    outdir: str,
    *,
    start: Day,
    end: Day,
    status: str = "completed",
    days_per_pass: int = 92,
) -> DataFrame:
    """Backfill a date range as one merged batch per day, and return statistics per stored batch.

    Completed days are skipped, so repeating the call resumes an interrupted backfill. Each pass
    scans the pages once and writes ``days_per_pass`` days; an interruption loses at most one pass.
    """
    spark = repos.sparkSession
    period = Period.of(start=start, end=end)
    runs, jobs = landing.records(repos)
    runs = select_runs(runs, period, status)

    runs = runs.withColumn("batch", utc_date("created_at").cast("string"))
    days = [str(day) for day in period.days()]
    completed_batches = batches.finished_batches(spark, outdir)
    pending_days = [day for day in days if day not in completed_batches]
    for offset in range(0, len(pending_days), days_per_pass):
        pass_days = pending_days[offset : offset + days_per_pass]
        pass_runs = runs.filter(F.col("batch").isin(pass_days))
        flat_df = flatten(pass_runs, jobs, within=["batch"])
        text_df = to_text(flat_df.hint("rebalance", "batch"), keep=["batch"])
        batches.write_merged(text_df, outdir, always=[(day,) for day in pass_days])

    stored_df = batches.read_batches(spark, outdir, "{" + ",".join(days) + "}")
    batch_stats = (
        from_text(stored_df, keep=["batch"])
        .groupBy("batch")
        .agg(
            F.count_distinct("repo").alias("repos"),
            F.count_distinct("repo", "run_id").alias("runs"),
            F.count("*").alias("jobs"),
            F.sum("duration_sec").alias("total_duration_sec"),
        )
    )
    batch_date = F.date_add(F.lit(period.first), F.col("id").cast("int"))
    calendar = spark.range(len(days)).select(batch_date.cast("string").alias("batch"))
    return calendar.join(batch_stats, "batch", "left").fillna(0).orderBy("batch")
