"""Analysis pipeline: build the jobs table once, then write the six standard reports from it."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.periods import Day
from minutebook.plans.collect import Collection, Landing, collect_batch
from minutebook.plans.load import load_jobs
from minutebook.prices import LIST_PRICES, Prices
from minutebook.reports.adhoc import register_views
from minutebook.reports.standard import standard_reports
from minutebook.session import run_concurrently
from minutebook.sources.batches import BatchSource, filter_by_batch_glob, read_batches
from minutebook.sources.tables import store_table


@dataclass(frozen=True)
class Analysis:
    """The jobs table and report tables written by one analysis."""

    jobs: DataFrame
    reports: dict[str, DataFrame]

    def report(self, name: str) -> DataFrame:
        """Return the named report with its rows in the order they were written."""
        return self.reports[name].orderBy("_metadata.file_name", "_metadata.row_index")

    def stacked(self) -> DataFrame:
        """Return the union of all reports; see ``union_reports``."""
        return union_reports(self.reports)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports by column name, filling missing columns with nulls.

    The added ``report`` column holds the name of each row's source report.
    """
    labeled_dfs = [
        df.select(F.lit(name).alias("report"), "*") for name, df in reports.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs)


def analyze_rows(
    raw_df: DataFrame,
    results_dir: str,
    *,
    batch_glob: str = "*",
    repo_like: str = "%",
    prices: Prices = LIST_PRICES,
) -> Analysis:
    """Analyze the raw text rows that match ``batch_glob`` and ``repo_like``.

    Writes the jobs table to ``<results_dir>/jobs`` and each report to
    ``<results_dir>/reports/<name>``, and registers the ``jobs`` and ``pricing`` SQL views.
    """
    jobs = load_jobs(
        filter_by_batch_glob(raw_df, batch_glob), f"{results_dir}/jobs", repo_like
    )
    register_views(jobs, prices)
    write_tasks = {
        name: partial(store_table, report, f"{results_dir}/reports/{name}")
        for name, report in standard_reports(jobs, prices).items()
    }
    return Analysis(jobs, run_concurrently(raw_df.sparkSession, write_tasks))


def analyze_batches(
    spark: SparkSession,
    source: BatchSource,
    results_dir: str,
    *,
    batch_glob: str = "*",
    repo_like: str = "%",
    prices: Prices = LIST_PRICES,
) -> Analysis:
    """Run ``analyze_rows`` on the merged CSV batches in an output directory or an archive."""
    raw_df = read_batches(spark, source, batch_glob)
    return analyze_rows(raw_df, results_dir, repo_like=repo_like, prices=prices)


def collect_and_analyze(
    landing: Landing,
    repos: DataFrame,
    outdir: str,
    results_dir: str,
    *,
    day: Day | None = None,
    start: Day | None = None,
    end: Day | None = None,
    status: str = "completed",
    archive: DataFrame | None = None,
    prices: Prices = LIST_PRICES,
) -> tuple[Collection, Analysis]:
    """Collect one batch into ``outdir``, then analyze every batch there and in ``archive``.

    The repository, date and status filters apply only to collection. If collection fails, the
    analysis does not run.
    """
    spark = repos.sparkSession
    collection = collect_batch(
        landing, repos, outdir, day=day, start=start, end=end, status=status
    )
    raw_df = read_batches(spark, outdir)
    if archive is not None:
        raw_df = raw_df.unionByName(read_batches(spark, archive))
    return collection, analyze_rows(raw_df, results_dir, prices=prices)
