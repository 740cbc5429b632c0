"""Queries that run the standard reports individually or as a full analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from minutebook.periods import Day
from minutebook.plans import analyze, export
from minutebook.queries import inputs
from minutebook.queries.inputs import END, EXPLICIT_REPOS, START
from minutebook.reports import adhoc, standard
from minutebook.sources.pages import run_records
from minutebook.sources.tables import read_table
from minutebook.workspace import new_folder, scratch_tables


def analyze_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the six standard reports over all archived CSV batches."""
    archive = read_table(spark, data_dir, "batch_files")
    return analyze.analyze_batches(
        spark, archive, new_folder(spark, "analysis")
    ).stacked()


def analyze_scope(
    spark: SparkSession,
    data_dir: str,
    batch_glob: str = "2025-01*",
    repo_like: str = "vorquell/%",
) -> DataFrame:
    """Return the union of the six standard reports for the matching batches and repositories."""
    raw_df = read_table(spark, data_dir, "job_rows")
    results_dir = new_folder(spark, "analysis")
    analysis = analyze.analyze_rows(
        raw_df, results_dir, batch_glob=batch_glob, repo_like=repo_like
    )
    return analysis.stacked()


def collect_and_analyze(
    spark: SparkSession,
    data_dir: str,
    start: Day = START,
    end: Day = END,
    named: Sequence[str] = EXPLICIT_REPOS,
) -> DataFrame:
    """Collect a new batch, then union the six standard reports over it and all archived batches."""
    _, analysis = analyze.collect_and_analyze(
        inputs.landing(spark, data_dir),
        inputs.repos(spark, data_dir, named),
        new_folder(spark, "batches"),
        new_folder(spark, "analysis"),
        start=start,
        end=end,
        archive=read_table(spark, data_dir, "batch_files"),
    )
    return analysis.stacked()


def export_reports(
    spark: SparkSession,
    data_dir: str,
    report_names: Sequence[str] = tuple(export.REPORT_TITLES),
) -> DataFrame:
    """Export the standard and billable cost reports as CSV and Markdown; return the CSV rows."""
    runs = run_records(read_table(spark, data_dir, "run_pages"))
    with scratch_tables(spark) as materialize:
        jobs = materialize(inputs.jobs(spark, data_dir))
        return export.export_reports(
            jobs, runs, new_folder(spark, "reports"), report_names
        )


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of the job history in a single row."""
    return standard.overview(inputs.jobs(spark, data_dir))


def repo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank repositories by Linux minutes."""
    return standard.repo_summary(inputs.jobs(spark, data_dir))


def runner_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and typical duration per runner label."""
    return standard.runner_usage(inputs.jobs(spark, data_dir))


def slim_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short, recurring Linux jobs that could migrate to the slim runner."""
    return standard.slim_candidates(inputs.jobs(spark, data_dir))


def migration_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare duration and cost for jobs that ran on both the standard and slim runners."""
    return standard.migration_comparison(inputs.jobs(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minutes and cost by month, operating system and runner type."""
    return standard.monthly_trend(inputs.jobs(spark, data_dir))


def workflow_detail(
    spark: SparkSession, data_dir: str, workflow_file: str = "ci.yml"
) -> DataFrame:
    """Return counts and median durations for the jobs in one workflow file."""
    return standard.workflow_detail(inputs.jobs(spark, data_dir), workflow_file)


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank job names by how often they fail."""
    return standard.failure_rates(inputs.jobs(spark, data_dir))


def search_jobs(
    spark: SparkSession, data_dir: str, name_like: str = "%lint%"
) -> DataFrame:
    """Return all columns for jobs whose name matches ``name_like``."""
    return standard.search_jobs(inputs.jobs(spark, data_dir), name_like)


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = adhoc.USAGE_BY_PRICE_SQL
) -> DataFrame:
    """Run a SQL statement on the jobs and pricing tables. Defaults to usage by price tier."""
    return adhoc.run_sql(inputs.jobs(spark, data_dir), statement)
