"""Export full reports as CSV and Markdown files that can be read without Spark."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.operators.ordered import partition_ordered_groups, count_before
from minutebook.plans.analyze import union_reports
from minutebook.prices import LIST_PRICES, Prices
from minutebook.reports.cost import billable_cost
from minutebook.reports.standard import standard_reports
from minutebook.session import run_concurrently
from minutebook.sources.filesystem import FileSystem
from minutebook.sources.report_files import (
    ROW_ORDER,
    read_csv,
    write_csv,
    write_markdown,
)

REPORT_TITLES = {
    "overview": "Overview",
    "repo_summary": "Linux usage per repository",
    "runner_usage": "Usage per runner",
    "slim_candidates": "Candidates for the slim runner",
    "migration_comparison": "Before and after moving to slim",
    "monthly_trend": "Cost per month",
    "billable_cost": "Billable cost per repository",
}


def export_reports(
    jobs: DataFrame,
    runs: DataFrame | None,
    results_dir: str,
    report_names: Sequence[str] = tuple(REPORT_TITLES),
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Write reports to ``<results_dir>/export/<name>.csv`` and ``.md``, replacing any prior export.

    ``jobs`` should be materialized, since every report reads it. Only ``billable_cost`` requires
    ``runs``. Returns the union of the written CSV files, with a per-report ``row_no``.
    """
    spark = jobs.sparkSession
    available_reports = standard_reports(jobs, prices)
    if runs is not None:
        sort_columns = F.desc("billable_usd"), "repo"
        available_reports["billable_cost"] = billable_cost(jobs, runs, prices).orderBy(
            *sort_columns
        )
    if not report_names or not set(report_names) <= available_reports.keys():
        raise ValueError(
            f"choose reports from {', '.join(available_reports)}, got {list(report_names)}"
        )
    reports = {name: available_reports[name] for name in report_names}

    def read_report(name: str, directory: str) -> DataFrame:
        return read_csv(spark, f"{directory}/{name}.csv", reports[name].schema)

    def write_report(name: str, directory: str) -> None:
        write_csv(reports[name], f"{directory}/{name}.csv")
        write_markdown(
            read_report(name, directory), REPORT_TITLES[name], f"{directory}/{name}.md"
        )

    fs = FileSystem(spark, results_dir)
    with fs.staging(results_dir) as staging_dir:
        run_concurrently(
            spark,
            {
                name: partial(write_report, name, f"{staging_dir}/export")
                for name in reports
            },
        )
        fs.publish(f"{staging_dir}/export", f"{results_dir}/export")

    combined_df = union_reports(
        {name: read_report(name, f"{results_dir}/export") for name in reports}
    )
    numbered_df = (
        partition_ordered_groups(combined_df, ["report"], ROW_ORDER)
        .scan(row_no=count_before())
        .rows
    )
    value_columns = combined_df.drop("report", *ROW_ORDER).columns
    return numbered_df.select(
        "report", (F.col("row_no") + 1).alias("row_no"), *value_columns
    )
