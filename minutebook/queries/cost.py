"""Queries for cost breakdowns and cost trends."""

from pyspark.sql import DataFrame, SparkSession

from minutebook import prices
from minutebook.queries import inputs
from minutebook.reports import cost, cost_trends, renames, savings
from minutebook.sources.pages import run_records
from minutebook.sources.tables import read_table


def job_costs(
    spark: SparkSession, data_dir: str, price_list: prices.Prices = prices.LIST_PRICES
) -> DataFrame:
    """Return every job with its per-minute price and cost."""
    return prices.job_costs(inputs.jobs(spark, data_dir), price_list)


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost by workflow, repository and organization, with a grand total."""
    return cost.cost_rollup(inputs.jobs(spark, data_dir))


def cost_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each repository's monthly cost by trigger event."""
    return cost.cost_by_trigger(inputs.jobs(spark, data_dir))


def top_jobs_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive jobs in each repository."""
    return cost.top_jobs_per_repo(inputs.jobs(spark, data_dir))


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all jobs by cost and flag those that account for 80 percent of the total."""
    return cost.cost_concentration(inputs.jobs(spark, data_dir))


def rounding_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overhead of rounding up to whole minutes and what merging jobs would save."""
    return cost.rounding_overhead(inputs.jobs(spark, data_dir))


def wasted_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each repository's cost into useful, repeated, failed, cancelled and skipped work."""
    return cost.wasted_spend(inputs.jobs(spark, data_dir))


def matrix_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix job's cost and its most expensive variant."""
    return cost.matrix_cost(inputs.jobs(spark, data_dir))


def billable_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable cost per repository, treating public repositories as free."""
    runs = run_records(read_table(spark, data_dir, "run_pages"))
    return cost.billable_cost(inputs.jobs(spark, data_dir), runs)


def suggest_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a timeout for each frequent job and estimate the savings on hung runs."""
    return savings.suggest_timeouts(inputs.jobs(spark, data_dir))


def idle_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled workflows that reran with no new pushes, and the cost of those runs."""
    return savings.idle_scheduled_runs(inputs.jobs(spark, data_dir))


def daily_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost per repository, with running totals and a spike flag."""
    return cost_trends.daily_cost_trend(inputs.jobs(spark, data_dir))


def monthly_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each repository's monthly cost change to job count, duration and runner price."""
    return cost_trends.monthly_cost_drivers(inputs.jobs(spark, data_dir))


def reprice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cost at the rates in effect when the jobs ran with cost at list prices."""
    rates = read_table(spark, data_dir, "runner_rates")
    return cost_trends.reprice_history(inputs.jobs(spark, data_dir), rates)


def workflow_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track workflow costs across changes to the file name and display name."""
    return renames.workflow_lineage(inputs.jobs(spark, data_dir))
