"""Cost breakdowns by owner, trigger, job and matrix variant, and reports on wasted spend.

Costs are summed and compared as exact amounts and returned unrounded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.amounts import sum_if, micros_to_usd
from minutebook.functions.clock import MINUTE
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import billed_minutes, failed_or_timed_out, succeeded
from minutebook.functions.text import repo_owner
from minutebook.operators.collection import LANDING_ORDER
from minutebook.operators.joins import lookup_join
from minutebook.operators.ordered import rank_by_amount
from minutebook.prices import LIST_PRICES, Prices, with_cost
from minutebook.reports.standard import with_month
from minutebook.schemas import DEFINITION_KEYS

_MAIN_TRIGGERS = ("push", "pull_request", "schedule")


def _cost_per_definition(jobs: DataFrame, prices: Prices) -> DataFrame:
    return (
        with_cost(jobs, prices)
        .groupBy(*DEFINITION_KEYS)
        .agg(F.count("*").alias("job_runs"), F.sum("cost").alias("cost"))
    )


def cost_rollup(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Roll up chargeback cost at each ``level``: ``workflow``, ``repo``, ``owner`` and ``total``.

    Jobs are pre-aggregated so the rollup only replicates one row per run across the four levels.
    """
    level = (
        F.when(F.grouping("owner") == 1, "total")
        .when(F.grouping("repo") == 1, "owner")
        .when(F.grouping("workflow_file") == 1, "repo")
        .otherwise("workflow")
    )
    keys = ("owner", "repo", "workflow_file")
    return (
        with_cost(jobs, prices)
        .groupBy("repo", "workflow_file", "run_id")
        .agg(
            F.count("*").alias("job_runs"),
            F.sum("billed_min").alias("billed_min"),
            F.sum("cost").alias("cost"),
        )
        .withColumn("owner", repo_owner(F.col("repo")))
        .rollup(*keys)
        .agg(
            level.alias("level"),
            F.sum("job_runs").alias("job_runs"),
            F.count_distinct("run_id").alias("runs"),
            F.sum("billed_min").alias("billed_min"),
            micros_to_usd(F.sum("cost")).alias("cost_usd"),
        )
        .select("level", *keys, "job_runs", "runs", "billed_min", "cost_usd")
    )


def cost_by_trigger(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return each repository's monthly cost by trigger: push, pull request, schedule or other."""
    event = F.coalesce("event", F.lit(""))
    cost = F.col("cost")
    return (
        with_cost(with_month(jobs), prices)
        .groupBy("repo", "month")
        .agg(
            *[
                micros_to_usd(sum_if(event == trigger, cost)).alias(f"{trigger}_usd")
                for trigger in _MAIN_TRIGGERS
            ],
            micros_to_usd(sum_if(~event.isin(*_MAIN_TRIGGERS), cost)).alias(
                "other_usd"
            ),
            micros_to_usd(F.sum(cost)).alias("total_usd"),
        )
    )


def top_jobs_per_repo(
    jobs: DataFrame, prices: Prices = LIST_PRICES, top: int = 5
) -> DataFrame:
    """Return each repository's ``top`` most expensive job definitions and their share of its cost.

    Filtering on ``place`` lets Spark limit each repository to ``top`` rows before the shuffle.
    """
    definitions = _cost_per_definition(jobs, prices)
    rank_window = Window.partitionBy("repo").orderBy(
        F.desc("cost"), F.asc_nulls_last("workflow_file"), F.asc_nulls_last("job_name")
    )
    ranked_jobs = definitions.withColumn("place", F.row_number().over(rank_window))
    repo_totals = definitions.groupBy("repo").agg(F.sum("cost").alias("repo_cost"))
    return (
        ranked_jobs.filter(F.col("place") <= top)
        .join(repo_totals, "repo")
        .select(
            "repo",
            "place",
            "workflow_file",
            "job_name",
            "job_runs",
            micros_to_usd(F.col("cost")).alias("cost_usd"),
            F.try_divide("cost", "repo_cost").alias("repo_share"),
        )
    )


def cost_concentration(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Rank all job definitions by cost and flag those that make up the top 80 percent of spend.

    Definitions with equal cost get the same rank, cumulative share and flag.
    """
    cost_above = F.col("amount_above")
    total_cost = F.col("amount_total")
    return rank_by_amount(_cost_per_definition(jobs, prices), "cost").select(
        *DEFINITION_KEYS,
        micros_to_usd(F.col("cost")).alias("cost_usd"),
        (F.col("rows_above") + 1).alias("cost_rank"),
        F.try_divide(cost_above + F.col("amount_tied"), total_cost).alias(
            "cumulative_share"
        ),
        (5 * cost_above < 4 * total_cost).alias("in_top_80"),
    )


def rounding_overhead(jobs: DataFrame) -> DataFrame:
    """Return the extra time billed per workflow from rounding each job up to a whole minute.

    ``saved_min`` is what merging an attempt's jobs on the same runner into one job would save.
    """
    used_sec = F.col("used_sec")
    billed_min = F.col("billed_min")
    merged_billed_min = F.sum(billed_minutes(used_sec))
    return (
        jobs.groupBy(
            "repo", "workflow_file", "run_id", "run_started_at", "runner_label"
        )
        .agg(
            F.count("*").alias("job_runs"),
            F.sum(F.greatest("duration_sec", F.lit(0))).alias("used_sec"),
            F.sum(billed_min).alias("billed_min"),
        )
        .groupBy("repo", "workflow_file")
        .agg(
            F.sum("job_runs").alias("job_runs"),
            F.sum(used_sec).alias("used_sec"),
            F.sum(billed_min).alias("billed_min"),
            (MINUTE * F.sum(billed_min) - F.sum(used_sec)).alias("overhead_sec"),
            merged_billed_min.alias("merged_billed_min"),
            (F.sum(billed_min) - merged_billed_min).alias("saved_min"),
        )
    )


def wasted_spend(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return each repository's cost by ``category``.

    Categories are useful, redone, failed, cancelled, skipped and other. A successful job is
    ``redone`` if a later attempt of the same run executed it again.
    """
    job_keys = ("repo", "run_id", "job_name")
    retried_jobs = (
        jobs.filter(all_not_null(*job_keys))
        .groupBy(*job_keys)
        .agg(
            F.min("run_started_at").alias("first_try"),
            F.max("run_started_at").alias("last_try"),
        )
        .filter(F.col("first_try") < F.col("last_try"))
    )
    conclusion = F.col("conclusion")
    category = (
        F.when(failed_or_timed_out(), "failed")
        .when(conclusion.isin("cancelled", "skipped"), conclusion)
        .when(succeeded() & (F.col("run_started_at") < F.col("last_try")), "redone")
        .when(succeeded(), "useful")
        .otherwise("other")
    )
    repo_cost = F.sum("cost").over(Window.partitionBy("repo"))
    return (
        lookup_join(with_cost(jobs, prices), retried_jobs, job_keys, "left")
        .groupBy("repo", category.alias("category"))
        .agg(F.count("*").alias("job_runs"), F.sum("cost").alias("cost"))
        .withColumn("cost_usd", micros_to_usd(F.col("cost")))
        .withColumn("repo_share", F.try_divide("cost", repo_cost))
        .drop("cost")
    )


def matrix_cost(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return the cost and most expensive variant of each matrix job with at least two variants.

    The CI service names variants ``family (values)``, for example ``unit-test (3.12)``.
    """
    name = F.col("job_name")
    family = F.substring_index(name, " (", 1)
    variant = name.substr(F.length(family) + 3, F.length(name) - F.length(family) - 3)
    variants = _cost_per_definition(
        jobs.filter(name.contains(" (") & name.endswith(")")), prices
    )
    return (
        variants.groupBy("repo", "workflow_file", family.alias("family"))
        .agg(
            F.count("*").alias("variants"),
            F.sum("job_runs").alias("job_runs"),
            micros_to_usd(F.sum("cost")).alias("cost_usd"),
            F.min_by(variant, F.struct(-F.col("cost"), variant)).alias("top_variant"),
            micros_to_usd(F.max("cost")).alias("top_variant_usd"),
        )
        .filter(F.col("variants") >= 2)
    )


def billable_cost(
    jobs: DataFrame, runs: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return each repository's list cost and billable cost. Public repositories are free.

    The latest non-null visibility in the run records applies to the repository's whole history.
    Repositories with ``unknown`` visibility are treated as billable.
    """
    repo_visibility = (
        runs.filter(all_not_null("private"))
        .groupBy("repo")
        .agg(F.max_by("private", F.struct(*LANDING_ORDER)).alias("private"))
    )
    is_private, cost = F.col("private"), F.col("cost")
    visibility = (
        F.when(is_private, "private").when(~is_private, "public").otherwise("unknown")
    )
    return (
        with_cost(jobs, prices)
        .groupBy("repo")
        .agg(F.count("*").alias("job_runs"), F.sum(cost).alias("cost"))
        .join(repo_visibility, "repo", "left")
        .select(
            "repo",
            visibility.alias("visibility"),
            "job_runs",
            micros_to_usd(cost).alias("list_cost_usd"),
            micros_to_usd(F.when(~is_private, 0).otherwise(cost)).alias("billable_usd"),
        )
    )
