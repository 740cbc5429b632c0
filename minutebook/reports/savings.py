"""Reports on savings from workflow configuration changes that need no runner migration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.amounts import sum_if, micros_to_usd
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import SLIM_LIMIT_SEC, billed_minutes, succeeded
from minutebook.operators.histograms import percentile, rank_cells
from minutebook.operators.ordered import partition_ordered_groups, sum_before
from minutebook.prices import LIST_PRICES, Prices, with_cost
from minutebook.schemas import DEFINITION_RUNNER_KEYS

STANDARD_LIMIT_MIN = 6 * 60


def suggest_timeouts(
    jobs: DataFrame,
    prices: Prices = LIST_PRICES,
    min_successes: int = 20,
    headroom: int = 3,
    min_timeout_min: int = 5,
) -> DataFrame:
    """Suggest a ``timeout_min`` for each job and runner, and backtest it on historical runs.

    Without an explicit timeout, a hung job is billed for six hours. The suggestion is ``headroom``
    times the 75th percentile of successful durations, capped at the runner's limit.
    ``stopped_runs`` counts the jobs that would have timed out, and ``stopped_successes`` those of
    them that succeeded. ``saving_usd`` covers only minutes cut from unsuccessful jobs. Minutes cut
    from successful jobs are reported as ``cut_from_successes_usd``, since those would need a rerun.
    """
    keys = DEFINITION_RUNNER_KEYS
    bins = (
        jobs.filter(F.col("duration_sec") > 0)
        .groupBy(*keys, "is_slim", "duration_sec", "billed_min")
        .agg(
            F.count_if(succeeded()).alias("n"),
            F.count("*").alias("job_runs"),
            sum_if(succeeded(), prices.rate()).alias("success_rates"),
            sum_if(~succeeded().eqNullSafe(True), prices.rate()).alias("other_rates"),
        )
    )
    p75_sec = percentile("duration_sec", 75, Window.partitionBy(*keys))
    target_timeout_min = F.greatest(
        billed_minutes(headroom * p75_sec), F.lit(min_timeout_min)
    )
    runner_limit_min = F.when(F.col("is_slim"), SLIM_LIMIT_SEC // 60).otherwise(
        STANDARD_LIMIT_MIN
    )
    overrun_min = F.col("billed_min") - F.col("timeout_min")

    def sum_overrun_usd(rates_col: str) -> Column:
        return micros_to_usd(sum_if(overrun_min > 0, overrun_min * F.col(rates_col)))

    return (
        rank_cells(bins, keys, "duration_sec")
        .withColumn("timeout_min", F.least(target_timeout_min, runner_limit_min))
        .groupBy(*keys, "timeout_min")
        .agg(
            F.sum("n").alias("successes"),
            sum_if(overrun_min > 0, F.col("job_runs")).alias("stopped_runs"),
            sum_if(overrun_min > 0, F.col("n")).alias("stopped_successes"),
            sum_overrun_usd("other_rates").alias("saving_usd"),
            sum_overrun_usd("success_rates").alias("cut_from_successes_usd"),
        )
        .filter(F.col("successes") >= min_successes)
    )


def idle_scheduled_runs(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Report the count and cost of idle scheduled runs per workflow.

    A run is idle if no push to its branch triggered any workflow since this workflow's previous
    scheduled run. Nightly builds and tests can skip such runs; jobs that monitor external state,
    such as dependency audits, should not.
    """
    branch_keys = ("repo", "branch")
    is_scheduled = F.col("event") == "schedule"
    push_or_scheduled_jobs = jobs.filter(
        F.col("event").isin("push", "schedule")
        & all_not_null("branch", "run_id", "run_started_at")
    )
    runs = (
        with_cost(push_or_scheduled_jobs, prices)
        .groupBy(*branch_keys, "workflow_file", "event", "run_id")
        .agg(F.min("run_started_at").alias("started"), F.sum("cost").alias("cost"))
    )
    timeline = partition_ordered_groups(
        runs, branch_keys, ["started", "event", "run_id", "workflow_file"]
    ).scan(pushes=sum_before((~is_scheduled).cast("int")))
    return (
        timeline.rows.filter(is_scheduled)
        .groupBy(*branch_keys, "workflow_file", "pushes")
        .agg(
            F.count("*").alias("runs"),
            F.sum("cost").alias("cost"),
            F.min_by("cost", F.struct("started", "run_id")).alias("first_cost"),
        )
        .groupBy("repo", "workflow_file")
        .agg(
            F.sum("runs").alias("scheduled_runs"),
            F.sum(F.col("runs") - 1).alias("idle_runs"),
            micros_to_usd(F.sum("cost")).alias("cost_usd"),
            micros_to_usd(F.sum(F.col("cost") - F.col("first_cost"))).alias(
                "idle_cost_usd"
            ),
        )
    )
