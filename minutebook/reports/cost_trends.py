"""Cost trends. Windows run over daily or monthly aggregates, which bounds their partition size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.amounts import MICROS_PER_USD, sum_if, micros_to_usd
from minutebook.functions.clock import format_month, utc_date
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import runner_type
from minutebook.operators.expansion import explode_steps
from minutebook.prices import LIST_PRICES, Prices, with_cost


def daily_totals(jobs: DataFrame, prices: Prices, *keys: str) -> DataFrame:
    """Aggregate ``job_runs``, ``billed_min`` and ``cost`` by ``keys`` and UTC run start ``day``."""
    return (
        with_cost(jobs.filter(all_not_null("run_started_at")), prices)
        .groupBy(*keys, utc_date("run_started_at").alias("day"))
        .agg(
            F.count("*").alias("job_runs"),
            F.sum("billed_min").alias("billed_min"),
            F.sum("cost").alias("cost"),
        )
    )


def daily_cost_trend(
    jobs: DataFrame,
    prices: Prices = LIST_PRICES,
    baseline_days: int = 28,
    spike_factor: int = 3,
    min_spike_usd: int = 1,
) -> DataFrame:
    """Return daily cost per repository, with rolling 7-day and month-to-date totals.

    Idle days are zero-filled. ``is_spike`` is true if a day costs at least ``min_spike_usd`` and
    more than ``spike_factor`` times the mean of the preceding ``baseline_days``, all of which must
    fall within the repository's history.
    """
    day_window = Window.partitionBy("repo").orderBy("day")
    days_to_next = F.datediff(F.lead("day").over(day_window), "day")
    is_active = F.col("days_idle") == 0
    gap_days = F.coalesce(days_to_next - 1, F.lit(0))
    filled_days = explode_steps(
        daily_totals(jobs, prices, "repo"), ["repo"], "days_idle", gap_days
    )
    daily_costs = filled_days.select(
        "repo",
        F.date_add("day", "days_idle").alias("day"),
        F.when(is_active, F.col("job_runs")).otherwise(0).alias("job_runs"),
        F.when(is_active, F.col("cost")).otherwise(0).alias("cost"),
    )
    cost = F.col("cost")
    month_to_date_window = Window.partitionBy("repo", F.trunc("day", "month")).orderBy(
        "day"
    )
    baseline_total = F.sum(cost).over(day_window.rowsBetween(-baseline_days, -1))
    is_spike = (
        (F.row_number().over(day_window) > baseline_days)
        & (cost >= min_spike_usd * MICROS_PER_USD)
        & (cost * baseline_days > baseline_total * spike_factor)
    )
    return daily_costs.select(
        "repo",
        "day",
        "job_runs",
        micros_to_usd(cost).alias("cost_usd"),
        micros_to_usd(F.sum(cost).over(day_window.rowsBetween(-6, 0))).alias(
            "week_usd"
        ),
        micros_to_usd(F.sum(cost).over(month_to_date_window)).alias(
            "month_to_date_usd"
        ),
        is_spike.alias("is_spike"),
    )


def monthly_cost_drivers(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Decompose each repository's month-over-month cost change into three factors.

    The factors cover job count, minutes per job and price per minute. Their product is the ratio
    of current to previous cost. They are null if the previous month had no jobs.
    """
    metrics = F.struct(
        F.count("*").alias("jobs"),
        F.sum("billed_min").alias("minutes"),
        F.sum("cost").alias("cost"),
    )
    month_window = Window.partitionBy("repo").orderBy("first_day")
    has_previous_month = F.lag("first_day").over(month_window) == F.add_months(
        "first_day", -1
    )
    monthly_totals = (
        with_cost(jobs.filter(all_not_null("run_started_at")), prices)
        .groupBy(
            "repo", F.trunc(utc_date("run_started_at"), "month").alias("first_day")
        )
        .agg(metrics.alias("now"))
        .withColumn(
            "before", F.when(has_previous_month, F.lag("now").over(month_window))
        )
    )

    def growth_ratio(metric: str) -> Column:
        return F.try_divide(f"now.{metric}", f"before.{metric}")

    return monthly_totals.select(
        "repo",
        format_month(F.col("first_day")).alias("month"),
        micros_to_usd(F.col("now.cost")).alias("cost_usd"),
        micros_to_usd(F.coalesce("before.cost", F.lit(0))).alias("previous_usd"),
        growth_ratio("jobs").alias("volume_factor"),
        (growth_ratio("minutes") / growth_ratio("jobs")).alias("length_factor"),
        (growth_ratio("cost") / growth_ratio("minutes")).alias("price_factor"),
    )


def reprice_history(
    jobs: DataFrame, rates: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Return monthly cost at the ``rates`` in effect when each job ran, alongside the list cost.

    A rate applies from its ``valid_from`` until the next rate for the same OS and runner type; ties
    on ``valid_from`` go to the highest ``rate_id``. A job with no matching rate falls back to the
    standard Linux rate, and is unpriced if that is also missing. Jobs are pre-aggregated by day, so
    the range join only processes a few rows per day.
    """
    rate_window = Window.partitionBy("os_category", "runner_type").orderBy(
        "valid_from", "rate_id"
    )
    rate_periods = rates.select(
        F.struct("os_category", "runner_type").alias("priced"),
        "valid_from",
        F.lead("valid_from").over(rate_window).alias("valid_until"),
        (F.col("cost_per_min") * MICROS_PER_USD).cast("bigint").alias("rate"),
    )
    job_runner_type = runner_type(F.col("os_category"), F.col("is_slim"))
    candidate_rate_keys = F.array(
        F.struct("os_category", job_runner_type.alias("runner_type")),
        F.struct(
            F.lit("Linux").alias("os_category"), F.lit("standard").alias("runner_type")
        ),
    )
    day = F.col("day")
    join_condition = (
        (F.col("wanted") == F.col("priced"))
        & (F.col("valid_from") <= day)
        & (F.col("valid_until").isNull() | (day < F.col("valid_until")))
    )
    daily_usage = daily_totals(jobs, prices, "os_category", "is_slim")
    has_rate = all_not_null("rate")
    return (
        daily_usage.select(
            "*", F.posexplode(candidate_rate_keys).alias("choice", "wanted")
        )
        .join(rate_periods, join_condition, "left")
        .groupBy(*daily_usage.columns)
        .agg(F.min_by("rate", F.when(has_rate, F.col("choice"))).alias("rate"))
        .groupBy(format_month(day).alias("month"), "os_category", "is_slim")
        .agg(
            F.sum("job_runs").alias("job_runs"),
            sum_if(~has_rate, F.col("job_runs")).alias("unpriced_runs"),
            micros_to_usd(F.sum("cost")).alias("list_cost_usd"),
            micros_to_usd(sum_if(has_rate, F.col("billed_min") * F.col("rate"))).alias(
                "dated_cost_usd"
            ),
        )
    )
