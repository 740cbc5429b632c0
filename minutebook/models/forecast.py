"""Daily cost forecasting from the recent level and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.amounts import micros_to_usd
from minutebook.prices import LIST_PRICES, Prices
from minutebook.reports.cost_trends import daily_totals


def forecast_daily_cost(
    jobs: DataFrame,
    cutoff: date,
    prices: Prices = LIST_PRICES,
    days: int = 28,
    level_weeks: int = 4,
    rhythm_weeks: int = 12,
) -> DataFrame:
    """Return daily ``forecast_usd`` and ``actual_usd`` per OS for ``days`` days from ``cutoff``.

    The forecast is the mean daily cost over the last ``level_weeks`` before the cutoff, times a
    seasonal index: the ratio of that weekday's mean to the overall mean in the last
    ``rhythm_weeks``. The level has to track growth, while weekly seasonality is stable and benefits
    from a longer history.
    """
    start = F.lit(cutoff)
    day = F.col("day")
    cost = F.col("cost")
    daily_costs = daily_totals(jobs, prices, "os_category").select(
        "os_category", "day", "cost"
    )
    first_day = F.greatest(
        "first_day", F.date_sub(start, 7 * max(level_weeks, rhythm_weeks))
    )
    date_range = F.sequence(first_day, F.date_add(start, days - 1))
    date_spine = (
        daily_costs.groupBy("os_category")
        .agg(F.min(day).alias("first_day"))
        .filter(F.col("first_day") < start)
        .select("os_category", F.explode(date_range).alias("day"))
    )

    os_window = Window.partitionBy("os_category")
    weekday_window = Window.partitionBy("os_category", F.dayofweek(day))
    age_days = F.datediff(start, day)
    level = F.avg(F.when(age_days.between(1, 7 * level_weeks), cost)).over(os_window)
    mean_cost = F.avg(F.when(age_days.between(1, 7 * rhythm_weeks), cost))
    seasonal_index = F.coalesce(
        F.try_divide(mean_cost.over(weekday_window), mean_cost.over(os_window)),
        F.lit(1.0),
    )
    return (
        date_spine.join(daily_costs, ["os_category", "day"], "left")
        .fillna({"cost": 0})
        .select(
            "os_category",
            day,
            micros_to_usd(cost).alias("actual_usd"),
            micros_to_usd(level * seasonal_index).alias("forecast_usd"),
        )
        .filter(day >= start)
        .orderBy("os_category", day)
    )
