"""Runner pricing and job cost calculation."""

from dataclasses import dataclass, fields
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutebook.functions.amounts import MICROS_PER_USD, micros_to_usd
from minutebook.functions.runners import is_linux_job

Price = Decimal | float | str


def _to_micros(price: Price) -> int:
    try:
        micros = Decimal(str(price)) * MICROS_PER_USD
    except InvalidOperation:
        raise ValueError(f"a price must be a number, got {price!r}") from None
    if not micros.is_finite() or micros < 0 or micros != micros.to_integral_value():
        raise ValueError(
            f"a price must be at least 0 with at most six decimals, got {price!r}"
        )
    return int(micros)


@dataclass(frozen=True)
class Prices:
    """Runner prices in USD per billed minute. Defaults are the hosted runners' list prices."""

    linux_slim: Price = "0.002"
    linux_standard: Price = "0.006"
    windows: Price = "0.010"
    macos: Price = "0.062"

    def __post_init__(self) -> None:
        for field in fields(self):
            _to_micros(getattr(self, field.name))

    def slim_rate(self) -> Column:
        """Return the slim Linux runner's rate in micros per minute."""
        return _micros_literal(self.linux_slim)

    def standard_rate(self) -> Column:
        """Return the standard Linux runner's rate in micros per minute."""
        return _micros_literal(self.linux_standard)

    def rate(self) -> Column:
        """Return each row's rate in micros per minute, based on ``os_category`` and ``is_slim``.

        An unknown OS falls back to the standard Linux rate, so no job is dropped or left unpriced.
        """
        return (
            F.when(is_linux_job() & F.col("is_slim"), self.slim_rate())
            .when(F.col("os_category") == "Windows", _micros_literal(self.windows))
            .when(F.col("os_category") == "macOS", _micros_literal(self.macos))
            .otherwise(self.standard_rate())
        )


def _micros_literal(price: Price) -> Column:
    return F.lit(_to_micros(price)).cast("bigint")


LIST_PRICES = Prices()


def build_price_table(spark: SparkSession, prices: Prices = LIST_PRICES) -> DataFrame:
    """Return the four prices as rows of ``os_category``, ``runner_type`` and ``cost_per_min``."""
    return spark.sql(
        """
        SELECT os_category, runner_type, CAST(price AS DECIMAL(18, 6)) AS cost_per_min
        FROM VALUES ('Linux', 'standard', :linux_standard),
                    ('Linux', 'slim', :linux_slim),
                    ('Windows', 'standard', :windows),
                    ('macOS', 'standard', :macos) AS listed (os_category, runner_type, price)
        """,
        args={field.name: str(getattr(prices, field.name)) for field in fields(prices)},
    )


def with_cost(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Add a ``cost`` column in micros, so reports can sum and compare job costs exactly."""
    return jobs.withColumn("cost", F.col("billed_min") * prices.rate())


def job_costs(jobs: DataFrame, prices: Prices = LIST_PRICES) -> DataFrame:
    """Add ``cost_per_min`` and unrounded ``cost_usd`` columns to every job.

    These are list-price estimates: skipped, unfinished and self-hosted jobs are priced like any
    other job.
    """
    rate = prices.rate()
    return jobs.withColumns(
        {
            "cost_per_min": micros_to_usd(rate),
            "cost_usd": micros_to_usd(F.col("billed_min") * rate),
        }
    )
