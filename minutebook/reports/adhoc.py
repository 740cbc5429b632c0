"""Ad hoc SQL queries over the ``jobs`` and ``pricing`` tables."""

from pyspark.sql import DataFrame

from minutebook.prices import LIST_PRICES, Prices, build_price_table

USAGE_BY_PRICE_SQL = """
WITH usage AS (
  SELECT os_category,
         IF(os_category = 'Linux' AND is_slim, 'slim', 'standard') AS runner_type,
         count(*) AS job_runs,
         sum(billed_min) AS billed_min
  FROM jobs
  GROUP BY ALL
)
SELECT os_category,
       runner_type,
       CAST(pricing.cost_per_min AS DOUBLE) AS cost_per_min,
       coalesce(usage.job_runs, 0) AS job_runs,
       coalesce(usage.billed_min, 0) AS billed_min,
       CAST(coalesce(usage.billed_min, 0) * pricing.cost_per_min AS DOUBLE) AS cost_usd
FROM pricing
LEFT JOIN usage USING (os_category, runner_type)
"""


def register_views(jobs: DataFrame, prices: Prices = LIST_PRICES) -> None:
    """Create or replace the ``jobs`` and ``pricing`` temporary views."""
    jobs.createOrReplaceTempView("jobs")
    build_price_table(jobs.sparkSession, prices).createOrReplaceTempView("pricing")


def run_sql(jobs: DataFrame, statement: str, prices: Prices = LIST_PRICES) -> DataFrame:
    """Run a Spark SQL statement with access to the ``jobs`` and ``pricing`` views."""
    register_views(jobs, prices)
    return jobs.sparkSession.sql(statement)
