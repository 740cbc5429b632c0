"""Reports maintained incrementally from the jobs table's change feed.

When a job record is superseded, the previous version's contribution is retracted, even if it
belonged to another group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutebook.functions.amounts import MICROS_PER_USD, micros_to_usd
from minutebook.functions.clock import utc_date
from minutebook.functions.nulls import all_not_null
from minutebook.operators.durations import stats_from_counts
from minutebook.operators.joins import lookup_join
from minutebook.operators.ordered import partition_ordered_groups, sum_before
from minutebook.operators.sieve import Sieve
from minutebook.prices import LIST_PRICES, Prices, with_cost
from minutebook.reports import standard
from minutebook.schemas import (
    BIGINT,
    BOOLEAN,
    DEFINITION_RUNNER_KEYS,
    DOUBLE,
    INT,
    TEXT,
    TIME,
    build_schema,
)
from minutebook.streaming.jobs import LiveJobs
from minutebook.workspace import cached, scratch_tables, written

BUDGETS_USD = (1, 10, 100, 1000, 10000)

_BUDGET_DAY_KEYS = ("repo", "month", "day")


class LiveMonthlyTrend(LiveJobs):
    """Incremental monthly trend report. Accumulates whole minutes, so cost is rounded only once."""

    def __init__(
        self, spark: SparkSession, base_dir: str, prices: Prices = LIST_PRICES
    ) -> None:
        super().__init__(spark, base_dir)
        self.prices = prices
        schema = build_schema(
            month=TEXT,
            os_category=TEXT,
            is_slim=BOOLEAN,
            job_runs=BIGINT,
            billed_min=BIGINT,
            est_cost_usd=DOUBLE,
        )
        self.trend = self.table("monthly_trend", schema, standard.TREND_KEYS)

    def follow(self, changes: DataFrame, batch_id: int) -> None:
        if self.trend.has_applied(batch_id):
            return
        weight = F.col("weight")
        deltas = standard.with_month(changes).select(
            *standard.TREND_KEYS,
            weight.alias("job_runs"),
            (weight * F.col("billed_min")).alias("billed_min"),
        )
        totals = (
            deltas.unionByName(self.trend.read().drop("est_cost_usd"))
            .groupBy(*standard.TREND_KEYS)
            .agg(
                F.sum("job_runs").alias("job_runs"),
                F.sum("billed_min").alias("billed_min"),
            )
            .filter(F.col("job_runs") > 0)
        )
        self.trend.replace(standard.with_estimated_cost(totals, self.prices), batch_id)

    def read(self) -> DataFrame:
        return self.trend.read()


class LiveSlimCandidates(LiveJobs):
    """Incremental report of slim runner candidates. A stored duration histogram keeps the medians
    exact, and only the groups affected by a batch are recomputed.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, prices: Prices = LIST_PRICES
    ) -> None:
        super().__init__(spark, base_dir)
        self.prices = prices
        key_fields = dict.fromkeys(DEFINITION_RUNNER_KEYS, TEXT)
        self.counts = self.table(
            "duration_counts",
            build_schema(**key_fields, duration_sec=INT, n=BIGINT),
            [*key_fields, "duration_sec"],
        )
        schema = build_schema(
            **key_fields,
            run_count=BIGINT,
            median_sec=INT,
            max_sec=INT,
            current_billed_min=BIGINT,
            current_cost=DOUBLE,
            slim_cost_same_time=DOUBLE,
        )
        self.candidates = self.table("slim_candidates", schema, DEFINITION_RUNNER_KEYS)

    def follow(self, changes: DataFrame, batch_id: int) -> None:
        if self.counts.has_applied(batch_id):
            return
        with scratch_tables(self.spark) as materialize:
            deltas = materialize(
                changes.filter(standard.is_migration_eligible()).select(
                    *self.counts.keys, "weight"
                )
            )
            self._recount(
                deltas,
                materialize(deltas.select(*DEFINITION_RUNNER_KEYS).distinct()),
                batch_id,
            )

    def _recount(
        self, deltas: DataFrame, affected_keys: DataFrame, batch_id: int
    ) -> None:
        histogram_keys, n = self.counts.keys, F.col("n")
        combined = self.counts.read(affected_keys).unionByName(
            deltas, allowMissingColumns=True
        )
        totals = combined.groupBy(*histogram_keys).agg(
            F.sum(F.coalesce(n, "weight")).alias("n"), F.sum("weight").alias("change")
        )
        with cached(totals) as counts:
            stats = stats_from_counts(counts.filter(n > 0), DEFINITION_RUNNER_KEYS)
            self.candidates.upsert(
                standard.candidates_from_stats(stats, self.prices), affected_keys
            )
            changed = counts.filter(F.col("change") != 0)
            self.counts.upsert(changed.filter(n > 0), changed.filter(n == 0), batch_id)

    def read(self) -> DataFrame:
        return self.candidates.read()


def budget_alerts(
    charges: DataFrame, budgets_usd: Sequence[int] = BUDGETS_USD
) -> DataFrame:
    """Return the job at which a repository's running ``cost`` in a ``month`` reaches each budget.

    Jobs are ordered by completion time, and one job may cross several thresholds. Daily totals
    identify the days on which a threshold could be crossed, so only those days' jobs are sorted.
    """
    dated_charges = charges.withColumn("day", utc_date("job_completed_at"))
    candidate_days = written(_candidate_alert_days(dated_charges, budgets_usd))
    prefiltered, _ = Sieve.of(candidate_days, _BUDGET_DAY_KEYS).split(dated_charges)
    with scratch_tables(charges.sparkSession) as materialize:
        # Materialize the input because ordering scans it twice, first to find the partition bounds.
        candidate_charges = materialize(
            lookup_join(prefiltered, candidate_days, _BUDGET_DAY_KEYS)
        )
        ordered_groups = partition_ordered_groups(
            candidate_charges, _BUDGET_DAY_KEYS, ["job_completed_at", "job_id"]
        )
    spend_before = F.col("carried_over") + F.col("spent_before")
    spend_after = spend_before + F.col("cost")
    budget_micros = F.col("budget_usd").cast("bigint") * MICROS_PER_USD
    return (
        ordered_groups.scan(spent_before=sum_before("cost"))
        .rows.withColumn("budget_usd", F.explode(F.lit(list(budgets_usd))))
        .filter((spend_before < budget_micros) & (budget_micros <= spend_after))
        .select(
            "repo",
            "month",
            "budget_usd",
            "job_id",
            F.col("job_completed_at").alias("reached_at"),
            micros_to_usd(spend_after).alias("spent_usd"),
        )
    )


def _candidate_alert_days(charges: DataFrame, budgets_usd: Sequence[int]) -> DataFrame:
    """Return days that could cross a budget, with prior month-to-date cost as ``carried_over``."""
    cost = F.col("cost")
    prior_spend = F.col("carried_over")
    lower_bound = prior_spend + F.col("total") - F.col("rise")
    upper_bound = prior_spend + F.col("rise")
    month_window = Window.partitionBy("repo", "month").orderBy("day")
    prior_days_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    thresholds = F.array(
        *[F.lit(budget * MICROS_PER_USD).cast("bigint") for budget in budgets_usd]
    )
    return (
        charges.groupBy(*_BUDGET_DAY_KEYS)
        .agg(
            F.sum(cost).alias("total"), F.sum(F.greatest(cost, F.lit(0))).alias("rise")
        )
        .withColumn(
            "carried_over", F.coalesce(F.sum("total").over(prior_days_window), F.lit(0))
        )
        .filter(
            F.exists(
                thresholds,
                lambda threshold: threshold.between(lower_bound, upper_bound),
            )
        )
        .select(*_BUDGET_DAY_KEYS, "carried_over")
    )


class LiveBudgetAlerts(LiveJobs):
    """Incremental ``budget_alerts`` over all jobs so far. A late-arriving job can change which jobs
    trigger a month's alerts, so each batch recomputes them for the affected repositories and months.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        prices: Prices = LIST_PRICES,
        budgets_usd: Sequence[int] = BUDGETS_USD,
    ) -> None:
        super().__init__(spark, base_dir)
        self.prices = prices
        self.budgets_usd = list(budgets_usd)
        self.charges = self.table(
            "charges",
            build_schema(
                repo=TEXT, month=TEXT, job_id=BIGINT, job_completed_at=TIME, cost=BIGINT
            ),
            ["month", "repo", "job_id"],
        )
        alert_schema = build_schema(
            repo=TEXT,
            month=TEXT,
            budget_usd=INT,
            job_id=BIGINT,
            reached_at=TIME,
            spent_usd=DOUBLE,
        )
        self.alerts = self.table(
            "budget_alerts", alert_schema, ["month", "repo", "budget_usd"]
        )

    def follow(self, changes: DataFrame, batch_id: int) -> None:
        # The charges table is written last, so the rows read from it never include this batch.
        if self.charges.has_applied(batch_id):
            return
        completed_jobs = standard.with_month(
            changes.filter(all_not_null("job_id", "job_completed_at"))
        )
        deltas = with_cost(completed_jobs, self.prices).select(
            *self.charges.schema.names, "weight"
        )
        with cached(deltas), scratch_tables(self.spark) as materialize:
            new_charges = deltas.filter(F.col("weight") > 0).drop("weight")
            retracted_keys = deltas.filter(F.col("weight") < 0).select(
                *self.charges.keys
            )
            affected_keys = materialize(deltas.select("month", "repo").distinct())
            existing = self.charges.read(affected_keys, prune_by="month")
            retained = materialize(
                existing.join(retracted_keys, retracted_keys.columns, "left_anti")
            )
            alerts = budget_alerts(retained.unionByName(new_charges), self.budgets_usd)
            stale_alert_keys = affected_keys.withColumn(
                "budget_usd", F.explode(F.lit(self.budgets_usd))
            )
            self.alerts.upsert(alerts, removing=stale_alert_keys)
            self.charges.upsert(new_charges, retracted_keys, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()
