"""Migration tracking: snapshot the slim runner candidates as a plan, then verify the outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.amounts import micros_to_usd
from minutebook.functions.runners import is_linux_job, succeeded
from minutebook.operators.jobs import build_jobs
from minutebook.operators.joins import lookup_join
from minutebook.periods import parse_datetime
from minutebook.prices import LIST_PRICES, Prices
from minutebook.reports.standard import slim_candidates
from minutebook.schemas import DEFINITION_KEYS, DEFINITION_RUNNER_KEYS
from minutebook.sources.tables import store_table


def store_plan(
    raw_df: DataFrame, path: str, cutoff: str, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Find slim candidates in the raw rows fetched before ``cutoff`` and write them to ``path``.

    Late-arriving records for a job never change the plan.
    """
    snapshot_df = raw_df.filter(F.col("fetched_at") < parse_datetime(cutoff))
    return store_table(slim_candidates(build_jobs(snapshot_df), prices), path)


def verify_plan(
    plan: DataFrame, jobs: DataFrame, cutoff: str, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Classify each planned job by its successful Linux runs started at or after ``cutoff``.

    ``state`` is ``unseen`` if there are no such runs, ``waiting`` if none ran on slim, ``moved`` if
    the latest ran on slim, and ``rolled_back`` otherwise. Also returns three costs per job: the
    baseline, the planned cost assuming unchanged durations, and the actual cost on slim.
    """
    is_slim = F.col("is_slim")
    post_cutoff_stats = (
        jobs.filter(
            is_linux_job()
            & succeeded()
            & (F.col("job_started_at") >= parse_datetime(cutoff))
        )
        .groupBy(*DEFINITION_KEYS)
        .agg(
            F.count("*").alias("later_runs"),
            F.count_if(is_slim).alias("slim_runs"),
            F.sum(F.when(is_slim, F.col("billed_min"))).alias("slim_billed_min"),
            F.max_by(is_slim, F.struct("job_started_at", "job_id")).alias("now_slim"),
        )
    )
    state = (
        F.when(F.col("later_runs") == 0, "unseen")
        .when(F.col("slim_runs") == 0, "waiting")
        .when(F.col("now_slim"), "moved")
        .otherwise("rolled_back")
    )

    def cost_per_job(minutes_col: str, run_count_col: str, rate: Column) -> Column:
        return micros_to_usd(
            F.try_divide(F.col(minutes_col) * rate, F.col(run_count_col))
        )

    outcomes_df = lookup_join(plan, post_cutoff_stats, DEFINITION_KEYS, "left").fillna(
        0, ["later_runs", "slim_runs"]
    )
    baseline_columns = "current_billed_min", "run_count"
    return outcomes_df.select(
        *DEFINITION_RUNNER_KEYS,
        "run_count",
        "later_runs",
        "slim_runs",
        state.alias("state"),
        cost_per_job(*baseline_columns, prices.standard_rate()).alias(
            "before_cost_per_job"
        ),
        cost_per_job(*baseline_columns, prices.slim_rate()).alias(
            "planned_cost_per_job"
        ),
        cost_per_job("slim_billed_min", "slim_runs", prices.slim_rate()).alias(
            "actual_cost_per_job"
        ),
    )
