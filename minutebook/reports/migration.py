"""Reports on completed runner migrations: cutover dates, realized savings and regressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.amounts import sum_if, micros_to_usd
from minutebook.functions.clock import DAY, seconds_between, utc_month
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import failed_or_timed_out, is_linux_job, succeeded
from minutebook.operators.durations import duration_stats, pivot_stats
from minutebook.operators.histograms import histogram, mid_rank
from minutebook.operators.joins import salted_lookup_join
from minutebook.operators.ordered import (
    group_total,
    next_row,
    partition_ordered_groups,
    previous_row,
    count_before,
    sum_before,
)
from minutebook.prices import LIST_PRICES, Prices
from minutebook.schemas import DEFINITION_KEYS

# Omits the workflow file so that a job is still tracked when it moves between a repo's workflows.
_JOB_NAME_KEYS = ("repo", "job_name")


def runner_history(jobs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each job definition's runner label.

    ``valid_to`` is the start of the next period, or null for the current one. ``change_kind``
    records how a period began: ``first``, ``to_slim``, ``from_slim`` (a rollback) or ``other``.
    """
    order_cols = ("job_started_at", "job_id")
    started_jobs = jobs.filter(all_not_null(*order_cols, "runner_label"))
    ordered_jobs = partition_ordered_groups(
        started_jobs.select(*DEFINITION_KEYS, *order_cols, "runner_label", "is_slim"),
        DEFINITION_KEYS,
        order_cols,
    ).scan(
        before=previous_row("runner_label", "is_slim"),
        place=count_before(),
        total=group_total(F.lit(1)),
    )
    is_slim = F.col("is_slim")
    was_slim = F.col("before.is_slim")
    change_kind = (
        F.when(F.col("before").isNull(), "first")
        .when(is_slim & ~was_slim, "to_slim")
        .when(~is_slim & was_slim, "from_slim")
        .when(F.col("before.runner_label") != F.col("runner_label"), "other")
    )
    changes = ordered_jobs.rows.withColumn("change_kind", change_kind).filter(
        all_not_null("change_kind")
    )
    periods = partition_ordered_groups(
        changes.drop("before"), DEFINITION_KEYS, ["place"]
    ).scan(earlier=count_before(), next=next_row("job_started_at", "place"))
    return periods.rows.select(
        *DEFINITION_KEYS,
        (F.col("earlier") + 1).cast("int").alias("period_no"),
        "runner_label",
        F.col("job_started_at").alias("valid_from"),
        F.col("next.job_started_at").alias("valid_to"),
        (F.coalesce("next.place", "total") - F.col("place")).alias("job_runs"),
        "change_kind",
    )


def migration_cutover(
    jobs: DataFrame, prices: Prices = LIST_PRICES, days: int = 28
) -> DataFrame:
    """Compare each migrated job over the ``days`` before and after its first successful slim run.

    Equal windows around the cutover keep long-term drift out of the comparison. A job is
    ``rolled_back`` if it ran on a standard runner after its last slim run.
    """
    is_slim = F.col("is_slim")
    started_at = F.col("job_started_at")
    successful_jobs = jobs.filter(
        is_linux_job() & succeeded() & all_not_null("job_started_at", "duration_sec")
    )
    cutovers = (
        successful_jobs.groupBy(*DEFINITION_KEYS)
        .agg(
            F.min(F.when(is_slim, started_at)).alias("cutover_at"),
            (
                F.max(F.when(~is_slim, started_at)) > F.max(F.when(is_slim, started_at))
            ).alias("rolled_back"),
        )
        .filter(all_not_null("rolled_back"))
    )
    offset_sec = seconds_between("cutover_at", started_at)
    in_window = F.when(is_slim, offset_sec < days * DAY).otherwise(
        offset_sec.between(-days * DAY, -1)
    )
    cutover_keys = (*DEFINITION_KEYS, "cutover_at", "rolled_back")
    jobs_in_window = salted_lookup_join(
        successful_jobs, cutovers, DEFINITION_KEYS, "job_id"
    ).filter(in_window)
    stats = duration_stats(jobs_in_window, [*cutover_keys, "is_slim"])

    def build_metrics(period: str, rate: Column) -> list[Column]:
        runs = F.col(period)["job_runs"]
        return [
            runs.alias(f"{period}_runs"),
            F.col(period)["median_sec"].alias(f"{period}_median_sec"),
            (micros_to_usd(F.col(period)["billed_min"] * rate) / runs).alias(
                f"{period}_cost_per_job"
            ),
        ]

    return pivot_stats(stats, cutover_keys, "is_slim", "before", "after").select(
        *DEFINITION_KEYS,
        "cutover_at",
        *build_metrics("before", prices.standard_rate()),
        *build_metrics("after", prices.slim_rate()),
        "rolled_back",
    )


def migration_realized_savings(
    jobs: DataFrame, prices: Prices = LIST_PRICES
) -> DataFrame:
    """Compare the actual cost of slim jobs with a standard-runner baseline, per repo and month.

    A slim job's baseline is the mean cost of the same job's standard runs that started earlier.
    Jobs without a baseline are counted in ``slim_runs`` but excluded from both costs.
    """
    is_slim = F.col("is_slim")
    minutes = F.col("billed_min")
    usage_by_start = (
        jobs.filter(
            is_linux_job() & succeeded() & all_not_null("job_name", "run_started_at")
        )
        .groupBy(*_JOB_NAME_KEYS, "run_started_at")
        .agg(
            F.count_if(~is_slim).alias("std_runs"),
            sum_if(~is_slim, minutes).alias("std_minutes"),
            F.count_if(is_slim).alias("slim_runs"),
            sum_if(is_slim, minutes).alias("slim_minutes"),
        )
    )
    history = partition_ordered_groups(
        usage_by_start, _JOB_NAME_KEYS, ["run_started_at"]
    ).scan(
        earlier_runs=sum_before("std_runs"), earlier_minutes=sum_before("std_minutes")
    )
    has_baseline = F.col("earlier_runs") > 0
    avg_std_minutes = F.try_divide("earlier_minutes", "earlier_runs")
    baseline_cost = (
        sum_if(has_baseline, F.col("slim_runs") * avg_std_minutes)
        * prices.standard_rate()
    )
    actual_cost = sum_if(has_baseline, F.col("slim_minutes")) * prices.slim_rate()
    return (
        history.rows.filter(F.col("slim_runs") > 0)
        .groupBy("repo", utc_month("run_started_at").alias("month"))
        .agg(
            F.sum("slim_runs").alias("slim_runs"),
            sum_if(has_baseline, F.col("slim_runs")).alias("compared_runs"),
            micros_to_usd(baseline_cost).alias("baseline_cost_usd"),
            micros_to_usd(actual_cost).alias("slim_cost_usd"),
        )
    )


def migration_failure_shift(jobs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Test whether each job fails or times out more often on slim, using a two-proportion z-test.

    A ``z_score`` above about 2 indicates a significantly higher failure rate on slim. It is null
    if the job always or never failed.
    """
    is_slim = F.col("is_slim")
    is_failure = failed_or_timed_out()
    std_runs = F.col("std_runs")
    slim_runs = F.col("slim_runs")
    pooled_rate = (F.col("std_failed") + F.col("slim_failed")) / (std_runs + slim_runs)
    rate_diff = F.col("slim_failed") / slim_runs - F.col("std_failed") / std_runs
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / std_runs + 1 / slim_runs)
    )
    return (
        jobs.filter(
            is_linux_job() & all_not_null("job_name") & (succeeded() | is_failure)
        )
        .groupBy(*_JOB_NAME_KEYS)
        .agg(
            F.count_if(~is_slim).alias("std_runs"),
            F.count_if(~is_slim & is_failure).alias("std_failed"),
            F.count_if(is_slim).alias("slim_runs"),
            F.count_if(is_slim & is_failure).alias("slim_failed"),
        )
        .filter(F.least(std_runs, slim_runs) >= min_runs)
        .withColumn("z_score", F.try_divide(rate_diff, standard_error))
    )


def migration_rank_test(jobs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Test whether each job is slower on slim, using the Mann-Whitney U test with tie correction.

    ``prob_slower`` is the probability that a slim run takes longer than a standard one. U is
    computed from rank sums over the duration histogram, which avoids a pairwise self-join.
    """
    successful_jobs = jobs.filter(
        is_linux_job() & succeeded() & all_not_null("job_name", "duration_sec")
    )
    bins = histogram(
        successful_jobs,
        _JOB_NAME_KEYS,
        "duration_sec",
        F.count_if("is_slim").alias("on_slim"),
    )
    tie_count = F.col("n")
    slim_count = F.col("on_slim")
    rank_stats = bins.groupBy(*_JOB_NAME_KEYS).agg(
        F.sum(tie_count - slim_count).alias("std_runs"),
        F.sum(slim_count).alias("slim_runs"),
        F.sum(slim_count * mid_rank()).alias("slim_rank_sum"),
        F.sum(F.pow(tie_count, 3) - tie_count).alias("ties"),
        F.count("*").alias("durations"),
    )
    m = F.col("std_runs").cast("double")
    n = F.col("slim_runs").cast("double")
    u_stat = F.col("slim_rank_sum") - n * (n + 1) / 2
    variance = m * n / 12 * (m + n + 1 - F.col("ties") / ((m + n) * (m + n - 1)))
    return rank_stats.filter(F.least(m, n) >= min_runs).select(
        *_JOB_NAME_KEYS,
        "std_runs",
        "slim_runs",
        u_stat.alias("u_stat"),
        (u_stat / (m * n)).alias("prob_slower"),
        F.when(F.col("durations") > 1, (u_stat - m * n / 2) / F.sqrt(variance)).alias(
            "z_score"
        ),
    )
