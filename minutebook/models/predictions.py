"""Job-level predictions, each trained on the runs that started before a ``cutoff`` date (UTC).

The results include the actual outcomes alongside the predictions, so they double as a backtest.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.clock import MINUTE, utc_date
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import failed, is_linux_job, succeeded
from minutebook.models.backoff import Level, backoff_means
from minutebook.operators.durations import duration_stats
from minutebook.schemas import DEFINITION_KEYS, DEFINITION_RUNNER_KEYS
from minutebook.workspace import checkpoint

# Durations have low variance within a job, so one or two of its own runs are already informative.
# Failures are rare, so it takes dozens of runs to distinguish a failure rate from noise.
_DURATION_LEVELS = (
    Level(("task",), 1),
    Level(("repo", "job_name"), 0.3),
    Level(DEFINITION_RUNNER_KEYS, 1),
)
_FAILURE_LEVELS = (
    Level(("task",), 30),
    Level(("task", "event"), 30),
    Level(("repo", "job_name"), 30),
)
_SLOWDOWN_LEVELS = (Level(("length_band",), 5), Level(("task",), 5))


def _with_task_type(df: DataFrame) -> DataFrame:
    """Add ``task``, the task type taken from the first word of the job name (e.g. lint, build)."""
    return df.withColumn("task", F.lower(F.regexp_extract("job_name", r"\p{L}{2,}", 0)))


def _is_before_cutoff(cutoff: date) -> Column:
    return utc_date("run_started_at") < F.lit(cutoff)


def predict_job_duration(jobs: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_sec`` and ``actual_sec`` for each successful job on or after ``cutoff``.

    Durations are averaged in log space so that a hung job doesn't skew its definition's estimate.
    """
    successful_jobs = _with_task_type(
        jobs.filter(succeeded() & (F.col("duration_sec") > 0) & all_not_null("job_id"))
    )
    is_train = _is_before_cutoff(cutoff)
    predictions = backoff_means(
        successful_jobs.filter(is_train),
        F.log("duration_sec"),
        successful_jobs.filter(~is_train),
        _DURATION_LEVELS,
        math.log(MINUTE),
    )
    return predictions.select(
        "job_id",
        F.col("duration_sec").alias("actual_sec"),
        F.exp("estimate").alias("predicted_sec"),
    )


def predict_job_failure(jobs: DataFrame, cutoff: date) -> DataFrame:
    """Return ``fail_prob`` and ``failed`` for each passed or failed job on or after ``cutoff``."""
    labelled_jobs = _with_task_type(
        jobs.filter((succeeded() | failed()) & all_not_null("job_id"))
    )
    is_train = _is_before_cutoff(cutoff)
    predictions = backoff_means(
        labelled_jobs.filter(is_train),
        failed().cast("int"),
        labelled_jobs.filter(~is_train),
        _FAILURE_LEVELS,
        0.05,
    )
    return predictions.select(
        "job_id", failed().alias("failed"), F.col("estimate").alias("fail_prob")
    )


def predict_slim_duration(
    jobs: DataFrame, cutoff: date, min_runs: int = 3
) -> DataFrame:
    """Predict the median duration on the slim runner for each job not migrated by ``cutoff``.

    The slowdown is estimated by duration band and task from jobs that had run on both runners by
    then. Short jobs are dominated by set-up and barely slow down, while long ones are
    compute-bound. ``actual_slim_sec`` is populated for jobs that have since run on slim at least
    ``min_runs`` times.
    """
    successful_jobs = jobs.filter(
        is_linux_job() & succeeded() & (F.col("duration_sec") > 0)
    )
    is_train = _is_before_cutoff(cutoff)
    is_slim = F.col("is_slim")
    phase = (
        F.when(is_train & ~is_slim, "std")
        .when(is_train & is_slim, "slim")
        .when(~is_train & is_slim, "later")
    )
    jobs_with_phase = successful_jobs.withColumn("phase", phase).filter(
        all_not_null("phase")
    )
    stats = duration_stats(jobs_with_phase, [*DEFINITION_KEYS, "phase"])

    def median_sec(phase_name: str, required_runs: int) -> Column:
        is_eligible = (F.col("phase") == phase_name) & (
            F.col("job_runs") >= required_runs
        )
        return F.max(F.when(is_eligible, F.col("median_sec")))

    definitions = stats.groupBy(*DEFINITION_KEYS).agg(
        median_sec("std", min_runs).alias("std_median_sec"),
        median_sec("slim", 1).alias("slim_median_sec"),
        median_sec("later", min_runs).alias("actual_slim_sec"),
    )
    features_df = checkpoint(
        _with_task_type(definitions.filter(all_not_null("std_median_sec"))).withColumn(
            "length_band", F.floor(F.log(4.0, "std_median_sec"))
        )
    )
    is_migrated = all_not_null("slim_median_sec")
    log_slowdown = F.log(F.col("slim_median_sec") / F.col("std_median_sec"))
    predictions = backoff_means(
        features_df.filter(is_migrated),
        log_slowdown,
        features_df.filter(~is_migrated),
        _SLOWDOWN_LEVELS,
        default=0.0,
    )
    return predictions.select(
        *DEFINITION_KEYS,
        "std_median_sec",
        "actual_slim_sec",
        (F.col("std_median_sec") * F.exp("estimate")).alias("predicted_slim_sec"),
    )
