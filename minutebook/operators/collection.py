"""Select the runs for a collection and join them with their jobs into flat rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.functions.clock import utc_date
from minutebook.functions.nulls import all_not_null
from minutebook.operators.deduplication import first_per_key
from minutebook.operators.joins import lookup_join, salted_lookup_join
from minutebook.periods import Period
from minutebook.schemas import FLAT_COLUMNS, RUN_KEYS

STATUS_OPTIONS = ("completed", "success", "failure")

# Columns of a flat row that come from the run; the others come from the job.
RUN_FIELDS = (
    "workflow_name",
    "workflow_file",
    "run_number",
    "event",
    "branch",
    "run_started_at",
)
LANDING_ORDER = ("page_id", "item_no")

# Tens of megabytes of repository names, broadcast to avoid shuffling the pages.
MAX_BROADCAST_REPOS = 1_000_000


def validate_status(status: str) -> None:
    """Raise ``ValueError`` unless ``status`` is one of ``STATUS_OPTIONS``."""
    if status not in STATUS_OPTIONS:
        raise ValueError(
            f"status must be one of {', '.join(STATUS_OPTIONS)}, got {status!r}"
        )


def filter_by_repos(pages: DataFrame, repos: DataFrame) -> DataFrame:
    """Filter pages to the listed repositories by exact name match. Apply this before parsing.

    A salted join is used only when the list is too large to broadcast. It needs a merge hint
    because Spark's size estimate ignores the rows replicated by salting and would broadcast them.
    """
    repo_names = repos.select("repo")
    if repo_names.count() <= MAX_BROADCAST_REPOS:
        return lookup_join(pages, F.broadcast(repo_names), ["repo"], "left_semi")
    return salted_lookup_join(
        pages, repo_names.hint("merge"), ["repo"], "page_id", "left_semi"
    )


def filter_by_period(runs: DataFrame, period: Period) -> DataFrame:
    """Return the run records created within ``period``. Midnight counts as the start of a day."""
    return runs.filter(
        utc_date("created_at").between(str(period.first), str(period.last))
    )


def filter_by_status(runs: DataFrame, status: str = "completed") -> DataFrame:
    """Return the run records whose status or conclusion is ``status``.

    The filter does not apply to jobs: the successful jobs of a failed run are still included.
    """
    validate_status(status)
    return runs.filter((F.col("status") == status) | (F.col("conclusion") == status))


def select_runs(
    runs: DataFrame, period: Period, status: str = "completed"
) -> DataFrame:
    """Filter run records by a collection's period and status, without deduplicating."""
    return filter_by_period(filter_by_status(runs, status), period)


def deduplicate_runs(runs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first ingested record of each run, per value of the ``within`` columns."""
    return first_per_key(
        runs.filter(all_not_null("run_id")), ["run_id", "repo", *within], LANDING_ORDER
    )


def join_runs(
    jobs: DataFrame, runs: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join job records to their runs, adding ``RUN_FIELDS`` and the run's ``extra_cols``."""
    return lookup_join(
        jobs.filter(all_not_null("run_id")),
        runs.select(*RUN_KEYS, *RUN_FIELDS, *extra_cols),
        RUN_KEYS,
    )


def flatten(runs: DataFrame, jobs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one flat row per job record with a matching run. Duplicate jobs are kept.

    ``within`` names columns of ``runs``, such as a batch, that group it into separate collections.
    """
    return join_runs(jobs, deduplicate_runs(runs, within), within).select(
        *FLAT_COLUMNS, *within
    )


def ingest_counts(repos: DataFrame, runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Count run records and flat rows per listed repository, plus a total with a null ``repo``.

    Repositories with no data get zero counts, which exposes misspelt names and failed fetches.
    """

    def with_counts(df: DataFrame, run_count: int, job_count: int) -> DataFrame:
        return df.select(
            "repo", F.lit(run_count).alias("runs"), F.lit(job_count).alias("jobs")
        )

    counts = (
        with_counts(repos, 0, 0)
        .unionByName(with_counts(runs, 1, 0))
        .unionByName(with_counts(rows, 0, 1))
    )
    return counts.rollup("repo").agg(
        F.sum("runs").alias("runs"), F.sum("jobs").alias("jobs")
    )
