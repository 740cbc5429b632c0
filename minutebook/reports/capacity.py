"""Runner utilization and the CI service API quota needed for collection.

A job runs over the half-open interval [start, completion). Load is computed from those two events
alone, so processing cost is independent of job duration, even if a bad timestamp makes it decades.
Window partitions hold at most one row per second of a day or per hour of the history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.clock import DAY, HOUR, utc_date
from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import has_positive_duration
from minutebook.operators.expansion import explode_steps
from minutebook.schemas import ATTEMPT_KEYS
from minutebook.workspace import written


def _start_end_events(jobs: DataFrame, *keys: str) -> DataFrame:
    """Emit a start event (``change`` 1) and an end event (-1) per job, with epoch ``second``."""

    def build_event(timestamp_col: str, delta: int) -> Column:
        return F.struct(
            F.unix_seconds(timestamp_col).alias("second"), F.lit(delta).alias("change")
        )

    events = F.array(
        build_event("job_started_at", 1), build_event("job_completed_at", -1)
    )
    return jobs.filter(has_positive_duration()).select(*keys, F.inline(events))


def _forward_fill_slots(slots: DataFrame, *keys: str) -> DataFrame:
    """Add ``left``, the jobs still running after each ``slot``, as a cumulative sum of ``net``.

    Later slots with running jobs but no events are forward-filled and flagged as ``quiet``.
    """
    slots_to_fill = F.when(
        F.col("left") > 0, F.col("next") - F.col("slot") - 1
    ).otherwise(0)
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    window_cols = {
        "left": F.sum("net").over(slot_window),
        "next": F.lead("slot").over(slot_window),
    }
    filled = explode_steps(
        slots.withColumns(window_cols), [*keys, "slot"], "later", slots_to_fill
    )
    return filled.withColumns(
        {"slot": F.col("slot") + F.col("later"), "quiet": F.col("later") > 0}
    )


def peak_concurrency(jobs: DataFrame) -> DataFrame:
    """Return peak job concurrency and when it was first reached, per runner label and UTC day."""
    second = F.col("second")
    midnight = F.col("slot") * DAY
    day_keys = ("runner_label", "slot")
    daily_stats = (
        _start_end_events(jobs, "runner_label")
        .groupBy("runner_label", second)
        .agg(F.sum("change").alias("change"))
        .withColumn("slot", F.floor(second / DAY))
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy(*day_keys).orderBy(second))
        )
        .groupBy(*day_keys)
        .agg(
            F.sum("change").alias("net"),
            F.min(second).alias("first_event"),
            F.max("rise").alias("top_rise"),
            F.max_by(second, F.struct("rise", -second)).alias("top_second"),
        )
    )
    closing_count = F.col("left")
    is_filled = F.col("quiet")
    max_delta = F.col("top_rise")
    opening_count = closing_count - F.col("net")
    peaks_at_midnight = (max_delta <= 0) & (F.col("first_event") > midnight)
    peak = (
        F.when(is_filled, closing_count)
        .when(peaks_at_midnight, opening_count)
        .otherwise(opening_count + max_delta)
    )
    peak_second = F.when(is_filled | peaks_at_midnight, midnight).otherwise(
        F.col("top_second")
    )
    return (
        _forward_fill_slots(daily_stats, "runner_label")
        .select(
            "runner_label",
            F.date_from_unix_date(F.col("slot").cast("int")).alias("day"),
            peak.alias("peak_jobs"),
            F.timestamp_seconds(peak_second).alias("peak_at"),
        )
        .filter(F.col("peak_jobs") > 0)
    )


def hourly_runner_load(jobs: DataFrame) -> DataFrame:
    """Return active jobs, started jobs and busy seconds per runner group, OS and clock hour."""
    keys = ("runner_group", "os_category")
    second = F.col("second")
    is_start = F.col("change") > 0
    hour_start = F.col("slot") * HOUR
    unused_sec = F.when(is_start, second - hour_start).otherwise(
        hour_start + HOUR - second
    )
    hourly_stats = (
        _start_end_events(jobs, *keys)
        .withColumn(
            "slot", F.floor(F.when(is_start, second).otherwise(second - 1) / HOUR)
        )
        .groupBy(*keys, "slot")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(is_start).alias("started"),
            F.count_if(~is_start).alias("ended"),
            F.sum(unused_sec).alias("unused_sec"),
        )
    )

    def zero_if_filled(metric: str) -> Column:
        return F.when(F.col("quiet"), 0).otherwise(F.col(metric))

    active_jobs = F.col("left") + zero_if_filled("ended")
    return _forward_fill_slots(hourly_stats, *keys).select(
        *keys,
        F.timestamp_seconds(hour_start).alias("hour_start"),
        active_jobs.alias("active_jobs"),
        zero_if_filled("started").alias("started_jobs"),
        (active_jobs * HOUR - zero_if_filled("unused_sec")).alias("busy_sec"),
    )


def api_request_budget(
    jobs: DataFrame,
    repos: DataFrame,
    page_size: int = 100,
    requests_per_hour: int = 5000,
) -> DataFrame:
    """Return the API requests and hours of rate limit quota needed to fetch each UTC day's pages.

    Every listed repository needs a request for its runs, even on days with none, and every attempt
    needs requests for its job pages. The output spans the first to the last day on which a listed
    repository was active. Summing ``allowance_hours`` over a range gives the minimum backfill
    time; a daily value near 24 means that daily ingestion is about to fall behind.
    """

    def count_pages(record_count: Column) -> Column:
        return F.ceil(record_count / page_size)

    listed_repos = repos.select("repo").distinct()
    active_days = written(
        jobs.filter(all_not_null(*ATTEMPT_KEYS))
        .groupBy(*ATTEMPT_KEYS)
        .agg(count_pages(F.count("*")).alias("job_requests"))
        .groupBy("repo", utc_date("run_started_at").alias("day"))
        .agg(
            F.count("*").alias("attempts"), F.sum("job_requests").alias("job_requests")
        )
        .join(listed_repos, "repo", "left_semi")
        .groupBy("day")
        .agg(
            F.count("*").alias("active_repos"),
            F.sum("attempts").alias("attempts"),
            F.sum(count_pages(F.col("attempts")) - 1).alias("further_run_pages"),
            F.sum("job_requests").alias("job_requests"),
        )
    )
    date_range = active_days.selectExpr(
        "min(day) AS first", "datediff(max(day), min(day)) AS days"
    )
    day_offsets = explode_steps(date_range, [], "later", F.col("days"))
    repo_count = F.lit(listed_repos.count()).cast("bigint")
    run_requests = repo_count + F.col("further_run_pages")
    return (
        day_offsets.select(F.date_add("first", "later").alias("day"))
        .join(active_days, "day", "left")
        .fillna(0)
        .select(
            "day",
            repo_count.alias("listed_repos"),
            "active_repos",
            "attempts",
            run_requests.alias("run_requests"),
            "job_requests",
            ((run_requests + F.col("job_requests")) / requests_per_hour).alias(
                "allowance_hours"
            ),
        )
    )
