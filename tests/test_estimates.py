"""Test that sketches and samples stay within their error bounds."""

import math
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from minutebook.queries import estimates as queries
from minutebook.queries import inputs
from minutebook.reports import estimates
from tests.support.compare import assert_rows, records, rows, run_reference_sql


def group_by_key(items: list[dict], key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def distinct(items: list[dict], *columns: str) -> int:
    values = {tuple(item[name] for name in columns) for item in items}
    return sum(None not in value for value in values)


def approx_counts(*counts: int):
    return pytest.approx(counts, rel=0.05, abs=2)


def month_of(row: dict) -> str:
    return f"{row['run_started_at']:%Y-%m}" if row["run_started_at"] else "undated"


def test_approx_distinct_counts_per_month(spark, data_dir):
    valid_rows = run_reference_sql("valid_rows", data_dir)
    rows_by_month = group_by_key(valid_rows, month_of) | {"all": valid_rows}
    columns = ("repo", "workflow_name", "job_name", "run_id", "job_id")
    assert {
        row[0]: row[1:] for row in rows(queries.approx_overview(spark, data_dir))
    } == {
        month: approx_counts(*[distinct(items, name) for name in columns])
        for month, items in rows_by_month.items()
    }


def test_approx_activity_over_28_day_rolling_window(spark, data_dir):
    dated_rows = [
        row
        for row in run_reference_sql("valid_rows", data_dir)
        if row["run_started_at"]
    ]
    rows_by_day = group_by_key(dated_rows, lambda row: row["run_started_at"].date())

    def get_expected_activity(day):
        window_rows = [
            row
            for lag in range(28)
            for row in rows_by_day.get(day - timedelta(lag), [])
        ]
        column_groups = (["repo"], ["repo", "branch"], ["run_id"])
        return approx_counts(
            *[distinct(window_rows, *columns) for columns in column_groups]
        )

    result = {
        row[0]: row[1:]
        for row in rows(queries.approx_rolling_activity(spark, data_dir))
    }
    assert result == {day: get_expected_activity(day) for day in rows_by_day}


def test_sketches_stay_small_and_accurate_for_a_million_runs(spark):
    runs_df = spark.range(1_000_000).select(
        (F.col("id") % 50_000).cast("string").alias("repo"),
        F.lit("main").alias("branch"),
        F.col("id").alias("run_id"),
        F.timestamp_seconds(F.lit(0)).alias("run_started_at"),
    )
    sketches_df = estimates.daily_activity_sketches(runs_df)
    assert all(len(sketch) < 17_000 for sketch in sketches_df.drop("day").first())
    activity_df = estimates.approx_rolling_activity(sketches_df.union(sketches_df))
    assert rows(activity_df.drop("day")) == [approx_counts(50_000, 50_000, 1_000_000)]


def test_quantiles_are_observed_durations_within_rank_error(spark, data_dir):
    jobs = run_reference_sql("priced_jobs", data_dir)
    timed_jobs = [
        job for job in jobs if job["month"] and job["duration_sec"] is not None
    ]
    groups = group_by_key(timed_jobs, lambda job: (job["runner_label"], job["month"]))
    result = rows(queries.approx_duration_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for label, month, count, *quantiles in result:
        durations = [job["duration_sec"] for job in groups[label, month]]
        assert count == len(durations) and set(quantiles) <= set(durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                sum(seconds < value for seconds in durations) / count
                <= probability + 0.005
            )
            assert (
                sum(seconds <= value for seconds in durations) / count
                >= probability - 0.005
            )


def test_weighted_ten_percent_sample_estimates_total_cost(spark, data_dir):
    jobs = [
        job
        for job in run_reference_sql("job_costs", data_dir)
        if job["run_id"] is not None
    ]
    sample = group_by_key(
        records(queries.sample_runs(spark, data_dir)), lambda run: run["repo"]
    )
    estimate = variance = 0.0
    for repo, repo_jobs in group_by_key(jobs, lambda job: job["repo"]).items():
        runs = group_by_key(repo_jobs, lambda job: job["run_id"])
        costs = {
            run_id: sum(job["cost_usd"] for job in items)
            for run_id, items in runs.items()
        }
        run_count = len(runs)
        sample_size = math.ceil(len(runs) / 10)
        assert (
            len({run["run_id"] for run in sample[repo]})
            == len(sample[repo])
            == sample_size
        )
        for run in sample[repo]:
            expected = (
                len(runs[run["run_id"]]),
                costs[run["run_id"]],
                run_count / sample_size,
            )
            assert (run["job_runs"], run["cost_usd"], run["weight"]) == pytest.approx(
                expected
            )
            estimate += run["weight"] * run["cost_usd"]
        if run_count > 1:
            variance += (
                run_count
                * (run_count - sample_size)
                / sample_size
                * statistics.variance(costs.values())
            )
    assert abs(estimate - sum(job["cost_usd"] for job in jobs)) <= 5 * math.sqrt(
        variance
    )


def test_sample_depends_on_seed_not_row_order(spark, sample_dir):
    jobs_df = inputs.jobs(spark, sample_dir)
    sampled_rows = rows(estimates.sample_runs(jobs_df))
    assert_rows(
        estimates.sample_runs(jobs_df.orderBy(F.desc("job_name"))), sampled_rows
    )
    assert set(rows(estimates.sample_runs(jobs_df, seed=1))) != set(sampled_rows)
