"""Tests for the run, reliability and data quality reports, using hand-calculated results."""

from datetime import date

import pytest

from minutebook.reports import capacity, quality, reliability, runs
from minutebook.schemas import DEFINITION_KEYS, PAGES
from minutebook.sources.pages import job_records, run_records
from minutebook.sources.repo_list import repo_list
from tests.support import builders
from tests.support.builders import (
    DAY,
    SLIM,
    at,
    job,
    job_json,
    create_jobs_df,
    moment,
    run_json,
)
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("few_rows")


def test_run_summary(spark):
    attempts = [["timed_out", "cancelled"], ["cancelled", "success"], ["skipped"]]
    attempts += [["failure", None]]
    history = [
        job(60 + extra_sec, run_id=1, start=100 * attempt_index, conclusion=conclusion)
        for attempt_index, conclusions in enumerate(attempts)
        for extra_sec, conclusion in enumerate(conclusions)
    ]
    history += [job(None, run_id=2), job(-5, run_id=3), job(run_id=None)]
    assert_rows(
        runs.run_summary(create_jobs_df(spark, history)).drop("repo"),
        [
            (1, moment(0), 1, 2, 3, 0.018, 61, "failure"),
            (1, moment(100), 2, 2, 3, 0.018, 61, "cancelled"),
            (1, moment(200), 3, 1, 1, 0.006, 60, "success"),
            (1, moment(300), 4, 2, 3, 0.018, 61, "unfinished"),
            (2, moment(0), 1, 1, 1, 0.006, None, "success"),
            (3, moment(0), 1, 1, 1, 0.006, -5, "success"),
        ],
    )


def test_start_delay_percentiles(spark):
    def create_delayed_job(
        run_id: int, delay: int, seconds: int = 30, label: str | None = None
    ) -> dict:
        return job(seconds, label, run_id=run_id, job_started_at=at(delay))

    history = [
        create_delayed_job(1, -9),
        create_delayed_job(2, 10),
        create_delayed_job(2, 10, label=SLIM),
    ]
    history += [
        create_delayed_job(3, 110),
        create_delayed_job(3, 1, 0),
        job(30, None, start=-9 * 3600 - 1),
    ]
    assert_rows(
        runs.start_delay_percentiles(create_jobs_df(spark, history)),
        [
            (None, date(2025, 1, 6), 3, 10.0, 90.0, 108.0, 110),
            (None, date(2024, 12, 30), 1, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_superseded_runs(spark):
    def create_pr_job(
        run_id: int, run_start: int, start: int, end: int, **overrides
    ) -> dict:
        run_fields = {
            "run_id": run_id,
            "run_started_at": at(run_start),
            "event": "pull_request",
        }
        return job(end - start, start=start, **run_fields | overrides)

    history = [
        create_pr_job(1, 0, 0, 100),
        create_pr_job(1, 0, 0, 101),
        create_pr_job(1, 0, 150, 170),
    ]
    history += [create_pr_job(2, 0, 0, 100), create_pr_job(3, 100, 100, 900)]
    history += [
        create_pr_job(4, 50, 50, 60, branch="other"),
        create_pr_job(5, 200, 200, 210, event="push"),
    ]
    assert_rows(
        runs.superseded_runs(create_jobs_df(spark, history)),
        [("acme/api", "ci.yml", "main", 1, moment(0), moment(100), 2, 21)],
    )


def test_api_request_budget(spark):
    history = [job(run_id=run_id) for run_id in (1, 1, 1, 2, 2, 3)]
    history += [
        job(repo="acme/web", start=2 * DAY),
        job(repo="not/listed", start=9 * DAY),
    ]
    repos = repo_list(spark, named=["acme/api", "acme/web", "acme/idle"])
    jobs_df = create_jobs_df(spark, history)
    assert_rows(
        capacity.api_request_budget(jobs_df, repos, page_size=2, requests_per_hour=4),
        [
            (date(2025, 1, 6), 3, 1, 3, 4, 4, 2.0),
            (date(2025, 1, 7), 3, 0, 0, 3, 0, 0.75),
            (date(2025, 1, 8), 3, 1, 1, 3, 1, 1.0),
        ],
    )


def test_flaky_jobs(spark):
    failures = [(1, 0), (1, 1), (1, 9), (2, 5), (3, 0)]
    history = [
        job(run_id=run_id, start=start, conclusion="failure")
        for run_id, start in failures
    ]
    history += [job(run_id=run_id, start=5) for run_id in (1, 2, 4)]
    history += [
        job(run_id=3, start=5, job_name="other"),
        job(run_id=5, conclusion="timed_out"),
    ]
    assert_rows(
        reliability.flaky_jobs(create_jobs_df(spark, history)),
        [("acme/api", "ci.yml", "lint", 4, 3, 1, 0.25, 0.012)],
    )


def test_failure_streaks(spark):
    results = [
        ("failure", 0),
        ("cancelled", 1),
        ("failure", 2),
        ("success", 5),
        ("failure", 5),
    ]
    history = [
        job(0, job_id=n, conclusion=result, start=start)
        for n, (result, start) in enumerate(results)
    ]
    history += [job(0, start=1, branch="Main")]
    assert_rows(
        reliability.failure_streaks(create_jobs_df(spark, history)).drop(
            *DEFINITION_KEYS
        ),
        [(0, moment(0), 2, 0.012, moment(5), 5), (4, moment(5), 1, 0.006, None, None)],
    )


def test_duration_outliers(spark):
    durations = {
        "steady": [100] * 8 + [160, 161],
        "varied": [80] * 4 + [100] * 2 + [120] * 2 + [220, 221],
        "too few": [100] * 8 + [0, 9999],
    }
    history = [
        job(sec, job_name=name) for name, secs in durations.items() for sec in secs
    ]
    outliers_df = reliability.duration_outliers(create_jobs_df(spark, history))
    assert_rows(
        outliers_df.select(
            "job_name", "duration_sec", "cost_usd", "median_sec", "mad_sec"
        ),
        [("steady", 161, 0.018, 100.0, 0.0), ("varied", 221, 0.024, 100.0, 20.0)],
    )


def test_duration_shifts(spark):
    durations = {
        "slower": [100] * 12 + [125] * 10,
        "barely": [100] * 10 + [124] * 10,
        "tie": [300] * 10 + [200] + [100] * 10,
        "too few": [100] * 10 + [900] * 9,
    }
    history = [
        job(seconds, job_name=name, start=start)
        for name in durations
        for start, seconds in enumerate(durations[name])
    ]
    shifts_df = reliability.duration_shifts(create_jobs_df(spark, history))
    assert_rows(
        shifts_df.drop("repo", "workflow_file", "runner_label"),
        [
            ("slower", moment(12), 12, 100.0, 10, 125.0),
            ("tie", moment(10), 10, 300.0, 11, 100.0),
        ],
    )


def test_conflicting_job_copies(spark):
    raw_rows = [
        job(job_id=1),
        job(job_id=1),
        job(31, job_id=1, branch=None, batch="later"),
    ]
    raw_rows += [job(job_id=2, event=""), job(job_id=2, event=None, batch="later")]
    raw_rows += [
        job(job_id=3),
        job(job_id=3, repo=None),
        job(1, job_id=None),
        job(2, job_id=None),
    ]
    assert_rows(
        quality.conflicting_job_copies(builders.create_raw_df(spark, raw_rows)),
        [(1, 3, 2, 2, "branch,job_completed_at,duration_sec")],
    )


def test_missing_run_numbers(spark):
    history = [
        job(run_number=number, start=start)
        for number, start in [(1, 0), (2, 7), (2, 5), (4, 9)]
    ]
    history += [job(run_number=2**31 - 1, run_started_at=None)]
    history += [job(run_number=3, workflow_file="other.yml")]
    assert_rows(
        quality.missing_run_numbers(create_jobs_df(spark, history)).drop(
            "repo", "workflow_file"
        ),
        [(3, 3, 1, moment(5), moment(9)), (5, 2**31 - 2, 2**31 - 6, moment(9), None)],
    )


def test_incomplete_runs(spark):
    def create_pages_df(*bodies: dict):
        return builders.frame(
            spark, builders.page_rows(("acme/api", b) for b in bodies), PAGES
        )

    def create_response(run_id: int, total_count: int, *job_ids: int | None) -> dict:
        return {
            "total_count": total_count,
            "jobs": [job_json(job_id, run_id) for job_id in job_ids],
        }

    runs_response = {
        "workflow_runs": [*map(run_json, (1, 2, 3)), run_json(4, status="queued")]
    }
    job_pages_df = create_pages_df(
        create_response(1, 2, 10),
        create_response(1, 2, 11),
        create_response(2, 2, 20, 20, None),
        create_response(5, 9, 50),
    )
    assert_rows(
        quality.incomplete_runs(
            run_records(create_pages_df(runs_response)), job_records(job_pages_df)
        ).drop("repo"),
        [(2, "short", 1, 2), (3, "no_jobs", 0, None), (5, "no_run", 1, 9)],
    )
