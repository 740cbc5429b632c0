"""Test standard report values and row order on a small job history that can be checked by hand."""

import pytest

from minutebook.prices import Prices, job_costs
from minutebook.reports import adhoc, standard
from tests.support.builders import DAY, SLIM, job, create_jobs_df
from tests.support.compare import assert_rows, rows

FEBRUARY = 30 * DAY


@pytest.fixture(scope="module")
def jobs(spark):
    first_job = job(20)
    job_records = [
        first_job,
        first_job | {"batch": "2025-01-01_2025-01-31"},
        job(41),
        job(46),
        job(130),
        job(50, SLIM, FEBRUARY),
        job(70, SLIM, FEBRUARY),
        job(600, "windows-latest", FEBRUARY, job_name="build", conclusion="failure"),
        job(61, "macos-14", FEBRUARY, job_name="build"),
        job(0, None, job_name="deploy", conclusion="skipped", run_started_at=None),
        job(900, "gpu-pool", FEBRUARY, job_name="train"),
    ]
    return create_jobs_df(spark, job_records)


def test_overview(jobs):
    assert rows(standard.overview(jobs)) == [(1, 1, 4, 10, 1918, 0.5, 37)]
    assert rows(standard.overview(jobs.limit(0))) == [(0, 0, 0, 0, None, None, None)]


def test_repo_summary_prices_slim_minutes_at_the_standard_rate(jobs):
    assert rows(standard.repo_summary(jobs)) == [("acme/api", 1, 6, 0.1, 9, 0.05)]


def test_runner_usage(jobs):
    assert rows(standard.runner_usage(jobs)) == [
        ("gpu-pool", "Other", False, 1, 15, 900.0, 900.0),
        ("windows-latest", "Windows", False, 1, 10, 600.0, 600.0),
        ("ubuntu-latest", "Linux", False, 4, 6, 59.3, 43.5),
        (SLIM, "Linux", True, 2, 3, 60.0, 60.0),
        ("macos-14", "macOS", False, 1, 2, 61.0, 61.0),
        (None, "Other", False, 1, 1, 0.0, 0.0),
    ]


def test_slim_candidates(jobs):
    assert rows(standard.slim_candidates(jobs)) == [
        ("acme/api", "ci.yml", "lint", "ubuntu-latest", 4, 44, 130, 6, 0.04, 0.01)
    ]


def test_slim_candidates_require_three_runs_and_unrounded_median_at_most_60s(spark):
    durations = {
        "too few": [10, 10],
        "just fits": [60, 60, 60],
        "half over": [1, 60, 61, 99],
        "one long run": [5, 5, 1000],
        "never timed": [None, None, None],
    }
    job_records = [
        job(sec, job_name=name) for name, runs in durations.items() for sec in runs
    ]
    actual = rows(
        standard.slim_candidates(create_jobs_df(spark, job_records)),
        "job_name",
        "max_sec",
    )
    assert actual == [("one long run", 1000), ("just fits", 60)]


def test_migration_comparison(jobs):
    assert rows(standard.migration_comparison(jobs)) == [
        ("acme/api", "lint", 4, 59.3, 44, 2, 60.0, 60, 36.4, 0.009, 0.003)
    ]


def test_monthly_trend(jobs):
    assert rows(standard.monthly_trend(jobs)) == [
        ("2025-01", "Linux", False, 4, 6, 0.04),
        ("2025-02", "Linux", True, 2, 3, 0.01),
        ("2025-02", "Other", False, 1, 15, 0.09),
        ("2025-02", "Windows", False, 1, 10, 0.10),
        ("2025-02", "macOS", False, 1, 2, 0.12),
    ]


def test_workflow_detail(jobs):
    assert rows(standard.workflow_detail(jobs)) == [
        ("lint", "ubuntu-latest", 4, 43.5),
        ("lint", SLIM, 2, 60.0),
        ("build", "macos-14", 1, 61.0),
        ("build", "windows-latest", 1, 600.0),
        ("deploy", None, 1, 0.0),
        ("train", "gpu-pool", 1, 900.0),
    ]


def test_failure_rates(jobs):
    assert rows(standard.failure_rates(jobs)) == []
    assert rows(standard.failure_rates(jobs, 2)) == [
        ("build", 2, 1, 50.0),
        ("lint", 6, 0, 0.0),
    ]


def test_custom_prices_apply_to_job_costs_and_adhoc_sql(jobs):
    prices = Prices(linux_slim="0.5", linux_standard=1, windows=2.25, macos="0.000001")
    assert_rows(
        job_costs(jobs, prices).select("os_category", "cost_per_min").distinct(),
        [
            ("Linux", 0.5),
            ("Linux", 1.0),
            ("Other", 1.0),
            ("Windows", 2.25),
            ("macOS", 0.000001),
        ],
    )
    assert_rows(
        adhoc.run_sql(
            jobs.filter("os_category <> 'macOS'"), adhoc.USAGE_BY_PRICE_SQL, prices
        ),
        [
            ("Linux", "standard", 1.0, 4, 6, 6.0),
            ("Linux", "slim", 0.5, 2, 3, 1.5),
            ("Windows", "standard", 2.25, 1, 10, 22.5),
            ("macOS", "standard", 0.000001, 0, 0, 0.0),
        ],
    )
