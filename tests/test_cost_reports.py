"""Test cost reports against hand-computed results, covering ties, nulls and threshold values."""

from datetime import date
from decimal import Decimal

import pytest

from minutebook.prices import Prices
from minutebook.reports import cost, cost_trends, estimates, renames, savings, standard
from minutebook.schemas import PAGES, RUNNER_RATES
from minutebook.sources.pages import run_records
from tests.support.builders import (
    DAY,
    SLIM,
    at,
    frame,
    job,
    create_jobs_df,
    page_rows,
    run_json,
)
from tests.support.compare import assert_rows, rows

pytestmark = pytest.mark.usefixtures("few_rows")

LAST_OF_JANUARY = "2025-01-31T23:59:59Z"
FIRST_OF_FEBRUARY = "2025-02-01T00:00:00Z"


def test_cost_rollup(spark):
    history = [
        job(60, run_id=1),
        job(61, run_id=1, workflow_file=None),
        job(60, repo="acme/web/x", run_id=None),
        job(60, "macos-14", repo="solo", run_id=1),
    ]
    assert_rows(
        cost.cost_rollup(create_jobs_df(spark, history)),
        [
            ("workflow", "acme", "acme/api", "ci.yml", 1, 1, 1, 0.006),
            ("workflow", "acme", "acme/api", None, 1, 1, 2, 0.012),
            ("workflow", "acme", "acme/web/x", "ci.yml", 1, 0, 1, 0.006),
            ("workflow", "solo", "solo", "ci.yml", 1, 1, 1, 0.062),
            ("repo", "acme", "acme/api", None, 2, 1, 3, 0.018),
            ("repo", "acme", "acme/web/x", None, 1, 0, 1, 0.006),
            ("repo", "solo", "solo", None, 1, 1, 1, 0.062),
            ("owner", "acme", None, None, 3, 1, 4, 0.024),
            ("owner", "solo", None, None, 1, 1, 1, 0.062),
            ("total", None, None, None, 4, 1, 5, 0.086),
        ],
    )


def test_cost_by_trigger(spark):
    events = {"push": 60, "pull_request": 120, "Push": 180, None: 240}
    history = [
        job(events[name], event=name, run_started_at=LAST_OF_JANUARY) for name in events
    ]
    history += [
        job(event="schedule", run_started_at=FIRST_OF_FEBRUARY),
        job(run_started_at=None),
    ]
    assert_rows(
        cost.cost_by_trigger(create_jobs_df(spark, history)).drop("repo"),
        [
            ("2025-01", 0.006, 0.012, 0.0, 0.042, 0.06),
            ("2025-02", 0.0, 0.0, 0.006, 0.0, 0.006),
        ],
    )


def test_top_jobs_per_repo(spark):
    history = [job(job_name=name) for name in (None, "a", "B", "c")]
    history += [
        job(240, job_name="z"),
        job(workflow_file=None),
        job(workflow_file="a.yml"),
    ]
    top_jobs_df = cost.top_jobs_per_repo(create_jobs_df(spark, history))
    assert_rows(
        top_jobs_df.select("place", "job_name", "repo_share"),
        [(1, "z", 0.4), (2, "lint", 0.1), (3, "B", 0.1), (4, "a", 0.1), (5, "c", 0.1)],
    )


def test_cost_concentration(spark):
    minutes = {"a": 10, "b": 3, None: 3, "d": 2, "e": 2}
    jobs_df = create_jobs_df(
        spark, [job(60 * billed, job_name=name) for name, billed in minutes.items()]
    )
    assert_rows(
        cost.cost_concentration(jobs_df).drop("repo", "workflow_file"),
        [
            ("a", 0.06, 1, 0.5, True),
            ("b", 0.018, 2, 0.8, True),
            (None, 0.018, 2, 0.8, True),
            ("d", 0.012, 4, 1.0, False),
            ("e", 0.012, 4, 1.0, False),
        ],
    )


def test_rounding_overhead(spark):
    history = [job(seconds, run_id=None) for seconds in (25, 35, -5, None)]
    history += [
        job(1, SLIM, run_id=None),
        job(30, run_id=2),
        job(31, run_id=2),
        job(0, run_id=3),
    ]
    assert_rows(
        cost.rounding_overhead(create_jobs_df(spark, history)),
        [("acme/api", "ci.yml", 8, 122, 8, 358, 5, 3)],
    )


def test_wasted_spend(spark):
    history = [
        job(run_id=1),
        job(run_id=1, start=1),
        job(run_id=1, start=1, conclusion="failure"),
    ]
    history += [job(run_id=2, job_name=None, start=start) for start in (0, 9)]
    conclusions = ("timed_out", "cancelled", "skipped", None, "Success")
    history += [job(run_id=3, conclusion=conclusion) for conclusion in conclusions]
    counts = {
        "redone": 1,
        "useful": 3,
        "failed": 2,
        "cancelled": 1,
        "skipped": 1,
        "other": 2,
    }
    assert_rows(
        cost.wasted_spend(create_jobs_df(spark, history)).drop("repo"),
        [(category, n, 0.006 * n, n / 10) for category, n in counts.items()],
    )


def test_matrix_cost(spark):
    names = [
        "t (b)",
        "t (B) (x)",
        "t (c) x",
        "t(d)",
        "lone (a)",
        "lone (a)",
        " ()",
        " (z)",
        " (z)",
    ]
    assert_rows(
        cost.matrix_cost(
            create_jobs_df(spark, [job(job_name=name) for name in names])
        ).drop("repo"),
        [
            ("ci.yml", "t", 2, 2, 0.012, "B) (x", 0.006),
            ("ci.yml", "", 2, 3, 0.018, "z", 0.012),
        ],
    )


def test_billable_cost(spark):
    def build_page(repo: str, *private_flags: bool | None) -> tuple[str, dict]:
        workflow_runs = [
            run_json(1, repository={"private": private}) for private in private_flags
        ]
        return repo, {"workflow_runs": workflow_runs}

    pages = [build_page("opened", True, True, True), build_page("opened", False, None)]
    pages += [build_page("closed", False, True), build_page("Unseen", False)]
    runs_df = run_records(frame(spark, page_rows(pages), PAGES))
    jobs_df = create_jobs_df(
        spark, [job(repo=repo) for repo in ("opened", "closed", "unseen")]
    )
    assert_rows(
        cost.billable_cost(jobs_df, runs_df),
        [
            ("opened", "public", 1, 0.006, 0.0),
            ("closed", "private", 1, 0.006, 0.006),
            ("unseen", "unknown", 1, 0.006, 0.006),
        ],
    )


def test_daily_cost_trend(spark):
    # Each case is (first-day minutes, day offset, later-day minutes), priced at $0.01 per minute.
    cases = {
        "spike": (1, 28, 100),
        "too early": (1, 27, 100),
        "too small": (1, 28, 99),
        "just thrice": (2800, 28, 300),
        "over thrice": (2800, 28, 301),
        "long ago": (9000, 29, 100),
    }
    history = []
    for repo, (first_mins, offset, later_mins) in cases.items():
        history += [
            job(60 * first_mins, repo=repo),
            job(60 * later_mins, repo=repo, start=offset * DAY),
        ]
    trend_df = cost_trends.daily_cost_trend(
        create_jobs_df(spark, history), Prices(linux_standard="0.01")
    )
    actual = sorted(rows(trend_df))
    assert [row[0] for row in actual if row[-1]] == ["long ago", "over thrice", "spike"]
    offset = [row[1:-1] for row in actual if row[0] == "spike"]
    assert [offset[index] for index in (6, 7, 25, 26, -1)] == [
        (date(2025, 1, 12), 0, 0.0, 0.01, 0.01),
        (date(2025, 1, 13), 0, 0.0, 0.0, 0.01),
        (date(2025, 1, 31), 0, 0.0, 0.0, 0.01),
        (date(2025, 2, 1), 0, 0.0, 0.0, 0.0),
        (date(2025, 2, 3), 1, 1.0, 1.0, 1.0),
    ]


def test_monthly_cost_drivers(spark):
    history = [
        job(120, run_started_at=LAST_OF_JANUARY),
        job(run_started_at="2025-04-01T00:00:00Z"),
    ]
    history += [job(360, SLIM, run_started_at=FIRST_OF_FEBRUARY) for _ in range(2)]
    assert_rows(
        cost_trends.monthly_cost_drivers(create_jobs_df(spark, history)).drop("repo"),
        [
            ("2025-01", 0.012, 0.0, None, None, None),
            ("2025-02", 0.024, 0.012, 2.0, 3.0, 1 / 3),
            ("2025-04", 0.006, 0.0, None, None, None),
        ],
    )


def test_reprice_history(spark):
    rate_rows = [
        (2, "Linux", "standard", date(2025, 1, 7), Decimal(2)),
        (1, "Linux", "standard", date(2025, 1, 7), Decimal(1)),
        (3, "Linux", "slim", date(2025, 1, 8), Decimal(30)),
        (4, "Windows", "slim", date(2025, 1, 1), Decimal(400)),
    ]
    rates_df = spark.createDataFrame(rate_rows, RUNNER_RATES)
    midnight = 15 * 3600
    history = [
        job(start=midnight - 1),
        job(start=midnight),
        job(30, "windows-slim", DAY),
    ]
    history += [job(30, SLIM, DAY), job(30, SLIM, 2 * DAY)]
    assert_rows(
        cost_trends.reprice_history(create_jobs_df(spark, history), rates_df).drop(
            "month"
        ),
        [
            ("Linux", False, 2, 1, 0.012, 2.0),
            ("Linux", True, 2, 0, 0.004, 32.0),
            ("Windows", True, 1, 0, 0.01, 2.0),
        ],
    )


def test_workflow_lineage(spark):
    workflows = [
        ("c", "One"),
        ("b", "One"),
        ("b", "Two"),
        ("B", "Two"),
        ("d", None),
        ("e", None),
    ]
    history = [
        job(workflow_file=file, workflow_name=name)
        for file, name in [*workflows, (None, "One")]
    ]
    history += [job(repo="other", workflow_file="A", workflow_name="One")]
    assert_rows(
        renames.workflow_lineage(create_jobs_df(spark, history)).drop("repo"),
        [
            ("B", "B", 3, 0.006, 0.024),
            ("b", "B", 3, 0.012, 0.024),
            ("c", "B", 3, 0.006, 0.024),
        ]
        + [(file, file, 1, 0.006, 0.006) for file in "deA"],
    )


def test_suggest_timeouts(spark):
    history = [job(120) for _ in range(18)] + [job(360), job(361)]
    history += [job(21_600, conclusion="cancelled"), job(420, conclusion=None)]
    history += [job(600, SLIM, job_name="on slim") for _ in range(20)]
    history += [job(9000, job_name="long") for _ in range(20)]
    history += [job(5, job_name=name) for name in ["quick"] * 20 + ["rare"] * 19]
    timeouts_df = savings.suggest_timeouts(create_jobs_df(spark, history))
    assert_rows(
        timeouts_df.drop("repo", "workflow_file", "runner_label"),
        [
            ("lint", 6, 20, 3, 1, 355 * 0.006, 0.006),
            ("on slim", 15, 20, 0, 0, 0.0, 0.0),
            ("long", 360, 20, 0, 0, 0.0, 0.0),
            ("quick", 5, 20, 0, 0, 0.0, 0.0),
        ],
    )


def test_idle_scheduled_runs(spark):
    history = [
        job(60 * (day + 1), event="schedule", start=day * DAY) for day in range(4)
    ]
    history += [
        job(start=DAY + 5, workflow_file="other.yml"),
        job(start=2 * DAY + 5, branch="dev"),
    ]
    assert_rows(
        savings.idle_scheduled_runs(create_jobs_df(spark, history)),
        [("acme/api", "ci.yml", 4, 2, 0.06, 0.036)],
    )


def test_heavy_job_names(spark):
    history = [
        job(60 * 981),
        job(60 * 9, job_name="under"),
        job(60 * 5000, job_name=None),
    ]
    history += [job(60 * 5, job_name="pooled", repo=repo) for repo in "ab"]
    assert_rows(
        estimates.heavy_job_names(create_jobs_df(spark, history)),
        [("lint", 981, 1000), ("pooled", 10, 1000)],
    )


def test_search_jobs(spark):
    history = [job(job_name=name) for name in ("a\nlint\nb", "Lint", None, "lin t")]
    history += [
        job(job_id=1),
        job(job_id=1, job_name="renamed", job_completed_at=at(99)),
    ]
    matches_df = standard.search_jobs(create_jobs_df(spark, history), "%lint%")
    assert rows(matches_df, "job_name") == [("a\nlint\nb",)]
