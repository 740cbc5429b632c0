"""Tests for slim runner migration planning and evaluation, using hand-calculated results."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from minutebook.plans import migrate
from minutebook.prices import Prices
from minutebook.reports import migration, slim_planning
from minutebook.reports.missing_software import extract_commands, slim_missing_software
from minutebook.schemas import JOB_DEFINITIONS, RUNNER_SOFTWARE
from tests.support import builders
from tests.support.builders import (
    DAY,
    BASE_TIMESTAMP,
    SLIM,
    at,
    job,
    create_jobs_df,
    moment,
)
from tests.support.compare import assert_rows, rows

pytestmark = pytest.mark.usefixtures("few_rows")

WORKFLOW_KEYS = ("repo", "workflow_file")


def test_slim_savings_plan(spark):
    max_durations = {
        "at limit": 900,
        "over": 901,
        "tie a": 30,
        None: 30,
        "back": 30,
        "moved": 901,
    }
    history = [
        job(sec, job_name=name)
        for name, max_sec in max_durations.items()
        for sec in (30, 30, max_sec)
    ]
    history += [job(30, SLIM, job_name="moved"), job(30, SLIM, -1, job_name="back")]
    history += [job(job_name=name) for name in ("tie a", None)]
    history += [job(30, SLIM, 9, job_name="tie a", conclusion="failure")]
    assert_rows(
        slim_planning.slim_savings_plan(create_jobs_df(spark, history)).drop(
            *WORKFLOW_KEYS, "runner_label"
        ),
        [
            ("at limit", 900, "ready", 0.068, 1),
            ("tie a", 30, "ready", 0.016, 2),
            (None, 30, "ready", 0.016, 2),
            ("back", 30, "ready", 0.012, 4),
            ("over", 901, "too_long", 0.0, None),
            ("moved", 901, "moved", 0.0, None),
        ],
    )


def test_slim_slowdown_scenarios(spark):
    history = [job(41), job(450, job_name="long")]
    history += [job(None), job(30, SLIM), job(conclusion="failure")]
    scenarios_df = slim_planning.slim_slowdown_scenarios(create_jobs_df(spark, history))
    assert_rows(
        scenarios_df.select(
            "job_name", "time_pct", "slim_billed_min", "over_limit", "pays"
        ),
        [
            ("lint", 100, 1, 0, True),
            ("lint", 150, 2, 0, True),
            ("lint", 200, 2, 0, True),
            ("lint", 300, 3, 0, False),
            ("lint", 400, 3, 0, False),
            ("long", 100, 8, 0, True),
            ("long", 150, 12, 0, True),
            ("long", 200, 15, 0, True),
            ("long", 300, 23, 1, False),
            ("long", 400, 30, 1, False),
        ],
    )


def test_slim_limit_risk(spark):
    durations = {
        "hit": [900, 0],
        "near": [720],
        "safe": [719],
        "one in twenty": [10] * 19 + [899],
        "one in nineteen": [10] * 18 + [899],
    }
    history = [
        job(sec, SLIM, job_name=name)
        for name, secs in durations.items()
        for sec in secs
    ]
    history += [job(2000, job_name="safe"), job(2000, "windows-slim", job_name="safe")]
    assert_rows(
        slim_planning.slim_limit_risk(create_jobs_df(spark, history)).drop(
            *WORKFLOW_KEYS
        ),
        [
            ("hit", 1, 900, 900, 1, "hit"),
            ("near", 1, 720, 720, 0, "near"),
            ("safe", 1, 719, 719, 0, "safe"),
            ("one in twenty", 20, 10, 899, 0, "safe"),
            ("one in nineteen", 19, 899, 899, 0, "near"),
        ],
    )


def test_slim_adoption(spark):
    history = [job(180), job(60, SLIM), job(30, "windows-slim"), job(start=31 * DAY)]
    history += [job(30, SLIM, 90 * DAY, job_name=name) for name in ("lint", None)]
    assert_rows(
        slim_planning.slim_adoption(create_jobs_df(spark, history)),
        [
            ("acme", "2025-01", 2, 1, 0.25, 1, 1),
            ("acme", "2025-02", 1, 0, 0.0, 0, 1),
            ("acme", "2025-04", 2, 2, 1.0, 1, 2),
        ],
    )


def test_runner_history(spark):
    standard = "ubuntu-latest"
    runner_starts = [
        (standard, 0),
        (None, 1),
        (standard, 2),
        (SLIM, 2),
        (standard, 4),
        ("macos-14", 5),
    ]
    jobs_df = create_jobs_df(
        spark, [job(30, label, start) for label, start in runner_starts]
    )
    assert_rows(
        migration.runner_history(jobs_df).drop(*WORKFLOW_KEYS, "job_name"),
        [
            (1, standard, moment(0), moment(2), 2, "first"),
            (2, SLIM, moment(2), moment(4), 1, "to_slim"),
            (3, standard, moment(4), moment(5), 1, "from_slim"),
            (4, "macos-14", moment(5), None, 1, "other"),
        ],
    )


def test_migration_cutover(spark):
    window_sec = 28 * DAY
    history = [
        job(999, start=-window_sec - 1),
        job(10, start=-window_sec),
        job(61, start=-1),
        job(999),
    ]
    history += [
        job(20, SLIM),
        job(25, SLIM, window_sec - 1),
        job(999, SLIM, window_sec),
        job(999, start=window_sec),
    ]
    history += [job(30, SLIM, job_name=name) for name in ("back", "born on slim")]
    history += [job(job_name="back", start=start) for start in (-1, 1)]
    assert_rows(
        migration.migration_cutover(create_jobs_df(spark, history)).drop(
            *WORKFLOW_KEYS
        ),
        [
            ("lint", moment(), 2, 35.5, 0.009, 2, 22.5, 0.002, False),
            ("back", moment(), 1, 30.0, 0.006, 1, 30.0, 0.002, True),
        ],
    )


def test_migration_realized_savings(spark):
    history = [job(60), job(60, SLIM), job(180, start=5, workflow_file="other.yml")]
    history += [
        job(120, SLIM, 5),
        job(60, SLIM, 6),
        job(30, SLIM, 31 * DAY, job_name="new"),
    ]
    assert_rows(
        migration.migration_realized_savings(create_jobs_df(spark, history)).drop(
            "repo"
        ),
        [("2025-01", 3, 2, 0.018, 0.006), ("2025-02", 1, 0, 0.0, 0.0)],
    )


def test_migration_failure_shift(spark):
    slim_results = {
        "worse": ["failure", "timed_out", "success"],
        "never fails": ["success"] * 3,
        "too few": ["failure", "success", "cancelled"],
    }
    history = [job(job_name=name) for name in slim_results for _ in range(3)]
    history += [
        job(30, SLIM, job_name=name, conclusion=result)
        for name in slim_results
        for result in slim_results[name]
    ]
    assert_rows(
        migration.migration_failure_shift(create_jobs_df(spark, history)).drop("repo"),
        [("worse", 3, 0, 3, 2, math.sqrt(3)), ("never fails", 3, 0, 3, 0, None)],
    )


def test_migration_rank_test(spark):
    samples = {
        "slower": ([1, 2, 3], [2, 4, 5]),
        "same": ([7] * 3, [7] * 3),
        "few": ([1] * 3, [2, 2]),
    }
    history = [job(sec, job_name=name) for name in samples for sec in samples[name][0]]
    history += [
        job(sec, SLIM, job_name=name) for name in samples for sec in samples[name][1]
    ]
    assert_rows(
        migration.migration_rank_test(create_jobs_df(spark, history)).drop("repo"),
        [
            ("slower", 3, 3, 7.5, 7.5 / 9, 3 / math.sqrt(5.1)),
            ("same", 3, 3, 4.5, 0.5, None),
        ],
    )


def test_verify_plan_reports_status_without_modifying_stored_plan(spark, tmp_path):
    cutoff = 2 * DAY
    late_fetch = {"fetched_at": BASE_TIMESTAMP + timedelta(days=2)}
    names = ("unseen", "waiting", "moved", "rolled_back", None)
    raw_rows = [
        job(seconds, job_name=name) for name in names for seconds in (30, 30, 240)
    ]
    raw_rows += [job(job_name="fetched at the cutoff", **late_fetch) for _ in range(3)]
    raw_rows += [
        job(999, job_id=raw_rows[0]["job_id"], conclusion="failure", **late_fetch)
    ]
    raw_rows += [job(30, SLIM, cutoff - 1, job_name="unseen", **late_fetch)]
    raw_rows += [
        job(start=cutoff, job_name=name, **late_fetch) for name in ("waiting", "moved")
    ]
    raw_rows += [
        job(180, SLIM, cutoff, job_name=name, **late_fetch) for name in names[2:]
    ]
    raw_rows += [job(start=cutoff + 1, job_name="rolled_back", **late_fetch)]

    prices = Prices(linux_slim=1, linux_standard=5)
    plan = migrate.store_plan(
        builders.create_raw_df(spark, raw_rows), f"{tmp_path}/plan", at(cutoff), prices
    )
    snapshot_before = builders.snapshot(tmp_path)
    verified_df = migrate.verify_plan(
        plan, create_jobs_df(spark, raw_rows), at(cutoff), prices
    )
    assert_rows(
        verified_df.drop(*WORKFLOW_KEYS, "runner_label"),
        [
            ("unseen", 3, 0, 0, "unseen", 10.0, 2.0, None),
            ("waiting", 3, 1, 0, "waiting", 10.0, 2.0, None),
            ("moved", 3, 2, 1, "moved", 10.0, 2.0, 3.0),
            ("rolled_back", 3, 2, 1, "rolled_back", 10.0, 2.0, 3.0),
            (None, 3, 1, 1, "moved", 10.0, 2.0, 3.0),
        ],
    )
    assert builders.snapshot(tmp_path) == snapshot_before


def test_extract_commands_ignores_arguments_and_comments(spark):
    # These scripts are synthetic examples.
    commands_by_script = {
        "mkdir out;\tbin/rake test&&./gradlew x|sort\r\n": [
            "mkdir",
            "rake",
            "gradlew",
            "sort",
        ],
        'A=1 B="x y" sudo -E go build': ["go"],
        "ls vendor/php # was: cd x && mvn verify\n# cargo test": ["ls"],
        "echo \"a; dotnet\" 'b | ruby' \\\n  java": ["echo"],
        "if psql -l; then V=$(php -v); fi": ["psql", "php", "fi"],
    }
    scripts_df = spark.createDataFrame(
        [(script,) for script in commands_by_script], "script string"
    )
    assert (
        dict(rows(scripts_df.select("script", extract_commands(F.col("script")))))
        == commands_by_script
    )


def test_missing_software_uses_latest_job_definition(spark):
    install_step = {"uses": "kit/get-go@v3"}
    build_step = {"run": "go build && npm test"}
    versions = [
        ("installed", 0, [install_step, build_step]),
        ("too late", 0, [build_step, install_step, {}]),
        ("browser", 0, [{"run": "firefox; go vet"}]),
        ("mended", 1, []),
        ("mended", 0, [build_step]),
        ("unread", 0, None),
    ]
    definitions = [
        (
            definition_id,
            "acme/api",
            "ci.yml",
            name,
            BASE_TIMESTAMP + timedelta(days=day),
            steps,
        )
        for definition_id, (name, day, steps) in enumerate(versions)
    ]
    software = [("go", "Go", False, "kit/get-go"), ("firefox", "Firefox", False, None)]
    names = {name for name, _, _ in versions} | {"unrecorded"}
    result_df = slim_missing_software(
        create_jobs_df(spark, [job(job_name=name) for name in names for _ in range(3)]),
        spark.createDataFrame(definitions, JOB_DEFINITIONS),
        spark.createDataFrame(
            [*software, ("npm", "Node.js", True, None)], RUNNER_SOFTWARE
        ),
    )
    assert_rows(
        result_df.select("job_name", "verdict", "software", "commands", "installers"),
        [
            ("installed", "ready", "", "", ""),
            ("too late", "add_installer", "Go", "go", "kit/get-go"),
            ("browser", "blocked", "Firefox,Go", "firefox,go", "kit/get-go"),
            ("mended", "ready", "", "", ""),
            ("unread", "unknown", "", "", ""),
            ("unrecorded", "unknown", "", "", ""),
        ],
    )
