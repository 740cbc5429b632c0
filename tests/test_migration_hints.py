"""Tests for the name-based heuristics: slim runner blockers and jobs renamed during migration."""

import re

from pyspark.sql import functions as F

from minutebook.queries import inputs, migration
from minutebook.reports.blockers import flag_slim_blockers
from minutebook.reports.renames import match_renamed_jobs
from minutebook.schemas import DEFINITION_KEYS, DEFINITION_RUNNER_KEYS
from minutebook.workspace import written
from tests.support.builders import DAY, SLIM, job, create_jobs_df, moment
from tests.support.compare import assert_rows, rows, run_reference_sql

RENAME_PAIR_KEYS = ("repo", "workflow_file", "std_job_name", "slim_job_name")


def test_blockers_match_whole_words_across_naming_styles(spark):
    expected = {
        ("ci.yml", "Playwright (chromium)"): (
            "likely",
            "browser",
            "chromium,playwright",
        ),
        ("ci.yml", "runGradleCheck_java17"): ("likely", "java", "gradle,java"),
        ("ci.yml", "go vet\nMySQL"): ("likely", "go,database", "go,mysql"),
        ("ci.yml", "build .NET"): ("likely", "dotnet", ".net"),
        ("android.yml", None): ("possible", "android", "android"),
        ("ci.yml", "JavaScript lint"): ("none", "", ""),
        ("ci.yml", "embargo trust GOOD"): ("none", "", ""),
        (None, "docker python node"): ("none", "", ""),
    }
    history = [
        job(workflow_file=file, job_name=name)
        for file, name in expected
        for _ in range(3)
    ]
    flagged_df = flag_slim_blockers(create_jobs_df(spark, history))
    assert_rows(
        flagged_df.select("workflow_file", "job_name", "risk", "needs", "evidence"),
        [(*key, *verdict) for key, verdict in expected.items()],
    )


def test_build_and_test_jobs_require_repository_runtime(spark):
    expected = {
        ("acme/jvm", "unit-test"): ("likely", "java", "test"),
        ("acme/jvm", "label"): ("none", "", ""),
        ("acme/jvm", "npm test"): ("none", "", ""),
        ("acme/other", "build"): ("possible", "runtime", "build"),
        ("acme/other", "unit-test (3.12)"): ("none", "", ""),
    }
    history = [
        job(repo=repo, job_name=name) for repo, name in expected for _ in range(3)
    ]
    history += [job(900, repo="acme/jvm", job_name="gradle e2e")]
    flagged_df = flag_slim_blockers(create_jobs_df(spark, history))
    assert_rows(
        flagged_df.select("repo", "job_name", "risk", "needs", "evidence"),
        [(*key, *verdict) for key, verdict in expected.items()],
    )


def test_blocker_report_covers_every_candidate(spark, awkward_dir):
    candidates = run_reference_sql("slim_candidates", awkward_dir)
    assert_rows(
        migration.flag_slim_blockers(spark, awkward_dir).select(
            *DEFINITION_RUNNER_KEYS
        ),
        [tuple(row[key] for key in DEFINITION_RUNNER_KEYS) for row in candidates],
    )


def test_renamed_jobs_are_matched_by_name_and_timing(spark):
    renames = [
        ("Type Check", "check_type", 0),
        ("docs (ubuntu-24.04)", "docs (ubuntu-slim)", 0),
        ("lint", "run-lint", 1),
        ("format", "format-v2", 1),
        ("yaml-lint", "run-yaml-lint", 1),
        ("spell check all", "spell check", 1),
        ("unit (shard 1/2)", "unit (shard 1/2) (light)", 1),
        ("unit (shard 2/2)", "unit (shard 2/2) (light)", 1),
        ("notify team", "notify chat", 2),
    ]
    unrelated = [("coverage", "gate"), ("target 14", "target 15"), (None, "label")]
    history = []
    for old_name, new_name, *_ in renames + unrelated:
        history += [job(20, job_name=old_name), job(30, SLIM, DAY, job_name=new_name)]
    # Jobs that overlap in time or belong to different workflows are not renames.
    history += [
        job(job_name="audit", start=DAY),
        job(30, SLIM, DAY, job_name="audit-v2"),
    ]
    history += [job(30, SLIM, DAY, job_name="coverage-v2", workflow_file="other.yml")]

    matched_df = match_renamed_jobs(create_jobs_df(spark, history))
    metrics = (moment(0), moment(DAY), 1, 20, 1, 30, 50.0)
    assert_rows(
        matched_df, [("acme/api", "ci.yml", *rename, *metrics) for rename in renames]
    )


def test_rename_matching_handles_matrix_values_fallbacks_and_word_substitutions(spark):
    variants = ["lint (c++)", "lint (c#)", "test (1, 2)", "test (2, 1)"]
    history = [job(job_name=name) for name in [*variants, "e2e (chrome)"]]
    history += [
        job(30, SLIM, DAY, job_name=f"{name} slim")
        for name in [*variants, "e2e (edge)"]
    ]
    # The best match for "check" is "check docs", but a more similar name takes priority.
    history += [job(job_name="check links"), job(job_name="check docs", start=5)]
    history += [job(30, SLIM, DAY, job_name=name) for name in ("docs-check", "check")]
    # A word substitution matches only if the time gap is short and the durations are similar.
    cases = {"near": (14 * DAY, 200), "late": (14 * DAY + 1, 200), "unlike": (DAY, 199)}
    for file, (gap_sec, seconds) in cases.items():
        history += [job(600, job_name="deploy production", workflow_file=file)]
        history += [
            job(seconds, SLIM, gap_sec, job_name="deploy live", workflow_file=file)
        ]

    assert_rows(
        match_renamed_jobs(create_jobs_df(spark, history)).select(
            *RENAME_PAIR_KEYS[1:]
        ),
        [
            *[("ci.yml", name, f"{name} slim") for name in variants],
            ("ci.yml", "check docs", "docs-check"),
            ("ci.yml", "check links", "check"),
            ("near", "deploy production", "deploy live"),
        ],
    )


def test_rename_matching_precision_and_recall_on_synthetic_renames(spark, large_dir):
    jobs_df = written(inputs.jobs(spark, large_dir).filter("os_category = 'Linux'"))
    started_at = F.col("run_started_at")
    is_slim = F.col("is_slim")
    is_fully_migrated = F.max(F.when(~is_slim, started_at)) < F.min(
        F.when(is_slim, started_at)
    )
    migrated_df = (
        jobs_df.groupBy(*DEFINITION_KEYS)
        .agg(is_fully_migrated.alias("moved"))
        .filter("moved")
        .dropna()
    )
    migrated_keys = set(rows(migrated_df, *DEFINITION_KEYS))

    new_name = F.when(is_slim, F.concat("job_name", F.lit(" [tiny]"))).otherwise(
        F.col("job_name")
    )
    matches = rows(match_renamed_jobs(jobs_df.withColumn("job_name", new_name)))
    recovered_keys = {
        row[:3] for row in matches if row[2] == re.sub(r" \[tiny\]$", "", row[3])
    }
    assert len(migrated_keys) > 100 and recovered_keys <= migrated_keys
    assert len(recovered_keys) >= 0.95 * len(migrated_keys)
    baseline_keys = {row[:3] for row in rows(match_renamed_jobs(jobs_df))}
    assert len(recovered_keys) >= 0.97 * len(
        {row[:3] for row in matches} - baseline_keys
    )
