"""Tests that a micro-batch scans the stored history once and handles edge-case rows correctly."""

import pytest
from pyspark.sql import functions as F

from minutebook.operators import sieve
from minutebook.schemas import INT, PAGES, TEXT, build_schema
from minutebook.sources import keyed_table
from minutebook.sources.repo_list import repo_list
from minutebook.streaming.collection import LiveCollection
from minutebook.streaming.reports import LiveBudgetAlerts, LiveSlimCandidates
from tests.support.builders import (
    DAY,
    frame,
    job,
    job_json,
    create_jobs_df,
    page_rows,
    create_raw_df,
    run_json,
)
from tests.support.compare import assert_rows
from tests.support.traffic import shuffle_traffic

JOB_COUNT = 1000


@pytest.fixture(autouse=True)
def as_if_large(settings, few_rows, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed_table, "SIEVE_FROM_BYTES", 0)


@pytest.mark.parametrize("words", [1, sieve.MAX_WORDS])
def test_partial_key_lookup_returns_latest_versions(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    schema = build_schema(team=INT, key=INT, value=TEXT)

    def create_df(teams, keys, value=""):
        records = [
            {"team": team, "key": key, "value": value} for team in teams for key in keys
        ]
        return frame(spark, records, schema)

    table = keyed_table.KeyedTable(spark, str(tmp_path), schema, ["team", "key"])
    table.replace(create_df([None, *range(50)], [None, 1], "old"))
    table.upsert(
        create_df([None, None, 2], [None], "new"),
        removing=create_df([None, 3], [None, 1]),
    )
    lookup_keys_df = create_df([None, 1, 1, 3, 99], [0]).select("team")
    expected = [(None, None, "new"), (1, None, "old"), (1, 1, "old")]
    assert_rows(table.read(lookup_keys_df, prune_by="team"), expected)
    assert table.read(lookup_keys_df.limit(0)).isEmpty()


def ingest_pages(
    stream: LiveCollection, batch_id: int, page_id: int, runs: list, jobs: list
) -> None:
    """Ingest one page of runs and one page of jobs as a single micro-batch."""
    bodies = ({"workflow_runs": runs}, {"jobs": jobs})
    page_dfs = [
        frame(stream.spark, page_rows([("acme/api", body)], page_id), PAGES)
        for body in bodies
    ]
    stream.update(stream.prepare(*page_dfs), batch_id)


def test_late_arriving_run_is_joined_to_jobs_in_one_scan(spark, tmp_path):
    stream = LiveCollection(spark, str(tmp_path), repo_list(spark, named=["acme/api"]))
    ingest_pages(stream, 0, 1, [], [job_json(n, n) for n in range(JOB_COUNT)])
    with shuffle_traffic(spark) as metrics:
        ingest_pages(stream, 1, 2, [run_json(500)], [])
    assert_rows(stream.read().select("job_id"), [(500,)])
    assert JOB_COUNT <= metrics["scanned"] < 2 * JOB_COUNT


def test_reingested_page_replaces_its_records(spark, tmp_path):
    stream = LiveCollection(spark, str(tmp_path), repo_list(spark, named=["acme/api"]))
    jobs = [job_json(7, 1), job_json(7, 1), job_json(None, 1), job_json(8, None)]
    ingest_pages(stream, 0, 5, [run_json(1, name="first"), run_json(None)], jobs)
    ingest_pages(stream, 1, 5, [run_json(1, name=None)], jobs[:1])
    ingest_pages(stream, 2, 6, [run_json(1, name="later")], [job_json(9, 1)])
    ingest_pages(stream, 3, 7, [], [])
    expected = [(7, None), (7, None), (None, None), (9, None)]
    assert_rows(stream.read().select("job_id", "workflow_name"), expected)


def insert_only_changes(spark, raw_rows: list[dict]):
    """Return the change records for a micro-batch that contains only new jobs."""
    return create_jobs_df(spark, raw_rows).withColumn("weight", F.lit(1))


def test_budget_alerts_do_not_rescan_charges_from_current_batch(spark, tmp_path):
    stream = LiveBudgetAlerts(spark, str(tmp_path))
    changes_df = insert_only_changes(
        spark, [job(job_id=n, start=n * DAY // 50) for n in range(JOB_COUNT)]
    )
    with shuffle_traffic(spark) as metrics:
        stream.follow(changes_df, 0)
    assert_rows(
        stream.read().select("budget_usd", "job_id", "spent_usd"), [(1, 166, 1.002)]
    )
    assert metrics["scanned"] < JOB_COUNT


def test_budget_alerts_count_each_completed_job_once(spark, tmp_path):
    stream = LiveBudgetAlerts(spark, str(tmp_path))
    first_batch = [job(300, "macos-14", job_id=job_id) for job_id in (1, 1, 2, None)]
    first_batch += [
        job(None, "macos-14", job_id=3),
        job(6000, "macos-14", run_started_at=None),
    ]
    second_batch = [job(360, "macos-14", job_id=job_id) for job_id in (2, 3, 3, None)]
    for batch_id, raw_rows in enumerate([first_batch, second_batch]):
        stream.update(stream.prepare(create_raw_df(spark, raw_rows)), batch_id)
    assert_rows(
        stream.read().select("budget_usd", "job_id", "spent_usd"), [(1, 3, 1.054)]
    )


def test_candidate_update_reads_durations_in_one_scan(spark, tmp_path):
    stream = LiveSlimCandidates(spark, str(tmp_path))
    history = [job(job_name=f"job {n}") for n in range(JOB_COUNT)]
    unnamed_jobs = [
        job(seconds, job_name=None, workflow_file=None) for seconds in (20, None, 30)
    ]
    stream.follow(insert_only_changes(spark, history + unnamed_jobs[:2]), 0)
    with shuffle_traffic(spark) as metrics:
        stream.follow(insert_only_changes(spark, unnamed_jobs[2:] * 2), 1)
    assert_rows(
        stream.read().select("job_name", "run_count", "median_sec"), [(None, 3, 25)]
    )
    assert JOB_COUNT <= metrics["scanned"] < 2 * JOB_COUNT
