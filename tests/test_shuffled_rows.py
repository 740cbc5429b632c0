"""Tests that rows without duplicates are written and read without repeated shuffles."""

import random

import pytest
from pyspark.sql import functions as F

from minutebook.operators import jobs, sieve
from minutebook.plans import load
from minutebook.reports.quality import conflicting_job_copies
from minutebook.schemas import INT, TEXT, build_schema
from minutebook.sources import keyed_table
from minutebook.streaming.jobs import LiveJobs
from minutebook.streaming.reports import (
    LiveMonthlyTrend,
    LiveSlimCandidates,
    budget_alerts,
)
from minutebook.workspace import written
from tests.support.builders import frame, job, create_raw_df
from tests.support.compare import assert_rows, rows
from tests.support.traffic import shuffle_traffic

JOB_COUNT, ROW_BYTES = 1000, 2000
HISTORY_BYTES = JOB_COUNT * ROW_BYTES


@pytest.fixture(autouse=True)
def as_if_large(settings, few_rows, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed_table, "CLUSTER_FROM_BYTES", 0)
    monkeypatch.setattr(keyed_table, "SIEVE_FROM_BYTES", 0)
    monkeypatch.setattr(load, "SORTED_LOAD_FROM_BYTES", 0)


def incompressible_jobs(column: str = "branch") -> list[dict]:
    """Return jobs with incompressible random text in `column`, so shuffles show up in metrics."""
    random_bytes = random.Random(0).randbytes
    return [
        job(job_id=n, **{column: random_bytes(ROW_BYTES // 2).hex()})
        for n in range(JOB_COUNT)
    ]


def test_load_and_upsert_shuffle_history_once(spark, tmp_path):
    updates_df = jobs.valid_rows(
        create_raw_df(spark, [job(40, job_id=5), job(job_id=None)])
    )
    with shuffle_traffic(spark) as metrics:
        load.load_jobs(create_raw_df(spark, incompressible_jobs()), str(tmp_path))
        merged_rows = load.upsert_jobs(updates_df, str(tmp_path)).collect()
    expected = dict.fromkeys(range(JOB_COUNT), "kept") | {
        5: "updated",
        None: "inserted",
    }
    assert len(merged_rows) == len(expected)
    assert {row["job_id"]: row["outcome"] for row in merged_rows} == expected
    assert 0.5 * HISTORY_BYTES < metrics["bytes"] < 1.5 * HISTORY_BYTES


def test_sorted_load_deduplication_matches_build_jobs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "MANY_COPIES", 5)
    ids = [None] * 9 + [7] * 9 + [3, 3, 9, 1]
    raw_df = create_raw_df(
        spark, [job(seconds, job_id=job_id) for seconds, job_id in enumerate(ids)]
    )
    assert_rows(load.load_jobs(raw_df, str(tmp_path)), rows(jobs.build_jobs(raw_df)))


@pytest.mark.parametrize("words", [1, sieve.MAX_WORDS])
def test_table_reads_are_unaffected_by_bloom_filter_saturation(
    spark, tmp_path, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    schema = build_schema(key=INT, value=TEXT)

    def create_df(keys, value=""):
        return frame(spark, [{"key": key, "value": value} for key in keys], schema)

    table = keyed_table.KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.replace(create_df([None, *range(200)], "old"))
    table.upsert(
        create_df([None, *range(150, 250)], "new"), removing=create_df([0, 150, 999])
    )
    expected = dict.fromkeys(range(1, 150), "old") | dict.fromkeys(
        [None, *range(150, 250)], "new"
    )
    assert_rows(table.read(), expected.items())
    lookup_keys_df = create_df([None, 0, 1, 249, 999]).selectExpr("bigint(key) AS key")
    assert_rows(
        table.read(lookup_keys_df, prune_by="key"),
        [(None, "new"), (1, "old"), (249, "new")],
    )


def measure_increments(spark, stream, history: list[dict]):
    """Run two micro-batches with interleaved IDs and one update; return rows and shuffle metrics."""
    with shuffle_traffic(spark) as metrics:
        for batch_id, raw_rows in enumerate(
            [history[::2], [*history[1::2], job(90, job_id=4)]]
        ):
            stream.update(stream.prepare(create_raw_df(spark, raw_rows)), batch_id)
        result = stream.read().collect()
    return result, metrics


def test_stream_shuffles_only_duplicated_jobs(spark, tmp_path):
    result, metrics = measure_increments(
        spark, LiveJobs(spark, str(tmp_path)), incompressible_jobs()
    )
    expected = dict.fromkeys(range(JOB_COUNT), 30) | {4: 90}
    assert sorted((row["job_id"], row["duration_sec"]) for row in result) == [
        *expected.items()
    ]
    assert metrics["bytes"] < HISTORY_BYTES / 4


def test_budget_alerts_sort_only_days_that_reach_a_threshold(spark):
    charges_df = spark.range(2800).selectExpr(
        "'acme/api' AS repo",
        "'1970-01' AS month",
        "id AS job_id",
        "timestamp_seconds(864 * id) AS job_completed_at",
        "10000L AS cost",
    )
    with shuffle_traffic(spark) as metrics:
        alerts_df = budget_alerts(charges_df).select(
            "budget_usd", "job_id", "spent_usd"
        )
        assert_rows(alerts_df, [(1, 99, 1.0), (10, 999, 10.0)])
    assert metrics["rows"] < 1400


def test_conflict_detection_does_not_shuffle_unique_jobs(spark):
    raw_df = create_raw_df(
        spark, [*incompressible_jobs(), job(job_id=4, batch="later")]
    )
    with shuffle_traffic(spark) as metrics:
        assert rows(conflicting_job_copies(raw_df)) == [(4, 2, 2, 2, "branch")]
    assert metrics["bytes"] < HISTORY_BYTES / 4


def test_candidate_changes_are_evaluated_once(spark, tmp_path):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda _: evaluation_count.add(1) or 1, "int")
    stream = LiveSlimCandidates(spark, str(tmp_path))
    for batch_id in range(2):
        batch_df = jobs.build_jobs(create_raw_df(spark, [job(), job()]))
        changes_df = batch_df.filter(counting_udf("billed_min") > 0).withColumn(
            "weight", F.lit(1)
        )
        stream.follow(changes_df, batch_id)
    assert rows(stream.read(), "job_name", "run_count") == [("lint", 4)]
    assert evaluation_count.value == 4


def test_monthly_trend_updates_without_shuffling_history(spark, tmp_path):
    result, metrics = measure_increments(
        spark, LiveMonthlyTrend(spark, str(tmp_path)), incompressible_jobs()
    )
    assert result == [("2025-01", "Linux", False, 1000, 1001, 6.01)]
    assert metrics["bytes"] < HISTORY_BYTES / 4


def test_reingested_history_is_shuffled_once_per_version(spark, tmp_path):
    stream = LiveMonthlyTrend(spark, str(tmp_path))
    history = incompressible_jobs()
    stream.update(stream.prepare(create_raw_df(spark, history)), 0)
    updated_jobs = [
        job(90, job_id=row["job_id"], branch=row["branch"][::-1]) for row in history
    ]
    with shuffle_traffic(spark) as metrics:
        stream.update(stream.prepare(create_raw_df(spark, updated_jobs)), 1)
    assert rows(stream.read()) == [("2025-01", "Linux", False, 1000, 2000, 12.0)]
    assert metrics["bytes"] < 2.5 * HISTORY_BYTES


def test_job_with_multiple_stored_versions_is_retracted_once(spark, tmp_path):
    stream = LiveMonthlyTrend(spark, str(tmp_path))
    for batch_id, (seconds, minutes) in enumerate(
        [(30, 1), (90, 2), (150, 3), (90, 3)]
    ):
        raw_rows = [job(seconds, job_id=job_id) for job_id in (None, None, 0, 7)]
        stream.update(stream.prepare(create_raw_df(spark, raw_rows)), batch_id)
        assert rows(stream.read(), "job_runs", "billed_min") == [(3, 3 * minutes)]


def test_materialized_bloom_filter_scales_with_key_count(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORDS", 64)
    bloom_filter = sieve.Sieve.of(spark.range(3000), ["id"]).kept_in(written)
    candidates_df, unmatched_df = bloom_filter.split(spark.range(13_000))
    assert candidates_df.filter("id < 3000").count() == 3000
    assert candidates_df.count() == 13_000 - unmatched_df.count() < 3300
