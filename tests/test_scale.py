"""Scalability tests that inspect query plans and force the code paths for large, skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from minutebook.operators.collection import flatten
from minutebook.operators.jobs import build_jobs
from minutebook.operators.joins import lookup_join, salted_lookup_join
from minutebook.plans.collect import SHORT_LIST_LIMIT
from minutebook.plans.load import load_jobs
from minutebook.queries import collection, inputs
from minutebook.reports import capacity, migration, standard
from minutebook.reports.critical_path import run_critical_path
from minutebook.sources.batches import filter_by_batch_glob
from minutebook.sources.filesystem import FileSystem
from minutebook.sources.repo_list import repo_list
from minutebook.sources.tables import read_table
from minutebook.workspace import new_folder, scratch_tables
from tests.support.builders import DAY, at, job, create_jobs_df
from tests.support.compare import assert_rows, run_reference_sql

NO_BROADCASTS_AND_TINY_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100b",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100b",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def test_load_partially_deduplicates_before_single_shuffle(spark, sample_dir):
    plan = get_executed_plan(inputs.jobs(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_batch_and_repo_filters_are_pushed_down(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    raw_df = filter_by_batch_glob(read_table(spark, sample_dir, "job_rows"), "2025-01*")
    pushed_filters = get_executed_plan(build_jobs(raw_df, "acme/%")).partition(
        "PushedFilters"
    )[2]
    assert (
        "StringStartsWith(batch,2025-01)" in pushed_filters
        and "StringStartsWith(repo,acme/)" in pushed_filters
    )


def test_report_on_stored_table_prunes_columns(spark, sample_dir, tmp_path):
    jobs_df = load_jobs(read_table(spark, sample_dir, "job_rows"), str(tmp_path))
    plan = get_executed_plan(standard.failure_rates(jobs_df))
    assert (
        "ReadSchema: struct<job_name:string,conclusion:string>" in plan
        and "Window" not in plan
    )


def test_each_page_is_parsed_once(spark, sample_dir):
    assert (
        get_executed_plan(collection.flatten_pages(spark, sample_dir)).count(
            "from_json("
        )
        == 2
    )


def test_long_repo_list_is_semi_joined_before_json_parsing(spark, sample_dir):
    repos = repo_list(
        spark, named=[f"acme/r{number}" for number in range(SHORT_LIST_LIMIT + 1)]
    )
    for records_df in inputs.landing(spark, sample_dir).records(repos):
        assert re.search(
            r"(?s)from_json\(.*LeftSemi.*FileScan", get_executed_plan(records_df)
        )


def test_short_repo_list_is_pushed_down_as_filter(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    for records_df in inputs.landing(spark, sample_dir).records(
        repo_list(spark, named=["acme/api"])
    ):
        assert (
            "EqualTo(repo,acme/api)"
            in get_executed_plan(records_df).partition("PushedFilters")[2]
        )


def test_lookup_join_does_not_broadcast_smaller_left_side(spark):
    left_df = spark.range(10)
    lookup_df = spark.range(10**9).selectExpr("id", "id % 7 AS figure")
    assert "Broadcast" not in get_executed_plan(
        lookup_join(left_df, lookup_df, ["id"]).filter("figure > id")
    )


def test_salted_join_distributes_hot_key_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2900, NULL, id) AS key")
    lookup_df = spark.range(2).selectExpr("nullif(id, 0) AS key", "id AS figure")
    joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"], "id").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in joined_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2900 and max(partition_sizes) < 1000


def test_migration_cutover_uses_skew_join_for_skewed_job_definition(
    spark, awkward_dir, settings
):
    settings(NO_BROADCASTS_AND_TINY_PARTITIONS)
    jobs_df = inputs.jobs(spark, awkward_dir)
    assert "skew=true" in get_final_plan(migration.migration_cutover(jobs_df))


def test_flatten_uses_skew_join_for_skewed_run(spark, awkward_dir, settings):
    settings(NO_BROADCASTS_AND_TINY_PARTITIONS)
    runs_df = collection.read_run_pages(spark, awkward_dir)
    jobs_df = collection.read_job_pages(spark, awkward_dir).repartition(8)
    assert "skew=true" in get_final_plan(flatten(runs_df, jobs_df))


def test_critical_path_join_fallback_matches_reference_sql(spark, awkward_dir):
    result_df = run_critical_path(inputs.jobs(spark, awkward_dir), max_jobs_in_row=3)
    assert_rows(result_df, run_reference_sql("run_critical_path", awkward_dir))


@pytest.mark.parametrize("max_jobs_in_row", [1000, 10])
def test_long_critical_path_is_fully_traversed(spark, max_jobs_in_row):
    attempt = {"run_id": 1, "run_started_at": at(-3)}
    critical_jobs = [
        job(10, start=10 * step, job_id=step, **attempt) for step in range(40)
    ]
    noncritical_jobs = [job(4, start=10 * step + 1, **attempt) for step in range(40)]
    result_df = run_critical_path(
        create_jobs_df(spark, critical_jobs + noncritical_jobs), max_jobs_in_row
    )
    assert_rows(
        result_df.select("step_no", "job_id", "wait_sec"),
        [(step + 1, step, 0 if step else 3) for step in range(40)],
    )


def test_multi_year_jobs_are_not_exploded_individually(spark):
    days = 3000
    jobs_df = create_jobs_df(spark, [job(days * DAY) for _ in range(2000)])
    load_df = capacity.hourly_runner_load(jobs_df).selectExpr(
        "count(*)", "sum(busy_sec)"
    )
    assert_rows(load_df, [(24 * days, 2000 * days * DAY)])
    assert_rows(
        capacity.peak_concurrency(jobs_df).groupBy("peak_jobs").count(),
        [(2000, days + 1)],
    )


def test_intermediate_results_use_checkpoint_dir(spark):
    scratch_dir = new_folder(spark, "example")
    assert scratch_dir.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_dir


def test_scratch_tables_are_removed_after_use(spark):
    with scratch_tables(spark) as materialize:
        file = materialize(spark.range(3)).inputFiles()[0]
        assert FileSystem(spark, file).exists(file)
    assert not FileSystem(spark, file).exists(file)


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(sparkContext=context, conf={}), "example")
