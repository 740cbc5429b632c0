"""Test that small-file batches have low per-file overhead and match across file systems."""

import uuid

import pytest
from pyspark.sql import functions as F

from minutebook.operators import collection
from minutebook.schemas import FLAT_COLUMNS
from minutebook.sources import batches
from minutebook.sources.mounted_files import write_parts
from tests.support.builders import job, create_raw_df
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("few_rows")


def text_rows(spark, jobs):
    return create_raw_df(spark, jobs).select(*FLAT_COLUMNS, "batch")


def test_repo_files_are_not_rescanned_for_each_older_source(spark, tmp_path):
    initial_jobs = [job(repo="acme/api", job_id=1), job(repo="acme/web", job_id=2)]
    for jobs in (initial_jobs, [job(repo="acme/api", job_id=3)]):
        batches.write_repos(text_rows(spark, jobs), str(tmp_path), "day")
    stored_df = batches.read_repos(spark, str(tmp_path), "day")
    assert_rows(
        stored_df.select("repo", "job_id"), [("acme/api", "3"), ("acme/web", "2")]
    )
    assert not any("by_repo" in file for file in stored_df.inputFiles())
    assert len(list(tmp_path.glob("day/_replaced/*/by_repo/*/*.csv"))) == 1


def test_skewed_archive_partition_is_parsed_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(batches, "_ARCHIVE_BYTES_PER_TASK", 1)
    num_partitions = spark.sparkContext.defaultParallelism
    skewed_df = spark.range(200 * num_partitions, numPartitions=num_partitions).filter(
        "id < 200"
    )
    archive_df = skewed_df.selectExpr(
        "id AS file_id",
        "'team' AS outdir",
        "'day' AS batch",
        "'jobs_all.csv' AS file_name",
        r"concat('repo,job_id\nacme/api,', id) AS content",
    )
    tasks_df = batches.read_batches(spark, archive_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        row["count"] for row in tasks_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 200 and max(partition_sizes) < 50


@pytest.fixture
def hadoop_only(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path / "store"`` that only Hadoop can open."""
    mount_table = uuid.uuid4().hex
    (tmp_path / "store").mkdir()
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./store"
    spark._jsc.hadoopConfiguration().set(config_key, (tmp_path / "store").as_uri())
    return f"viewfs://{mount_table}/store"


def read_file_contents(directory, pattern: str) -> dict[str, bytes]:
    files = directory.glob(pattern)
    return {
        str(file.parent.relative_to(directory)): file.read_bytes() for file in files
    }


def test_writes_one_file_per_repo_matching_spark_output(spark, tmp_path, hadoop_only):
    # The edge-case names are synthetic.
    names = ["a,b", '""a"', "a\r\nb", " a ", "\\", "検🧪", "\0", "", None]
    jobs_df = text_rows(
        spark, [job(repo=f"#a/{n}", job_name=name) for n, name in enumerate(names)]
    )
    for outdir in (str(tmp_path / "mounted"), hadoop_only):
        batches.write_repos(jobs_df, outdir, "day")
    mounted_contents = read_file_contents(tmp_path / "mounted", "day/by_repo/*/*")
    assert len(list(tmp_path.glob("mounted/day/by_repo/*/*"))) == len(names)
    assert mounted_contents == read_file_contents(
        tmp_path / "store", "day/by_repo/*/*.csv"
    )


def test_large_repo_is_split_into_part_files_with_headers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "_RECORDS_PER_PART", 2)
    jobs_df = text_rows(spark, [job(job_id=n) for n in range(5)]).coalesce(1)
    batches.write_repos(jobs_df, str(tmp_path), "day")
    assert len(list(tmp_path.glob("day/by_repo/*/*"))) == 3
    stored_df = batches.read_repos(spark, str(tmp_path), "day")
    assert_rows(stored_df.select("job_id"), [(str(n),) for n in range(5)])


def test_writes_two_files_per_batch_and_limits_read_partitions(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    cores = spark.sparkContext.defaultParallelism
    names = ["../a%2Fb=c", *[f"batch-{index}" for index in range(5 * cores)]]
    jobs_df = text_rows(spark, [job(batch=name) for name in names])
    stored_df = batches.read_merged(spark, batches.write_merged(jobs_df, str(tmp_path)))
    assert_rows(stored_df.select("batch"), [(name,) for name in names])
    assert len(list(tmp_path.glob("*/jobs_all.csv/*"))) == 2 * len(names)
    assert stored_df.rdd.getNumPartitions() <= 4 * cores


@pytest.mark.parametrize("large_types", ["false", "true"])
def test_directory_udf_runs_once_per_part_not_per_line(
    spark, tmp_path, settings, large_types
):
    arrow_prefix = "spark.sql.execution.arrow"
    settings(
        {
            f"{arrow_prefix}.maxRecordsPerBatch": "7",
            f"{arrow_prefix}.useLargeVarTypes": large_types,
        }
    )
    udf_calls = spark.sparkContext.accumulator(0)
    directory_udf = F.udf(lambda key: udf_calls.add(1) or f"key={key}")
    lines_df = spark.range(90, numPartitions=1).selectExpr(
        "array(NULL, '', 'é')[id % 3] AS key", "concat('検', id) AS line"
    )
    assert (
        write_parts(lines_df, directory_udf, str(tmp_path), "top\n", 20).count()
        == udf_calls.value
        == 6
    )
    for first_id, key in enumerate([None, "", "é"]):
        files = sorted(tmp_path.glob(f"rows/key={key}/*"))
        parts = [file.read_bytes().decode().splitlines(keepends=True) for file in files]
        assert [(part[0], len(part)) for part in parts] == [
            ("top\n", 21),
            ("top\n", 11),
        ]
        assert {*parts[0][1:], *parts[1][1:]} == {
            f"検{n}\n" for n in range(first_id, 90, 3)
        }


def get_repo_filter_plan(spark) -> str:
    """Filter pages by a repository list, verify the result and return the physical plan."""
    pages_df = spark.range(600).selectExpr(
        "id AS page_id", "concat('acme/r', id % 300) AS repo"
    )
    filtered_df = collection.filter_by_repos(
        pages_df, spark.range(200).selectExpr("concat('acme/r', id) AS repo")
    )
    assert_rows(
        filtered_df, [(n, f"acme/r{n % 300}") for n in range(600) if n % 300 < 200]
    )
    return filtered_df._jdf.queryExecution().executedPlan().toString()


def test_repo_filter_uses_broadcast_join_without_salting(spark):
    plan = get_repo_filter_plan(spark)
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_repo_filter_uses_salted_join_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(collection, "MAX_BROADCAST_REPOS", 199)
    plan = get_repo_filter_plan(spark)
    assert "Broadcast" not in plan and "_salt" in plan
