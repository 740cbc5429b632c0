"""Test building, storing and upserting into the jobs table."""

import pytest
from pyspark.sql import functions as F

from minutebook.operators.jobs import build_jobs, to_text, valid_rows
from minutebook.plans import load, maintain
from minutebook.queries import collection, storage
from minutebook.schemas import INT, TEXT, build_schema
from minutebook.sources import keyed_table
from minutebook.sources.filesystem import FileSystem
from minutebook.sources.keyed_table import KeyedTable, jobs_table
from minutebook.sources.tables import read_table
from tests.support.builders import at, frame, job, create_jobs_df, moment, create_raw_df
from tests.support.compare import assert_rows, records, rows, run_reference_sql


def test_invalid_number_drops_row_and_invalid_timestamp_becomes_null(spark):
    # The invalid values are synthetic.
    raw_rows = [
        job(job_id=1, run_started_at="soon", run_number="", branch=""),
        job(job_id=2, run_number="41x"),
        job(job_id=3, duration_sec=2**31),
        job(job_id=4, repo=""),
    ]
    loaded_rows = rows(
        create_jobs_df(spark, raw_rows),
        "job_id",
        "run_started_at",
        "run_number",
        "branch",
    )
    assert loaded_rows == [(1, None, None, None)]


def test_deduplication_keeps_latest_completed_record(spark):
    raw_rows = [job(None, job_id=1), job(30, job_id=1), job(20, job_id=1)]
    raw_rows += [job(job_id=2, job_name=name) for name in (None, "b", "B")]
    raw_rows += [job(job_id=None, job_name="x"), job(job_id="", job_name="y")]
    assert_rows(
        create_jobs_df(spark, raw_rows).select(
            "job_id", "job_completed_at", "job_name"
        ),
        [(1, moment(30), "lint"), (2, moment(30), "B"), (None, moment(30), "x")],
    )


def test_repo_filter_applies_before_deduplication(spark):
    raw_df = create_raw_df(
        spark, [job(10, job_id=1), job(99, job_id=1, repo="Acme/api")]
    )
    assert rows(build_jobs(raw_df, "acme/%"), "repo", "duration_sec") == [
        ("acme/api", 10)
    ]


def test_build_jobs_ignores_duplicates_and_row_order(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "job_rows")
    assert_rows(
        build_jobs(raw_df.union(raw_df).repartition(5)), rows(build_jobs(raw_df))
    )


def test_load_overwrites_existing_table(spark, tmp_path):
    load.load_jobs(create_raw_df(spark, [job(job_id=1), job(job_id=2)]), str(tmp_path))
    load.load_jobs(create_raw_df(spark, [job(job_id=3)]), str(tmp_path))
    assert rows(jobs_table(spark, str(tmp_path)).read(), "job_id") == [(3,)]


def test_upsert_applies_only_new_jobs_and_later_completions(spark, tmp_path):
    existing_rows = [
        job(30, job_id=1),
        job(None, job_id=2),
        job(30, job_id=3),
        job(30, job_id=None),
    ]
    load.load_jobs(create_raw_df(spark, existing_rows), str(tmp_path))
    incoming_rows = [
        job(None, job_id=1),
        job(5, job_id=2),
        job(30, job_id=3, duration_sec=1),
    ]
    incoming_rows += [job(31, job_id=None), job(None, job_id=4), job(8, job_id=4)]
    incoming_df = valid_rows(create_raw_df(spark, incoming_rows))

    columns = ("job_id", "duration_sec", "outcome")
    expected = [
        (1, 30, "kept"),
        (2, 5, "updated"),
        (3, 30, "kept"),
        (None, 31, "updated"),
    ]
    expected += [(4, 8, "inserted")]
    assert_rows(load.upsert_jobs(incoming_df, str(tmp_path)).select(*columns), expected)
    rerun_df = load.upsert_jobs(incoming_df, str(tmp_path)).select(*columns)
    assert_rows(
        rerun_df, [(job_id, seconds, "kept") for job_id, seconds, _ in expected]
    )


def test_upsert_of_landed_pages_matches_reference_merge(spark, awkward_dir):
    expected = {
        row["job_id"]: row | {"outcome": "kept"}
        for row in run_reference_sql("load_jobs", awkward_dir)
    }
    collected_rows = records(to_text(collection.flatten_pages(spark, awkward_dir)))
    for row in run_reference_sql("load_jobs", collected_rows):
        existing = expected.get(row["job_id"])
        completed_at = row["job_completed_at"]
        if existing is None:
            expected[row["job_id"]] = row | {"outcome": "inserted"}
        elif completed_at and (
            existing["job_completed_at"] is None
            or existing["job_completed_at"] < completed_at
        ):
            expected[row["job_id"]] = row | {"outcome": "updated"}
    assert {row["outcome"] for row in expected.values()} == {
        "kept",
        "inserted",
        "updated",
    }
    assert_rows(storage.upsert_jobs(spark, awkward_dir), expected.values())


def test_rejected_rows_are_quarantined_with_all_columns(spark, tmp_path):
    # The invalid values are synthetic.
    raw_rows = [
        job(job_id="x", job_name="dropped", job_started_at="?"),
        job(run_started_at=at() + " "),
    ]
    errors_df = maintain.quarantine_rows(
        create_raw_df(spark, [*raw_rows, job()]), str(tmp_path)
    )
    assert errors_df.count() == 3
    quarantined_df = spark.read.parquet(str(tmp_path))
    assert rows(quarantined_df, "job_name", "faults.column_name") == [
        ("dropped", ["job_id", "job_started_at"])
    ]


class TestKeyedTable:
    SCHEMA = build_schema(key=INT, value=TEXT)

    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"], compact_after=2)

    @pytest.fixture
    def pairs(self, spark):
        return lambda mapping: frame(
            spark,
            [{"key": key, "value": value} for key, value in mapping.items()],
            self.SCHEMA,
        )

    def test_changes_apply_in_order_across_compaction(self, table, pairs):
        assert not table.exists() and table.read().isEmpty()
        table.replace(pairs({1: "a", 2: "b", None: "c"}))
        initial_df = table.read()
        table.upsert(pairs({None: "d", 3: "e"}), removing=pairs({1: "", 3: ""}))
        table.upsert(pairs({}), removing=pairs({2: ""}), increment=0)
        assert table.obsolete_folders() == []
        table.upsert(pairs({1: "f"}))

        assert dict(rows(table.read())) == {1: "f", 3: "e", None: "d"}
        lookup_keys_df = pairs({3: "", None: "", 9: ""}).select("key")
        assert dict(rows(table.read(lookup_keys_df, prune_by="key"))) == {
            3: "e",
            None: "d",
        }
        assert dict(rows(initial_df)) == {1: "a", 2: "b", None: "c"}
        assert len(table.obsolete_folders()) == 3
        assert table.has_applied(0) and not table.has_applied(1)

    def test_failed_write_leaves_table_unchanged(self, table, pairs):
        table.replace(pairs({1: "a"}))
        failing_col = F.when(F.col("key") == 2, F.raise_error("stop")).otherwise(
            F.col("value")
        )
        with pytest.raises(Exception, match="stop"):
            table.replace(
                pairs({1: "b", 2: "c"}).repartition(2).withColumn("value", failing_col)
            )
        assert rows(table.read()) == [(1, "a")]
        table.upsert(pairs({2: "d"}))
        assert dict(rows(table.read())) == {1: "a", 2: "d"}

    def test_compacts_deltas_without_rewriting_large_snapshot(
        self, spark, table, pairs, tmp_path
    ):
        table.replace(
            spark.range(20_000).selectExpr("int(id) key", "md5(string(id)) value")
        )
        for key in range(5):
            table.upsert(pairs({key: "new"}), removing=pairs({key + 1: ""}))
        version_dirs = {directory.name for directory in tmp_path.glob("0*")}
        active_dirs = version_dirs - {
            path.rpartition("/")[2] for path in table.obsolete_folders()
        }
        assert (
            len(active_dirs) == 3
            and sum("snapshot" in name for name in version_dirs) == 1
        )
        assert dict(rows(table.read().filter("key <= 5"))) == dict.fromkeys(
            range(5), "new"
        )

    def test_obsolete_versions_are_never_listed(
        self, spark, table, pairs, tmp_path, monkeypatch
    ):
        table.replace(pairs({1: "a"}), increment=7)
        log_entry = (tmp_path / "_log/00000001.json").read_text()
        for version in range(2, 4321):
            (tmp_path / f"_log/{version:08d}.json").write_text(log_entry)
        calls, original_exists = [], FileSystem.exists
        monkeypatch.delattr(FileSystem, "glob")
        monkeypatch.setattr(
            FileSystem,
            "exists",
            lambda *args: calls.append(args) or original_exists(*args),
        )

        reopened = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        assert reopened.has_applied(7) and len(calls) < 30
        calls.clear()
        reopened.upsert(pairs({2: "b"}))
        assert dict(rows(reopened.read())) == {1: "a", 2: "b"} and len(calls) < 6

    def test_prunes_files_between_late_key_and_recent_keys(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "CLUSTER_FROM_BYTES", 0)
        stored_df = spark.range(80_000).selectExpr("int(id) key", "'a' value")
        table.replace(stored_df.repartition(8))
        in_range = keyed_table._build_range_filter(
            stored_df.filter("key = 5 OR key >= 79000"), "key"
        )
        files_df = (
            table.read()
            .groupBy("_metadata.file_name")
            .agg(F.some(in_range).alias("is_needed"))
        )
        needed_flags = [is_needed for (is_needed,) in rows(files_df, "is_needed")]
        assert len(needed_flags) >= 4 and sum(needed_flags) == 2
