"""Test reading and rewriting CSV batches, using Python's CSV parser as the reference."""

from collections import Counter
from fnmatch import fnmatchcase

import pyarrow.parquet as pq
import pytest

from minutebook.operators.jobs import build_jobs, to_text
from minutebook.plans import maintain
from minutebook.queries import analysis, collection, quality, storage
from minutebook.reports.quality import audit_csv_files, batch_coverage_gaps
from minutebook.schemas import BATCH_FILES, FLAT_COLUMNS
from minutebook.sources import batches, csv_records
from minutebook.sources.filesystem import FileSystem
from minutebook.sources.tables import read_table, table_path
from tests.support import builders
from tests.support.builders import csv_text, job, write_file
from tests.support.compare import assert_rows, records, rows, run_reference_sql

SIX_REPORTS = (
    "overview",
    "repo_summary",
    "runner_usage",
    "slim_candidates",
    "migration_comparison",
    "monthly_trend",
)
LONG_MULTILINE_TEXT = "line,\r\n\n" * 6000


def read_archived_files(data_dir: str, glob: str = "jobs_all.csv") -> list[dict]:
    """Return archived files matching ``glob``, each with its parsed ``header`` and ``records``."""
    files = pq.read_table(table_path(data_dir, "batch_files")).to_pylist()
    matching_files = [file for file in files if fnmatchcase(file["file_name"], glob)]
    for file in matching_files:
        file["header"], *file["records"] = builders.csv_records(file["content"]) or [[]]
    return matching_files


def records_as_dicts(files: list[dict]) -> list[dict]:
    return [
        dict(zip(file["header"], record, strict=True))
        for file in files
        for record in file["records"]
        if len(record) == len(file["header"])
    ]


def assert_union_of_standard_reports(reports_df, raw_rows: list[dict]) -> None:
    expected = [
        dict.fromkeys(reports_df.columns) | row | {"report": name}
        for name in SIX_REPORTS
        for row in run_reference_sql(name, raw_rows)
    ]
    for row in expected:
        row["median_sec"] = (
            None if row["median_sec"] is None else float(row["median_sec"])
        )
    assert_rows(reports_df, expected)


def test_load_matches_columns_by_name_and_skips_malformed_records(spark, data_dir):
    expected = run_reference_sql(
        "load_jobs", records_as_dicts(read_archived_files(data_dir))
    )
    assert_rows(storage.load_csv_batches(spark, data_dir), expected)


def test_audit_counts_records_and_reports_schema_drift(spark, data_dir):
    expected = []
    for file in read_archived_files(data_dir):
        header = file["header"]
        known_columns = [name for name in header if name in FLAT_COLUMNS]
        expected.append(
            (
                file["file_id"],
                file["outdir"],
                file["batch"],
                len(file["records"]),
                sum(len(record) != len(header) for record in file["records"]),
                ",".join(name for name in FLAT_COLUMNS if name not in header),
                ",".join(name for name in header if name not in FLAT_COLUMNS),
                known_columns != sorted(known_columns, key=FLAT_COLUMNS.index),
            )
        )
    assert_rows(quality.audit_csv_files(spark, data_dir), expected)


def test_merge_preserves_all_records_with_18_fields_as_strings(spark, data_dir):
    expected = [
        (file["outdir"], file["batch"], *[field or None for field in record])
        for file in read_archived_files(data_dir, "jobs_*_*.csv")
        for record in file["records"]
        if len(record) == 18
    ]
    assert_rows(storage.merge_repo_files(spark, data_dir), expected)


def test_in_place_merge_replaces_merged_file_and_is_idempotent(spark, tmp_path):
    stale_csv = csv_text([job(job_id=9)])
    write_file(tmp_path / "my batch/jobs_all.csv", stale_csv)
    write_file(
        tmp_path / "my batch/jobs_acme_api.csv", csv_text([job(job_id=1)]).rstrip("\n")
    )
    write_file(
        tmp_path / "my batch/jobs_acme_web.csv", csv_text([job(job_id=2)], end="\r\n")
    )
    write_file(tmp_path / "finished/jobs_all.csv", csv_text([job(job_id=3)]))
    for _ in range(2):
        maintain.merge_repo_files(spark, str(tmp_path), str(tmp_path))
        assert_rows(
            batches.read_batches(spark, str(tmp_path)).select("batch", "job_id"),
            [("my batch", "1"), ("my batch", "2"), ("finished", "3")],
        )
    assert (
        stale_csv.encode()
        in builders.snapshot(tmp_path / "my batch/_replaced").values()
    )


def test_compaction_returns_stats_per_outdir_and_month(spark, data_dir):
    files = read_archived_files(data_dir)
    monthly_jobs = {}
    for outdir in {file["outdir"] for file in files}:
        for row in run_reference_sql(
            "priced_jobs", records_as_dicts([f for f in files if f["outdir"] == outdir])
        ):
            monthly_jobs.setdefault((outdir, row["month"] or "undated"), []).append(row)
    expected = [
        (
            *key,
            len(jobs),
            len({j["repo"] for j in jobs}),
            sum(j["billed_min"] for j in jobs),
        )
        for key, jobs in monthly_jobs.items()
    ]
    stats_df = storage.compact_batches(spark, data_dir)
    assert_rows(stats_df.withColumn("batch", stats_df["batch"].substr(1, 7)), expected)


def test_compaction_preserves_loaded_jobs(spark, awkward_dir, tmp_path):
    source = tmp_path / "source"
    first_target = tmp_path / "once"
    second_target = tmp_path / "twice"
    for file in read_archived_files(awkward_dir):
        write_file(source / str(file["file_id"]) / "jobs_all.csv", file["content"])
    source_snapshot = builders.snapshot(source)

    first_stats_df = maintain.compact_batches(spark, str(source), str(first_target))
    second_stats_df = maintain.compact_batches(
        spark, str(first_target), str(second_target)
    )
    assert_rows(second_stats_df.drop("outdir"), rows(first_stats_df.drop("outdir")))
    expected = run_reference_sql(
        "load_jobs", records_as_dicts(read_archived_files(awkward_dir))
    )
    assert_rows(build_jobs(batches.read_batches(spark, str(second_target))), expected)
    assert (first_target / "2025-01-01_2025-01-31/jobs_all.csv").exists()
    assert builders.snapshot(source) == source_snapshot
    with pytest.raises(ValueError):
        maintain.compact_batches(spark, str(source), f"file:{source}/")


def test_merge_prevents_path_traversal_from_archive_names(spark, awkward_dir, tmp_path):
    target = tmp_path / "inner" / "target"
    maintain.merge_repo_files(
        spark, read_table(spark, awkward_dir, "batch_files"), str(target)
    )
    batch_keys = {
        (file["outdir"], file["batch"])
        for file in read_archived_files(awkward_dir, "jobs_*_*.csv")
    }
    assert ".." in {batch for _, batch in batch_keys}
    assert Counter(path.parents[2] for path in tmp_path.rglob("jobs_all.csv")) == {
        target: len(batch_keys)
    }


def test_merge_preserves_special_directory_names_and_all_null_records(spark, tmp_path):
    names = [
        "",
        ".",
        "_old",
        "a=b",
        "a:b",
        "50%2F",
        "x*[y]{z}?",
        " padded ",
        "a\\b",
        "two\nlines",
    ]
    file = {"file_name": "jobs_a_b.csv", "content": csv_text([{}])}
    archive_df = builders.frame(
        spark, [file | {"outdir": n, "batch": n} for n in names], BATCH_FILES
    )
    merged_df = maintain.merge_repo_files(spark, archive_df, str(tmp_path))
    assert_rows(merged_df, [(name, name, *[None] * 18) for name in names])


def test_glob_selects_batches_by_directory_name(spark, tmp_path):
    names = [
        "2024-12-29_2025-01-04",
        "2025-01-06",
        "2025-01-26_2025-02-01",
        "2025-01 [old]",
    ]
    for name in names:
        write_file(tmp_path / name / "jobs_all.csv", csv_text([job()]))
    selected_df = batches.read_batches(spark, str(tmp_path), "2025-01*")
    assert_rows(selected_df.select("batch"), [(name,) for name in names[1:]])
    assert batches.read_batches(spark, str(tmp_path), "2030*").isEmpty()
    gaps_df = batch_coverage_gaps(batches.list_files(spark, str(tmp_path)))
    assert_rows(gaps_df.select("days"), [(1,), (19,)])
    with pytest.raises(FileNotFoundError):
        batches.read_batches(spark, str(tmp_path / "misspelt"))


def test_splitting_large_files_across_tasks_preserves_rows(
    spark, awkward_dir, tmp_path, settings
):
    files = read_archived_files(awkward_dir)
    for file in files:
        write_file(tmp_path / f"{file['file_id']}.csv", file["content"])
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    scanned_df = csv_records.scan_files(spark, [str(tmp_path)], whole_file_bytes=1500)
    expected = [
        tuple(row.get(name) or None for name in FLAT_COLUMNS)
        for row in records_as_dicts(files)
    ]
    assert_rows(csv_records.select_by_name(scanned_df), expected)


@pytest.fixture
def damaged_files(tmp_path) -> list[str]:
    """Write synthetic files with an unterminated quote, a huge record and a byte-order mark."""
    lines = "".join(f"acme/api,{job_id}\n" for job_id in range(3))
    write_file(
        tmp_path / "cut.csv", f'repo,job_id\nacme/api,100\nacme/api,"101\n\n{lines}'
    )
    multiline_csv = (
        f'\nrepo,"job_id"\r\n"{LONG_MULTILINE_TEXT}",200\r\n"short\nrecord"\r\nx,201'
    )
    write_file(tmp_path / "tall.csv", multiline_csv)
    write_file(tmp_path / "marked.csv", '\ufeffrepo,job_id,"a\nb"\nst"ra,y"!,300,\n')
    return [str(tmp_path)]


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_parsing_is_independent_of_file_size(
    spark, damaged_files, whole_file_bytes, monkeypatch
):
    monkeypatch.setattr(csv_records, "_LINES_PER_CHUNK", 1)
    scanned_df = csv_records.scan_files(spark, damaged_files, whole_file_bytes)
    assert_rows(
        csv_records.select_by_name(scanned_df).select("repo", "job_id"),
        [
            ("acme/api", "100"),
            (LONG_MULTILINE_TEXT, "200"),
            ("x", "201"),
            ('st"ra,y"!', "300"),
        ],
    )
    assert scanned_df.filter(~csv_records.is_well_formed()).count() == 2

    verbatim_df = csv_records.scan_files(
        spark, damaged_files, whole_file_bytes, verbatim=True
    )
    intact_records = [
        "acme/api,100",
        f'"{LONG_MULTILINE_TEXT}",200',
        '"short\nrecord"',
        "x,201",
        'st"ra,y"!,300,',
    ]
    escaped_lines = [
        '"acme/api,""101"',
        *(f'"acme/api,{job_id}"' for job_id in range(3)),
    ]
    assert_rows(
        verbatim_df.select("record").dropna(),
        [(text,) for text in intact_records + escaped_lines],
    )


def test_lines_after_stray_quote_are_not_concatenated(spark):
    # Synthetic stray quotes: one pair encloses many records, and the last quote is unterminated.
    lines = ["a,b", '"1,2', *["3,4"] * 500, '5,6"', '7,"8', *["9,0"] * 500]
    lines_df = spark.createDataFrame(
        [("file", 0, *line) for line in enumerate(lines)],
        "file_id string, block long, place_in_block long, line string",
    )
    records_df = csv_records._assemble_records(
        csv_records._assign_lines_to_records(lines_df), verbatim=False
    )
    assert_rows(
        records_df.select("place", "record"), [(0, "a,b"), (1, '"'), (503, '"')]
    )


def test_merge_preserves_malformed_records(spark, tmp_path, monkeypatch):
    # The records with too few and too many fields are synthetic.
    monkeypatch.setattr(batches, "_BYTES_PER_PART", 500)
    content = (
        csv_text([job(job_id=n) for n in range(30)]) + 'too,"few\nfields"\n' + "x," * 18
    )
    write_file(tmp_path / "day/jobs_acme_api.csv", content)
    assert maintain.merge_repo_files(spark, str(tmp_path), str(tmp_path)).count() == 30

    part_files = (tmp_path / "day/jobs_all.csv").glob("part-*")
    parsed_parts = [
        builders.csv_records(part.read_bytes().decode()) for part in part_files
    ]
    header, *expected = builders.csv_records(content)
    assert len(parsed_parts) > 1 and all(part[0] == header for part in parsed_parts)
    assert sorted(record for part in parsed_parts for record in part[1:]) == sorted(
        expected
    )
    audit_df = audit_csv_files(batches.read_batch_records(spark, str(tmp_path)))
    assert rows(audit_df.selectExpr("sum(records)", "sum(malformed)")) == [(32, 2)]


def test_crash_between_renames_does_not_lose_batch(spark, tmp_path, monkeypatch):
    write_file(tmp_path / "day/jobs_all.csv/part-0.csv", csv_text([job(job_id=1)]))
    write_file(tmp_path / "day/jobs_acme_api.csv", csv_text([job(job_id=2)]))
    original_move = FileSystem.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "move", move_then_fail)
        maintain.merge_repo_files(spark, str(tmp_path), str(tmp_path))
    assert not (tmp_path / "day/jobs_all.csv").exists()
    assert rows(batches.read_batches(spark, str(tmp_path)), "batch", "job_id") == [
        ("day", "1")
    ]
    maintain.merge_repo_files(spark, str(tmp_path), str(tmp_path))
    assert rows(batches.read_batches(spark, str(tmp_path)), "batch", "job_id") == [
        ("day", "2")
    ]


def test_analyze_batches_reports_on_archive(spark, awkward_dir):
    reports_df = analysis.analyze_batches(spark, awkward_dir)
    assert_union_of_standard_reports(
        reports_df, records_as_dicts(read_archived_files(awkward_dir))
    )
    total_job_runs = rows(reports_df.filter("report = 'overview'"), "total_job_runs")
    assert rows(spark.sql("SELECT count(*) FROM jobs")) == total_job_runs
    assert spark.table("pricing").count() == 4


def test_analyze_scope_filters_by_batch_and_repo(spark, awkward_dir):
    raw_rows = pq.read_table(table_path(awkward_dir, "job_rows")).to_pylist()
    in_scope_rows = [
        row
        for row in raw_rows
        if row["batch"].startswith("2025-01")
        and (row["repo"] or "").startswith("vorquell/")
    ]
    assert_union_of_standard_reports(
        analysis.analyze_scope(spark, awkward_dir), in_scope_rows
    )


def test_collect_and_analyze_includes_existing_and_new_batches(spark, awkward_dir):
    collected_rows = records(to_text(collection.collect_batch(spark, awkward_dir)))
    reports_df = analysis.collect_and_analyze(spark, awkward_dir)
    assert_union_of_standard_reports(
        reports_df, records_as_dicts(read_archived_files(awkward_dir)) + collected_rows
    )
