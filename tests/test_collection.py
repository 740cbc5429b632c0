"""Test ingestion from API pages and repository lists into batch directories."""

import json

import pytest

from minutebook.plans import maintain
from minutebook.plans.collect import Landing, backfill, collect_batch
from minutebook.schemas import FLAT_COLUMNS, PAGES
from minutebook.sources.pages import JOB_LIST, job_records, read_pages
from minutebook.sources.repo_list import read_repo_list, repo_list
from tests.support import builders
from tests.support.builders import (
    DAY,
    at,
    job,
    job_json,
    create_landing,
    run_json,
    write_file,
)
from tests.support.compare import assert_rows, rows

MONDAY = "2025-01-06"


def read_merged_records(batch_dir) -> list[dict]:
    """Read a batch's merged CSV with Python's parser, validating each part file's header."""
    part_files = sorted((batch_dir / "jobs_all.csv").glob("*.csv"))
    assert part_files
    merged_records = []
    for part_file in part_files:
        header, *records = builders.csv_records(part_file.read_bytes().decode())
        assert tuple(header) == FLAT_COLUMNS
        merged_records += [dict(zip(header, record, strict=True)) for record in records]
    return merged_records


def single_run_landing(spark, job_ids_by_repo: dict[str, list[int]]) -> Landing:
    jobs = {
        repo: [job_json(job_id, 1) for job_id in ids]
        for repo, ids in job_ids_by_repo.items()
    }
    return create_landing(
        spark, {repo: [run_json(1)] for repo in job_ids_by_repo}, jobs
    )


def test_repo_list_strips_only_comments_and_spaces(spark, tmp_path):
    write_file(
        tmp_path / "repos.txt",
        " acme / api # x # y\n# acme/old\n\n  \n\tacme/web\nA/b\r\n",
    )
    repos_df = read_repo_list(spark, str(tmp_path / "repos.txt"), ["acme/api"])
    assert dict(rows(repos_df)) == {"acme/api": 2, "\tacme/web": 1, "A/b\r": 1}


def test_missing_or_empty_repo_list_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_repo_list(spark, str(tmp_path / "repos.txt"), ["acme/api"])
    write_file(tmp_path / "repos.txt", "# nothing yet\n")
    with pytest.raises(ValueError, match="no repositories"):
        read_repo_list(spark, str(tmp_path / "repos.txt"))


def test_parses_single_json_objects_and_quarantines_invalid_pages(spark, tmp_path):
    # The malformed responses are synthetic.
    valid_body = '{"jobs":[{"id":1}]}'
    malformed_bodies = [
        valid_body[:-1],
        valid_body[:-2],
        valid_body + " x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
    ]
    malformed_bodies += [
        valid_body + "]",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        " ",
        "null",
        "7",
        "<html>",
    ]
    expected_reasons = dict.fromkeys(malformed_bodies, "unreadable") | {
        None: "empty",
        "": "empty",
    }
    expected_reasons |= {"{}": "no_list", '{"jobs":null,"message":"gone"}': "no_list"}
    bodies = [*expected_reasons, '{"jobs":[]}', f"\n{valid_body} \r\n"]
    pages_df = builders.frame(
        spark, builders.page_rows(("acme/api", body) for body in bodies), PAGES
    )

    assert rows(job_records(pages_df), "page_id", "job_id") == [(len(bodies), 1)]
    quarantined_df = maintain.quarantine_pages(
        Landing(pages_df.limit(0), pages_df), str(tmp_path)
    )
    assert rows(quarantined_df.filter("message IS NOT NULL"), "message") == [("gone",)]
    assert (
        dict(rows(spark.read.parquet(str(tmp_path)), "body", "reason"))
        == expected_reasons
    )


def test_reads_pages_from_response_directory(spark, tmp_path):
    write_file(
        tmp_path / "acme/api/7.json", json.dumps({"jobs": [job_json(1, 2)]}, indent=2)
    )
    jobs_df = job_records(read_pages(spark, str(tmp_path), JOB_LIST))
    assert rows(jobs_df, "page_id", "repo", "job_id", "duration_sec") == [
        (7, "acme/api", 1, 30)
    ]

    write_file(tmp_path / "acme/api/latest.json", "{}")
    with pytest.raises(Exception, match="latest.json"):
        read_pages(spark, str(tmp_path), JOB_LIST).collect()


@pytest.mark.parametrize(
    "options",
    [
        {"day": "2025-1-6"},
        {"day": "20250106"},
        {"day": "2025-02-30"},
        {"start": MONDAY},
        {"end": MONDAY},
        {"start": "2025-01-07", "end": MONDAY},
        {"day": MONDAY, "start": MONDAY, "end": MONDAY},
        {"day": MONDAY, "status": "cancelled"},
    ],
)
def test_invalid_options_are_rejected_before_anything_is_written(
    spark, tmp_path, options
):
    landing = create_landing(spark, {}, {})
    repos_df = repo_list(spark, named=["acme/api"])
    with pytest.raises(ValueError):
        collect_batch(landing, repos_df, str(tmp_path), **options)
    assert not any(tmp_path.iterdir())


def test_batch_contains_only_jobs_from_matching_runs(spark, tmp_path):
    midnight_offset = -9 * 3600
    runs = [
        run_json(1, conclusion="failure", created_at=at(midnight_offset)),
        run_json(1, conclusion="failure", name="landed later"),
        run_json(2, conclusion="failure", created_at=at(midnight_offset + DAY - 1)),
        run_json(3, conclusion="failure", created_at=at(midnight_offset + DAY)),
        run_json(4),
        run_json(None, conclusion="failure"),
    ]
    jobs = [job_json(10 * (run_id or 0), run_id) for run_id in (1, 1, 2, 3, 4, 5, None)]
    landing = create_landing(
        spark,
        {"acme/api": runs, "acme/unlisted": runs},
        {"acme/api": jobs, "acme/unlisted": jobs},
    )
    repos_df = repo_list(spark, named=["acme/api", "acme/idle"])
    batch = collect_batch(
        landing, repos_df, str(tmp_path), day=MONDAY, status="failure"
    )

    assert_rows(
        batch.rows.select("job_id", "workflow_name"),
        [(10, "CI"), (10, "CI"), (20, "CI")],
    )
    assert_rows(batch.counts, [("acme/api", 4, 3), ("acme/idle", 0, 0), (None, 4, 3)])
    assert {
        record["job_started_at"] for record in read_merged_records(tmp_path / MONDAY)
    } == {at(5)}
    assert len(list((tmp_path / MONDAY / "by_repo").glob("repo_key=acme_api-*"))) == 1
    assert [path.name for path in tmp_path.iterdir()] == [MONDAY]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    names = ["a,b", '"', '""a"', "a\nb", "a\r\nb", "a\rb", " a ", "\\", '\\"']
    names += ["#a", "検🧪", "\t", "\0", "x" * 70_000]
    jobs = [job_json(job_id, 1, name=name) for job_id, name in enumerate(names)]
    landing = create_landing(spark, {"#a/b": [run_json(1)]}, {"#a/b": jobs})
    for _ in range(2):
        batch = collect_batch(
            landing, repo_list(spark, named=["#a/b"]), str(tmp_path), day=MONDAY
        )
        expected = {record["id"]: record["name"] for record in jobs}
        assert_rows(batch.rows.select("job_id", "job_name"), expected.items())
        written_records = read_merged_records(tmp_path / MONDAY)
        assert {
            int(record["job_id"]): record["job_name"] for record in written_records
        } == expected


def test_empty_batch_writes_csv_header(spark, tmp_path):
    repos_df = repo_list(spark, named=["acme/api"])
    for _ in range(2):
        batch = collect_batch(
            create_landing(spark, {}, {}), repos_df, str(tmp_path), day=MONDAY
        )
        assert batch.rows.isEmpty() and read_merged_records(tmp_path / MONDAY) == []


def test_rerun_overwrites_only_repos_with_new_rows(spark, tmp_path):
    existing_jobs = [job(repo="old/merged", job_id=8), job(repo="a_b/c", job_id=9)]
    write_file(tmp_path / MONDAY / "jobs_all.csv", builders.csv_text(existing_jobs))
    per_repo_csv = builders.csv_text([job(repo="old/plain", job_id=7)])
    write_file(tmp_path / MONDAY / "jobs_old_plain.csv", per_repo_csv)
    initial_job_ids = {"a_b/c": [1, 2], "a/b_c": [3], "A/b_c": [4]}
    repos_df = repo_list(spark, named=list(initial_job_ids))

    collect_batch(
        single_run_landing(spark, initial_job_ids), repos_df, str(tmp_path), day=MONDAY
    )
    rerun_landing = single_run_landing(spark, {"a_b/c": [5], "a/b_c": []})
    batch = collect_batch(rerun_landing, repos_df, str(tmp_path), day=MONDAY)
    assert_rows(
        batch.rows.select("repo", "job_id"),
        [("a_b/c", 5), ("a/b_c", 3), ("A/b_c", 4), ("old/plain", 7), ("old/merged", 8)],
    )


def test_backfill_skips_completed_days_and_rewrites_partial_days(spark, tmp_path):
    runs = [run_json(day, created_at=at(day * DAY)) for day in (0, 1, 3)]
    landing = create_landing(
        spark, {"a/b": runs}, {"a/b": [job_json(7, day) for day in (0, 1, 1, 3)]}
    )
    repos_df = repo_list(spark, named=["a/b"])
    backfill(landing, repos_df, str(tmp_path), start=MONDAY, end=MONDAY)
    completed_snapshot = builders.snapshot(tmp_path / MONDAY)
    write_file(
        tmp_path / "2025-01-07/jobs_all.csv/part-0.csv", builders.csv_text([job()])
    )
    imported_csv = builders.csv_text([job(45)], columns=sorted(FLAT_COLUMNS))
    write_file(tmp_path / "2025-01-10/jobs_all.csv", imported_csv)

    for _ in range(2):
        daily_summary_df = backfill(
            landing,
            repos_df,
            str(tmp_path),
            start=MONDAY,
            end="2025-01-10",
            days_per_pass=2,
        )
        assert rows(daily_summary_df) == [
            (MONDAY, 1, 1, 1, 30),
            ("2025-01-07", 1, 1, 2, 60),
            ("2025-01-08", 0, 0, 0, 0),
            ("2025-01-09", 1, 1, 1, 30),
            ("2025-01-10", 1, 1, 1, 45),
        ]
    assert builders.snapshot(tmp_path / MONDAY) == completed_snapshot
    assert read_merged_records(tmp_path / "2025-01-08") == []
