"""Test parsing of saved multi-page listings. The malformed response bodies are synthetic."""

import json

from minutebook.plans.maintain import import_listings
from minutebook.reports.quality import unusable_pages
from minutebook.schemas import PAGES
from minutebook.sources.pages import (
    JOB_LIST,
    job_records,
    read_listings,
    read_pages,
    split_listings,
)
from tests.support.builders import frame, job_json, page_rows, write_file
from tests.support.compare import assert_rows, rows

ESCAPED_BODY = json.dumps(
    {"jobs": [job_json(1, 9, name='}{ \\" "} \\'), job_json(2, 9)]}, indent=1
)
PLAIN_BODY = json.dumps({"jobs": [job_json(3, 9)]})
ERROR_BODY = '{"message": "slow down"}'


def test_split_listings_stops_at_first_malformed_object(spark):
    page = ("page", 1, PLAIN_BODY)
    unreadable = ("unreadable", None)
    expected_by_content = {
        f" {ESCAPED_BODY}{ERROR_BODY}\r\n{PLAIN_BODY}\t": [
            ("page", 2, ESCAPED_BODY),
            ("no_list", None, ERROR_BODY),
            page,
        ],
        f"{PLAIN_BODY} <html>{PLAIN_BODY} ": [
            page,
            (*unreadable, f"<html>{PLAIN_BODY} "),
        ],
        f"{PLAIN_BODY}{{'a': 1}} {PLAIN_BODY}": [
            page,
            (*unreadable, f"{{'a': 1}} {PLAIN_BODY}"),
        ],
        f"{PLAIN_BODY}}}{PLAIN_BODY}": [page, (*unreadable, f"}}{PLAIN_BODY}")],
        PLAIN_BODY + ESCAPED_BODY[:70]: [page, (*unreadable, ESCAPED_BODY[:70])],
        f"[{PLAIN_BODY}]": [(*unreadable, f"[{PLAIN_BODY}]")],
        '{"jobs": []}': [("page", 0, '{"jobs": []}')],
        " \n": [],
        "": [],
    }
    listings_df = spark.createDataFrame(
        [
            (file_id, "acme/api", None, content)
            for file_id, content in enumerate(expected_by_content)
        ],
        "file_id long, repo string, fetched_at timestamp, content string",
    )
    assert_rows(
        split_listings(listings_df, JOB_LIST).select(
            "file_id", "piece_no", "state", "records", "body"
        ),
        [
            (file_id, piece_no, *segment)
            for file_id, segments in enumerate(expected_by_content.values())
            for piece_no, segment in enumerate(segments, start=1)
        ],
    )


def test_multi_page_file_yields_all_records_in_order(spark, tmp_path):
    write_file(
        tmp_path / "saved/acme/api/7.json", ESCAPED_BODY + ERROR_BODY + PLAIN_BODY
    )
    listings_df = read_listings(spark, f"{tmp_path}/saved")
    import_listings(listings_df.limit(0), listings_df, str(tmp_path))
    for source in ("saved", "job_pages.parquet"):
        jobs_df = job_records(read_pages(spark, f"{tmp_path}/{source}", JOB_LIST))
        assert_rows(
            jobs_df.select("page_id", "item_no", "job_id"),
            [(7, 1, 1), (7, 2, 2), (7, 3, 3)],
        )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine.parquet")
    assert rows(quarantined_df) == [
        ("job_pages", 7, 2, "acme/api", "no_list", None, ERROR_BODY)
    ]


def test_rejects_body_with_spoofed_end_of_page_marker(spark):
    bodies = [
        f'{PLAIN_BODY},{{"end_of_page":{marker}}}] <html>'
        for marker in ("true", '"0"', "null")
    ]
    pages_df = frame(spark, page_rows(("acme/api", body) for body in bodies), PAGES)
    assert job_records(pages_df).isEmpty()
    assert (
        rows(unusable_pages(pages_df.limit(0), pages_df), "reason")
        == [("unreadable",)] * 3
    )
