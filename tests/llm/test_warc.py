"""Test WARC round trips, including synthetic payloads that resemble WARC records."""

import gzip
from hashlib import sha1

import pytest

from minutebook.llm import queries
from minutebook.llm.warc import DAMAGED, build_payload_index, read_warc, write_warc
from minutebook.llm.warc_records import serialize_record
from tests.llm.support import random_text, read_table_rows, create_df
from tests.support.compare import assert_rows, rows

PAGE_SCHEMA = "page_id long, url string, html string"
FAKE_WARC_RECORD = serialize_record(
    {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:666>"}, b"no", False
)


def expected_index(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    latest_id_by_payload = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    index = []
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1000 and latest_id_by_payload[payload] != page_id
        type_and_reference = (
            ("revisit", latest_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        index.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference)
        )
    return index


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 700), (True, 300), (False, 1 << 20)]
)
def test_round_trip(spark, tmp_path, compress, split_bytes):
    texts = [
        None,
        "",
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "\r\n\r\n\x00",
    ]
    texts += [
        FAKE_WARC_RECORD.decode() * 30,
        FAKE_WARC_RECORD.decode()[:-4],
        "WARC/1.1\r\n" * 99,
        random_text(1, 1000),
    ]
    pages = [(i - 2, "http://example.com/", text) for i, text in enumerate(texts)]
    pages_df = create_df(spark, pages, PAGE_SCHEMA)
    output_dir = f"{tmp_path}/with space"
    assert write_warc(pages_df, output_dir, compress) == len(pages)

    records_df = read_warc(spark, output_dir, split_bytes)
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_rows(build_payload_index(records_df).select(*columns), expected_index(pages))
    assert rows(records_df.filter("record_type = 'revisit'"), "payload") == [
        (b"",),
        (b"",),
    ]


def test_edge_case_rows_produce_valid_archive(spark, tmp_path):
    header_injection_row = (
        1,
        "http://example.com/é x\r\nContent-Length: 0",
        "page",
        "mine",
    )
    pages_df = create_df(
        spark,
        [
            header_injection_row,
            header_injection_row,
            (2, None, None, None),
            (None, "u", "no id", ""),
        ],
        f"{PAGE_SCHEMA}, payload string",
    )
    write_warc(pages_df, f"{tmp_path}/out")
    assert_rows(
        read_warc(spark, f"{tmp_path}/out").select("page_id", "url", "payload"),
        [
            (1, "http://example.com/%C3%A9%20x%0D%0AContent-Length:%200", b"page"),
            (2, None, b""),
        ],
    )
    for archive in (tmp_path / "out").glob("*.warc.gz"):
        content = gzip.decompress(archive.read_bytes())
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/out")


def test_round_trip_with_empty_input(spark, tmp_path):
    assert write_warc(create_df(spark, [], PAGE_SCHEMA), f"{tmp_path}/out") == 0
    assert build_payload_index(read_warc(spark, f"{tmp_path}/out")).count() == 0


def test_reads_third_party_nested_and_corrupt_archives(spark, tmp_path):
    folded_header_template = b"WARC/1.0\r\nwarc-type: meta\r\n data\r\nX: %b\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    third_party_record = folded_header_template % (b"x" * 20_000)
    (tmp_path / "cut.warc").write_bytes(third_party_record + FAKE_WARC_RECORD[:-3])
    inner_archive = gzip.compress(FAKE_WARC_RECORD) * 50
    outer_record = gzip.compress(
        serialize_record({"WARC-Type": "resource"}, inner_archive, False),
        compresslevel=0,
    )
    (tmp_path / "nested.warc.gz").write_bytes(outer_record * 2)
    (tmp_path / "junk.warc").write_bytes(b"junk" + FAKE_WARC_RECORD)
    (tmp_path / "empty.warc").write_bytes(b"")
    records_df = read_warc(spark, str(tmp_path), split_bytes=3000)
    assert_rows(
        records_df.select("offset", "record_type", "payload"),
        [
            (0, "meta data", b"hi"),
            (len(third_party_record), DAMAGED, None),
            (0, "resource", inner_archive),
            (len(outer_record), "resource", inner_archive),
            (0, DAMAGED, None),
        ],
    )


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    pages = [tuple(page.values()) for page in read_table_rows(sample_dir, "pages")]
    assert_rows(queries.warc_round_trip(spark, sample_dir), expected_index(pages))
