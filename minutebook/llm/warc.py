"""Writing web pages as WARC archives, and reading archives in parallel without an index.

A task that starts mid-archive cannot distinguish a record from a payload that looks like one, such
as a nested WARC file. Tasks therefore only report candidates, each with the offset at which its
successor would start. Valid records are those reachable from the start of the file. Pointer
jumping finds them: first within each split, then across splits in a logarithmic number of joins.

Executors open the files with ``pyarrow.fs``, so directories must be on storage that it supports: a
shared mount, HDFS, S3 or GCS.
"""

import base64
import hashlib
import math
import re
import string
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from minutebook.llm.frames import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    sanitized_text,
)
from minutebook.llm.warc_records import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    Read,
    read_record_at,
    serialize_record,
)
from minutebook.operators.joins import lookup_join
from minutebook.sources.filesystem import FileSystem
from minutebook.workspace import Store, scratch_tables, written

DAMAGED = "damaged"

_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BYTES_PER_TASK = 128 << 20
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
}
_RECORD_SCHEMA = pa.schema(
    [("path", pa.string()), ("offset", pa.int64())]
    + [(name, pa.string()) for name in _HEADER_COLUMNS]
    + [("payload", pa.binary())]
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    compress: bool = True,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per page to a new directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is a ``response``, and the others are ``revisit`` records that refer to it. Each task writes
    one hidden temporary file and then renames it, so task retries do not duplicate output.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Null HTML gives
    an empty payload, and a null URL omits the target URI. Spaces, control characters and non-ASCII
    characters in a URL are percent-encoded. Rows with a null id are dropped and the rest are
    deduplicated by id. Empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    filesystem = FileSystem(spark, output_dir)
    if filesystem.exists(output_dir):
        raise FileExistsError(output_dir)
    filesystem.write_text(f"{output_dir}/_STARTED", "")
    root = filesystem.root
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = sanitized_text("html").cast("binary").alias("payload")
    payloads = deduplicate_by_id(pages.select("page_id", "url", payload), "page_id")
    with scratch_tables(spark) as materialize:
        large_payloads = payloads.where(F.length("payload") >= min_revisit_bytes)
        digests = materialize(
            large_payloads.select(
                "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
            )
        )
        records = limit_arrow_batch_size(payloads).join(
            materialize(_find_revisits(digests)), "page_id", "left"
        )
        counts = records.mapInArrow(
            lambda batches: _write_archive(
                batches, root, compress, f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
            ),
            "n_records long",
        )
        (n_records,) = counts.agg(F.sum("n_records")).first()
    filesystem.write_text(f"{output_dir}/_SUCCESS", "")
    return n_records or 0


def read_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = 4 << 20
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files in a directory, from any writer.

    Columns: ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to_id``, ``url``,
    ``captured_at`` and ``payload``. Archives from ``write_warc`` also populate the page ids
    ``page_id`` and ``refers_to``. In a corrupt or truncated file, one row of type ``damaged`` marks
    the first invalid record, and the rest of the file is skipped. A task buffers one split of
    ``split_bytes`` plus the record that crosses its end; the split size does not affect the result.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = (
        reader.load(input_dir)
        .select("path", F.col("length").alias("size"))
        .where("size > 0")
    )
    max_size, total_size = (
        value or 0 for value in files.agg(F.max("size"), F.sum("size")).first()
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, total_size // _BYTES_PER_TASK
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS offset"
    )
    with scratch_tables(spark) as materialize:
        candidates = splits.repartition(n_partitions, "path", "offset").mapInArrow(
            lambda batches: _find_candidate_offsets(batches, split_bytes),
            "path string, size long, offset long, jump long",
        )
        max_splits = math.ceil(max_size / split_bytes)
        entries = written(
            _find_split_entry_offsets(
                files, materialize(candidates), max_splits, materialize
            )
        )
    records = entries.repartition(n_partitions, "path", "offset").mapInArrow(
        lambda batches: _read_records(batches, split_bytes),
        from_arrow_schema(_RECORD_SCHEMA),
    )
    return records.withColumns(
        {
            "page_id": _parse_page_id("record_id"),
            "refers_to": _parse_page_id("refers_to_id"),
        }
    )


def build_payload_index(records: DataFrame) -> DataFrame:
    """Replace ``payload`` in ``read_warc`` output with ``payload_bytes`` and ``payload_digest``.

    The size and hex SHA-1 digest are computed from the bytes read. A revisit takes both from the
    response that it refers to, or gets nulls if that response is not in ``records``.
    """
    size = F.length("payload").cast("long")
    digest = F.sha1("payload")
    metadata_cols = {"payload_bytes": size, "payload_digest": digest}
    index = written(records.withColumns(metadata_cols).drop("payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = index.where("record_type = 'response' AND record_id IS NOT NULL")
    originals = responses.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max(F.struct(*metadata_cols)).alias("original")
    )
    revisits = lookup_join(
        index.where(is_revisit).drop(*metadata_cols),
        originals,
        ["refers_to_id"],
        "left",
    )
    return index.where(~is_revisit).unionByName(
        revisits.select("*", "original.*").drop("original")
    )


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast(
        "long"
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``refers_to`` for pages sharing a payload with a higher-id page."""
    canonical_pages = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    return (
        lookup_join(digests, canonical_pages, ["digest"])
        .where("page_id != refers_to")
        .drop("digest")
    )


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    return arrow_fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _write_archive(
    batches: Iterator[pa.RecordBatch], output_dir: str, compress: bool, date: str
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    task, (filesystem, fs_path) = TaskContext.get(), _resolve_filesystem(output_dir)
    temp_path = f"{fs_path}/_attempt-{task.taskAttemptId()}"
    n_records = 0
    with filesystem.open_output_stream(temp_path, compression=None) as archive:
        for batch in chain([first_batch], batches):
            archive.write(
                b"".join(_serialize_page(p, date, compress) for p in batch.to_pylist())
            )
            n_records += len(batch)
    filesystem.move(
        temp_path, f"{fs_path}/part-{task.partitionId():05}.warc{'.gz' * compress}"
    )
    yield pa.record_batch({"n_records": [n_records]})


def _serialize_page(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = quote(page["url"], safe=string.punctuation)
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{_PAGE_URN}{page['refers_to']}>"
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return serialize_record(
        fields, http_header if is_revisit else http_header + payload, compress
    )


@contextmanager
def _open_archive(path: str, start: int, end: int) -> Iterator[Read]:
    """Open an archive for random access, prefetching bytes ``start`` to ``end`` in one request."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as archive:
        size = archive.size()
        buffer = archive.read_at(end - start, start)

        def read(offset: int, count: int) -> bytes:
            count = min(count, size - offset)
            if count <= 0:
                return b""
            if start <= offset and offset + count <= end:
                return buffer[offset - start : offset - start + count]
            return archive.read_at(count, offset)

        yield read


def _iter_split_ranges(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple]:
    """Yield each row's file path, file size, offset and the end of the split containing it."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        end = min(row["size"], (row["offset"] // split_bytes + 1) * split_bytes)
        yield row["path"], row["size"], row["offset"], end


def _find_candidate_offsets(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield every ``offset`` that parses as a record, and where its chain exits the split."""
    for path, size, start, end in _iter_split_ranges(batches, split_bytes):
        is_compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if is_compressed else PLAIN_MAGIC
        with _open_archive(path, start, min(size, end + len(magic) - 1)) as read:
            matches = re.finditer(
                re.escape(magic), read(start, end - start + len(magic) - 1)
            )
            links = [
                (start + match.start(), record.successor)
                for match in matches
                if (
                    record := read_record_at(read, start + match.start(), is_compressed)
                )
            ]
        if links:
            offsets, successors = np.array(links).T
            chain_ends = _find_chain_ends(offsets, successors)
            jumps = pa.array(chain_ends, mask=chain_ends < end)
            columns = [[path] * len(links), [size] * len(links), offsets, jumps]
            yield pa.record_batch(columns, names=["path", "size", "offset", "jump"])


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Apply pointer jumping until no successor is in ``offsets``, which must be ascending."""
    while True:
        target_idx = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
        is_candidate = offsets[target_idx] == successors
        if not is_candidate.any():
            return successors
        successors = np.where(is_candidate, successors[target_idx], successors)


def _find_split_entry_offsets(
    files: DataFrame, candidates: DataFrame, max_splits: int, materialize: Store
) -> DataFrame:
    """Return the first offset in each split that is reachable from the start of its file."""
    join_keys = ["path", "offset"]
    targets = candidates.where("jump < size").selectExpr(
        "path", "size", "jump AS offset"
    )
    entry_candidates = files.withColumn("offset", F.lit(0).cast("long")).unionByName(
        targets.distinct()
    )
    pointers = entry_candidates.join(candidates.drop("size"), join_keys, "left")
    pointers = pointers.withColumn("is_reached", F.col("offset") == 0)
    for _ in range(max(max_splits - 1, 0).bit_length()):
        pointers = materialize(pointers)
        reached = pointers.where("is_reached AND jump < size")
        reached = reached.selectExpr("path", "jump AS offset", "true AS is_new")
        next_hops = pointers.selectExpr("path", "offset AS jump", "jump AS further")
        pointers = (
            pointers.join(reached, join_keys, "left")
            .join(next_hops, ["path", "jump"], "left")
            .selectExpr(
                *join_keys,
                "size",
                "further AS jump",
                "is_reached OR is_new AS is_reached",
            )
        )
    return pointers.where("is_reached").select("path", "size", "offset")


def _read_records(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read records sequentially from each verified entry offset to the end of its split."""
    for path, _, offset, end in _iter_split_ranges(batches, split_bytes):
        rows, buffered_bytes = [], 0
        with _open_archive(path, offset, end) as read:
            while offset < end and (
                record := read_record_at(read, offset, path.endswith(".gz"))
            ):
                header = {
                    name: record.fields.get(field)
                    for name, field in _HEADER_COLUMNS.items()
                }
                rows.append(
                    {"path": path, "offset": offset, "payload": record.payload} | header
                )
                offset, buffered_bytes = record.successor, buffered_bytes + len(
                    record.block
                )
                if buffered_bytes >= split_bytes:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if offset < end:
            rows.append({"path": path, "offset": offset, "record_type": DAMAGED})
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
