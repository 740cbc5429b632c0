"""Write text files to a large number of directories on a local or mounted file system.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum
it creates there. With one small file per directory, that overhead dominates the write time.
"""

import os
import uuid
from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FolderName = Callable[[Column], Column]


def write_parts(
    lines: DataFrame,
    key_to_folder: FolderName,
    staging: str,
    header: str,
    lines_per_part: int,
) -> RDD:
    """Write each task's lines to part files with headers in ``<staging>/rows/<folder>``.

    ``key_to_folder`` must map each ``key`` to a distinct folder. It is evaluated once per part
    file, and lines are written in chunks, to avoid per-row calls.

    The write is lazy: run an action on the returned RDD, which yields each part file's folder.
    Files are renamed atomically to deterministic names, so task retries create no duplicates.
    """

    # Nested so they are pickled by value and executors don't need this package installed.
    def iter_chunks(batches):
        """Yield ``((key, part_no), lines)`` for consecutive lines in the same part file."""
        current_key, line_count = None, 0
        for batch in batches:
            runs, start = pc.run_end_encode(batch["key"]), 0
            for key, end in zip(
                runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
            ):
                if key != current_key:
                    current_key, line_count = key, 0
                while start < end:
                    part_no, lines_in_part = divmod(line_count, lines_per_part)
                    size = min(end - start, lines_per_part - lines_in_part)
                    yield (key, part_no), batch["line"].slice(start, size)
                    start = start + size
                    line_count = line_count + size

    def write_temp_parts(batches):
        os.mkdir(temp_dir := f"{staging}/{uuid.uuid4().hex}")
        schema = pa.schema(
            {"key": pa.binary(), "number": pa.int64(), "path": pa.string()}
        )
        parts = []
        for (key, part_no), chunks in groupby(
            iter_chunks(batches), key=lambda item: item[0]
        ):
            with open(path := f"{temp_dir}/{len(parts)}", "wb") as file:
                file.write(header.encode())
                for _, chunk in chunks:
                    # Copy the slice to get a contiguous buffer containing only these lines.
                    file.write(pa.concat_arrays([chunk]).buffers()[-1])
            parts.append({"key": key, "number": part_no, "path": path})
        yield pa.RecordBatch.from_pylist(parts, schema)

    def commit_parts(partition_id, parts):
        for folder, part_no, path in parts:
            os.makedirs(f"{staging}/rows/{folder}", exist_ok=True)
            os.replace(
                path,
                f"{staging}/rows/{folder}/part-{partition_id:05d}-{part_no:03d}.csv",
            )
            yield folder

    os.makedirs(f"{staging}/rows", exist_ok=True)
    key = F.col("key")
    line = F.concat("line", F.lit("\n"))
    return (
        lines.select(key.cast("binary"), line.cast("binary").alias("line"))
        .sortWithinPartitions("key")
        .mapInArrow(write_temp_parts, "key binary, number bigint, path string")
        .select(key_to_folder(key.cast("string")), "number", "path")
        .rdd.mapPartitionsWithIndex(commit_parts)
    )
