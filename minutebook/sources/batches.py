"""Read and write CSV batches in an output directory, and read archives of such directories.

::

    <outdir>/<batch>/
        jobs_all.csv              merged batch: one file, or a directory of part files with headers
        by_repo/                  the same rows, partitioned by repository
        jobs_<owner>_<name>.csv   one repository's rows, as written by other collectors
        _replaced/                files superseded by a later collection or merge

An archive is a table of whole files with ``file_id``, ``outdir``, ``batch``, ``file_name`` and
``content``. Batch readers accept either an output directory or an archive.
"""

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import RDD
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.functions.text import empty_to_null, matches_glob
from minutebook.operators.joins import lookup_join
from minutebook.schemas import (
    BATCH_FILES,
    FLAT_COLUMNS,
    FLAT_JOB_TEXT,
    TEXT,
    extend_schema,
)
from minutebook.session import preferring
from minutebook.sources import csv_records
from minutebook.sources.filesystem import OUTGOING_SUFFIX, SUCCESS_MARKER, FileSystem
from minutebook.sources.mounted_files import FolderName, write_parts
from minutebook.sources.tables import empty_table, estimated_bytes, repartition_if_small
from minutebook.workspace import written

BatchSource = str | DataFrame

MERGED_FILE = "jobs_all.csv"
PLAIN_REPO_FILES = "jobs_*_*.csv"
LOCATION_COLUMNS = ("outdir", "batch")

_REPO_FOLDER = "by_repo"
_HEADER_LINE = ",".join(FLAT_COLUMNS) + "\n"
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# About 40 MB, so that a part file is small enough to be read whole.
_RECORDS_PER_PART = 150_000
_BYTES_PER_PART = 40_000_000
# Compressed bytes; the uncompressed text is about ten times larger.
_ARCHIVE_BYTES_PER_TASK = 512 * 1024
# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_IN_NAME = re.compile(r"\A\.|[%/\\:*?\[\]{}\x00-\x1f]")


def read_batch_records(
    spark: SparkSession,
    source: BatchSource,
    batch_glob: str = "*",
    file_glob: str = MERGED_FILE,
    verbatim: bool = False,
) -> DataFrame:
    """Read matching files as ``split_files`` records with ``file_id``, ``outdir`` and ``batch``."""
    if isinstance(source, DataFrame):
        files = _repartition_archive(source).filter(
            matches_glob(F.col("file_name"), file_glob)
        )
        return csv_records.split_files(
            filter_by_batch_glob(files, batch_glob), verbatim
        )
    return read_file_records(
        spark, _matching_paths(spark, source, batch_glob, file_glob), verbatim
    )


def _repartition_archive(archive: DataFrame) -> DataFrame:
    """Repartition an archive to reduce skew, as a busy team's large files often share a split."""
    parallelism = archive.sparkSession.sparkContext.defaultParallelism
    # A table of unknown size gets an unbounded size estimate, so also cap by input partition count.
    max_tasks = 32 * archive.rdd.getNumPartitions()
    num_tasks = min(estimated_bytes(archive) // _ARCHIVE_BYTES_PER_TASK, max_tasks)
    return (
        archive.repartition(num_tasks, "file_id")
        if num_tasks > parallelism
        else repartition_if_small(archive)
    )


def read_file_records(
    spark: SparkSession, paths: list[str], verbatim: bool = False
) -> DataFrame:
    """Read records from explicit file paths, in the same format as ``read_batch_records``."""
    if not paths:
        return csv_records.split_files(empty_table(spark, BATCH_FILES), verbatim)
    records = csv_records.scan_files(spark, paths, verbatim=verbatim)
    return records.withColumns(_parse_location(F.col("file_id")))


def read_batches(
    spark: SparkSession, source: BatchSource, batch_glob: str = "*"
) -> DataFrame:
    """Read the merged batches as raw strings, matching columns by header name.

    Records whose field count differs from their header's are skipped.
    """
    return csv_records.select_by_name(
        read_batch_records(spark, source, batch_glob), LOCATION_COLUMNS
    )


def read_plain_repo_files(
    spark: SparkSession, source: BatchSource, batch_glob: str = "*"
) -> DataFrame:
    """Read ``jobs_<owner>_<name>.csv`` files as raw strings, matching columns by position."""
    records = read_batch_records(spark, source, batch_glob, PLAIN_REPO_FILES)
    return csv_records.select_by_position(records, LOCATION_COLUMNS)


def filter_by_batch_glob(rows: DataFrame, batch_glob: str = "*") -> DataFrame:
    """Filter to rows whose ``batch`` name matches a glob, regardless of the rows' timestamps."""
    return (
        rows
        if batch_glob == "*"
        else rows.filter(matches_glob(F.col("batch"), batch_glob))
    )


def list_files(
    spark: SparkSession, source: BatchSource, file_glob: str = MERGED_FILE
) -> DataFrame:
    """List ``outdir``, ``batch`` and ``length`` in bytes for each matching file or part file."""
    if isinstance(source, DataFrame):
        files = source.filter(matches_glob(F.col("file_name"), file_glob))
        return files.select(
            *LOCATION_COLUMNS, F.octet_length("content").alias("length")
        )
    paths = _matching_paths(spark, source, "*", file_glob)
    if not paths:
        return list_files(spark, empty_table(spark, BATCH_FILES))
    files = spark.read.format("binaryFile").load(paths)
    return files.withColumns(_parse_location(F.col("_metadata.file_path"))).select(
        *LOCATION_COLUMNS, "length"
    )


def finished_batches(spark: SparkSession, outdir: str) -> set[str]:
    """Return the names of batches whose merged file is complete.

    A directory of part files needs a success marker; a single file needs more than a header.
    """
    fs = FileSystem(spark, outdir)
    pattern = f"{outdir}/*/{MERGED_FILE}"
    paths = [marker.parent for marker in fs.glob(f"{pattern}/{SUCCESS_MARKER}")]
    paths += [
        f.path
        for f in fs.glob(pattern)
        if not f.is_folder and f.size > len(_HEADER_LINE)
    ]
    return {path.split("/")[-2] for path in paths}


def write_repos(text_rows: DataFrame, outdir: str, batch: str) -> None:
    """Write a batch partitioned by repository, overwriting only the partitions in the input.

    Partition names combine a readable prefix with a hash of the exact name, so that ``a_b/c``,
    ``a/b_c`` and ``A/b_c`` don't collide on any file system.
    """
    spark = text_rows.sparkSession
    rows = text_rows.select(*FLAT_COLUMNS)
    # A small repository gets one file; a large one stays split along its input partitions.
    num_tasks = max(rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    rows = rows.repartitionByRange(
        num_tasks, F.xxhash64("repo"), F.spark_partition_id()
    )
    fs = FileSystem(spark, outdir)
    folder = f"{outdir}/{batch}/{_REPO_FOLDER}"
    if fs.is_mounted:
        with fs.staging(outdir) as staging:
            _write_mounted_parts(
                rows, F.col("repo"), fs.mounted_path(staging), _repo_partition
            ).count()
            fs.publish_each(f"{staging}/rows", folder)
        return
    writer = csv_writer(rows.withColumn("repo_key", _repo_key(F.col("repo"))))
    if fs.exists(folder):
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("repo_key").csv(folder)


def _repo_key(repo: Column) -> Column:
    prefix = F.substring(F.regexp_replace(repo, "[^A-Za-z0-9.-]", "_"), 1, 100)
    return F.concat_ws("-", prefix, F.substring(F.sha2(repo, 256), 1, 32))


def _repo_partition(repo: Column) -> Column:
    return F.concat(F.lit("repo_key="), _repo_key(repo))


def read_repos(spark: SparkSession, outdir: str, batch: str) -> DataFrame:
    """Read every repository's rows as strings from a batch that ``write_repos`` has written to.

    A repository without a partition falls back to its standalone CSV file and then to the merged
    file, which is the only file in a backfilled or imported batch. The partitions' many small
    files are scanned only once.
    """
    parts = read_csv_with_schema(spark, [f"{outdir}/{batch}/{_REPO_FOLDER}"])
    rows = written(parts.coalesce(_estimate_num_partitions(parts)))
    for fallback in (
        read_plain_repo_files(spark, outdir, batch),
        read_batches(spark, outdir, batch),
    ):
        loaded_repos = rows.select("repo").distinct()
        rows = rows.unionByName(
            lookup_join(
                fallback.select(*FLAT_COLUMNS), loaded_repos, ["repo"], "left_anti"
            )
        )
    return rows


def write_merged(
    text_rows: DataFrame,
    root: str,
    levels: Sequence[str] = ("batch",),
    always: Iterable[tuple[str, ...]] = (),
) -> list[str]:
    """Write one merged file per value of the ``levels`` partition columns and return the paths.

    A single Spark job writes all files to a staging directory. Each is then renamed to
    ``<root>/<level>/.../jobs_all.csv``, so an interrupted write never leaves a partial file that
    looks complete. Partition values listed in ``always`` get a header-only file if they are empty.
    """
    fs = FileSystem(text_rows.sparkSession, root)
    if not fs.is_mounted:
        writer = csv_writer(text_rows.select(*FLAT_COLUMNS, *levels)).format("csv")
        return _write_batches(text_rows.sparkSession, writer, root, levels, always)
    with fs.staging(root) as staging:
        partition = F.concat_ws("/", *map(_partition_name, levels))
        names = set(
            _write_mounted_parts(
                text_rows, partition, fs.mounted_path(staging)
            ).collect()
        )
        partitions = [f"{staging}/rows/{name}" for name in sorted(names)]
        return _publish_batches(fs, staging, partitions, root, len(levels), always)


def copy_into_merged(
    records: DataFrame, files: DataFrame, root: str, levels: Sequence[str]
) -> list[str]:
    """Write verbatim ``read_batch_records`` output like ``write_merged``, with any field count.

    ``files`` lists the source files, whose sizes determine the number of part files per batch.
    Each part file gets a header.
    """
    spark = records.sparkSession
    num_parts = (F.floor(F.sum("length") / _BYTES_PER_PART) + 1).alias("parts")
    part_counts = written(files.groupBy(*levels).agg(num_parts))
    (extra_parts,) = part_counts.agg(F.sum(F.col("parts") - 1)).first()
    num_tasks = spark.sparkContext.defaultParallelism + (extra_parts or 0)

    # Assign a batch's parts to consecutive tasks, so no task writes two headers into one file.
    partition_id = F.pmod(F.hash(*levels) + F.col("part"), F.lit(num_tasks)).cast("int")
    headers = part_counts.selectExpr(
        *levels, "explode(sequence(0L, parts - 1)) AS part"
    )
    data_rows = lookup_join(
        records.filter("record IS NOT NULL"), part_counts, levels
    ).selectExpr(
        *levels,
        "pmod(xxhash64(file_id, place), parts) AS part",
        "file_id",
        "place",
        "record",
    )
    lines = (
        headers.withColumn("record", F.lit(_HEADER_LINE.rstrip()))
        .unionByName(data_rows, allowMissingColumns=True)
        .repartitionById(num_tasks, partition_id)
        .withColumns({level: _partition_value_expr(level) for level in levels})
        .sortWithinPartitions(*levels, "file_id", "place")
        .select(*levels, "record")
    )
    return _write_batches(spark, lines.write.format("text"), root, levels, always=())


def _write_batches(
    spark: SparkSession,
    writer: DataFrameWriter,
    root: str,
    levels: Sequence[str],
    always: Iterable[tuple[str, ...]],
) -> list[str]:
    fs = FileSystem(spark, root)
    with fs.staging(root) as staging:
        writer.partitionBy(*levels).save(f"{staging}/rows")
        partitions = fs.glob(
            "/".join([staging, "rows", *[f"{level}=*" for level in levels]])
        )
        paths = [partition.path for partition in partitions]
        return _publish_batches(fs, staging, paths, root, len(levels), always)


def _publish_batches(
    fs: FileSystem,
    staging: str,
    partitions: Iterable[str],
    root: str,
    depth: int,
    always: Iterable[tuple[str, ...]],
) -> list[str]:
    staged = {_folder(_partition_values(path, depth)): path for path in partitions}
    for folder in set(map(_folder, always)) - set(staged):
        staged[folder] = f"{staging}/empty/{folder}"
        fs.write_text(f"{staged[folder]}/part-00000.csv", _HEADER_LINE)
    with ThreadPoolExecutor() as pool:
        return list(
            pool.map(lambda name: _publish(fs, staged[name], f"{root}/{name}"), staged)
        )


def read_merged(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``write_merged`` output as strings, with ``outdir`` and ``batch`` as leading columns."""
    if paths:
        parts = read_csv_with_schema(spark, paths)
        with_location = parts.withColumns(_parse_location(F.col("_metadata.file_path")))
        rows = with_location.coalesce(_estimate_num_partitions(parts))
    else:
        rows = empty_table(spark, extend_schema(FLAT_JOB_TEXT, outdir=TEXT, batch=TEXT))
    return rows.select(*LOCATION_COLUMNS, *FLAT_COLUMNS)


def _matching_paths(
    spark: SparkSession, folder: str, batch_glob: str, file_glob: str
) -> list[str]:
    """Return the matching paths, escaped because Spark's readers treat every path as a glob.

    If a writer was interrupted while replacing a merged file, the previous version is used.
    """
    fs = FileSystem(spark, folder)
    pattern = f"{folder}/{batch_glob}/{file_glob}"
    if not fs.exists(folder):
        raise FileNotFoundError(f"no such folder of batches: {folder}")
    if file_glob != MERGED_FILE:
        # Return the glob itself: with one file per repository and batch, there are too many to list.
        return [pattern] if fs.matches_any(pattern) else []
    paths = {file.path for file in fs.glob(pattern)}
    outgoing_paths = (file.path for file in fs.glob(pattern + OUTGOING_SUFFIX))
    paths |= {
        path
        for path in outgoing_paths
        if path.removesuffix(OUTGOING_SUFFIX) not in paths
    }
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in sorted(paths)]


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for the batch CSV dialect that writes headers and preserves values as is."""
    return rows.write.options(
        **_CSV_OPTIONS, **_NO_TRIM_OPTIONS, maxRecordsPerFile=_RECORDS_PER_PART
    )


def _write_mounted_parts(
    text_rows: DataFrame,
    key: Column,
    staging: str,
    key_to_folder: FolderName = lambda key: key,
) -> RDD:
    """Serialise rows in the same format as ``csv_writer`` and pass them to ``write_parts``."""
    line = F.to_csv(F.struct(*FLAT_COLUMNS), _CSV_OPTIONS | _NO_TRIM_OPTIONS)
    lines = text_rows.select(key.alias("key"), line.alias("line"))
    return write_parts(lines, key_to_folder, staging, _HEADER_LINE, _RECORDS_PER_PART)


def read_csv_with_schema(
    spark: SparkSession, paths: Sequence[str], schema: StructType = FLAT_JOB_TEXT
) -> DataFrame:
    """Read files written by ``csv_writer`` using an explicit schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    # By default, Spark launches one file listing task per directory.
    num_tasks = str(4 * spark.sparkContext.defaultParallelism)
    with preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    ):
        return reader.csv(list(paths))


def _estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count from scan size, avoiding a task for every few small files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(4 * parallelism, estimated_bytes(df) // _BYTES_PER_PART)


def _publish(fs: FileSystem, staged_path: str, folder: str) -> str:
    merged_path = f"{folder}/{MERGED_FILE}"
    fs.publish(staged_path, merged_path)
    fs.write_text(f"{merged_path}/{SUCCESS_MARKER}", "")
    return merged_path


def _partition_value_expr(level: str) -> Column:
    """Normalise a partition value as the writer would, so the write preserves the sort order."""
    return F.coalesce(empty_to_null(F.col(level)), F.lit(_HIVE_DEFAULT_PARTITION))


def _partition_name(level: str) -> Column:
    """Build ``<level>=<value>``, escaping the value so the result is a single path segment."""
    value = _partition_value_expr(level)
    for char in "%/\\\0":
        value = F.replace(value, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.concat(F.lit(f"{level}="), value)


def _partition_values(path: str, depth: int) -> list[str]:
    """Parse partition values from a path, e.g. ``a`` and ``b`` from ``.../outdir=a/batch=b``."""
    return [unquote(segment.partition("=")[2]) for segment in path.split("/")[-depth:]]


def _folder(names: Iterable[str]) -> str:
    """Build a relative path with one segment per name, escaped to prevent path traversal."""
    return "/".join(
        _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", name)
        or _HIVE_DEFAULT_PARTITION
        for name in names
    )


def _parse_location(file_uri: Column) -> dict[str, Column]:
    """Parse a file's ``outdir`` and ``batch``, decoding URI and then directory name escapes."""

    def segment_from_end(position: int) -> Column:
        return F.substring_index(F.substring_index(file_uri, "/", -position), "/", 1)

    def unescape(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    def ancestor_name(levels_up: int) -> Column:
        is_part = segment_from_end(2).isin(MERGED_FILE, MERGED_FILE + OUTGOING_SUFFIX)
        name = F.when(is_part, segment_from_end(levels_up + 2)).otherwise(
            segment_from_end(levels_up + 1)
        )
        decoded = F.when(name == _HIVE_DEFAULT_PARTITION, "").when(
            name.contains("%"), unescape(unescape(name))
        )
        return decoded.otherwise(name)

    return {"outdir": ancestor_name(2), "batch": ancestor_name(1)}
