"""A merge-on-read Parquet table that supports upserts and stays readable if a write is interrupted.

Each write goes to a new directory and becomes visible once committed to the table log. A snapshot
holds the full table and a delta holds only upserted or deleted rows, so the cost of an upsert
scales with its changes rather than the table's history. Readers merge the deltas with the
snapshot. Concurrent writers are not supported.
"""

import operator
import uuid
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from minutebook.operators.deduplication import first_per_key
from minutebook.operators.joins import lookup_join
from minutebook.operators.sieve import Sieve
from minutebook.schemas import BIGINT, BOOLEAN, JOBS, extend_schema
from minutebook.sources.filesystem import FileSystem
from minutebook.sources.table_log import Folder, TableLog, Version
from minutebook.sources.tables import empty_table, estimated_bytes

# Below this size there are too few files for data skipping to justify a sort.
CLUSTER_FROM_BYTES = 128 * 1024 * 1024
# Below this size, shuffling the whole table is faster than prefiltering the rows to shuffle.
SIEVE_FROM_BYTES = 4 * 1024 * 1024
_MAX_RANGES = 16


def _build_range_filter(keys_df: DataFrame, name: str) -> Column:
    """Build a few range predicates covering column ``name``, excluding its widest value gaps."""
    key, bucket = F.col(name), F.lit(0.0)
    if isinstance(keys_df.schema[name].dataType, NumericType):
        # Log-scale buckets grow by 0.4% each, so fewer than 23,000 cover all 64-bit integers.
        bucket = F.floor(256 * F.asinh(key))
    stats = (
        keys_df.groupBy(F.when(key.isNotNull(), bucket))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    bounds = sorted(tuple(row) for row in stats if row[0] is not None)
    splits_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][0] - bounds[i][0]
    )
    spans = pairwise([0, *sorted(splits_by_gap[: _MAX_RANGES - 1]), len(bounds)])
    ranges = [
        key.between(bounds[start][1], bounds[end - 1][2])
        for start, end in spans
        if bounds
    ]
    return reduce(operator.or_, ranges, key.isNull() & F.lit(len(bounds) < len(stats)))


class KeyedTable:
    """A table at ``path`` with the given ``schema``, unique on ``keys`` (null-safe equality).

    Compaction runs once the table has ``compact_after`` deltas. If they make up at least 10% of
    the table, they are merged into a new snapshot. Otherwise they are merged with each other, to
    avoid rewriting a large table for a few updates. Large writes are sorted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = tuple(keys)
        self.compact_after = compact_after
        self._change_schema = extend_schema(schema, _version=BIGINT, _removed=BOOLEAN)
        self._fs = FileSystem(spark, path)
        self._log = TableLog(self._fs, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._log.latest().number > 0

    def has_applied(self, increment: int) -> bool:
        """Return whether micro-batch ``increment`` or a later one has been committed."""
        return increment <= self._log.latest().last_increment

    def read(
        self, matching: DataFrame | None = None, prune_by: str | None = None
    ) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame.

        ``matching`` holds lookup values for some key columns and filters the stored rows before
        the merge. Set ``prune_by`` to the first key if it increases over time, as IDs do, to skip
        files outside the requested ranges. For large tables, full rows are shuffled only if they
        are likely to match or, in an unfiltered read, to have multiple versions.
        """
        version = self._log.latest()
        if not version.number:
            return empty_table(self.spark, self.schema)
        folders = [folder for folder in (version.snapshot, *version.changes) if folder]
        is_large = sum(folder.size for folder in folders) >= SIEVE_FROM_BYTES
        # Snapshots lack _version and _removed. Both read as null, which sorts as the oldest version.
        rows = self._scan(
            folders, self._change_schema if version.changes else self.schema
        )
        if prune_by:
            rows = rows.filter(_build_range_filter(matching, prune_by))
        if matching is not None:
            if is_large:
                rows, _ = Sieve.of_shared(rows, matching, matching.columns).split(rows)
            rows = lookup_join(rows, matching, matching.columns, "left_semi")
        if version.changes:
            if matching is not None:
                # Keys have few versions, so sorting to deduplicate before the shuffle isn't worth it.
                rows = self._latest(rows.repartition(*self.keys))
            elif is_large:
                maybe_duplicates, unique_rows = Sieve.of_repeated(
                    rows, self.keys
                ).split(rows)
                rows = unique_rows.unionByName(self._latest(maybe_duplicates))
            else:
                rows = self._latest(rows)
            rows = rows.filter("_removed IS NOT TRUE").select(*self.schema.names)
        return rows

    def ranges_of(self, keys_df: DataFrame) -> Column:
        """Build a range filter on the first key that covers ``keys_df``, for data skipping."""
        return _build_range_filter(keys_df, self.keys[0])

    def written_keys(self, range_filter: Column) -> DataFrame:
        """Return the key of each stored version or tombstone in range, without a shuffle."""
        return self._versions().filter(range_filter).select(*self.keys)

    def read_sifted(self, range_filter: Column, sieve: Sieve) -> DataFrame:
        """Return the current rows whose keys match ``range_filter`` and may be in ``sieve``.

        Rows are shuffled once by key, so a later exact match on those keys needs no extra shuffle.
        """
        candidates, _ = sieve.split(self._versions().filter(range_filter))
        return (
            self._latest(candidates)
            .filter("_removed IS NOT TRUE")
            .select(*self.schema.names)
        )

    def replace(
        self, rows: DataFrame, increment: int | None = None, is_sorted: bool = False
    ) -> None:
        """Overwrite the table with ``rows``. Set ``is_sorted`` if they are already in key order."""
        rows = rows.select(*self.schema.names)
        snapshot = rows if is_sorted else self._clustered(rows)
        self._write(snapshot, self._next_version(increment), None)

    def upsert(
        self,
        rows: DataFrame,
        removing: DataFrame | None = None,
        increment: int | None = None,
    ) -> None:
        """Delete the keys in ``removing``, then upsert ``rows``, in a single atomic commit."""
        if len(self._log.latest().changes) >= self.compact_after:
            self._make_room()
        changes = rows.select(*self.schema.names, F.lit(False).alias("_removed"))
        if removing is not None:
            tombstones = removing.select(*self.keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = self._next_version(increment)
        changes = changes.withColumn("_version", F.lit(version.number).cast("bigint"))
        self._write(changes, version, version.changes)

    def compact(self) -> None:
        """Merge all deltas into a new snapshot, so that reads become a plain Parquet scan."""
        self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention job to delete."""
        version = self._log.latest()
        active = {
            folder.name for folder in (version.snapshot, *version.changes) if folder
        }
        unused = (
            f for f in self._fs.glob(f"{self.path}/[0-9]*-*") if f.name not in active
        )
        return [
            f.path for f in unused if int(f.name.partition("-")[0]) <= version.number
        ]

    def _make_room(self) -> None:
        """Compact fully or merge recent deltas, skipping old ones larger than the rest combined."""
        version = self._next_version(None)
        sizes = [folder.size for folder in version.changes]
        if version.snapshot is None or 9 * sum(sizes) >= version.snapshot.size:
            self.compact()
            return
        merge_start = 0
        while merge_start < len(sizes) - 2 and sizes[merge_start] > sum(
            sizes[merge_start + 1 :]
        ):
            merge_start += 1
        merged = self._latest(
            self._scan(version.changes[merge_start:], self._change_schema)
        )
        self._write(self._clustered(merged), version, version.changes[:merge_start])

    def _scan(self, folders: Sequence[Folder], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder.name}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _versions(self) -> DataFrame:
        version = self._log.latest()
        if not version.number:
            return empty_table(self.spark, self._change_schema)
        folders = [folder for folder in (version.snapshot, *version.changes) if folder]
        return self._scan(folders, self._change_schema)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.keys, [F.desc("_version"), "_removed"])

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return (
            rows.orderBy(*self.keys)
            if estimated_bytes(rows) >= CLUSTER_FROM_BYTES
            else rows
        )

    def _next_version(self, increment: int | None) -> Version:
        latest = self._log.latest()
        last_increment = latest.last_increment if increment is None else increment
        return latest._replace(number=latest.number + 1, last_increment=last_increment)

    def _write(
        self, rows: DataFrame, version: Version, earlier: Sequence[Folder] | None
    ) -> None:
        """Commit ``rows`` as a delta after ``earlier``, or as a snapshot if ``earlier`` is None."""
        is_snapshot = earlier is None
        kind = "snapshot" if is_snapshot else "changes"
        name = f"{version.number:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/{name}", compression="zstd")
        folder = Folder(name, self._fs.size(f"{self.path}/{name}"))
        if is_snapshot:
            self._log.append(version._replace(snapshot=folder, changes=()))
        else:
            self._log.append(version._replace(changes=(*earlier, folder)))


def jobs_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the jobs table at ``path``, keyed by ``job_id``."""
    return KeyedTable(spark, path, JOBS, ["job_id"])
