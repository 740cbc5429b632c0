"""The streaming jobs table, also the base class for reports over deduplicated jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutebook.operators.jobs import (
    deduplicate_jobs,
    classify,
    copy_preference,
    valid_rows,
)
from minutebook.operators.sieve import Sieve
from minutebook.schemas import JOBS
from minutebook.streaming.live_table import LiveTable
from minutebook.workspace import cached, scratch_tables


class LiveJobs(LiveTable):
    """Deduplicates a raw stream by job. Only a higher-ranked duplicate replaces a stored row."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.jobs = self.table("jobs", JOBS, ["job_id"])

    def prepare(self, raw: DataFrame) -> DataFrame:
        return valid_rows(raw)

    def update(self, rows: DataFrame, increment: int) -> None:
        # Commit the jobs table last, so a micro-batch replayed before then yields the same changes.
        if self.jobs.has_applied(increment):
            return
        with cached(rows), self._changes(rows) as changes:
            self.follow(changes, increment)
            self.jobs.upsert(changes.filter(F.col("weight") > 0), increment=increment)

    def follow(self, changes: DataFrame, increment: int) -> None:
        """Update tables derived from the jobs. Report subclasses override this hook.

        ``changes`` holds each upserted row with ``weight`` 1, and a retraction of each replaced
        row with ``weight`` -1.
        """

    def read(self) -> DataFrame:
        return self.jobs.read()

    @contextmanager
    def _changes(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield the upserts and retractions for a micro-batch.

        Most rows are new jobs without duplicates and need no shuffle. The remaining rows and
        their matching stored jobs are shuffled once.
        """
        incoming = classify(rows).withColumn("weight", F.lit(1))
        range_filter = self.jobs.ranges_of(rows)
        with scratch_tables(self.spark) as store:
            duplicate_ids = _duplicate_job_ids(
                rows, self.jobs.written_keys(range_filter)
            )
            duplicate_filter = Sieve.of(duplicate_ids, ["job_id"]).kept_in(store)
            dupes, unique = duplicate_filter.split(incoming)
            existing = self.jobs.read_sifted(range_filter, duplicate_filter)
            yield unique.unionByName(
                store(_resolve_upsert_conflicts(deduplicate_jobs(dupes), existing))
            )


def _duplicate_job_ids(incoming: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return incoming job IDs that are duplicated within the batch or were previously written."""
    tagged_ids = incoming.selectExpr("job_id", "true AS arrives").unionByName(
        existing_keys.selectExpr("job_id", "false AS arrives")
    )
    has_duplicates = F.bool_or("arrives") & (F.count("*") > 1)
    return (
        tagged_ids.groupBy("job_id")
        .agg(has_duplicates.alias("has_copies"))
        .filter("has_copies")
    )


def _resolve_upsert_conflicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming jobs that are new or outrank the existing row, plus the rows they replace.

    Both inputs are already partitioned by ``job_id``, which the union preserves for the window.
    """
    # There are at most two rows per job. Ties keep the existing row and emit no change.
    window = Window.partitionBy("job_id").orderBy(*copy_preference(), "weight")
    return (
        incoming.unionByName(existing.withColumn("weight", F.lit(-1)))
        .withColumn("wins", F.row_number().over(window) == 1)
        .filter(F.col("wins") == (F.col("weight") > 0))
        .drop("wins")
    )
