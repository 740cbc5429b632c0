"""Streaming ingestion: flatten API pages into job rows as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from minutebook.functions.nulls import all_not_null
from minutebook.operators import collection
from minutebook.operators.collection import LANDING_ORDER, RUN_FIELDS
from minutebook.schemas import (
    BIGINT,
    FLAT_COLUMNS,
    FLAT_JOB,
    INT,
    RUN_KEYS,
    extend_schema,
)
from minutebook.sources.pages import job_records, run_records
from minutebook.sources.repo_list import require_repos
from minutebook.streaming.live_table import LiveTable
from minutebook.workspace import cached

_RECORD_KEYS = ("run_id", "repo", *LANDING_ORDER)
_FLAT_RECORD = extend_schema(FLAT_JOB, page_id=BIGINT, item_no=INT)
_RUN_RECORD = StructType(
    [field for field in _FLAT_RECORD if field.name in _RECORD_KEYS + RUN_FIELDS]
)
_JOB_RECORD = StructType(
    [field for field in _FLAT_RECORD if field.name not in RUN_FIELDS]
)


class LiveCollection(LiveTable):
    """Joins run page and job page streams into flat job rows for the listed repositories.

    Jobs may arrive long before their run passes the status filter, and run records may arrive out
    of order, so both record types are persisted. Each micro-batch flattens its own jobs, plus the
    stored jobs of any run whose earliest record it contains. Rows are keyed by their source
    record, which makes reprocessing idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        repos: DataFrame,
        status: str = "completed",
    ) -> None:
        super().__init__(spark, folder)
        collection.validate_status(status)
        require_repos(repos)
        self.repos = repos
        self.status = status
        self.runs = self.table("run_records", _RUN_RECORD, _RECORD_KEYS)
        self.jobs = self.table("job_records", _JOB_RECORD, _RECORD_KEYS)
        self.flat_rows = self.table("flat_rows", _FLAT_RECORD, _RECORD_KEYS)

    def prepare(self, run_pages: DataFrame, job_pages: DataFrame) -> DataFrame:
        run_pages = collection.filter_by_repos(run_pages, self.repos)
        job_pages = collection.filter_by_repos(job_pages, self.repos)
        runs = collection.filter_by_status(run_records(run_pages), self.status)
        runs = runs.select(*_RUN_RECORD.names, F.lit(True).alias("is_run"))
        jobs = job_records(job_pages).select(
            *_JOB_RECORD.names, F.lit(False).alias("is_run")
        )
        return runs.unionByName(jobs, allowMissingColumns=True).filter(
            all_not_null("run_id")
        )

    def update(self, rows: DataFrame, increment: int) -> None:
        with cached(rows) as records:
            new_runs = records.filter("is_run")
            new_jobs = records.filter("NOT is_run")
            existing_runs = self.runs.read(
                records.select(*RUN_KEYS).distinct(), prune_by="run_id"
            )
            self.runs.upsert(new_runs)
            # Treat redelivered records as new, so a replayed micro-batch selects the same jobs.
            prior_runs = existing_runs.join(new_runs, list(_RECORD_KEYS), "left_anti")
            affected_runs = prior_runs.withColumn("is_new", F.lit(False)).unionByName(
                new_runs.select(*_RUN_RECORD.names, F.lit(True).alias("is_new"))
            )
            with cached(collection.deduplicate_runs(affected_runs)) as runs:
                pending = self.jobs.read(
                    runs.filter("is_new").select(*RUN_KEYS), prune_by="run_id"
                )
                jobs = pending.unionByName(new_jobs.select(*_JOB_RECORD.names))
                self.flat_rows.upsert(collection.join_runs(jobs, runs))
            self.jobs.upsert(new_jobs)

    def read(self) -> DataFrame:
        return self.flat_rows.read().select(*FLAT_COLUMNS)
