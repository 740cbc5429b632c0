"""Load the jobs table by full overwrite or incremental upsert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutebook.operators.jobs import (
    deduplicate_jobs,
    build_jobs,
    build_sorted_jobs,
    classify,
)
from minutebook.operators.joins import lookup_join
from minutebook.operators.sieve import Sieve
from minutebook.sources.keyed_table import jobs_table
from minutebook.sources.tables import estimated_bytes
from minutebook.workspace import cached, scratch_tables, written

# At or above this input size, materializing typed rows costs less than it saves in the shuffle.
SORTED_LOAD_FROM_BYTES = 32 * 1024 * 1024


def load_jobs(raw_df: DataFrame, table_path: str, repo_like: str = "%") -> DataFrame:
    """Build the jobs table from raw text rows, overwrite ``table_path``, and read it back.

    Reports on the stored table skip deduplication and scan only the columns they need.
    """
    table = jobs_table(raw_df.sparkSession, table_path)
    if estimated_bytes(raw_df) < SORTED_LOAD_FROM_BYTES:
        table.replace(build_jobs(raw_df, repo_like))
    else:
        with scratch_tables(raw_df.sparkSession) as materialize:
            table.replace(
                build_sorted_jobs(raw_df, materialize, repo_like), is_sorted=True
            )
    return table.read()


def upsert_jobs(flat_df: DataFrame, table_path: str) -> DataFrame:
    """Upsert newly collected, typed rows into the jobs table without a full rewrite.

    A new job is ``inserted``. An existing job is ``updated`` only by a record that completed later,
    so an unfinished record never overwrites anything and the upsert is idempotent. Returns the
    resulting table with each job's ``outcome``, which is ``kept`` for unchanged jobs.
    """
    table = jobs_table(flat_df.sparkSession, table_path)
    incoming_ts = F.col("job_completed_at")
    stored_ts = F.col("stored.job_completed_at")
    outcome = F.when(F.col("stored").isNull(), "inserted").when(
        incoming_ts.isNotNull() & (stored_ts.isNull() | (stored_ts < incoming_ts)),
        "updated",
    )
    with cached(
        classify(deduplicate_jobs(flat_df.filter(F.col("repo") != "")))
    ) as incoming_df:
        existing_df = table.read(incoming_df.select("job_id"), prune_by="job_id")
        lookup_df = existing_df.select(
            "job_id", F.struct("job_completed_at").alias("stored")
        )
        outcomes_df = lookup_join(
            incoming_df, lookup_df, ["job_id"], "left"
        ).withColumn("outcome", outcome)
        changes_df = written(
            outcomes_df.filter(F.col("outcome").isNotNull()).drop("stored")
        )
    previous_df = table.read()
    table.upsert(changes_df)

    updated_ids = changes_df.filter(F.col("outcome") == "updated").select("job_id")
    candidates_df, unmatched_df = Sieve.of(updated_ids, ["job_id"]).split(previous_df)
    unchanged_df = unmatched_df.unionByName(
        lookup_join(candidates_df, updated_ids, ["job_id"], "left_anti")
    )
    return unchanged_df.withColumn("outcome", F.lit("kept")).unionByName(changes_df)
