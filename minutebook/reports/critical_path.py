"""Critical path analysis: the chain of jobs that determined each run attempt's duration.

The history has no declared dependencies, so each job is assumed to depend on the last job that
completed before it started. A slower runner on the critical path delays the whole run; jobs off
the path have slack.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions.nulls import all_not_null
from minutebook.functions.runners import has_positive_duration
from minutebook.operators.deduplication import first_per_key
from minutebook.operators.joins import lookup_join
from minutebook.operators.ordered import (
    max_before,
    partition_ordered_groups,
    count_before,
)
from minutebook.schemas import ATTEMPT_KEYS
from minutebook.workspace import checkpoint, scratch_tables

_NODE_KEYS = (*ATTEMPT_KEYS, "completed")


def run_critical_path(jobs: DataFrame, max_jobs_in_row: int = 1000) -> DataFrame:
    """Return one row per job on each attempt's critical path, with its wait time and run time.

    Jobs are counted per attempt first. Attempts with at most ``max_jobs_in_row`` jobs are collected
    into an array and scanned; larger attempts use distributed joins, with the same result.
    """
    executed_jobs = checkpoint(
        jobs.filter(
            all_not_null(*ATTEMPT_KEYS, "job_id") & has_positive_duration()
        ).select(
            *ATTEMPT_KEYS,
            "job_id",
            "job_name",
            F.unix_seconds("job_started_at").alias("started"),
            F.unix_seconds("job_completed_at").alias("completed"),
        )
    )
    job_counts = executed_jobs.groupBy(*ATTEMPT_KEYS).count()
    large_attempts = checkpoint(
        job_counts.filter(F.col("count") > max_jobs_in_row).select(*ATTEMPT_KEYS)
    )
    if large_attempts.isEmpty():
        steps = _critical_path_by_array_scan(executed_jobs)
    else:
        steps = _critical_path_by_array_scan(
            lookup_join(executed_jobs, large_attempts, ATTEMPT_KEYS, "left_anti")
        ).unionByName(
            _critical_path_by_pointer_doubling(
                lookup_join(executed_jobs, large_attempts, ATTEMPT_KEYS, "left_semi")
            )
        )
    ready_at = F.coalesce("before", F.unix_seconds("run_started_at"))
    return steps.select(
        *ATTEMPT_KEYS,
        (F.col("steps_before") + 1).cast("int").alias("step_no"),
        "job_id",
        "job_name",
        (F.col("started") - ready_at).alias("wait_sec"),
        (F.col("completed") - F.col("started")).alias("run_sec"),
    )


def _critical_path_by_array_scan(executed_jobs: DataFrame) -> DataFrame:
    """Scan jobs in reverse completion order, prepending each that completes by the path's start."""

    def extend_path(path: Column, job: Column) -> Column:
        precedes_path = job["completed"] <= path[0]["started"]
        return F.when(precedes_path, F.array_prepend(path, job)).otherwise(path)

    job = F.struct(
        (-F.col("completed")).alias("age"), "job_id", "job_name", "started", "completed"
    )
    sorted_jobs = F.col("latest_first")
    paths = (
        executed_jobs.groupBy(*ATTEMPT_KEYS)
        .agg(F.sort_array(F.collect_list(job)).alias("latest_first"))
        .withColumn(
            "path", F.aggregate(sorted_jobs, F.slice(sorted_jobs, 1, 1), extend_path)
        )
    )
    steps = F.transform(
        "path",
        lambda step, index: step.dropFields("age")
        .withField("steps_before", index)
        .withField("before", F.get("path", index - 1)["completed"]),
    )
    return paths.select(*ATTEMPT_KEYS, F.inline(steps))


def _critical_path_by_pointer_doubling(executed_jobs: DataFrame) -> DataFrame:
    """Find the critical path by doubling the known path and the jump distance on each iteration."""
    with scratch_tables(executed_jobs.sparkSession) as materialize:
        nodes = materialize(first_per_key(executed_jobs, _NODE_KEYS, ["job_id"]))
        path = materialize(
            nodes.groupBy(*ATTEMPT_KEYS).agg(F.max("completed").alias("completed"))
        )
        jumps = materialize(_predecessors(nodes))
        while True:
            ancestors = materialize(
                lookup_join(path, jumps, _NODE_KEYS).selectExpr(
                    *ATTEMPT_KEYS, "target AS completed"
                )
            )
            if ancestors.isEmpty():
                break
            path = path.unionByName(ancestors)
            next_jumps = jumps.toDF(*ATTEMPT_KEYS, "target", "beyond")
            doubled_jumps = lookup_join(jumps, next_jumps, [*ATTEMPT_KEYS, "target"])
            jumps = materialize(
                doubled_jumps.select(*_NODE_KEYS, F.col("beyond").alias("target"))
            )
        ordered_path = partition_ordered_groups(
            lookup_join(nodes, path, _NODE_KEYS, "left_semi"),
            ATTEMPT_KEYS,
            ["completed"],
        )
    return ordered_path.scan(
        steps_before=count_before(), before=max_before("completed")
    ).rows


def _predecessors(nodes: DataFrame) -> DataFrame:
    """Map each job, keyed by completion time, to the latest completion at or before its start."""
    events = F.posexplode(F.array("completed", "started")).alias("is_start", "moment")
    timeline = partition_ordered_groups(
        nodes.select(*_NODE_KEYS, events),
        ATTEMPT_KEYS,
        ["moment", "is_start", "completed"],
    )
    return (
        timeline.scan(
            target=max_before(F.when(F.col("is_start") == 0, F.col("moment")))
        )
        .rows.filter((F.col("is_start") == 1) & all_not_null("target"))
        .select(*_NODE_KEYS, "target")
    )
