"""Data quality checks for silent data loss in ingestion: invalid pages, rows, files, and gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutebook.functions.clock import parse_date
from minutebook.functions.nulls import all_not_null
from minutebook.functions.text import empty_to_null
from minutebook.operators.jobs import (
    INTEGER_COLUMNS,
    TIME_COLUMNS,
    unreadable,
    valid_rows,
)
from minutebook.operators.joins import lookup_join
from minutebook.operators.ordered import partition_ordered_groups, previous_row
from minutebook.operators.sieve import Sieve
from minutebook.schemas import FLAT_COLUMNS, RUN_KEYS
from minutebook.sources.csv_records import is_well_formed
from minutebook.sources.pages import JOB_LIST, RUN_LIST, parse_pages
from minutebook.workspace import written

ROW_DROPPED = "row_dropped"
VALUE_LOST = "value_lost"


def unusable_pages(run_pages: DataFrame, job_pages: DataFrame) -> DataFrame:
    """Return the pages that yield no records, with the reason (``empty``, ``unreadable`` or
    ``no_list``), the response body and the API error ``message``, if any.
    """

    def validate_pages(pages: DataFrame, source: str, list_name: str) -> DataFrame:
        reason = (
            F.when(empty_to_null(F.col("body")).isNull(), "empty")
            .when(F.col("page").isNull(), "unreadable")
            .when(F.col("page")[list_name].isNull(), "no_list")
        )
        return parse_pages(pages, list_name).select(
            F.lit(source).alias("source"),
            "page_id",
            "repo",
            "fetched_at",
            reason.alias("reason"),
            "page.message",
            "body",
        )

    runs = validate_pages(run_pages, "run_pages", RUN_LIST)
    jobs = validate_pages(job_pages, "job_pages", JOB_LIST)
    return runs.unionByName(jobs).filter(all_not_null("reason"))


def find_invalid_rows(raw_jobs: DataFrame) -> DataFrame:
    """Return the full raw rows that are dropped on load or have an unparseable timestamp.

    ``faults`` lists each invalid field's ``column_name``, ``raw_value`` and ``effect``.
    """

    def build_check(col_name: str, is_invalid: Column, effect: str) -> Column:
        details = F.struct(
            F.lit(col_name).alias("column_name"),
            F.col(col_name).alias("raw_value"),
            F.lit(effect).alias("effect"),
        )
        return F.when(is_invalid, details)

    checks = [
        build_check("repo", empty_to_null(F.col("repo")).isNull(), ROW_DROPPED),
        *[build_check(name, unreadable(name), ROW_DROPPED) for name in INTEGER_COLUMNS],
        *[build_check(name, unreadable(name), VALUE_LOST) for name in TIME_COLUMNS],
    ]
    invalid_rows = raw_jobs.filter(F.coalesce(*checks).isNotNull())
    return invalid_rows.withColumn("faults", F.array_compact(F.array(*checks)))


def explode_invalid_fields(invalid_rows: DataFrame) -> DataFrame:
    """Explode ``find_invalid_rows`` output to one row per invalid field, with batch and job ID."""
    return invalid_rows.select(
        "batch", F.col("job_id").alias("raw_job_id"), F.inline("faults")
    )


def audit_csv_files(records: DataFrame) -> DataFrame:
    """Report record counts and header schema drift for each file from ``read_batch_records``."""
    expected_cols = F.lit(list(FLAT_COLUMNS))
    header = F.coalesce("header", F.array())
    extra_cols = F.filter(header, lambda name: ~name.isin(*FLAT_COLUMNS))
    is_reordered = F.array_intersect(header, expected_cols) != F.array_intersect(
        expected_cols, header
    )
    return (
        records.groupBy("file_id", "outdir", "batch", "header")
        .agg(
            F.count("fields").alias("records"),
            F.count_if(~is_well_formed()).alias("malformed"),
        )
        .withColumns(
            {
                "missing_columns": F.array_join(
                    F.array_except(expected_cols, header), ","
                ),
                "extra_columns": F.array_join(extra_cols, ","),
                "reordered": is_reordered,
            }
        )
        .drop("header")
    )


def conflicting_job_copies(raw_jobs: DataFrame) -> DataFrame:
    """Find jobs whose valid duplicates conflict, so the row deduplication keeps affects reports.

    Most jobs have one row. A prefilter on the IDs alone removes most of those before full rows
    are shuffled. Its false positives are dropped later because they have only one version.
    """
    keyed_jobs = raw_jobs.withColumn("id", F.col("job_id").try_cast("bigint")).filter(
        all_not_null("id")
    )
    duplicate_candidates, _ = Sieve.of_repeated(keyed_jobs, ["id"]).split(keyed_jobs)
    valid_candidates = written(valid_rows(duplicate_candidates, keep=["batch"]))

    def flag_conflicting_column(col_name: str) -> Column:
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(col_name) != F.max(col_name)), col_name)

    value_cols = [name for name in FLAT_COLUMNS if name != "job_id"]
    conflicts = (
        valid_candidates.groupBy(*FLAT_COLUMNS)
        .count()
        .groupBy("job_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *map(flag_conflicting_column, value_cols)).alias(
                "differing_columns"
            ),
        )
        .filter(F.col("versions") > 1)
    )
    batch_counts = valid_candidates.groupBy("job_id").agg(
        F.count_distinct("batch").alias("batches")
    )
    return conflicts.join(batch_counts, "job_id").select(
        "job_id", "copies", "versions", "batches", "differing_columns"
    )


def batch_coverage_gaps(merged_files: DataFrame) -> DataFrame:
    """Find gaps between the date ranges encoded in ``batch`` names, per ``outdir``.

    Empty files and batches with custom names are ignored. Each window partition holds at most one
    row per day.
    """
    name_parts = F.split("batch", "_")
    start_date = parse_date(F.element_at(name_parts, 1))
    end_date = parse_date(F.element_at(name_parts, -1))
    date_ranges = (
        merged_files.filter(
            (F.col("length") > 0) & (F.size(name_parts) <= 2) & (start_date <= end_date)
        )
        .groupBy("outdir", start_date.alias("first"))
        .agg(F.max(end_date).alias("last"))
    )
    window = Window.partitionBy("outdir").orderBy("first")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        date_ranges.select(
            "outdir",
            F.date_add(F.max("last").over(preceding_window), 1).alias("gap_from"),
            F.date_sub("first", 1).alias("gap_to"),
        )
        .withColumn("days", F.datediff("gap_to", "gap_from") + 1)
        .filter(F.col("days") > 0)
    )


def missing_run_numbers(jobs: DataFrame) -> DataFrame:
    """Find gaps in each workflow's run numbers, with the time range to backfill."""
    workflow_keys = ("repo", "workflow_file")
    run_numbers = (
        jobs.filter(all_not_null("workflow_file", "run_number"))
        .groupBy(*workflow_keys, "run_number")
        .agg(F.min("run_started_at").alias("started"))
    )
    ordered_runs = partition_ordered_groups(
        run_numbers, workflow_keys, ["run_number"]
    ).scan(below=previous_row("run_number", "started"))
    missing_count = F.col("run_number").cast("bigint") - F.col("below.run_number") - 1
    return ordered_runs.rows.filter(missing_count > 0).select(
        *workflow_keys,
        (F.col("below.run_number") + 1).alias("first_missing"),
        (F.col("run_number") - 1).alias("last_missing"),
        missing_count.alias("missing_runs"),
        F.col("below.started").alias("after_time"),
        F.col("started").alias("before_time"),
    )


def incomplete_runs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Reconcile run records with job records.

    A run's ``problem`` is ``no_run`` if only its jobs were ingested, ``no_jobs`` if it is completed
    but has no job records, and ``short`` if it has fewer distinct jobs than its pages reported.
    """
    run_statuses = (
        runs.filter(all_not_null("run_id"))
        .groupBy(*RUN_KEYS)
        .agg(F.bool_or(F.col("status").eqNullSafe("completed")).alias("completed"))
    )
    job_counts = (
        jobs.filter(all_not_null("run_id"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.count_distinct("job_id").alias("found"),
            F.max("total_count").alias("announced_jobs"),
        )
    )
    problem = (
        F.when(F.col("completed").isNull(), "no_run")
        .when(F.col("found").isNull() & F.col("completed"), "no_jobs")
        .when(F.col("found") < F.col("announced_jobs"), "short")
    )
    return (
        run_statuses.join(job_counts, list(RUN_KEYS), "full")
        .select(
            *RUN_KEYS,
            problem.alias("problem"),
            F.coalesce("found", F.lit(0)).alias("found_jobs"),
            "announced_jobs",
        )
        .filter(all_not_null("problem"))
    )
