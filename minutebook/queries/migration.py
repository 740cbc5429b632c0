"""Queries for planning and verifying migrations to the slim runner."""

from pyspark.sql import DataFrame, SparkSession

from minutebook.plans import migrate
from minutebook.prices import LIST_PRICES, Prices
from minutebook.queries import inputs
from minutebook.reports import (
    blockers,
    migration,
    missing_software,
    renames,
    slim_planning,
)
from minutebook.sources.tables import read_table
from minutebook.workspace import new_folder


def slim_savings_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank slim candidates for migration by estimated savings."""
    return slim_planning.slim_savings_plan(inputs.jobs(spark, data_dir))


def flag_slim_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag slim candidates that likely need software missing from the slim runner."""
    return blockers.flag_slim_blockers(inputs.jobs(spark, data_dir))


def slim_missing_software(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slim candidates with any step commands that are missing from the slim runner."""
    return missing_software.slim_missing_software(
        inputs.jobs(spark, data_dir),
        read_table(spark, data_dir, "job_definitions"),
        read_table(spark, data_dir, "runner_software"),
    )


def slim_slowdown_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each job would still be cheaper on the slim runner if it ran slower there."""
    return slim_planning.slim_slowdown_scenarios(inputs.jobs(spark, data_dir))


def slim_limit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how close each job on the slim runner comes to the time limit."""
    return slim_planning.slim_limit_risk(inputs.jobs(spark, data_dir))


def slim_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly slim runner adoption per organization."""
    return slim_planning.slim_adoption(inputs.jobs(spark, data_dir))


def runner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's runner history, including migrations and rollbacks."""
    return migration.runner_history(inputs.jobs(spark, data_dir))


def migration_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four weeks before and after each migrated job's first slim run."""
    return migration.migration_cutover(inputs.jobs(spark, data_dir))


def migration_realized_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly cost of slim jobs with their estimated cost on the standard runner."""
    return migration.migration_realized_savings(inputs.jobs(spark, data_dir))


def migration_failure_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether jobs have a higher failure rate on the slim runner."""
    return migration.migration_failure_shift(inputs.jobs(spark, data_dir))


def migration_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect statistically significant slowdowns on the slim runner using a rank test."""
    return migration.migration_rank_test(inputs.jobs(spark, data_dir))


def match_renamed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the old and new names of jobs renamed during migration to the slim runner."""
    return renames.match_renamed_jobs(inputs.jobs(spark, data_dir))


def verify_migration_plan(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-03-01T00:00:00Z",
    prices: Prices = LIST_PRICES,
) -> DataFrame:
    """Save the slim candidates as of ``cutoff`` as a plan and return each migration outcome."""
    raw_df = read_table(spark, data_dir, "job_rows")
    plan = migrate.store_plan(raw_df, new_folder(spark, "plan"), cutoff, prices)
    return migrate.verify_plan(plan, inputs.jobs(spark, data_dir), cutoff, prices)
