"""Build the jobs table by parsing, deduplicating and classifying rows from overlapping batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebook.functions import runners
from minutebook.functions.clock import format_timestamp, parse_timestamp
from minutebook.functions.text import empty_to_null, matches_like, parse_integer
from minutebook.operators.deduplication import first_per_key
from minutebook.operators.sieve import Sieve
from minutebook.schemas import BIGINT, FLAT_COLUMNS, FLAT_JOB, INT, TIME
from minutebook.session import built_once
from minutebook.workspace import Store

INTEGER_COLUMNS = tuple(
    field.name for field in FLAT_JOB if field.dataType in (INT, BIGINT)
)
TIME_COLUMNS = tuple(field.name for field in FLAT_JOB if field.dataType == TIME)

# A job with more duplicates than this is a hot key that could skew its partition.
MANY_COPIES = 1000


@built_once
def _parse_column(name: str) -> Column:
    if name in INTEGER_COLUMNS:
        return parse_integer(F.col(name), FLAT_JOB[name].dataType).alias(name)
    if name in TIME_COLUMNS:
        return parse_timestamp(F.col(name)).alias(name)
    return empty_to_null(F.col(name)).alias(name)


@built_once
def _parse_validated_column(name: str) -> Column:
    """Parse a column like ``_parse_column``, without revalidating the integer format."""
    if name in INTEGER_COLUMNS:
        return F.col(name).try_cast(FLAT_JOB[name].dataType).alias(name)
    return _parse_column(name)


@built_once
def _format_column(name: str) -> Column:
    if name in TIME_COLUMNS:
        return format_timestamp(F.col(name)).alias(name)
    return F.col(name).cast("string")


@built_once
def _classification_columns() -> dict[str, Column]:
    return {
        "billed_min": runners.billed_minutes(F.col("duration_sec")).cast("int"),
        "os_category": runners.os_category(F.col("runner_os")),
        "is_slim": runners.is_slim(F.col("runner_label")),
    }


def unreadable(name: str) -> Column:
    """Return whether a raw integer or timestamp column is non-empty but fails to parse."""
    return (F.coalesce(F.col(name), F.lit("")) != "") & _parse_column(name).isNull()


@built_once
def loadable() -> Column:
    """Return whether a raw row can be loaded: it has a repository and no malformed integers."""
    condition = F.col("repo").isNotNull() & (F.col("repo") != "")
    for name in INTEGER_COLUMNS:
        condition &= ~unreadable(name)
    return condition


def from_text(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the 18 string columns to their schema types; empty and malformed values become null.

    ``keep`` names additional columns to pass through.
    """
    return raw_df.select(*map(_parse_column, FLAT_COLUMNS), *keep)


def to_text(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format the 18 columns as strings for a CSV batch. This is the inverse of ``from_text``."""
    return rows.select(*map(_format_column, FLAT_COLUMNS), *keep)


def valid_rows(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the loadable rows without deduplicating. Malformed timestamps become null."""
    return raw_df.filter(loadable()).select(
        *map(_parse_validated_column, FLAT_COLUMNS), *keep
    )


@built_once
def copy_preference() -> tuple[Column, ...]:
    """Return the sort order for a job's duplicates, with the record to keep first.

    The latest completion time sorts first, so finished records precede unfinished ones. The other
    columns only break ties, which makes the result independent of row order and safe to recompute.
    """
    tiebreakers = [
        name for name in FLAT_COLUMNS if name not in ("job_id", "job_completed_at")
    ]
    return (F.desc_nulls_last("job_completed_at"), *map(F.asc_nulls_last, tiebreakers))


def deduplicate_jobs(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one parsed row per ``job_id`` and value of the ``within`` columns."""
    return first_per_key(rows, ["job_id", *within], copy_preference())


def classify(rows: DataFrame) -> DataFrame:
    """Add ``billed_min``, ``os_category`` and ``is_slim`` to parsed rows."""
    return rows.withColumns(_classification_columns())


def filter_repo(rows: DataFrame, pattern: str = "%") -> DataFrame:
    """Filter rows by a SQL LIKE pattern on ``repo``, such as ``acme/%`` for one organisation."""
    return rows.filter(matches_like(F.col("repo"), pattern))


def build_jobs(raw_df: DataFrame, repo_like: str = "%") -> DataFrame:
    """Build the jobs table, with one parsed and classified row per job.

    The repository filter runs before deduplication, so a non-matching duplicate never replaces a
    matching record.
    """
    return classify(deduplicate_jobs(_filter_valid_repo_rows(raw_df, repo_like)))


def build_sorted_jobs(
    raw_df: DataFrame, materialise: Store, repo_like: str = "%"
) -> DataFrame:
    """Build the jobs table sorted by ``job_id``, using one shuffle to both sort and deduplicate.

    The parsed rows are materialised first so that sampling the range bounds does not reparse them.
    """
    rows = materialise(_filter_valid_repo_rows(raw_df, repo_like))
    hot_key_filter = Sieve.of_repeated(rows, ["job_id"], more_than=MANY_COPIES)
    skewed_df, remaining_df = hot_key_filter.split(rows)
    partitioned_df = remaining_df.unionByName(
        deduplicate_jobs(skewed_df)
    ).repartitionByRange("job_id")
    return classify(deduplicate_jobs(partitioned_df)).sortWithinPartitions("job_id")


def _filter_valid_repo_rows(raw_df: DataFrame, repo_like: str) -> DataFrame:
    return valid_rows(raw_df if repo_like == "%" else filter_repo(raw_df, repo_like))
