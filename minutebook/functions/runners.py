"""Column expressions for classifying runners by job label and calculating billable time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from minutebook.functions.clock import MINUTE, seconds_between
from minutebook.functions.text import empty_to_null

# Label keywords that identify each operating system. The first matching OS takes precedence.
OS_KEYWORDS = {
    "Linux": ("ubuntu", "linux"),
    "Windows": ("windows",),
    "macOS": ("macos",),
}

# Jobs on the slim runner time out after 15 minutes.
SLIM_LIMIT_SEC = 15 * MINUTE


def _contains_any(label: Column, *keywords: str) -> Column:
    return label.rlike("(?i)" + "|".join(keywords))


def runner_label(labels: Column) -> Column:
    """Join a job's labels with ``;``, preserving their order; null if there are none."""
    return empty_to_null(F.array_join(labels, ";"))


def runner_os(labels: Column) -> Column:
    """Return the first label containing an OS keyword (case-insensitive), or ``unknown``."""
    keywords = [
        keyword for os_keywords in OS_KEYWORDS.values() for keyword in os_keywords
    ]
    os_labels = F.filter(labels, lambda label: _contains_any(label, *keywords))
    return F.coalesce(F.get(os_labels, 0), F.lit("unknown"))


def os_category(label: Column) -> Column:
    """Classify an OS label as ``Linux``, ``Windows``, ``macOS`` or ``Other``, ignoring case."""
    matches = [
        F.when(_contains_any(label, *keywords), os)
        for os, keywords in OS_KEYWORDS.items()
    ]
    return F.coalesce(*matches, F.lit("Other"))


def is_slim(label: Column) -> Column:
    """Check whether the joined labels contain ``slim``. Case-sensitive, unlike OS matching."""
    return F.coalesce(label.contains("slim"), F.lit(False))


def runner_type(category: Column, has_slim_label: Column) -> Column:
    """Return the runner's pricing tier. Only Linux has a ``slim`` tier."""
    return F.when((category == "Linux") & has_slim_label, "slim").otherwise("standard")


def duration_sec(started_at: Column, completed_at: Column) -> Column:
    """Return the duration in seconds, which may be negative; 0 if either timestamp is null."""
    return F.coalesce(seconds_between(started_at, completed_at), F.lit(0)).try_cast(
        "int"
    )


def billed_minutes(seconds: Column) -> Column:
    """Round seconds up to whole minutes. Zero, negative and null durations bill as one minute."""
    return F.greatest(F.ceil(seconds / MINUTE), F.lit(1))


def is_linux_job() -> Column:
    """Check whether a job in the jobs table ran on Linux."""
    return F.col("os_category") == "Linux"


def succeeded() -> Column:
    """Check whether a job's conclusion is exactly ``success``."""
    return F.col("conclusion") == "success"


def failed() -> Column:
    """Check whether a job's conclusion is exactly ``failure``."""
    return F.col("conclusion") == "failure"


def failed_or_timed_out() -> Column:
    """Check whether a job failed or timed out. Cancelled and skipped jobs do not match."""
    return F.col("conclusion").isin("failure", "timed_out")


def has_positive_duration() -> Column:
    """Check whether a job has both timestamps and completed after it started."""
    return F.col("job_completed_at") > F.col("job_started_at")
