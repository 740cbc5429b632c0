"""CI usage and cost analytics on PySpark.

The main entry points are exported here. Individual reports are in ``minutebook.reports``, models
in ``minutebook.models`` and live tables in ``minutebook.streaming``.
"""

from minutebook.operators.jobs import build_jobs
from minutebook.plans.analyze import analyze_batches, analyze_rows, collect_and_analyze
from minutebook.plans.collect import Landing, backfill, collect_batch
from minutebook.plans.load import load_jobs, upsert_jobs
from minutebook.prices import Prices
from minutebook.sources.batches import read_batches
from minutebook.sources.keyed_table import jobs_table
from minutebook.sources.pages import read_pages
from minutebook.sources.repo_list import read_repo_list

__all__ = [
    "Landing",
    "Prices",
    "analyze_batches",
    "analyze_rows",
    "backfill",
    "build_jobs",
    "collect_and_analyze",
    "collect_batch",
    "jobs_table",
    "load_jobs",
    "read_batches",
    "read_pages",
    "read_repo_list",
    "upsert_jobs",
]
