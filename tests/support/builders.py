"""Builders for small inline test inputs. All names and values are synthetic."""

import csv
import io
import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from minutebook.operators.jobs import build_jobs
from minutebook.plans.collect import Landing
from minutebook.schemas import FLAT_COLUMNS, JOB_ROWS, PAGES

BASE_TIMESTAMP = datetime(2025, 1, 6, 9, tzinfo=UTC)
DAY = 86400
SLIM = "ubuntu-slim"

_ids = itertools.count(30_000_000_000)


def at(seconds: int = 0) -> str:
    """The time ``seconds`` after 2025-01-06T09:00:00Z, as the service writes it."""
    return f"{BASE_TIMESTAMP + timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%SZ}"


def moment(seconds: int = 0) -> datetime:
    """Return the same timestamp as ``at`` as a naive UTC datetime, matching collected results."""
    return (BASE_TIMESTAMP + timedelta(seconds=seconds)).replace(tzinfo=None)


def job(
    seconds: int | None = 30,
    label: str | None = "ubuntu-latest",
    start: int = 0,
    **fields,
):
    """Build a raw row for a successful ``lint`` job with a unique ID. ``fields`` override defaults."""
    row = {
        "repo": "acme/api",
        "workflow_name": "CI",
        "workflow_file": "ci.yml",
        "run_id": 9_000_000_000 + start,
        "run_number": 1,
        "event": "push",
        "branch": "main",
        "run_started_at": at(start),
        "job_id": next(_ids),
        "job_name": "lint",
        "runner_label": label,
        "runner_os": label or "unknown",
        "runner_group": "Hosted",
        "status": "completed",
        "conclusion": "success",
        "job_started_at": at(start),
        "job_completed_at": None if seconds is None else at(start + seconds),
        "duration_sec": seconds,
        "batch": "2025-01-06",
        "fetched_at": BASE_TIMESTAMP + timedelta(days=1),
    } | fields
    return {
        name: str(value) if isinstance(value, int) else value
        for name, value in row.items()
    }


def frame(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, rows, JOB_ROWS)


def create_jobs_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return build_jobs(create_raw_df(spark, rows))


def run_json(run_id: int | None, **fields) -> dict:
    return {
        "id": run_id,
        "name": "CI",
        "head_branch": "main",
        "path": ".ci/workflows/ci.yml",
        "run_number": 1,
        "event": "push",
        "status": "completed",
        "conclusion": "success",
        "created_at": at(),
        "run_started_at": at(),
    } | fields


def job_json(job_id: int | None, run_id: int | None, **fields) -> dict:
    return {
        "id": job_id,
        "run_id": run_id,
        "name": "lint",
        "labels": ["ubuntu-latest"],
        "runner_group_name": "Hosted",
        "status": "completed",
        "conclusion": "success",
        "started_at": at(5),
        "completed_at": at(35),
    } | fields


def page_rows(
    bodies: Iterable[tuple[str, str | dict | None]], first_id: int = 1
) -> list[dict]:
    """Build page rows from (repository, body) pairs, with increasing page IDs and fetch times."""
    return [
        {
            "page_id": page_id,
            "repo": repo,
            "fetched_at": BASE_TIMESTAMP + timedelta(days=1, seconds=page_id),
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for page_id, (repo, body) in enumerate(bodies, first_id)
    ]


def create_landing(
    spark: SparkSession, runs_by_repo: dict[str, list], jobs_by_repo: dict[str, list]
) -> Landing:
    """Create a ``Landing`` with one run page and one job page per repository."""
    run_pages = page_rows(
        (repo, {"workflow_runs": items}) for repo, items in runs_by_repo.items()
    )
    job_pages = page_rows(
        (repo, {"jobs": items}) for repo, items in jobs_by_repo.items()
    )
    return Landing(frame(spark, run_pages, PAGES), frame(spark, job_pages, PAGES))


def csv_text(
    rows: Iterable[dict], columns: Sequence[str] = FLAT_COLUMNS, end: str = "\n"
) -> str:
    """Serialize rows to CSV with an unquoted header and every data field quoted."""
    buffer = io.StringIO()
    buffer.write(",".join(columns) + end)
    writer = csv.writer(buffer, lineterminator=end, quoting=csv.QUOTE_ALL)
    writer.writerows([row.get(name) for name in columns] for row in rows)
    return buffer.getvalue()


def csv_records(text: str) -> list[list[str]]:
    """Parse CSV text with Python's ``csv`` module, skipping empty lines."""
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def snapshot(directory: Path) -> dict[Path, bytes]:
    """Map each file under ``directory`` to its contents, for asserting that nothing changed."""
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}
