"""Generate a small, seeded job history with the edge cases that the table schemas allow.

All data is synthetic, including the malformed text. Values are drawn from small sets so that ties,
duplicates and boundary values are common. The data is skewed: one job definition accounts for a
third of all rows.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from minutebook.schemas import FLAT_COLUMNS
from minutebook.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import builders
from tests.support.builders import DAY, BASE_TIMESTAMP, SLIM, at

REPOS = [
    "vorquell/monorepo",
    "vorquell/a_b",
    "vorquell_a/b",
    "Vorquell/a_b",
    "solo",
    "ü/検 x",
]
NAMES = [
    "lint",
    "Lint ",
    "unit (3.12)",
    'unit ("a", b)',
    "unit ()",
    "unit (x) (y)",
    " (odd)",
    " (\U0001f9ea)",
    " (Ａ)",
    "two\r\nlines\\",
    "docs-lint\n",
    None,
]
LABELS = ["ubuntu-latest"] * 5 + [SLIM] * 4
LABELS += [
    "Ubuntu-SLIM",
    "windows-slim",
    "macos-14",
    "slim-pool",
    "linux-on-windows",
    None,
]
SECONDS = [-1, 0, 1, 20, 20, 21, 30, 45, 59, 60, 60, 61, 120, 225, 720, 900, 901, 3600]
CONCLUSIONS = ["success"] * 10 + ["failure"] * 4
CONCLUSIONS += ["timed_out", "cancelled", "skipped", "Success", None]
INVALID_NUMBERS = [
    None,
    "",
    "null",
    "41x",
    "+7",
    " 7",
    "7\n",
    "1.0",
    "٣",
    "007",
    "-0",
    "9" * 19,
    "2147483648",
]
INVALID_NUMBERS += [
    "2025-02-30T10:00:00Z",
    "2025-01-06 09:00:00",
    "2025-01-06T24:00:00Z",
]
INVALID_NUMBERS += [
    "2025-01-06T09:00:00+01:00",
    "2025-01-06T09:00:00Z\n",
    "0000-01-01T00:00:00Z",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "[]",
    "null",
    '{"message":"slow down"}',
    "{}",
]

# Day offsets from BASE_TIMESTAMP, clustered around month ends and the models' holdout periods.
DAYS = [-37, -7, -6, -5, 0, 1, 23, 25, 26, 28, 53, 54, 84, 85, 114, 115, 116, 130]
# Offsets in seconds from 09:00, clustered around 30-minute gaps and midnight.
OFFSETS = [0, 0, 20, 60, 1800, 3600, 5401, 53940, 53999, 54000]
FIRST_OF_JUNE = 146 * DAY - 9 * 3600


def _job_rows(rng: random.Random, num_runs: int, first_id: int = 0) -> list[dict]:
    rows = []
    for _ in range(num_runs):
        is_hot_key = rng.random() < 0.45
        day = rng.choice(DAYS)
        start = day * DAY + rng.choice(OFFSETS)
        run_fields = {
            "repo": REPOS[0] if is_hot_key else rng.choice(REPOS),
            "workflow_file": (
                "ci.yml"
                if is_hot_key
                else rng.choice(["ci.yml", "ci.yml", "CI.yml", None])
            ),
            "workflow_name": (
                "CI" if is_hot_key else rng.choice([f"Build {n}" for n in range(20)])
            ),
            "run_id": rng.randrange(60) + 2**40,
            "run_number": rng.choice([*range(90), -(2**31), 2**31 - 1]),
            "event": rng.choice(
                ["push", "pull_request", "pull_request", "schedule", "release"]
            ),
            "branch": rng.choice(["main", "main", "main", "Main", None]),
            "run_started_at": at(start),
        }
        for _ in range(rng.randint(1, 9)):
            duration_sec = rng.choice(SECONDS) * (3 if is_hot_key and day > 100 else 1)
            row = builders.job(
                duration_sec if rng.random() < 0.98 else 2 * DAY,
                rng.choice(LABELS),
                start + rng.choice([-5, 0, 0, 20, 60, 120, 900]),
                job_id=(first_id + len(rows)) * 7919 % 100_003 - 50,
                job_name=(
                    "lint" if is_hot_key and rng.random() < 0.8 else rng.choice(NAMES)
                ),
                conclusion=rng.choice(CONCLUSIONS),
                runner_group=rng.choice(["Hosted", "Own", ""]),
                **run_fields,
            )
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                rows.append(_make_duplicate(rng, row, day))
    rng.shuffle(rows)
    return rows


def _make_duplicate(rng: random.Random, row: dict, day: int) -> dict:
    duplicate = row | {
        "batch": rng.choice(
            ["2025-01-06", "2025-01-26_2025-02-01", "2024-12-29_2025-01-04"]
        ),
        "fetched_at": BASE_TIMESTAMP
        + timedelta(days=day + rng.choice([1, 1, 8, 9, 40])),
    }
    random_value = rng.random()
    if random_value < 0.12:
        duplicate |= {"job_completed_at": None, "conclusion": None, "duration_sec": "0"}
    elif random_value < 0.3:
        duplicate[rng.choice(FLAT_COLUMNS)] = rng.choice(INVALID_NUMBERS + [None] * 8)
    elif random_value < 0.31:
        duplicate["duration_sec"] = rng.choice(["2147483647", "-2147483648"])
    return duplicate


def _pages(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def maybe_corrupt_field(record: dict) -> dict:
        field = rng.choice(list(record))
        if rng.random() < 0.1:
            del record[field]
        elif rng.random() < 0.15:
            invalid_values = [None, "", "x/", "2025-06-31T00:00:00Z"]
            record[field] = (
                rng.choice(invalid_values) if isinstance(record[field], str) else None
            )
        return record

    def make_run() -> dict:
        return builders.run_json(
            rng.randrange(25),
            name=rng.choice(NAMES),
            status=rng.choice(["completed", "completed", "in_progress"]),
            conclusion=rng.choice(["success", "failure", None]),
            created_at=at(
                FIRST_OF_JUNE + rng.choice([0, 1, 9, 30]) * DAY + rng.choice([-1, 0, 5])
            ),
            repository={"private": rng.choice([True, False, None])},
        )

    def make_job() -> dict:
        start = rng.choice(DAYS) * DAY
        return builders.job_json(
            rng.randrange(400) * 7919 % 100_003 - 50,
            rng.randrange(3, 28),
            name=rng.choice(NAMES),
            labels=rng.sample(
                ["self-hosted", "Linux", "WINDOWS", SLIM, ""], rng.randrange(4)
            ),
            started_at=at(start),
            completed_at=at(start + rng.choice(SECONDS)),
        )

    def make_pages(list_key: str, make_record, num_pages: int) -> list[dict]:
        bodies = []
        for _ in range(num_pages):
            items = [
                maybe_corrupt_field(make_record()) for _ in range(rng.randrange(7))
            ]
            text = json.dumps(
                {"total_count": rng.randrange(6), list_key: items, "more": [{}]}
            )
            malformed_bodies = [
                *MALFORMED_BODIES,
                text[:-1],
                text[: len(text) // 2],
                text + text,
                f"[{text}]",
            ]
            valid_body = rng.choice([text, text, f"\n {text}\r\n"])
            bodies.append(
                (
                    rng.choice(REPOS),
                    rng.choice(malformed_bodies) if rng.random() < 0.2 else valid_body,
                )
            )
        rows = builders.page_rows(bodies)
        for row in rows:
            is_refetched = row["page_id"] > num_pages * 0.7 and row["repo"] != REPOS[1]
            row["fetched_at"] += timedelta(days=190 if is_refetched else 170)
        return rows

    return make_pages("workflow_runs", make_run, 120), make_pages("jobs", make_job, 160)


def _batch_files(rng: random.Random) -> list[dict]:
    column_layouts = [
        FLAT_COLUMNS,
        sorted(FLAT_COLUMNS),
        FLAT_COLUMNS[:-1],
        ("b", *FLAT_COLUMNS, "a"),
    ]
    batches = [
        "2025-01-06",
        "2025-01-07",
        "2025-01-10_2025-01-31",
        "2025-01-12_2025-01-14",
    ]
    batches += [
        "2025-02-03",
        "2025-02-30",
        "2025-03-09_2025-03-01",
        "2025-04-01",
        "old copy",
        "..",
    ]

    def make_csv_content(columns) -> str:
        line_ending = rng.choice(["\n", "\r\n"])
        header = ",".join(columns) + line_ending
        rows = _job_rows(rng, 4, first_id=rng.randrange(300))
        body = builders.csv_text(rows, columns, line_ending).removeprefix(header)
        noise_lines = [
            line_ending,
            header,
            "too,few" + line_ending,
            "," * 25 + line_ending,
            " " + line_ending,
            "",
        ]
        text = header + rng.choice(noise_lines) + body + rng.choice(noise_lines)
        return rng.choice([text] * 5 + [text.removesuffix(line_ending), header, ""])

    file_names = [
        "jobs_all.csv",
        "jobs_a_b.csv",
        "jobs__.csv",
        "jobs_ab.csv",
        "JOBS_ALL.CSV",
    ]
    files = []
    for outdir in ["team-a", "Team A+b/100%", "検"]:
        for batch in rng.sample(batches, 8):
            for name in file_names:
                if name == "jobs_all.csv" or rng.random() < 0.25:
                    file = {"file_id": len(files), "outdir": outdir, "batch": batch}
                    file |= {
                        "file_name": name,
                        "content": make_csv_content(rng.choice(column_layouts)),
                    }
                    files.append(file)
    return files


def _rates() -> pa.Table:
    rates = [
        ("Linux", "standard", "2025-01-06", "0.007400"),
        ("Linux", "standard", "2025-02-01", "0.006350"),
        ("Linux", "slim", "2025-03-01", "0.001875"),
        ("macOS", "standard", "2024-01-01", "0.071000"),
        ("Windows", "slim", "2024-01-01", "0.000001"),
        ("Windows", "standard", "2026-01-01", "0.009600"),
    ]
    columns = TABLE_SCHEMAS["runner_rates"].names
    return pa.Table.from_pylist(
        [
            dict(zip(columns, (rate_id, *rate), strict=True))
            for rate_id, rate in enumerate(rates)
        ]
    )


def write_tables(output_dir: Path, **tables: list[dict] | pa.Table) -> None:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        data = tables.get(name, [])
        arrow_schema = to_arrow_schema(schema)
        table = (
            pa.Table.from_pylist(data, arrow_schema) if isinstance(data, list) else data
        )
        pq.write_table(table.cast(arrow_schema), table_path(str(output_dir), name))


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    run_pages, job_pages = _pages(rng)
    lines = [
        "# all",
        "",
        " vorquell / a_b # ours",
        *REPOS[1:4],
        "\tsolo",
        "solo\r",
        "no/pages",
    ]
    write_tables(
        output_dir,
        job_rows=_job_rows(rng, 350),
        run_pages=run_pages,
        job_pages=job_pages,
        batch_files=_batch_files(rng),
        repo_lines=[{"line": line} for line in lines],
        runner_rates=_rates(),
    )
