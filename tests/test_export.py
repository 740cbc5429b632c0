"""Test that reports are exported as complete CSV and Markdown files, readable without Spark."""

import pytest

from minutebook.plans.export import REPORT_TITLES, export_reports
from minutebook.queries import analysis
from tests.support.builders import csv_records, job, create_jobs_df
from tests.support.compare import assert_rows, rows, run_reference_sql


def parts(directory) -> list[str]:
    return [part.read_bytes().decode() for part in sorted(directory.glob("part-*"))]


def test_all_reports_round_trip_through_export(spark, awkward_dir):
    exported_df = analysis.export_reports(spark, awkward_dir)
    expected, expected_row_numbers = [], []
    for name in REPORT_TITLES:
        for row_no, row in enumerate(run_reference_sql(name, awkward_dir), start=1):
            if row.get("median_sec") is not None:
                row["median_sec"] = float(row["median_sec"])
            expected.append(
                dict.fromkeys(exported_df.drop("row_no").columns)
                | row
                | {"report": name}
            )
            expected_row_numbers.append((name, row_no))
    assert_rows(exported_df.drop("row_no"), expected)
    assert_rows(exported_df.select("report", "row_no"), expected_row_numbers)


def test_export_overwrites_previous_output_with_complete_ordered_files(spark, tmp_path):
    names = [f"r{minutes}" for minutes in range(60, 0, -1)]
    names[0] = ' a,"b"\\|\r\né '
    jobs_df = create_jobs_df(
        spark, [job(60 * (60 - index), repo=name) for index, name in enumerate(names)]
    )
    export_reports(jobs_df, None, str(tmp_path), ["overview", "repo_summary"])
    reexported_df = export_reports(
        jobs_df, None, str(tmp_path), ["repo_summary", "slim_candidates"]
    )
    assert sorted(rows(reexported_df, "row_no", "repo")) == list(
        enumerate(names, start=1)
    )

    export_dir = tmp_path / "export"
    assert not (export_dir / "overview.csv").exists()
    parsed_parts = [
        csv_records(part)[1:] for part in parts(export_dir / "repo_summary.csv")
    ]
    assert [record[0] for part in parsed_parts for record in part] == names
    assert parts(export_dir / "slim_candidates.csv")[0].startswith(
        "repo,workflow_file,job_name,"
    )

    title, _, header, _, first_row, *other_rows = "".join(
        parts(export_dir / "repo_summary.md")
    ).splitlines()
    assert title == f"## {REPORT_TITLES['repo_summary']}" and header.startswith(
        "| repo | unique_jobs |"
    )
    assert first_row == r'|  a,"b"\\\|<br>é  | 1 | 1 | 1.0 | 60 | 0.36 |'
    assert [line.split()[1] for line in other_rows] == names[1:]


@pytest.mark.parametrize("names", [[], ["no_such_report"], ["billable_cost"]])
def test_invalid_report_selection_writes_nothing(spark, tmp_path, names):
    with pytest.raises(ValueError, match="choose reports"):
        export_reports(create_jobs_df(spark, [job()]), None, str(tmp_path), names)
    assert not list(tmp_path.iterdir())
