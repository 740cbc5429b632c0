"""Test the CLI workflows end to end."""

import json

import pytest

from minutebook import cli
from tests.support.builders import (
    csv_text,
    job,
    job_json,
    create_raw_df,
    run_json,
    write_file,
)


@pytest.fixture
def minutebook(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces ``{}`` in a command with ``tmp_path`` and returns stdout."""

    def run_cli(command: str, *extra_args: str) -> str:
        cli.main([*command.replace("{}", str(tmp_path)).split(), *extra_args], spark)
        return capsys.readouterr().out

    write_file(
        tmp_path / "runs/acme/api/1.json", json.dumps({"workflow_runs": [run_json(1)]})
    )
    jobs = [job_json(job_id, 1, name="a|b\nc") for job_id in range(3)]
    write_file(tmp_path / "jobs/acme/api/1.json", json.dumps({"jobs": jobs}))
    return run_cli


PAGE_ARGS = "--run-pages {}/runs --job-pages {}/jobs"


def read_part_files(directory) -> str:
    return "".join(part.read_text() for part in sorted(directory.glob("part-*")))


def test_run_sql_report_and_analyze(minutebook, tmp_path):
    historical_jobs = [
        job(60 * minutes, repo=f"globex/r{minutes}") for minutes in range(4, 30)
    ]
    write_file(tmp_path / "out/2024-12-01/jobs_all.csv", csv_text(historical_jobs))
    dir_args = "--outdir {}/out --results {}/r"
    output = minutebook(f"run acme/api --date 2025-01-06 {PAGE_ARGS} {dir_args}")
    assert "| acme/api | 1 | 3 |" in output
    assert (
        r"| acme/api | ci.yml | a\|b<br>c | ubuntu-latest | 3 | 30 | 30 | 3 |" in output
    )
    ranked_repos = [
        line.split()[1] for line in output.splitlines() if line.startswith("| globex")
    ]
    assert ranked_repos == [f"globex/r{minutes}" for minutes in range(29, 3, -1)]

    assert "| 29 |" in minutebook("sql --results {}/r", "SELECT count(*) FROM jobs")
    output = minutebook("report failure_rates --results {}/r --set min_runs=2 --rows 1")
    assert "Only the first 1 rows" in output

    analyze_args = "--batches 2025* --repo-like acme/% --price-linux-standard 1"
    output = minutebook(f"analyze {dir_args} {analyze_args}")
    assert (
        "| 2025-01 | Linux | false | 3 | 3 | 3.0 |" in output and "globex" not in output
    )


def test_import_export_plan_and_verify(minutebook, tmp_path):
    public_run = run_json(1, repository={"private": False})
    write_file(
        tmp_path / "runs/acme/api/1.json",
        json.dumps({"workflow_runs": [public_run]}) * 2,
    )
    assert "| run_pages | page | 2 |" in minutebook("import-pages {}/p " + PAGE_ARGS)
    write_file(tmp_path / "out/day/jobs_all.csv", csv_text([job() for _ in range(3)]))
    minutebook("analyze --outdir {}/out --results {}/r")

    input_args = "--results {}/r --run-pages {}/p/run_pages.parquet"
    expected_row = "| acme/api | public | 3 | 0.018 | 0.0 |"
    assert expected_row in minutebook(f"report billable_cost {input_args}")
    assert "| billable_cost | 1 |" in minutebook(f"export billable_cost {input_args}")
    assert expected_row in read_part_files(tmp_path / "r/export/billable_cost.md")

    minutebook("plan {}/plan --results {}/r")
    output = minutebook("verify {}/plan --since 2025-01-06 --results {}/r")
    assert "| 3 | 3 | 0 | waiting |" in output


def test_backfill_and_compact(minutebook):
    backfill_args = "--from 2025-01-05 --to 2025-01-06 --outdir {}/out"
    assert "| 2025-01-05 | 0 | 0 | 0 | 0 |" in minutebook(
        f"backfill acme/api {PAGE_ARGS} {backfill_args}"
    )
    assert "| 2025-01-01_2025-01-31 | 3 | 1 | 3 |" in minutebook(
        "compact {}/new --outdir {}/out"
    )


def test_check_commands_report_data_quality_issues(minutebook, tmp_path):
    # The error response and the malformed number are synthetic.
    write_file(tmp_path / "runs/acme/api/1.json", '{"message": "slow down"}')
    output = minutebook(f"check-pages {PAGE_ARGS}")
    assert (
        "| no_list | slow down |" in output
        and "| acme/api | 1 | no_run | 3 |" in output
    )
    minutebook("check-pages --output {}/refetch --format csv " + PAGE_ARGS)
    assert "acme/api,1,no_run,3,\n" in read_part_files(
        tmp_path / "refetch/incomplete_runs"
    )

    write_file(
        tmp_path / "out/2025-01-06/jobs_all.csv", csv_text([job(job_id=7, run_id="x")])
    )
    write_file(
        tmp_path / "out/2025-01-09/jobs_all.csv", csv_text([job()]) + "too,few\n"
    )
    output = minutebook("check-batches --outdir {}/out")
    assert (
        "| 2025-01-07 | 2025-01-08 | 2 |" in output
        and "| 2025-01-09 | 2 | 1 |" in output
    )
    assert "| 2025-01-06 | 7 | run_id | x | row_dropped |" in output


def test_follow_prints_monthly_trend(minutebook, spark, tmp_path):
    create_raw_df(spark, [job(61)]).write.parquet(str(tmp_path / "inbox"))
    output = minutebook("follow monthly_trend {}/inbox --results {}/r")
    assert "| 2025-01 | Linux | false | 1 | 2 | 0.01 |" in output


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (f"run {PAGE_ARGS} " + "--outdir {}/out", "no repositories"),
        (
            f"run acme/api --from 2025-01-06 {PAGE_ARGS} " + "--outdir {}/out",
            "both its start and",
        ),
        ("analyze --outdir {}/out", "no such folder"),
        ("report overview", "run 'analyze' first"),
        ("report search_jobs", "needs --set name_like"),
        ("report failure_rates --set runs=3", "has no setting runs"),
    ],
)
def test_usage_errors_exit_with_message_and_write_nothing(
    minutebook, tmp_path, command, message
):
    with pytest.raises(SystemExit, match=message):
        minutebook(command + " --results {}/r")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["jobs", "runs"]
