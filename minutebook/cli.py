"""Find out where CI minutes and money go."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from minutebook.catalog import JOB_REPORTS, LIVE_TABLES
from minutebook.markdown import as_markdown
from minutebook.operators.collection import STATUS_OPTIONS
from minutebook.plans import analyze, collect, export, maintain, migrate
from minutebook.prices import Prices
from minutebook.reports import quality, standard
from minutebook.reports.adhoc import run_sql
from minutebook.schemas import JOB_ROWS
from minutebook.session import build_session
from minutebook.sources import batches
from minutebook.sources.keyed_table import jobs_table
from minutebook.sources.pages import (
    JOB_LIST,
    RUN_LIST,
    job_records,
    read_listings,
    read_pages,
    run_records,
)
from minutebook.sources.repo_list import read_repo_list
from minutebook.sources.report_files import write_csv
from minutebook.streaming.arrivals import watch_folder

_SETTING_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Turn landed pages into one dated CSV batch."""
    batch = collect.collect_batch(
        *_read_inputs(spark, args), args.outdir, **_get_run_filters(args)
    )
    _show_collection(batch, args)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Collect a range as one batch per day, skipping finished days."""
    if args.start is None or args.end is None or args.day is not None:
        raise ValueError("a backfill takes --from and --to")
    backfill_summary = collect.backfill(
        *_read_inputs(spark, args),
        args.outdir,
        start=args.start,
        end=args.end,
        status=args.status,
    )
    _show("backfill", backfill_summary, args)


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Load the CSV batches and write the six standard reports."""
    analysis = analyze.analyze_batches(
        spark,
        args.outdir,
        args.results,
        batch_glob=args.batches,
        repo_like=args.repo_like,
        prices=_build_prices(args),
    )
    _show_analysis(analysis, args)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Collect one batch, then analyse all batches."""
    batch, analysis = analyze.collect_and_analyze(
        *_read_inputs(spark, args),
        args.outdir,
        args.results,
        prices=_build_prices(args),
        **_get_run_filters(args),
    )
    _show_collection(batch, args)
    _show_analysis(analysis, args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one report on the jobs table of the last analysis."""
    report = JOB_REPORTS[args.name]
    settings = _parse_settings(report, args)
    jobs = _read_jobs_table(spark, args)
    parameters = inspect.signature(report).parameters
    if "runs" in parameters:
        settings["runs"] = _read_run_records(spark, args)
    if "repos" in parameters:
        settings["repos"] = read_repo_list(spark, args.repos_file)
    _output_result(args.name, report(jobs, **settings), args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the standard reports and the billable cost whole, as CSV and Markdown."""
    names = args.names or list(export.REPORT_TITLES)
    jobs = _read_jobs_table(spark, args)
    runs = _read_run_records(spark, args) if "billable_cost" in names else None
    exported_rows = export.export_reports(
        jobs, runs, args.results, names, _build_prices(args)
    )
    _show(
        f"exported to {args.results}/export",
        exported_rows.groupBy("report").count(),
        args,
    )


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Keep the slim candidates of the last analysis as a plan, to be verified later."""
    plan = standard.slim_candidates(_read_jobs_table(spark, args), _build_prices(args))
    plan.write.parquet(args.plan)
    _show("planned", plan, args)


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Report what became of each job of a plan, by the jobs table of the last analysis."""
    plan = spark.read.parquet(args.plan)
    jobs = _read_jobs_table(spark, args)
    _output_result(
        "verified",
        migrate.verify_plan(plan, jobs, args.since, _build_prices(args)),
        args,
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the jobs table of the last analysis and the pricing table."""
    _output_result(
        "result",
        run_sql(_read_jobs_table(spark, args), args.statement, _build_prices(args)),
        args,
    )


def _import_pages(spark: SparkSession, args: Namespace) -> None:
    """Split folders of saved listings into Parquet tables of pages, and a quarantine."""
    listings = read_listings(spark, args.run_pages), read_listings(
        spark, args.job_pages
    )
    results = maintain.import_listings(*listings, args.target)
    _show(
        "imported",
        results.groupBy("source", "state").count().orderBy("source", "state"),
        args,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Finish stopped collections by merging their per-repository files."""
    merged = maintain.merge_repo_files(spark, args.outdir, args.outdir)
    _show("merged", merged.groupBy("batch").count().orderBy("batch"), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite overlapping batches as one deduplicated batch per month."""
    batch_sizes = maintain.compact_batches(spark, args.outdir, args.target)
    _show("compacted", batch_sizes.orderBy("batch"), args)


def _check_batches(spark: SparkSession, args: Namespace) -> None:
    """Show gaps between the batches, odd files, and the values that loading loses."""
    audit = quality.audit_csv_files(batches.read_batch_records(spark, args.outdir))
    bad_files = audit.filter(
        "malformed > 0 OR reordered OR missing_columns || extra_columns <> ''"
    )
    bad_values = quality.explode_invalid_fields(
        quality.find_invalid_rows(batches.read_batches(spark, args.outdir))
    )
    gaps = quality.batch_coverage_gaps(batches.list_files(spark, args.outdir))
    _output_results(
        {"gaps": gaps, "odd_files": bad_files.drop("outdir"), "bad_values": bad_values},
        args,
    )


def _check_pages(spark: SparkSession, args: Namespace) -> None:
    """Show the pages and runs that should be fetched again."""
    landing = _read_landing(spark, args)
    runs = run_records(landing.run_pages)
    jobs = job_records(landing.job_pages)
    unusable = quality.unusable_pages(*landing)
    incomplete = quality.incomplete_runs(runs, jobs)
    _output_results(
        {"unusable_pages": unusable.drop("body"), "incomplete_runs": incomplete}, args
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from Parquet files of raw job rows as they land."""
    table_factory = partial(
        LIVE_TABLES[args.name], spark, f"{args.results}/live/{args.name}"
    )
    live_table = table_factory(**_parse_settings(table_factory, args))
    job_stream = watch_folder(spark, args.landing, JOB_ROWS, args.files_per_increment)
    live_table.start(job_stream, every=args.every).awaitTermination()
    _show(args.name, live_table.read(), args)


def _read_landing(spark: SparkSession, args: Namespace) -> collect.Landing:
    return collect.Landing(
        read_pages(spark, args.run_pages, RUN_LIST),
        read_pages(spark, args.job_pages, JOB_LIST),
    )


def _read_run_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return run_records(read_pages(spark, args.run_pages, RUN_LIST))


def _read_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[collect.Landing, DataFrame]:
    repos = read_repo_list(spark, args.repos_file, args.repos)
    return _read_landing(spark, args), repos


def _get_run_filters(args: Namespace) -> dict[str, str | None]:
    return {
        "day": args.day,
        "start": args.start,
        "end": args.end,
        "status": args.status,
    }


def _build_prices(args: Namespace) -> Prices:
    return Prices(**{field.name: getattr(args, field.name) for field in fields(Prices)})


def _parse_settings(target: Callable, args: Namespace) -> dict[str, object]:
    """Build keyword arguments for ``target`` from the ``--set name=value`` and price options."""
    parameters = inspect.signature(target).parameters
    configurable = {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.annotation in _SETTING_PARSERS
    }
    settings = {"prices": _build_prices(args)} if "prices" in parameters else {}
    for assignment in args.settings:
        name, _, value = assignment.partition("=")
        if name not in configurable:
            raise ValueError(
                f"{args.name} has no setting {name}; it has {list(configurable)}"
            )
        settings[name] = _SETTING_PARSERS[configurable[name].annotation](value)
    for name, parameter in configurable.items():
        if parameter.default is parameter.empty and name not in settings:
            raise ValueError(f"{args.name} needs --set {name}=...")
    return settings


def _read_jobs_table(spark: SparkSession, args: Namespace) -> DataFrame:
    table = jobs_table(spark, f"{args.results}/jobs")
    if not table.exists():
        raise FileNotFoundError(f"no jobs table in {args.results}; run 'analyze' first")
    return table.read()


def _show(title: str, df: DataFrame, args: Namespace) -> None:
    print(f"\n## {title}\n\n{as_markdown(df, args.rows)}")


def _output_result(
    title: str, df: DataFrame, args: Namespace, subfolder: str = ""
) -> None:
    if not args.output:
        _show(title, df, args)
    elif args.format == "csv":
        write_csv(df, args.output + subfolder)
    else:
        df.write.parquet(args.output + subfolder)


def _output_results(results: dict[str, DataFrame], args: Namespace) -> None:
    for name, df in results.items():
        _output_result(name, df, args, f"/{name}")


def _show_collection(batch: collect.Collection, args: Namespace) -> None:
    _show(f"collected into {batch.merged_path}", batch.counts.orderBy("repo"), args)


def _show_analysis(analysis: analyze.Analysis, args: Namespace) -> None:
    for name in analysis.reports:
        _show(name, analysis.report(name), args)


def _add_page_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--run-pages", default="pages/runs", metavar="PATH", help="default: %(default)s"
    )
    add(
        "--job-pages", default="pages/jobs", metavar="PATH", help="default: %(default)s"
    )


def _add_collection_options(parser: ArgumentParser) -> None:
    _add_page_options(parser)
    add = parser.add_argument
    add("repos", nargs="*", metavar="OWNER/NAME", help="repositories to collect")
    add("--repos-file", metavar="FILE", help="more repositories, one per line")
    add("--date", dest="day", metavar="YYYY-MM-DD", help="one UTC day; default: today")
    add("--from", dest="start", metavar="YYYY-MM-DD", help="first day of a range")
    add("--to", dest="end", metavar="YYYY-MM-DD", help="last day of a range")
    add(
        "--status",
        choices=STATUS_OPTIONS,
        default="completed",
        help="which runs to take",
    )


def _add_batch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--outdir", default="output", help="the CSV batches; default: %(default)s"
    )


def _add_result_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--results",
        default="results",
        help="jobs table and reports; default: %(default)s",
    )
    for field in fields(Prices):
        option = "--price-" + field.name.replace("_", "-")
        add(
            option,
            dest=field.name,
            default=field.default,
            help="USD per minute (%(default)s)",
        )


def _add_setting_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--set", dest="settings", action="append", default=[], metavar="NAME=VALUE"
    )


def _add_output_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--output",
        metavar="DIR",
        help="write all rows to a new folder instead of showing some",
    )
    add(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="default: %(default)s",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="minutebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *option_groups: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to show per table"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for add_group in option_groups:
            add_group(subparser)
        return subparser.add_argument

    add_command(
        "run", _run, _add_collection_options, _add_batch_options, _add_result_options
    )
    add_command("collect", _collect, _add_collection_options, _add_batch_options)
    add_command("backfill", _backfill, _add_collection_options, _add_batch_options)

    add = add_command("analyze", _analyze, _add_batch_options, _add_result_options)
    add(
        "--batches", default="*", metavar="GLOB", help="batch names, such as '2025-01*'"
    )
    add(
        "--repo-like",
        default="%",
        metavar="PATTERN",
        help="repositories, such as 'acme/%%'",
    )

    report_options = (_add_result_options, _add_page_options)
    add = add_command(
        "report", _report, *report_options, _add_setting_options, _add_output_options
    )
    add("name", choices=JOB_REPORTS, metavar="NAME", help="one of %(choices)s")
    add(
        "--repos-file",
        default="repos.txt",
        metavar="FILE",
        help="for api_request_budget",
    )

    add = add_command("export", _export, *report_options)
    add(
        "names",
        nargs="*",
        metavar="NAME",
        help=f"default: {', '.join(export.REPORT_TITLES)}",
    )

    add = add_command("plan", _plan, _add_result_options)
    add("plan", help="new folder for the plan")

    add = add_command("verify", _verify, _add_result_options, _add_output_options)
    add("plan", help="folder of the plan")
    add("--since", required=True, metavar="TIME", help="when the plan was made, in UTC")

    add = add_command("sql", _sql, _add_result_options, _add_output_options)
    add("statement")

    add_command("check-pages", _check_pages, _add_page_options, _add_output_options)
    add_command(
        "check-batches", _check_batches, _add_batch_options, _add_output_options
    )
    add_command("merge", _merge, _add_batch_options)

    add = add_command("import-pages", _import_pages, _add_page_options)
    add("target", help="folder for the tables")

    add = add_command("compact", _compact, _add_batch_options)
    add("target", help="folder for the new batches")

    add = add_command("follow", _follow, _add_result_options, _add_setting_options)
    add("name", choices=LIVE_TABLES, metavar="NAME", help="one of %(choices)s")
    add("landing", help="folder in which the files land")
    add(
        "--every",
        metavar="INTERVAL",
        help="such as '10 minutes'; default: stop when caught up",
    )
    add("--files-per-increment", type=int, metavar="N")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exit with an error message and status 1 on invalid options or paths."""
    args = _build_parser().parse_args(argv)
    try:
        spark_conf = dict(setting.split("=", 1) for setting in args.conf)
        args.action(spark or build_session(spark_conf), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        sys.exit(f"minutebook: {error}")
