"""Command-line interface: one subcommand per batch job and streaming job, plus three ad hoc commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from creditloom.analytics.bureau_quality import get_lead_accounts
from creditloom.files import HadoopFileSystem
from creditloom.jobs import credit_reports as reports
from creditloom.jobs import (
    daily,
    history,
    intake,
    landing,
    limits,
    models,
    underwriting,
    workflows,
)
from creditloom.jobs.timeline import update_timeline
from creditloom.jobs.workbook_cycle import CYCLE_TABLES, run_workbook_cycle
from creditloom.jobs.workbook_scoring import WORKBOOK_TABLES, score_workbooks
from creditloom.operators.reporting import OBLIGATION_SHEET_COLUMNS
from creditloom.plans.scoring import ACCOUNT_TABLES, SCORING_TABLES
from creditloom.plans.standard import StandardScoring
from creditloom.plans.workflows import APPRAISAL_TABLES, CLEARANCE_TABLES, TRIAGE_TABLES
from creditloom.schemas import InputError
from creditloom.scratch import delete_intermediates
from creditloom.session import NEW_SESSION_SETTINGS
from creditloom.sinks.reports import Report
from creditloom.sources.database import DEFAULT_CONNECTIONS, Database, ExtractError
from creditloom.sources.deliveries import with_delivery
from creditloom.sources.inputs import Inputs
from creditloom.streaming.base import DEFAULT_FILES_PER_BATCH, read_parquet_stream
from creditloom.streaming.decisions import HistoryStreamJob, UnderwritingStreamJob
from creditloom.streaming.intake import DEFAULT_SECONDS_TO_SETTLE, ReportIntake
from creditloom.streaming.monitors import (
    BureauStatusCounts,
    IdentityFailures,
    RepullAlerts,
)

log = logging.getLogger(__name__)

_LIMIT_TABLES = tuple(name for name in SCORING_TABLES if name != "tradelines")
_HISTORY_TABLES = ("decision_history", "applications")

# Batch jobs by subcommand, each with the input tables to validate before it runs.
JOBS: dict[str, tuple[Callable[..., Any], Sequence[str]]] = {
    "daily": (daily.run_day, daily.DAILY_TABLES),
    "daily-from-workbooks": (run_workbook_cycle, CYCLE_TABLES),
    "land": (landing.land_extracts, ()),
    "underwrite": (underwriting.run_underwriting, ACCOUNT_TABLES),
    "underwrite-no-hit": (underwriting.run_no_hit_underwriting, ACCOUNT_TABLES),
    "underwrite-declared": (
        underwriting.run_on_declared_income,
        (*ACCOUNT_TABLES, "report_files"),
    ),
    "underwrite-workbooks": (score_workbooks, WORKBOOK_TABLES),
    "consolidate-history": (history.consolidate_history, _HISTORY_TABLES),
    "replay-history": (history.replay_history, _HISTORY_TABLES),
    "rescore": (history.rescore_queue, (*SCORING_TABLES, *_HISTORY_TABLES)),
    "triage": (workflows.run_triage, TRIAGE_TABLES),
    "timeline": (update_timeline, ("applications",)),
    "final-approvals": (workflows.run_final_approvals, CLEARANCE_TABLES),
    "sync-appraisals": (workflows.sync_appraisals, APPRAISAL_TABLES),
    "income-scenario": (workflows.publish_income_scenario, ("income_template",)),
    "limits": (limits.upsert_limits, _LIMIT_TABLES),
    "no-hit-limits": (limits.resolve_no_hit_limits, _LIMIT_TABLES),
    "checks": (reports.publish_checks, SCORING_TABLES),
    "decision-lists": (reports.publish_decision_lists, SCORING_TABLES),
    "loan-sheet": (reports.publish_loan_sheet, (*ACCOUNT_TABLES, "applications")),
    "obligation-report": (reports.publish_obligation_report, ACCOUNT_TABLES),
    "validation-report": (reports.publish_validation_report, SCORING_TABLES),
    "branch-workbooks": (
        reports.publish_branch_workbooks,
        (*SCORING_TABLES, "applications"),
    ),
    "metrics": (reports.publish_metrics, SCORING_TABLES),
    "trace": (reports.publish_decision_trace, SCORING_TABLES),
    "no-hit-trace": (reports.publish_no_hit_trace, SCORING_TABLES),
    "scan-text-reports": (intake.scan_text_reports, ("report_files",)),
    "ingest-workbooks": (intake.ingest_workbooks, ("report_files",)),
    "load-portfolio": (intake.load_latest_portfolio, ("report_files",)),
    "load-bureau-workbooks": (intake.load_bureau_workbooks, ("export_files",)),
    "conform-applications": (intake.conform_applications, ("report_files",)),
    "approval-model": (models.train_approval_model, ("decision_history",)),
    "instalment-model": (models.train_instalment_model, ("tradelines",)),
    "lead-sketches": (models.store_lead_sketches, ("tradelines",)),
}
# Streaming jobs by subcommand, each with its source table (None for the report drop folder).
STREAMS = {
    "stream-underwriting": (UnderwritingStreamJob, "tradelines"),
    "stream-history": (HistoryStreamJob, "decision_history"),
    "stream-repull-alerts": (RepullAlerts, "applications"),
    "stream-bureau-status": (BureauStatusCounts, "applications"),
    "stream-identity": (IdentityFailures, "demographics"),
    "stream-reports": (ReportIntake, None),
}
_STREAM_ARGUMENTS = {
    UnderwritingStreamJob: ("input", "run_date"),
    HistoryStreamJob: ("run_date",),
    ReportIntake: ("seconds_to_settle", "ignore"),
}


def _parse_sheet(text: str) -> int | str:
    return int(text) if text.isdigit() else text


def _parse_table_and_sheet(text: str) -> tuple[str, int | str]:
    table, sheet = text.split("=", 1)
    return table, _parse_sheet(sheet)


_BOOLEAN_FLAG = {
    "action": argparse.BooleanOptionalAction,
    "help": "default: %(default)s",
}
_ARGUMENTS = {
    "input": {"required": True, "help": "folder with the input tables"},
    "output": {"required": True, "help": "folder for reports and stored tables"},
    "run_date": {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "landing": {"help": "take the day's extracts from the folder that 'land' wrote"},
    "with_delivery": {
        "action": "store_true",
        "help": "apply the next_* tables as the run date's delivery",
    },
    "sheets": {
        "type": _parse_table_and_sheet,
        "nargs": "+",
        "default": (),
        "metavar": "TABLE=SHEET",
        "help": "read these tables' spreadsheets from another sheet than the first",
    },
    "feed": {"required": True, "help": "folder in which files arrive"},
    "every": {
        "help": "keep running at this interval, such as '1 minute', rather than stop"
    },
    "files_per_batch": {
        "type": int,
        "help": f"by default {DEFAULT_FILES_PER_BATCH} files of a feed, or all the reports that wait",
    },
    "seconds_to_settle": {
        "type": float,
        "default": DEFAULT_SECONDS_TO_SETTLE,
        "help": "how long a file must stay unchanged before it is loaded; default: %(default)s",
    },
    "ignore": {
        "nargs": "+",
        "default": (),
        "help": "paths never to load, such as '**.part'",
    },
    "lead_id": {"required": True, "type": int},
    "key": {
        "choices": landing.SEARCH_KEYS,
        "default": "lead_id",
        "help": "default: %(default)s",
    },
    "value": {"required": True, "type": int, "help": "the id to search for"},
    "lead_ids": {"type": int, "nargs": "+"},
    "loan_category": {"help": "only accounts of this ownership category"},
    "pattern": {"help": "paths to read within the drop folder; default: %(default)s"},
    "sheet": {"type": _parse_sheet, "help": "position or name"},
    "override_sheet": {
        "type": _parse_sheet,
        "help": "position or name of the list in force; default: %(default)s",
    },
    "rows": {"type": int, "default": 100, "help": "most rows to print"},
    "name": {"required": True, "help": "name under which the extract is published"},
    "sql": {"required": True, "help": "SQL text, or the path of a .sql file"},
    "connection": {
        "required": True,
        "help": "JSON file with 'url' and any further JDBC options",
    },
    "connections": {"type": int, "default": DEFAULT_CONNECTIONS},
    "split_by": {"help": "integer column by which the read is divided"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"creditloom {args.command}")
    spark = builder.config(
        map=NEW_SESSION_SETTINGS | {"spark.ui.enabled": args.spark_ui}
    ).getOrCreate()
    try:
        args.run(spark, args)
    except (InputError, ExtractError) as error:
        log.error("%s", error)
        return 1
    finally:
        delete_intermediates(spark)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "creditloom", description="Credit underwriting on Spark."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page meanwhile"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Any, handler: Callable, *arguments: str, **options: Any
    ) -> None:
        description = inspect.getdoc(doc_source).replace("``", "")
        summary, _, _ = description.partition("\n")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for argument in (*arguments, *options):
            arg_spec = (
                _BOOLEAN_FLAG
                if isinstance(options.get(argument), bool)
                else _ARGUMENTS[argument]
            )
            subparser.add_argument(f"--{argument.replace('_', '-')}", **arg_spec)
        subparser.set_defaults(run=handler, **options)

    for name, (job, _) in JOBS.items():
        common_args = (
            "input",
            "output",
            "run_date",
            "landing",
            "with_delivery",
            "sheets",
        )
        add_command(name, job, _run_job, *common_args, **_get_job_options(job))
    for name, (job, _) in STREAMS.items():
        extra_args = _STREAM_ARGUMENTS.get(job, ())
        add_command(
            name,
            job,
            _run_stream,
            "feed",
            "output",
            *extra_args,
            "every",
            "files_per_batch",
        )
    jdbc_args = ("connection", "sql", "split_by", "connections")
    add_command(
        "extract", _run_extract, _run_extract, *jdbc_args, "name", "output", "run_date"
    )
    filter_args = ("lead_id", "loan_category", "rows")
    add_command(
        "accounts",
        _show_accounts,
        _show_accounts,
        "input",
        "landing",
        "run_date",
        *filter_args,
    )
    add_command("drill-down", _drill_down, _drill_down, "input", "key", "value", "rows")
    return parser


def _get_job_options(job: Callable[..., Any]) -> dict[str, Any]:
    """Return a job's optional parameters and their defaults. Each is exposed as a CLI flag."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, tables = JOBS[args.command]
    inputs = Inputs(spark, args.input, sheets=dict(args.sheets))
    if args.landing:
        inputs = landing.with_landed_extracts(
            inputs, args.landing, args.run_date, tables
        )
    if args.with_delivery:
        inputs = with_delivery(inputs, args.run_date)
    inputs.check(*tables)
    options = {name: getattr(args, name) for name in _get_job_options(job)}
    result = job(inputs, args.output, args.run_date, **options)
    intake.publish_quarantined_rows(inputs, args.output, args.run_date)
    if job is landing.land_extracts and result:
        raise InputError(f"did not land: {', '.join(sorted(result))}")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_class, table = STREAMS[args.command]
    if job_class is UnderwritingStreamJob:
        job = UnderwritingStreamJob(
            StandardScoring(Inputs(spark, args.input), args.run_date), args.output
        )
    elif job_class is HistoryStreamJob:
        job = HistoryStreamJob(spark, args.output, args.run_date)
    elif job_class is ReportIntake:
        job = ReportIntake(
            spark,
            args.output,
            args.feed,
            seconds_to_settle=args.seconds_to_settle,
            ignore=args.ignore,
        )
    else:
        job = job_class(spark, args.output)
    size = args.files_per_batch
    stream = (
        read_parquet_stream(spark, args.feed, table, size or DEFAULT_FILES_PER_BATCH)
        if table
        else job.watch(size)
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(stream, **trigger).awaitTermination()


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch an extract from a SQL database and publish it under the run date.

    If its name matches a daily extract, it is conformed to that schema and written to the landing zone.
    """
    options = json.loads(HadoopFileSystem(spark).read_text(args.connection))
    df = Database(options.pop("url"), options).fetch(
        spark, args.sql, args.split_by, args.connections
    )
    if args.name in landing.EXTRACTS:
        landing.land_query_result(df, args.name, args.output, args.run_date)
    else:
        Report(spark, args.output, args.name, args.run_date).publish({args.name: df})


def _show_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one lead's accounts, with their obligations under the standard policy."""
    inputs = Inputs(spark, args.input)
    if args.landing:
        inputs = landing.with_landed_extracts(
            inputs, args.landing, args.run_date, landing.BUREAU_EXTRACTS
        )
    lead_tables = {
        name: get_lead_accounts(inputs[name], args.lead_id)
        for name in landing.BUREAU_EXTRACTS
    }
    inputs = inputs.replacing(**lead_tables)
    scored_accounts = StandardScoring(
        inputs, args.run_date, include_stale=True
    ).accounts
    lead_accounts = get_lead_accounts(scored_accounts, args.lead_id, args.loan_category)
    lead_accounts.selectExpr(*OBLIGATION_SHEET_COLUMNS).orderBy("row_seq").show(
        args.rows, truncate=False
    )


def _drill_down(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the landed records for one lead, customer or bureau report across all run dates.

    The input must be a folder written by the 'land' command.
    """
    for extract, df in landing.find_landed_records(
        spark, args.input, args.key, args.value
    ).items():
        print(extract)
        df.orderBy("run_date", df.columns[0]).show(args.rows, truncate=False)
