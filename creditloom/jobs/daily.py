"""Daily job: run history, triage, underwriting and final approvals, then publish one manifest."""

import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal
from creditloom.jobs.carry_over import APPROVED_LIST, DecisionHistory
from creditloom.jobs.credit_reports import publish_field_report
from creditloom.jobs.handover import Handover
from creditloom.jobs.intake import publish_quarantined_rows
from creditloom.jobs.workflows import publish_clearances, publish_queues
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    last_per_key,
    union_all,
)
from creditloom.plans.scoring import SCORING_TABLES
from creditloom.plans.workflows import PAYOUT_TABLES, TRIAGE_TABLES
from creditloom.session import run_concurrently
from creditloom.sinks.reports import Report
from creditloom.sources.inputs import Inputs

log = logging.getLogger(__name__)

DAILY_TABLES = sorted({*SCORING_TABLES, *TRIAGE_TABLES, *PAYOUT_TABLES})

# State tables read only by later runs; excluded from the manifest.
_CARRY_OVER_TABLES = ("evictions", APPROVED_LIST)


def run_day(
    inputs: Inputs, output_dir: str, run_date: date, resume: bool = True
) -> Report:
    """Publish the four daily reports, followed by a manifest of their tables.

    The run starts from the history, decisions, approvals and limits that previous runs stored in the
    output directory. Triage depends on the history; the other reports run concurrently. Reports
    published by a previous attempt are reused unless ``resume`` is false.
    """
    spark = inputs.spark
    job_args = (inputs, output_dir, run_date)
    inputs.check(*DAILY_TABLES)
    publish_quarantined_rows(*job_args)
    history = DecisionHistory(*job_args)
    recorded_decisions = history.on_file

    def publish_if_needed(name: str, publish: Callable[[], Report]) -> Report:
        report = Report(spark, output_dir, name, run_date)
        if resume and report.is_published():
            log.info("%s of %s is already published", name, run_date)
            return report
        return publish()

    def run_history_and_triage() -> list[Report]:
        stored = (
            publish_if_needed("history", history.consolidate)
            if history.is_consolidated
            else history.consolidate()
        )
        return [
            stored,
            publish_if_needed(
                "triage", lambda: publish_queues(*job_args, stored.table("history"))
            ),
        ]

    history_and_triage, underwriting, payout = run_concurrently(
        spark,
        run_history_and_triage,
        lambda: publish_if_needed(
            "underwriting", lambda: publish_field_report(*job_args)
        ),
        lambda: publish_if_needed(
            "final_approvals", lambda: publish_clearances(*job_args, recorded_decisions)
        ),
    )
    manifest = _manifest(spark, [*history_and_triage, underwriting, payout], run_date)
    return Report(spark, output_dir, "manifest", run_date).publish(
        {"manifest": manifest}
    )


def build_lead_summary(
    spark: SparkSession, output_dir: str, run_date: date
) -> DataFrame:
    """Summarise each lead's history, triage, underwriting and payout results for a published run date."""

    def read_table(report_name: str, table_name: str, *columns: str) -> DataFrame:
        return (
            Report(spark, output_dir, report_name, run_date)
            .table(table_name)
            .selectExpr("lead_id", *columns)
        )

    history_columns = ("decision AS stored_decision", "decided_on", "scored_cb_date")
    scoring_columns = ("decision", "total_installment", "modelled_income")
    evicted = read_table("history", "evictions", "'evicted' AS status", "evicted_on")
    lead_records = union_all(
        read_table("history", "history", "'kept' AS status", *history_columns),
        evicted.filter(f"evicted_on = {literal(run_date)}"),
        read_table("triage", "complete", "action", "row_seq AS triage_seq"),
        read_table("final_approvals", "complete", "outcome", "row_seq AS payout_seq"),
        read_table("underwriting", "decisions", *scoring_columns),
    )
    return aggregate(
        lead_records,
        ["lead_id"],
        history_status="coalesce(max(status), 'none')",
        **{
            name: f"max({name})"
            for name in ("stored_decision", "decided_on", "scored_cb_date")
        },
        action="max_by(action, triage_seq)",
        outcome="max_by(outcome, payout_seq)",
        **{name: f"max({name})" for name in scoring_columns},
    )


def build_handover_summary(
    spark: SparkSession, output_dir: str, scored_on: date
) -> DataFrame:
    """Return the source report and outcome of each lead that entered the next day's history."""
    next_day = scored_on + timedelta(1)
    history_tables = Report(spark, output_dir, "history", next_day).tables()
    evicted = history_tables["evictions"].filter(f"evicted_on = {literal(next_day)}")
    history_rows = union_all(
        derive_columns(history_tables["history"], kept="true"),
        derive_columns(evicted.drop("decided_on", "scored_cb_date"), kept="false"),
    )
    scored = Handover(spark, output_dir, scored_on).decisions.select(
        "lead_id", "origin", "replaced_decision"
    )
    final_approvals = Report(spark, output_dir, "final_approvals", scored_on).table(
        "complete"
    )
    return (
        history_rows.join(scored, "lead_id", "left")
        .join(
            last_per_key(final_approvals, ["lead_id"], ["outcome"]), "lead_id", "left"
        )
        .selectExpr(
            *(
                "lead_id",
                "origin",
                "decision",
                "new_monthly_income AS modelled_income",
                "replaced_decision",
            ),
            *("kept", "decided_on", "scored_cb_date", "outcome"),
        )
    )


def _manifest(spark: SparkSession, reports: list[Report], run_date: date) -> DataFrame:
    """Return one row per published table, with its row count as read back from storage."""
    sql_values, tagged_dfs = [], []
    for report in reports:
        entries = report.manifest()["tables"]
        for name, table in report.tables(
            *(name for name in entries if name not in _CARRY_OVER_TABLES)
        ).items():
            metadata = [len(sql_values), report.name, name, entries[name]["hidden"]]
            tagged_dfs.append(table.selectExpr(f"{len(sql_values)} AS table_no"))
            sql_values.append(f"({', '.join(map(literal, metadata))})")
    tables = spark.sql(
        f"VALUES {', '.join(sql_values)} AS t(table_no, report, table_name, hidden)"
    )
    counts = aggregate(union_all(*tagged_dfs), ["table_no"], n_rows="count(*)")
    return tables.join(counts, "table_no", "left").selectExpr(
        f"{literal(run_date)} AS run_date",
        "report",
        "table_name",
        "hidden",
        "coalesce(n_rows, 0) AS n_rows",
    )
