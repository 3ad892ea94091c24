"""End-to-end daily job for delivered workbooks: scoring, then history, triage and the payout check."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from creditloom.functions.sql import literal
from creditloom.jobs.carry_over import DecisionHistory
from creditloom.jobs.workbook_scoring import WORKBOOK_TABLES, score_workbooks
from creditloom.jobs.workflows import (
    WITHOUT_IDENTITY,
    publish_clearances,
    publish_queues,
)
from creditloom.operators import history
from creditloom.operators.relational import (
    replace_columns,
    derive_columns,
    last_per_key,
    join_lookup,
    union_all,
    upsert,
)
from creditloom.schemas import get_column_types
from creditloom.session import run_concurrently
from creditloom.sinks.reports import Report
from creditloom.sources.inputs import Inputs

CYCLE_TABLES = (*WORKBOOK_TABLES, "lead_lists", "decision_history", "demographics")
NO_IDENTITY_LABEL = "No identity record"
# Keeps the cycle's queues and payout tables separate from those built from the input tables.
SUBFOLDER = "workbook_cycle"


def run_workbook_cycle(
    inputs: Inputs, output_dir: str, run_date: date, override_sheet: int | str = 3
) -> Report:
    """Score the bureau workbooks, and run the decisions through history, triage and payout.

    Downstream steps read the published decisions, plus the applications and override list from the same
    delivery. The history is shared by all jobs; only rows for the delivery's leads are written.
    The returned report holds the outcome of each application. Rerunning the same date is idempotent.
    """
    spark = inputs.spark
    cycle_dir = f"{output_dir}/{SUBFOLDER}"
    inputs.check(*CYCLE_TABLES)
    scoring_report = score_workbooks(
        inputs, output_dir, run_date, override_sheet
    ).pinned()
    delivered = scoring_report.tables("applications", "override_list", "decisions")
    new_decisions = history.to_history_rows(delivered["decisions"])
    inputs = _with_delivered_inputs(
        inputs, delivered["applications"], delivered["override_list"], run_date
    )

    def build_history_updates(history_store: DecisionHistory) -> DataFrame:
        applicant_history = history.filter_history_by_leads(
            history_store.consolidated, delivered["applications"]
        )
        return upsert(
            applicant_history,
            history.consolidate(new_decisions, inputs["applications"], run_date),
            ["lead_id"],
        )

    def run_history_and_triage() -> tuple[DataFrame, Report]:
        history_report = DecisionHistory(inputs, output_dir, run_date).record(
            scoring_report, build_history_updates
        )
        applicant_history = history.filter_history_by_leads(
            history_report.table("history"), delivered["applications"]
        )
        return applicant_history, publish_queues(
            inputs, cycle_dir, run_date, applicant_history
        )

    (active_decisions, triage), payout = run_concurrently(
        spark,
        run_history_and_triage,
        lambda: publish_clearances(
            inputs, cycle_dir, run_date, new_decisions, just_scored=True
        ),
    )
    outcomes = _build_outcomes(
        delivered["applications"], active_decisions, triage, payout
    )
    return Report(spark, cycle_dir, "applications", run_date).publish(
        {"applications": outcomes}
    )


def _with_delivered_inputs(
    inputs: Inputs, applications: DataFrame, overrides: DataFrame, run_date: date
) -> Inputs:
    """Use the delivery as both the current and previous snapshot, since the decisions are based on its bureau pulls."""
    current_snapshot = applications.select(*get_column_types("applications"))
    previous_snapshot = replace_columns(
        current_snapshot, snapshot_date=literal(run_date - timedelta(1))
    )
    return inputs.replacing(
        applications=union_all(current_snapshot, previous_snapshot),
        lead_lists=union_all(
            inputs["lead_lists"].filter("list_name <> 'override'"), overrides
        ),
    )


def _build_outcomes(
    applications: DataFrame, active_decisions: DataFrame, triage: Report, payout: Report
) -> DataFrame:
    payout_outcomes = union_all(
        last_per_key(payout.table("complete"), ["lead_id"], ["outcome"]),
        derive_columns(
            payout.table(WITHOUT_IDENTITY).select("lead_id"),
            outcome=literal(NO_IDENTITY_LABEL),
        ),
    )
    decision_columns = ("decision", "decided_on", "scored_cb_date")
    triage_columns = ("bureau_comment", "action", "modelled_income")
    df = applications.join(
        triage.table("complete").select("row_seq", *triage_columns), "row_seq", "left"
    )
    df = join_lookup(
        join_lookup(
            df, active_decisions.select("lead_id", *decision_columns), ["lead_id"]
        ),
        payout_outcomes,
        ["lead_id"],
    )
    return df.select(
        "file_path", "row_no", "lead_id", *decision_columns, *triage_columns, "outcome"
    )
