"""Underwriting workflow jobs: triage, payout clearance, appraisal updates and income scenarios."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.jobs.carry_over import (
    APPROVED_LIST,
    DecisionHistory,
    with_previous_approvals,
)
from creditloom.jobs.handover import Handover
from creditloom.labels import ClearanceStatus
from creditloom.operators import appraisal
from creditloom.operators.applications import get_first_application
from creditloom.operators.approvals import find_leads_missing_identity
from creditloom.operators.history import in_force
from creditloom.operators.identity import IDENTITY_CHECKS
from creditloom.operators.income import compute_earner_totals, build_income_scenario
from creditloom.operators.relational import aggregate, replace_columns
from creditloom.operators.reporting import label_counts
from creditloom.operators.triage import QUEUE_FILTERS
from creditloom.plans.standard import StandardScoring
from creditloom.plans.workflows import (
    APPRAISAL_TABLES,
    CLEARANCE_TABLES,
    PAYOUT_TABLES,
    TRIAGE_TABLES,
    PayoutPipeline,
    TriagePipeline,
    build_matched_lines,
)
from creditloom.schemas import get_column_types, create_empty_table
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sinks.reports import Report
from creditloom.sources.inputs import Inputs

TRIAGE_COLUMNS = (
    *get_column_types("applications"),
    "bureau_comment",
    "stored_label",
    "prior_income",
    "disbursed_on",
    "foir",
    "action",
    "modelled_income",
)
PAYOUT_COLUMNS = (
    "row_seq",
    "lead_id",
    "cust_id",
    "loan_type",
    *IDENTITY_CHECKS,
    "decision",
    "credit_score",
    "mfi_outstanding",
    "lender_count",
    "cams_date",
    "household_income",
    "revised_installment",
    "foir",
    "prior_income",
    "disbursed_on",
    "route",
    "outcome",
    "modelled_income",
)
LINE_SORT_COLUMNS = (
    "lead_id",
    "line_source",
    "opened_key",
    "sanction_key",
    "balance_key",
    "reported_key",
)
WITHOUT_IDENTITY = "without_identity"
PAYOUT_TABLE_ROUTES = {
    "passed": ClearanceStatus.PASSED,
    "kyc_failed": ClearanceStatus.IDENTITY_ISSUE,
    "not_filled": ClearanceStatus.NO_APPRAISAL,
}


def run_triage(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Assign an action to each application in onboarding and publish the five daily queues."""
    inputs.check(*TRIAGE_TABLES)
    history = in_force(DecisionHistory(inputs, output_dir, run_date).consolidated)
    return publish_queues(inputs, output_dir, run_date, history)


def publish_queues(
    inputs: Inputs, output_dir: str, run_date: date, history: DataFrame
) -> Report:
    """Run triage against a consolidated history and publish the queues with counts per action.

    The previous-approvals list for the next day is written in the same report, so a failed run does not
    publish one.
    """
    spark = inputs.spark
    triage = TriagePipeline(
        with_previous_approvals(inputs, output_dir, run_date), run_date, history
    )
    report = Report(spark, output_dir, "triage", run_date)
    with report.publishing() as draft:
        complete = draft.write(
            "complete", triage.actions.selectExpr(*TRIAGE_COLUMNS), hidden=True
        )
        queues = {
            name: complete.filter(condition)
            for name, condition in QUEUE_FILTERS.items()
            if name != "complete"
        }
        approved = queues["approvals"].selectExpr(
            "'approved' AS list_name", "lead_id", "cust_id", "cb_date"
        )
        draft.notes["actions"], _ = run_concurrently(
            spark,
            lambda: label_counts(complete, "action"),
            lambda: draft.write_all(
                queues | {APPROVED_LIST: approved}, hidden=[APPROVED_LIST]
            ),
        )
    return report


def run_final_approvals(
    inputs: Inputs, output_dir: str, run_date: date, on_file: bool = False
) -> Report:
    """Run payout checks on approved leads and publish both the passed and the failed leads.

    Uses the decisions handed over by the day's scoring jobs. If there are none, or ``on_file`` is set,
    uses the decision history instead.
    """
    handover = Handover(inputs.spark, output_dir, run_date)
    if on_file or not handover.reports:
        inputs.check(*PAYOUT_TABLES)
        decisions = DecisionHistory(inputs, output_dir, run_date).on_file
        return publish_clearances(inputs, output_dir, run_date, decisions)
    inputs.check(*CLEARANCE_TABLES)
    return publish_clearances(
        inputs, output_dir, run_date, handover.decisions, just_scored=True
    )


def publish_clearances(
    inputs: Inputs,
    output_dir: str,
    run_date: date,
    decisions: DataFrame,
    just_scored: bool = False,
) -> Report:
    """Publish the payout candidates, in full and by route, and record counts per outcome in the manifest.

    With ``just_scored``, there is one decision per lead and every approvable lead is expected to be paid
    out, so leads that cannot be checked because they have no identity record are also reported.
    """
    spark, unchecked_tables = inputs.spark, {}
    if just_scored:
        decisions = replace_columns(decisions, row_seq="0L")
        unchecked_tables[WITHOUT_IDENTITY] = find_leads_missing_identity(
            decisions, inputs["demographics"], inputs.lists
        )
    payout = PayoutPipeline(inputs.replacing(decision_history=decisions), run_date)
    report = Report(spark, output_dir, "final_approvals", run_date)
    with report.publishing() as draft:
        complete = draft.write(
            "complete", payout.outcomes.selectExpr(*PAYOUT_COLUMNS), hidden=True
        )
        route_tables = {
            name: complete.filter(f"route = {route.sql}")
            for name, route in PAYOUT_TABLE_ROUTES.items()
        }
        draft.notes["outcomes"], _ = run_concurrently(
            spark,
            lambda: label_counts(complete, "outcome"),
            lambda: draft.write_all(route_tables | unchecked_tables),
        )
    return report


def sync_appraisals(
    inputs: Inputs, output_dir: str, run_date: date, keep_unmatched: bool = False
) -> Report:
    """Update appraisal lines with the model's obligations, and quarantine the unmatched lines.

    A partially updated appraisal would be misleading, so a lead with any unmatched line is excluded from
    the update unless ``keep_unmatched`` is set.
    """
    spark = inputs.spark
    inputs.check(*APPRAISAL_TABLES)
    matched_lines = materialise(build_matched_lines(StandardScoring(inputs, run_date)))
    leads = aggregate(
        matched_lines, ["lead_id"], n_unmatched=f"count_if({appraisal.IS_UNMATCHED})"
    )
    first_applications = get_first_application(
        inputs["applications"], run_date, "stage", "loan_cycle"
    )
    leads = leads.join(first_applications.filter("stage IS NOT NULL"), "lead_id")
    keep_condition = "true" if keep_unmatched else "n_unmatched = 0"

    report = Report(spark, output_dir, "appraisal_sync", run_date)
    with report.publishing() as draft:
        written = draft.write_all(
            {
                "leads": leads.selectExpr(
                    "*", f"IF({keep_condition}, 'kept', 'held_back') AS status"
                ),
                "quarantine": matched_lines.filter(appraisal.IS_UNMATCHED),
                "first_igl_loans": appraisal.get_first_igl_loans(inputs["portfolio"]),
            }
        )
        leads_to_update = written["leads"].filter("status = 'kept'")
        lines = appraisal.update_appraisal_lines(
            matched_lines, leads_to_update, written["first_igl_loans"]
        )
        status_counts, _ = run_concurrently(
            spark,
            lambda: label_counts(written["leads"], "status"),
            lambda: draft.write(
                "lines", materialise(lines).orderBy(*LINE_SORT_COLUMNS, "row_seq")
            ),
        )
        draft.notes["leads"] = {"kept": 0, "held_back": 0} | status_counts
    return report


def publish_income_scenario(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish a synthetic breakdown of modelled incomes, with synthetic and declared totals per earner.

    Falls back to the declared incomes when there are no decisions.
    """
    if "decision_history" not in inputs:
        inputs = inputs.replacing(
            decision_history=create_empty_table(inputs.spark, "decision_history")
        )
    scenario = build_income_scenario(
        inputs["income_template"], inputs["decision_history"]
    )
    report = Report(inputs.spark, output_dir, "income_scenario", run_date)
    with report.publishing() as draft:
        draft.notes["synthetic"] = True
        scenario = draft.write("synthetic_income", scenario)
        draft.write(
            "synthetic_earner_totals",
            compute_earner_totals(inputs["income_template"], scenario),
        )
    return report
