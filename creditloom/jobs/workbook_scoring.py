"""Score leads directly from the files delivered by the bureau, the offices and the credit team."""

from datetime import date

from creditloom.functions.sql import literal
from creditloom.jobs.handover import publishing_decisions, write_decisions
from creditloom.jobs.intake import (
    PORTFOLIO_REPORT_GLOB,
    load_bureau_workbooks,
    ingest_latest_portfolio,
)
from creditloom.jobs.limits import persist_default_limits
from creditloom.operators.relational import union_all
from creditloom.operators.reporting import (
    DECISION_METRIC_COLUMNS,
    LEAD_IDENTITY_COLUMNS,
    OBLIGATION_COLUMNS,
    build_loan_sheet,
)
from creditloom.plans.no_hit import NoHitScoring
from creditloom.plans.standard import StandardScoring
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sinks.reports import Report
from creditloom.sources.bureau_workbooks import assemble_leads
from creditloom.sources.drop_folder import filter_by_glob, filter_by_subfolder
from creditloom.sources.exports import read_export
from creditloom.sources.inputs import Inputs
from creditloom.sources.policy_files import read_policy_files

WORKBOOK_TABLES = ("export_files", "report_files", "disbursements", "policy_lists")
# Maps column names to the headers of the application extracts included in a delivery.
APPLICATION_HEADERS = {
    "lead_id": "LEAD ID",
    "cust_id": "Customer ID",
    "customer_name": "Customer Name",
    "state_name": "State",
    "branch_name": "Branch Name",
    "loan_cycle": "LOAN CYCLE",
    "stage": "Stage",
    "cb_remarks": "CB REMARKS",
    "cb_date": "CB DATE",
    "coapp_cb_date": "Co Applicant CB Date",
    "cams_date": "CAMS Submission Date",
    "mfi_credit_score": "MFI Credit Score",
    "household_income": "Household Total Monthly Income",
    "family_income": "Family Monthly Income",
    "revised_installment": "Revised Monthly Installment",
    "member_address": "Members s Address",
}


def score_workbooks(
    inputs: Inputs,
    output_dir: str,
    run_date: date,
    override_sheet: int | str = 3,
    no_hit: bool = False,
) -> Report:
    """Score the leads in the bureau workbooks and publish the decisions, loan sheet and quarantined input.

    ``export_files`` contains the folders ``bureau``, ``applications``, ``override`` and ``policy``, and
    ``report_files`` contains the portfolio reports. Invalid files and rows do not fail the run. Decisions
    made under the standard policy feed the same day's payout check and the next day's history.
    """
    spark = inputs.spark
    job_args = (inputs, output_dir, run_date)
    inputs.check(*WORKBOOK_TABLES)
    files = inputs["export_files"]
    bureau, overrides, applications, policy_sheet, portfolio = run_concurrently(
        spark,
        lambda: load_bureau_workbooks(*job_args).tables(),
        lambda: read_export(
            filter_by_glob(files, "override/**"),
            "lead_lists",
            override_sheet,
            exact_headers={"cust_id": "CUST ID"},
            list_name="'override'",
        ),
        lambda: read_export(
            filter_by_glob(files, "applications/**"),
            "applications",
            exact_headers=APPLICATION_HEADERS,
            snapshot_date=literal(run_date),
        ),
        lambda: read_policy_files(filter_by_subfolder(files, "policy")),
        lambda: ingest_latest_portfolio(*job_args, PORTFOLIO_REPORT_GLOB),
    )
    inputs = inputs.replacing(
        leads=materialise(
            assemble_leads(bureau["leads"], bureau["pulls"], bureau["birth_dates"])
        ),
        tradelines=bureau["accounts"],
        lead_lists=overrides.rows.drop("file_path", "row_no"),
        policy_sheet=policy_sheet,
        portfolio=portfolio,
    )
    base_plan = (NoHitScoring if no_hit else StandardScoring)(inputs, run_date)
    accounts_attr, policy_column = (
        ("live_accounts", "shown_lenders") if no_hit else ("accounts", "reasons")
    )

    report = Report(spark, output_dir, f"{base_plan.name}_workbook_scoring", run_date)
    options = base_plan.options | {"override_sheet": override_sheet}
    with publishing_decisions(report, inputs, not no_hit, **options) as draft:
        downstream_tables = {
            "applications": applications.rows,
            "override_list": inputs["lead_lists"],
        }
        quarantine_tables = {
            "set_aside": union_all(
                bureau["quarantine"], overrides.set_aside, applications.set_aside
            ),
            "unreadable_files": union_all(
                bureau["unreadable_files"],
                overrides.unreadable,
                applications.unreadable,
            ),
        }
        accounts, scoring, _ = run_concurrently(
            spark,
            lambda: draft.write(
                "obligations",
                getattr(base_plan, accounts_attr).selectExpr(*OBLIGATION_COLUMNS),
            ),
            lambda: persist_default_limits(base_plan, output_dir),
            lambda: draft.write_all(
                quarantine_tables | downstream_tables, hidden=downstream_tables
            ),
        )
        columns = (
            *LEAD_IDENTITY_COLUMNS,
            *DECISION_METRIC_COLUMNS,
            policy_column,
            "declared_income",
        )
        decisions = scoring.using(**{accounts_attr: accounts}).decisions
        decisions = (
            bureau["leads"].select("lead_id", "file_path").join(decisions, "lead_id")
        )
        run_concurrently(
            spark,
            lambda: write_decisions(
                draft, decisions, (columns[0], "file_path", *columns[1:])
            ),
            lambda: draft.write(
                "loanwise", build_loan_sheet(accounts, applications.rows, run_date)
            ),
        )
    return report
