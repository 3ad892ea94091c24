"""Daily underwriting reports for field staff, the credit team and audit."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from creditloom.functions.sql import is_in
from creditloom.jobs.handover import publishing_decisions, write_decisions
from creditloom.jobs.limits import with_limits_recalled
from creditloom.jobs.underwriting import materialize_scored_accounts
from creditloom.observing import measured
from creditloom.operators import no_hit_decisions, reporting, standard_decisions
from creditloom.operators.leads import NORMALISED_BRANCH
from creditloom.operators.limits import find_leads_missing_limit
from creditloom.operators.relational import aggregate, derive_columns
from creditloom.plans.no_hit import NoHitScoring
from creditloom.plans.scoring import ScoringPipeline
from creditloom.plans.standard import StandardScoring
from creditloom.scratch import materialise
from creditloom.session import run_concurrently
from creditloom.sinks.reports import ReportDraft, Report
from creditloom.sinks.workbooks import SheetSpec, count_sheet_rows, write_workbooks
from creditloom.sources.inputs import Inputs


def publish_field_report(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish the field staff report: the three decision lists, the loan sheet and all decisions."""
    scoring = StandardScoring(inputs, run_date)
    report = Report(inputs.spark, output_dir, "underwriting", run_date)
    with publishing_decisions(report, inputs, **scoring.options) as draft:
        write_loans = partial(
            draft.write, "loanwise", workings=reporting.LOAN_CALCULATION_COLUMNS
        )
        scoring = _materialize_loan_sheet(scoring, output_dir, write_loans)
        decisions = write_decisions(
            draft, scoring.decisions, reporting.DECISION_SHEET_COLUMNS, hidden=True
        )
        draft.write_all(reporting.build_decision_lists(decisions))
    return report


def publish_branch_workbooks(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish the field report as one workbook per branch, with row counts read from the written files."""
    scoring = StandardScoring(inputs, run_date)
    branch_keys = f"collect_list({reporting.BRANCH_KEY})"
    branches = aggregate(
        derive_columns(scoring.leads, branch=NORMALISED_BRANCH),
        ["lead_id"],
        branch_keys=branch_keys,
    )
    scoring = _materialize_loan_sheet(scoring, output_dir, materialise, branches)
    loans = derive_columns(scoring.accounts, branch_key="explode(branch_keys)")
    loans = loans.drop(
        "branch_keys", "adjusted_emi", *reporting.LOAN_CALCULATION_COLUMNS
    )
    decisions = materialise(
        scoring.decisions.selectExpr(*reporting.DECISION_SHEET_COLUMNS)
    )
    decision_lists = reporting.build_decision_lists(decisions)

    def build_lead_sheet(name: str, df: DataFrame, hidden: bool = False) -> SheetSpec:
        return SheetSpec(
            name,
            derive_columns(df, branch_key=reporting.BRANCH_KEY),
            ["lead_id"],
            hidden,
        )

    sheets = [
        build_lead_sheet("Approvals", decision_lists["approvals"]),
        build_lead_sheet("FOIR", decision_lists["review"]),
        SheetSpec("Loanwise Adjustment Sheet", loans, ["lead_id", "row_seq"]),
        build_lead_sheet("Model Output", decisions, hidden=True),
    ]
    report = Report(inputs.spark, output_dir, "branch_workbooks", run_date)
    with report.publishing() as draft:
        workbook_dir = f"{draft.folder}/workbooks"
        files = draft.write(
            "files", write_workbooks(sheets, "branch_key", workbook_dir)
        )
        draft.write("sheets", count_sheet_rows(files, "branch_key", workbook_dir))
    return report


def publish_loan_sheet(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish the loan-level sheet for field staff."""
    details = reporting.get_application_details(inputs["applications"], run_date)
    accounts = StandardScoring(inputs, run_date).using(lead_details=details).accounts
    sheet = reporting.build_loan_sheet(accounts, inputs["applications"], run_date)
    return Report(inputs.spark, output_dir, "loan_sheet", run_date).publish(
        {"loanwise": sheet}
    )


def publish_decision_lists(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish the approval, income-review and score-or-overdue lists."""
    scoring = with_limits_recalled(StandardScoring(inputs, run_date), output_dir)
    decisions = materialise(
        scoring.decisions.selectExpr(*reporting.DECISION_SHEET_COLUMNS)
    )
    report = Report(inputs.spark, output_dir, "decision_lists", run_date)
    return report.publish(reporting.build_decision_lists(decisions))


def publish_checks(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish the policy checks for every lead, and the leads that fail one due to a missing limit."""
    scoring = with_limits_recalled(StandardScoring(inputs, run_date), output_dir)
    report = Report(inputs.spark, output_dir, "policy_checks", run_date)
    with report.publishing() as draft:
        checks = draft.write(
            "checks", scoring.checked.selectExpr(*reporting.VALIDATION_COLUMNS)
        )
        draft.write("unresolved_limits", find_leads_missing_limit(checks))
    return report


def publish_obligation_report(
    inputs: Inputs, output_dir: str, run_date: date
) -> Report:
    """Publish the numbered obligation sheet, with hidden summaries by institution and remark."""
    accounts = StandardScoring(inputs, run_date).accounts.selectExpr(
        *reporting.OBLIGATION_SHEET_COLUMNS
    )
    report = Report(inputs.spark, output_dir, "obligations", run_date)
    with report.publishing() as draft:
        _write_obligations(draft, materialise(accounts))
    return report


def publish_validation_report(
    inputs: Inputs, output_dir: str, run_date: date, reassess: bool = True
) -> Report:
    """Publish the numbered validation and obligation sheets, with their hidden summaries.

    If ``reassess`` is false, final decisions are not computed and the first labels are used instead.
    """
    scoring = materialize_scored_accounts(StandardScoring(inputs, run_date), output_dir)
    report = Report(inputs.spark, output_dir, "validation", run_date)

    def write_validation(draft: ReportDraft) -> None:
        leads, decision_columns = (
            (scoring.decisions, ["decision"]) if reassess else (scoring.checked, [])
        )
        leads = materialise(
            leads.selectExpr(
                *reporting.VALIDATION_COLUMNS, "base_total", *decision_columns
            )
        )
        leads = reporting.with_final_decision(leads)
        summaries = {
            "by_first_label": aggregate(leads, ["first_label"], n_leads="count(*)"),
            "by_final_decision": aggregate(
                leads, ["final_decision"], n_leads="count(*)"
            ),
            "check_failures": reporting.check_failures(leads),
        }
        draft.write_all(
            {"validation": reporting.build_validation_sheet(leads), **summaries},
            summaries,
        )

    with report.publishing() as draft:
        run_concurrently(
            inputs.spark,
            lambda: write_validation(draft),
            lambda: _write_obligations(draft, scoring.accounts),
        )
    return report


def publish_metrics(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish row, lead, product and label counts for the day's underwriting."""
    decisions = with_limits_recalled(
        StandardScoring(inputs, run_date), output_dir
    ).decisions
    labels, counts = measured(
        lambda df: materialise(df.select("product", "decision")),
        decisions,
        **reporting.DECISION_COUNT_AGGREGATES,
    )
    metrics = reporting.run_metrics(
        inputs["leads"], inputs["tradelines"], labels, counts
    )
    return Report(inputs.spark, output_dir, "run_metrics", run_date).publish(
        {"metrics": metrics}
    )


def publish_decision_trace(
    inputs: Inputs,
    output_dir: str,
    run_date: date,
    lead_ids: Sequence[int] | None = None,
) -> Report:
    """Publish the label and income after each decision stage, optionally filtered by lead ID."""
    decisions = _get_lead_decisions(
        StandardScoring(inputs, run_date), output_dir, lead_ids
    )
    report = Report(inputs.spark, output_dir, "decision_trace", run_date)
    return report.publish({"trace": standard_decisions.trace(decisions)})


def publish_no_hit_trace(
    inputs: Inputs,
    output_dir: str,
    run_date: date,
    lead_ids: Sequence[int] | None = None,
) -> Report:
    """Publish the income steps applied by the no-hit policy, optionally filtered by lead ID."""
    decisions = _get_lead_decisions(
        NoHitScoring(inputs, run_date), output_dir, lead_ids
    )
    report = Report(inputs.spark, output_dir, "no_hit_trace", run_date)
    return report.publish({"trace": no_hit_decisions.build_decision_trace(decisions)})


def _materialize_loan_sheet(
    scoring: StandardScoring,
    output_dir: str,
    persist: Callable[[DataFrame], DataFrame],
    lead_attributes: DataFrame | None = None,
) -> StandardScoring:
    """Persist the scored accounts as the loan sheet, with calculation columns, and return a pipeline that reads it.

    This way the accounts are shuffled and written only once. Columns from ``lead_attributes`` are stored with them.
    """
    snapshot_args = (scoring.inputs["applications"], scoring.run_date)
    details, extra_cols = (
        reporting.get_application_details(*snapshot_args),
        reporting.LOAN_CALCULATION_COLUMNS,
    )
    if lead_attributes is not None:
        details, extra_cols = lead_attributes.join(details, "lead_id", "left"), (
            *extra_cols,
            *lead_attributes.drop("lead_id").columns,
        )

    def persist_sheet(accounts: DataFrame) -> DataFrame:
        return derive_columns(
            persist(reporting.build_loan_sheet(accounts, *snapshot_args, extra_cols)),
            adjusted_emi="emi",
        )

    return materialize_scored_accounts(
        scoring.using(lead_details=details), output_dir, persist_sheet
    )


def _get_lead_decisions(
    scoring: ScoringPipeline, output_dir: str, lead_ids: Sequence[int] | None
) -> DataFrame:
    scoring = with_limits_recalled(scoring, output_dir)
    if lead_ids is None:
        return scoring.decisions
    lead_filter = is_in("lead_id", lead_ids)
    tradelines = scoring.inputs["tradelines"].filter(lead_filter)
    return scoring.only(scoring.applicants.filter(lead_filter), tradelines).decisions


def _write_obligations(draft: ReportDraft, accounts: DataFrame) -> None:
    summaries = {
        "by_institution": reporting.by_institution(accounts),
        "by_remark": reporting.by_remark(accounts),
    }
    draft.write_all(
        {"obligations": reporting.build_obligation_sheet(accounts), **summaries},
        summaries,
    )
