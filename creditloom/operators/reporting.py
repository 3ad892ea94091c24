"""Report sheets and summaries built from scored accounts and lead decisions."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.sql import literal, is_in
from creditloom.functions.text import match_key, name_or_placeholder
from creditloom.labels import Decision
from creditloom.operators.adjustments import DISPLAY_REMARK
from creditloom.operators.applications import get_first_application
from creditloom.operators.checks import CHECK_LABELS
from creditloom.operators.numbering import with_serial_numbers
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    join_lookup,
    union_all,
)
from creditloom.operators.rollup import with_check_flags
from creditloom.policy import Policy

BRANCH_KEY = name_or_placeholder(match_key("branch"))
LEAD_IDENTITY_COLUMNS = (
    "lead_id",
    "product",
    "cust_id",
    "state_name",
    "branch",
    "first_name",
)
DECISION_METRIC_COLUMNS = (
    "credit_score",
    "decision",
    "exposure",
    "mfi_past_due",
    "total_installment",
    "monthly_income",
    "foir",
    "modelled_income",
    "lenders",
    "required_income",
)
DECISION_SHEET_COLUMNS = (*LEAD_IDENTITY_COLUMNS, *DECISION_METRIC_COLUMNS, "reasons")
DECISION_COUNT_AGGREGATES = {
    "obligation_rows": "coalesce(sum(accounts), 0)",
    "obligation_leads": "count_if(accounts > 0)",
    "decision_rows": "count(*)",
    "income_missing": "count_if(income_missing)",
    "limit_unresolved": "count_if(exposure_limit IS NULL)",
}
DECISION_LIST_FILTERS = {
    "approvals": f"contains(decision, {Decision.APPROVE.sql})",
    "review": f"decision = {Decision.UNAFFORDABLE.sql}",
    "score_overdue": is_in("decision", [Decision.POOR_SCORE, Decision.OVERDUE]),
}
OBLIGATION_SHEET_COLUMNS = (
    "row_seq",
    "lead_id",
    "institution",
    "cb_type",
    "past_due",
    "balance",
    "sanction",
    "duplicate_rank",
    "base_emi",
    "final_emi",
    "capped_emi",
    "tiered_emi",
    "adjusted_emi",
    "final_remark",
)
# Columns persisted for a scored account, including supporting details and flags used downstream.
OBLIGATION_COLUMNS = (
    *OBLIGATION_SHEET_COLUMNS,
    "report_id",
    "account_status",
    "loan_category",
    "ac_open",
    "coapp_relation",
    "opened",
    "reported",
    "date_closed",
    "instalment",
    "frequency",
    "monthly_rate",
    "months",
    "repaid",
    "base_remark",
    "capped_remark",
    "tiered_remark",
    "scaled",
    "in_foir",
    "is_mfi",
    "is_home",
    "is_shg_group",
    "is_shg_individual",
)
# Columns persisted for a checked lead. These are sufficient to compute its decision.
VALIDATION_COLUMNS = (
    *LEAD_IDENTITY_COLUMNS,
    "credit_score",
    "declared_income",
    "monthly_income",
    "income_missing",
    "listed",
    "branch_key",
    "product_key",
    "tier",
    "exposure_limit",
    "accounts",
    "exposure",
    "mfi_past_due",
    "final_total",
    "adjusted_total",
    "lenders",
    "first_foir",
    "first_income",
    *CHECK_LABELS,
    "first_label",
)
# Descriptive bureau fields that help staff identify an account.
LOAN_DETAIL_COLUMNS = ("coapp_relation", "frequency", "account_status", "loan_category")
LOAN_SHEET_COLUMNS = (
    "row_seq",
    "lead_id",
    "institution",
    "opened",
    "sanction",
    "balance",
    "adjusted_emi AS emi",
    "IF(in_foir, 'Yes', 'No') AS include_in_foir",
    f"{DISPLAY_REMARK} AS remarks",
    "report_id",
    "cb_type",
    "reported",
    "duplicate_rank",
    *LOAN_DETAIL_COLUMNS,
)
# Account columns needed to compute lead totals, in addition to the loan sheet columns.
LOAN_CALCULATION_COLUMNS = (
    "past_due",
    "base_emi",
    "final_emi",
    "final_remark",
    "scaled",
    "is_mfi",
    "is_home",
    "is_shg_group",
    "is_shg_individual",
)


def label_counts(df: DataFrame, column: str) -> dict[str, int]:
    """Collect the row count for each value of a low-cardinality label column."""
    return dict(sorted(aggregate(df, [column], n="count(*)").collect()))


def build_decision_lists(decisions: DataFrame) -> dict[str, DataFrame]:
    """Build the three decision lists for staff. All omit reasons; ``score_overdue`` also omits metrics."""
    return {
        name: decisions.filter(predicate).selectExpr(
            *LEAD_IDENTITY_COLUMNS,
            *(() if name == "score_overdue" else DECISION_METRIC_COLUMNS),
        )
        for name, predicate in DECISION_LIST_FILTERS.items()
    }


def get_application_details(applications: DataFrame, run_date: date) -> DataFrame:
    """Return an ``application`` struct of loan sheet fields from each lead's first row on ``run_date``."""
    lead_columns = (
        "cust_id",
        "customer_name",
        "state_name",
        "branch_name",
        "loan_cycle",
    )
    first_applications = get_first_application(applications, run_date, *lead_columns)
    return first_applications.selectExpr(
        "lead_id", f"struct({', '.join(lead_columns)}) AS application"
    )


def build_loan_sheet(
    accounts: DataFrame,
    applications: DataFrame,
    run_date: date,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the loan-level sheet for field staff, with lead details from the application on ``run_date``.

    The join and its shuffle are skipped if ``accounts`` already has an ``application`` column.
    ``extra_columns`` are appended to the output.
    """
    if "application" not in accounts.columns:
        accounts = join_lookup(
            accounts, get_application_details(applications, run_date), ["lead_id"]
        )
    return accounts.selectExpr(
        *LOAN_SHEET_COLUMNS[:2],
        "application.*",
        *LOAN_SHEET_COLUMNS[2:],
        *extra_columns,
    )


def build_obligation_sheet(accounts: DataFrame) -> DataFrame:
    """Build the sheet of each account's obligation at every stage, numbered in source order."""
    return with_serial_numbers(
        accounts.selectExpr(*OBLIGATION_SHEET_COLUMNS), "row_seq"
    )


def with_final_decision(checked_leads: DataFrame) -> DataFrame:
    """Add ``final_decision``, falling back to ``first_label`` when ``decision`` is missing or null."""
    decision = "decision" if "decision" in checked_leads.columns else "NULL"
    return derive_columns(
        checked_leads, final_decision=f"coalesce({decision}, first_label)"
    )


def build_validation_sheet(checked_leads: DataFrame) -> DataFrame:
    """Build the sheet of each lead's failed checks, metrics and final decision, numbered by ``lead_id``."""
    failed_checks = ", ".join(
        f"IF({flag}, NULL, {literal(name)})" for flag, name in CHECK_LABELS.items()
    )
    sheet = checked_leads.selectExpr(
        "lead_id",
        "first_label",
        "final_decision",
        f"IF({' AND '.join(CHECK_LABELS)}, 'None', concat_ws(', ', {failed_checks})) AS failed_checks",
        "exposure",
        "exposure_limit",
        "mfi_past_due",
        "base_total",
        "final_total",
        "lenders",
        "first_foir",
        "first_income",
    )
    return with_serial_numbers(sheet, "lead_id")


def by_institution(accounts: DataFrame) -> DataFrame:
    """Count borrowers and sum obligations by the lender or loan type reported by the bureau."""
    return aggregate(
        accounts,
        [f"{name_or_placeholder('institution')} AS institution"],
        n_leads="count(DISTINCT lead_id)",
        total_base_emi="sum(base_emi)",
        total_adjusted_emi="sum(adjusted_emi)",
    )


def by_remark(accounts: DataFrame) -> DataFrame:
    """Count accounts per final remark."""
    return aggregate(accounts, ["final_remark"], n_accounts="count(*)")


def build_inclusion_matrix(accounts: DataFrame, policy: Policy) -> DataFrame:
    """Count accounts and sum balances by remark and by inclusion in each of the four checks."""
    return aggregate(
        with_check_flags(accounts, policy),
        ["in_foir", "in_exposure", "in_lenders", "in_overdue", "final_remark"],
        n_accounts="count(*)",
        total_balance="sum(balance)",
    )


def count_decisions(decisions: DataFrame) -> DataFrame:
    """Count leads per decision label, both before and after reassessment."""
    labels = decisions.selectExpr(
        "stack(2, 'first', first_label, 'final', decision) AS (basis, decision)"
    )
    return aggregate(labels, ["basis", "decision"], n_leads="count(*)")


def check_failures(checked_leads: DataFrame) -> DataFrame:
    """Return one row with the number of leads failing each check, passing all four, and in total."""
    return aggregate(
        checked_leads,
        [],
        **{
            flag.replace("_ok", "_failed"): f"count_if(NOT {flag})"
            for flag in CHECK_LABELS
        },
        all_passed=f"count_if({' AND '.join(CHECK_LABELS)})",
        n_leads="count(*)",
    )


def run_metrics(
    leads: DataFrame,
    tradelines: DataFrame,
    decisions: DataFrame,
    observed_counts: Mapping[str, int],
) -> DataFrame:
    """Return a run's row, lead, product and label counts as ``metric`` and ``n`` columns.

    ``observed_counts`` holds the :data:`DECISION_COUNT_AGGREGATES` observed while writing ``decisions``.
    Scoring is not recomputed: no columns are read from the inputs, and only two from ``decisions``.
    """
    stack_args = ", ".join(
        f"{literal(name)}, {n}L" for name, n in observed_counts.items()
    )
    labels = f"stack(2, 'product=' || {name_or_placeholder('product')}, 'decision=' || decision) AS metric"
    return union_all(
        aggregate(leads, [], total="count(*)").selectExpr(
            f"""stack({len(observed_counts) + 2}, {stack_args},
                'leads_read', total, 'leads_expired', total - {observed_counts["decision_rows"]}) AS (metric, n)"""
        ),
        aggregate(tradelines, [], metric="'tradelines_read'", n="count(*)"),
        aggregate(decisions.selectExpr(labels), ["metric"], n="count(*)"),
    )
