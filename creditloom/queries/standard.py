"""Queries for each stage of the standard policy, from leads and accounts to decisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom import policy
from creditloom.functions.dates import age_on
from creditloom.functions.sql import null_as_false
from creditloom.jobs.credit_reports import publish_checks, publish_decision_trace
from creditloom.jobs.limits import upsert_limits
from creditloom.jobs.underwriting import run_on_declared_income, run_underwriting
from creditloom.jobs.workbook_scoring import score_workbooks
from creditloom.operators.checks import CHECK_LABELS
from creditloom.operators.leads import is_fresh, is_fresh_for_no_hit
from creditloom.operators.limits import get_effective_limits
from creditloom.operators.reporting import DECISION_SHEET_COLUMNS
from creditloom.operators.rollup import EXPOSURE_COMPONENTS, with_lead_totals
from creditloom.plans.standard import StandardScoring
from creditloom.queries.defaults import RUN_DATE, run_job
from creditloom.sources.inputs import Inputs


def decisions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one decision with reasons per fresh lead, without writing any output."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.decisions.selectExpr(*DECISION_SHEET_COLUMNS)


def underwrite(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full underwriting job and return one decision with reasons per fresh lead."""
    report = run_job(run_underwriting, spark, data_dir, run_date)
    return report.table("decisions").drop("first_name", "declared_income")


def declared_income_decisions(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each fresh lead's initial and final decisions when scored on declared income."""
    tables = run_job(run_on_declared_income, spark, data_dir, run_date).tables(
        "validation", "decisions"
    )
    initial_decisions = tables["validation"].select(
        "lead_id", "income_missing", "first_foir", "first_label"
    )
    return initial_decisions.join(tables["decisions"], "lead_id").selectExpr(
        "lead_id",
        "product",
        "cust_id",
        "branch",
        "monthly_income",
        "income_missing",
        "first_foir",
        "first_label",
        "decision",
        "reasons",
        "total_installment",
        "required_income",
        "modelled_income",
        "foir",
    )


def bureau_workbook_scoring(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one decision per fresh lead in the bureau workbooks, with its reasons and source file."""
    report = run_job(score_workbooks, spark, data_dir, run_date)
    return report.table("decisions").drop("first_name", "declared_income")


def policy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy sheet's lookups for products, loan types and lender aliases."""
    return policy.get_policy_terms(Inputs(spark, data_dir)["policy_sheet"])


def branch_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exposure limits by branch and product, with the supplement overriding the master."""
    return get_effective_limits(Inputs(spark, data_dir)["policy_sheet"])


def prepared_leads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every lead with its bureau pull freshness, product, branch, age, income and override flag."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date, include_stale=True)
    return scoring.prepared.selectExpr(
        "lead_id",
        f"{null_as_false(is_fresh(run_date))} AS fresh",
        f"{null_as_false(is_fresh_for_no_hit(run_date))} AS fresh_no_hit",
        "product",
        "branch",
        f"{age_on(run_date, 'dob')} AS age",
        "monthly_income",
        "listed",
    )


def clean_tradelines(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return fresh leads' accounts with missing values filled, closed accounts zeroed and duplicates ranked."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.cleaned.selectExpr(
        "row_seq",
        "lead_id",
        "closed",
        "sanction",
        "balance",
        "instalment",
        "reported_count",
        "past_due",
        "opened",
        "reported",
        "frequency",
        "duplicate_rank",
    )


def tradeline_terms(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's monthly rate, principal, base tenure and tenure adjusted for borrower age."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.with_terms.selectExpr(
        "row_seq", "monthly_rate", "principal", "months", "age_months"
    )


def account_screen(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag the accounts that have no EMI (monthly instalment), with the reason."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.screened.selectExpr(
        "row_seq", "lead_id", "excluded_coapp", "zero_reason"
    )


def base_emi(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI before any adjustment."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.with_base_emi.selectExpr("row_seq", "lead_id", "base_emi")


def final_emi(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI and remark after excluding run-off and severely overdue loans."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.with_final_emi.selectExpr(
        "row_seq", "lead_id", "repaid", "final_emi", "base_remark AS remark"
    )


def balance_caps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI after applying exclusions and capping revolving loans by balance."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.balance_capped.selectExpr(
        "row_seq", "lead_id", "capped_emi", "capped_remark AS remark"
    )


def sanction_caps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI after capping retail loans by sanctioned amount."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.sanction_capped.selectExpr(
        "row_seq", "lead_id", "tiered_emi", "tiered_remark AS remark"
    )


def adjusted_emi(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's fully adjusted EMI and final remark."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.accounts.selectExpr(
        "row_seq", "lead_id", "scaled", "adjusted_emi", "in_foir", "final_remark"
    )


def lead_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each fresh lead's microfinance arrears and its base, final and adjusted EMI totals."""
    return _load_leads_with_totals(spark, data_dir, run_date).selectExpr(
        "lead_id",
        "accounts",
        "mfi_past_due",
        "base_total",
        "final_total",
        "adjusted_total",
    )


def lead_exposure(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each fresh lead's debt with other microfinance lenders, in total and by component."""
    return _load_leads_with_totals(spark, data_dir, run_date).selectExpr(
        "lead_id", *EXPOSURE_COMPONENTS, "exposure"
    )


def lead_lenders(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each fresh lead's other microfinance lenders, after resolving lender aliases."""
    return _load_leads_with_totals(spark, data_dir, run_date).selectExpr(
        "lead_id", "lenders"
    )


def stored_limits(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each fresh lead's score tier and the matching exposure limit from the policy sheet."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.with_stored_limits.selectExpr(
        "lead_id", "branch_key", "product_key", "tier", "stored_limit"
    )


def limit_upsert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert and return the default limits for new (branch, product) pairs."""
    derived_limits = run_job(upsert_limits, spark, data_dir, run_date)
    return derived_limits.selectExpr(
        "branch_key",
        "product_key",
        "first_lead_id",
        "good_limit",
        "bad_limit",
        "overdue_limit",
    )


def policy_checks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each fresh lead's affordability and its exposure, overdue, lender and FOIR check results."""
    report = run_job(publish_checks, spark, data_dir, run_date)
    return report.table("checks").selectExpr(
        "lead_id",
        "income_missing",
        "first_foir",
        "first_income",
        "exposure_limit",
        *CHECK_LABELS,
    )


def first_decision(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each fresh lead's decision before income reassessment, with all rejection reasons."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.checked.selectExpr("lead_id", "first_label", "first_reasons")


def income_reassessment(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each fresh lead's required income and reassessed label after customer overrides."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return scoring.decisions.selectExpr(
        "lead_id",
        "override_label",
        "total_installment",
        "required_income",
        "modelled_income",
        "foir",
        "reassessed_label",
    )


def decision_trace(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the audit trail of each lead's label and modelled income across the five stages."""
    return run_job(publish_decision_trace, spark, data_dir, run_date).table("trace")


def _load_leads_with_totals(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return with_lead_totals(scoring.leads, scoring.totals)
