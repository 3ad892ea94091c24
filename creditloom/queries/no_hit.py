"""Queries for each stage of the no-hit policy, which scores all leads regardless of bureau pull age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs.credit_reports import publish_no_hit_trace
from creditloom.jobs.limits import resolve_no_hit_limits
from creditloom.jobs.underwriting import run_no_hit_underwriting
from creditloom.operators.checks import CHECK_LABELS
from creditloom.operators.limits import unresolved_pairs
from creditloom.operators.rollup import with_lead_totals
from creditloom.plans.no_hit import NoHitScoring
from creditloom.queries.defaults import RUN_DATE, run_job
from creditloom.sources.inputs import Inputs


def underwrite_no_hit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full no-hit underwriting job and return one decision per lead."""
    report = run_job(run_no_hit_underwriting, spark, data_dir, run_date)
    return report.table("decisions").selectExpr(
        "lead_id",
        "product",
        "branch",
        "decision",
        "exposure",
        "mfi_past_due",
        "total_installment",
        "monthly_income",
        "foir",
        "modelled_income",
        "shown_lenders",
        "required_income",
    )


def no_hit_tradelines(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the accounts of known leads, with missing values filled and arrears waivers applied."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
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
    )


def no_hit_terms(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's monthly rate, payment count, tenure and principal."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return scoring.with_terms.selectExpr(
        "row_seq", "monthly_rate", "payment_count", "months", "principal"
    )


def no_hit_base_emi(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI (monthly instalment) before any adjustment."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return scoring.with_base_emi.selectExpr("row_seq", "lead_id", "shg_emi", "base_emi")


def no_hit_benchmark_emi(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI, capped at the loan's cost at the benchmark rate and tenure."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return scoring.benchmarked.selectExpr(
        "row_seq", "lead_id", "benchmark", "lowered_emi"
    )


def no_hit_final_emi(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI after run-off (for leads with a high total EMI) and the business-loan cap."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return scoring.with_final_emi.selectExpr(
        "row_seq", "lead_id", "lead_emi", "repaid", "final_emi", "base_remark AS remark"
    )


def no_hit_adjusted_emi(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI after duplicate detection, exclusions, caps and scaling."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return scoring.accounts.selectExpr(
        "row_seq",
        "lead_id",
        "duplicate_rank",
        "capped_emi",
        "tiered_emi",
        "adjusted_emi",
        "in_foir",
        "final_remark",
    )


def no_hit_loanwise(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the loan-level report, with ended accounts zeroed and first-cycle co-applicant loans flagged."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return scoring.flagged_accounts.selectExpr(
        "row_seq",
        "lead_id",
        "sanction",
        "balance",
        "past_due",
        "final_emi",
        "adjusted_emi",
        "final_remark",
        "no_hit_flag",
    )


def no_hit_lead_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each lead's arrears, EMI totals, exposure and both lender counts."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return with_lead_totals(scoring.leads, scoring.totals).selectExpr(
        "lead_id",
        "accounts",
        "mfi_past_due",
        "final_total",
        "adjusted_total",
        "exposure",
        "lenders",
        "shown_lenders",
    )


def no_hit_limits(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each lead's exposure limit, looked up by exact key match with no catch-all default."""
    report = run_job(resolve_no_hit_limits, spark, data_dir, run_date)
    return report.table("lead_limits").selectExpr(
        "lead_id", "branch_key AS branch", "tier", "exposure_limit"
    )


def unresolved_limits(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the (branch, product) pairs whose leads fail the exposure check because no limit is defined."""
    return unresolved_pairs(NoHitScoring(Inputs(spark, data_dir), run_date).applicants)


def no_hit_first_decision(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each lead's four policy check results and initial decision."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return scoring.checked.selectExpr(
        "lead_id", "first_foir", "first_income", *CHECK_LABELS, "first_label"
    )


def no_hit_overrides(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each lead's label and required income after customer overrides and the regional exception."""
    scoring = NoHitScoring(Inputs(spark, data_dir), run_date)
    return scoring.overridden.selectExpr(
        "lead_id", "total_installment", "required_income", "override_label"
    )


def no_hit_trace(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the audit trail of the income steps applied to each lead."""
    return run_job(publish_no_hit_trace, spark, data_dir, run_date).table("trace")
