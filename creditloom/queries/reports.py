"""Reports, extracts and metrics for a daily underwriting run under the standard policy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.sql import literal
from creditloom.jobs import credit_reports
from creditloom.operators import reporting
from creditloom.operators.relational import union_all
from creditloom.plans.standard import StandardScoring
from creditloom.queries.defaults import RUN_DATE, run_job
from creditloom.sources.inputs import Inputs


def validation_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each lead's check results, limit and decisions, with row numbers."""
    report = run_job(
        credit_reports.publish_validation_report, spark, data_dir, run_date
    )
    return report.table("validation")


def obligation_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each account's EMI at every stage, with row numbers."""
    report = run_job(
        credit_reports.publish_obligation_report, spark, data_dir, run_date
    )
    return report.table("obligations")


def loanwise_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the loan-level report for field staff."""
    report = run_job(credit_reports.publish_loan_sheet, spark, data_dir, run_date)
    return report.table("loanwise").drop(*reporting.LOAN_DETAIL_COLUMNS)


def decision_extracts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the leads on the approval, income-review and score-or-overdue lists."""
    report = run_job(credit_reports.publish_decision_lists, spark, data_dir, run_date)
    return union_all(
        *(
            leads.selectExpr(
                f"{literal(name)} AS list_name", *reporting.LEAD_IDENTITY_COLUMNS
            )
            for name, leads in report.tables().items()
        )
    )


def branch_workbooks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write one workbook per branch and list its sheets with the rows read back from them."""
    report = run_job(credit_reports.publish_branch_workbooks, spark, data_dir, run_date)
    return report.table("sheets")


def run_metrics(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the run's row, lead, product and label counts."""
    report = run_job(credit_reports.publish_metrics, spark, data_dir, run_date)
    return report.table("metrics")


def emi_by_institution(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate borrowers and EMIs by lender or loan type."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return reporting.by_institution(scoring.accounts)


def accounts_by_remark(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count accounts by final remark, which explains why they are included or excluded."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return reporting.by_remark(scoring.accounts)


def inclusion_matrix(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a matrix showing which of the four policy checks include each account type."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return reporting.build_inclusion_matrix(scoring.accounts, scoring.policy)


def decision_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count leads by decision, before and after income reassessment."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return reporting.count_decisions(scoring.decisions)


def check_failures(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the leads that fail each policy check and those that pass all four."""
    scoring = StandardScoring(Inputs(spark, data_dir), run_date)
    return reporting.check_failures(scoring.checked)
