"""Queries over manually prepared reports in ``report_files`` and ``export_files`` (tables or drop folders)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.jobs import intake
from creditloom.operators.sheets import detect_headers
from creditloom.queries.defaults import RUN_DATE, run_job
from creditloom.sources.drop_folder import read_sheet_rows
from creditloom.sources.inputs import Inputs


def text_report_scan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the cells of every CSV report, regardless of encoding or file extension."""
    report = run_job(intake.scan_text_reports, spark, data_dir, run_date)
    return report.table("cells").selectExpr("file_path", "row_no", "col_no", "cell")


def workbook_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the cells of every sheet in every workbook."""
    return run_job(intake.ingest_workbooks, spark, data_dir, run_date).table("cells")


def header_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header row, columns and data row count of each report sheet."""
    return detect_headers(read_sheet_rows(Inputs(spark, data_dir)["report_files"]))


def latest_portfolio_drop(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the loans in each office's latest portfolio report."""
    return run_job(intake.load_latest_portfolio, spark, data_dir, run_date).table(
        "rows"
    )


def conform_applications(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the rows of all application extracts, conformed to a common schema."""
    return run_job(intake.conform_applications, spark, data_dir, run_date).table("rows")


def bureau_workbook_intake(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each bureau workbook row with its load status or rejection reason, plus any unreadable files."""
    return run_job(intake.load_bureau_workbooks, spark, data_dir, run_date).table(
        "ledger"
    )
