"""Ingest manually prepared reports. Files are parsed once, and malformed files or rows never fail a job."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from creditloom.operators import sheets
from creditloom.sinks.reports import Report
from creditloom.sources import bureau_workbooks, drop_folder
from creditloom.sources.inputs import Inputs
from creditloom.sources.work_units import TEXT, WORKBOOK

PORTFOLIO_REPORT_GLOB = "portfolio/*/*"


def scan_text_reports(inputs: Inputs, output_dir: str, run_date: date) -> Report:
    """Publish the cells of all CSV reports, and list the files that yielded no cells."""
    report = Report(inputs.spark, output_dir, "text_reports", run_date)
    return _publish_raw_cells(
        report, drop_folder.read_sheets(inputs["report_files"], kind=TEXT)
    )


def ingest_workbooks(
    inputs: Inputs, output_dir: str, run_date: date, sheet: int | str | None = None
) -> Report:
    """Publish the cells of all workbooks, or of one sheet in each, and list the files that yielded no cells."""
    report = Report(inputs.spark, output_dir, "workbooks", run_date)
    return _publish_raw_cells(
        report, drop_folder.read_sheets(inputs["report_files"], sheet, WORKBOOK)
    )


def load_latest_portfolio(
    inputs: Inputs,
    output_dir: str,
    run_date: date,
    pattern: str = PORTFOLIO_REPORT_GLOB,
) -> Report:
    """Publish each office's latest portfolio report as a typed table.

    An unreadable report never falls back to an older one, which would show repaid loans as outstanding.
    """
    files = drop_folder.get_latest_file_per_folder(inputs["report_files"], pattern)
    report = Report(inputs.spark, output_dir, "portfolio", run_date)
    return _publish_typed_rows(report, files, sheets.portfolio_rows, "cust_id")


def ingest_latest_portfolio(
    inputs: Inputs, output_dir: str, run_date: date, pattern: str
) -> DataFrame:
    """Publish each office's latest portfolio report, and return its loans as the ``portfolio`` input."""
    loans = load_latest_portfolio(inputs, output_dir, run_date, pattern).table("rows")
    return loans.selectExpr(
        "xxhash64(file_path, row_no) AS row_seq", "cust_id", "loan_product"
    )


def load_bureau_workbooks(
    inputs: Inputs, output_dir: str, run_date: date, pattern: str = "bureau/**"
) -> Report:
    """Publish the bureau workbooks as typed tables, with an audit ledger covering every file and row.

    Rejected rows are quarantined with their raw cells and the rejection reason.
    """
    workbooks = bureau_workbooks.BureauWorkbooks(
        drop_folder.filter_by_glob(inputs["export_files"], pattern)
    )
    return Report(inputs.spark, output_dir, "bureau_workbooks", run_date).publish(
        {
            "leads": workbooks.loaded(bureau_workbooks.LEADS),
            "accounts": workbooks.loaded(bureau_workbooks.ACCOUNTS),
            "pulls": workbooks.loaded(bureau_workbooks.PULLS),
            "birth_dates": workbooks.loaded(bureau_workbooks.BIRTH_DATES),
            "quarantine": workbooks.set_aside,
            "unreadable_files": workbooks.unreadable,
            "ledger": workbooks.ledger,
        }
    )


def publish_quarantined_rows(inputs: Inputs, output_dir: str, run_date: date) -> None:
    """Publish the spreadsheet rows quarantined from the inputs read so far, as one report per subfolder."""
    for subfolder, quarantined_df in list(inputs.set_aside.items()):
        report = Report(inputs.spark, output_dir, f"set_aside/{subfolder}", run_date)
        inputs.once(
            report.versions.root, partial(report.publish, {"rows": quarantined_df})
        )


def conform_applications(
    inputs: Inputs, output_dir: str, run_date: date, pattern: str = "scrub/**"
) -> Report:
    """Publish the application extracts with a common schema, regardless of their source headers."""
    files = drop_folder.filter_by_glob(inputs["report_files"], pattern)
    report = Report(inputs.spark, output_dir, "application_extracts", run_date)
    return _publish_typed_rows(report, files, sheets.application_rows, "lead_id")


def _publish_raw_cells(report: Report, parsed: drop_folder.ParsedSheets) -> Report:
    with report.publishing() as draft:
        cells = draft.write("cells", drop_folder.cells(parsed.rows))
        draft.write("unreadable_files", parsed.files_without(cells))
    return report


def _publish_typed_rows(
    report: Report,
    files: DataFrame,
    parse_rows: Callable[[DataFrame, DataFrame], DataFrame],
    key_column: str,
) -> Report:
    """Publish typed rows, quarantining those with a null ``key_column`` as raw cells for manual review."""
    parsed = drop_folder.read_sheets(files, sheet=1)
    with report.publishing() as draft:
        headers = draft.write(
            "headers", sheets.detect_headers(parsed.rows), hidden=True
        )
        typed_df = parse_rows(parsed.rows, headers)
        draft.write_all(
            {
                "rows": typed_df.filter(f"{key_column} IS NOT NULL").drop("cells"),
                "set_aside": typed_df.filter(f"{key_column} IS NULL").selectExpr(
                    "file_path", "row_no", "cells"
                ),
                "repeated_headers": sheets.repeated_headers(headers),
                "unreadable_files": parsed.files_without(headers),
            }
        )
    return report
