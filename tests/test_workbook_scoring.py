"""Compare decisions from workbooks and portfolio reports with decisions from equivalent Parquet inputs."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from creditloom.jobs.workbook_scoring import score_workbooks
from creditloom.queries import intake, standard
from creditloom.queries.statements import StatementRegistry
from creditloom.schemas import get_column_types
from creditloom.sinks.reports import Report
from creditloom.sources import policy_files
from creditloom.sources.bureau_workbooks import SHEET_HEADERS
from creditloom.sources.inputs import Inputs
from tests.builders import TODAY, collect_by_key, write_table, write_tables
from tests.compare import assert_same_rows, run_sql
from tests.test_intake import MISSING_VALUES, reference_cells

STATEMENTS = StatementRegistry()
COLUMN_TYPES = (
    get_column_types("leads")
    | get_column_types("tradelines")
    | get_column_types("policy_sheet")
)
COLUMN_TYPES |= get_column_types("applications")
# The sample workbooks use scientific notation only in numeric cells.
SCIENTIFIC_NOTATION_PATTERN = r"-?\d(\.\d+)?E[+-]?\d+"


def reference_value(text, column):
    if text is None:
        return None
    numeric_text = text.replace(",", "").replace("%", "").strip()
    number = (
        Decimal(numeric_text)
        if re.fullmatch(
            rf"[+-]?\d+(\.\d+)?|{SCIENTIFIC_NOTATION_PATTERN}", numeric_text, re.ASCII
        )
        else None
    )
    match COLUMN_TYPES[column]:
        case "string":
            return (
                f"{number:f}"
                if re.fullmatch(SCIENTIFIC_NOTATION_PATTERN, text)
                else text
            )
        case "double":
            return None if number is None else float(number)
        case "bigint":
            is_valid_bigint = (
                number is not None and number == int(number) and abs(number) < 2**63
            )
            return int(number) if is_valid_bigint else None
    timestamp = reference_timestamp(text.strip(), number)
    return (
        timestamp.date() if timestamp and COLUMN_TYPES[column] == "date" else timestamp
    )


def reference_timestamp(text, serial):
    if serial is not None and 0 <= serial <= 1e6:
        return datetime(1899, 12, 30) + timedelta(seconds=round(serial * 86_400))
    for date_format in ("%Y-%m-%d", "%d-%m-%Y", "%m/%d/%Y"):
        try:
            return datetime.strptime(
                text, {10: date_format, 19: f"{date_format} %H:%M:%S"}[len(text)]
            )
        except (KeyError, ValueError):
            continue
    return None


def reference_sheet(cells, sheet_no, headers, normalise_header=str):
    """Return a sheet's typed rows keyed by row number, or None if row 1 lacks a required header."""
    rows = defaultdict(dict)
    for (sheet, row_no, col_no), cell in cells:
        if sheet == sheet_no and cell not in MISSING_VALUES:
            rows[row_no][col_no] = cell
    header_positions = {
        normalise_header(cell): col_no
        for col_no, cell in reversed(rows.pop(1, {}).items())
    }
    if not set(map(normalise_header, headers.values())) <= set(header_positions):
        return None
    return {
        row_no: {
            name: reference_value(
                row.get(header_positions[normalise_header(header)]), name
            )
            for name, header in headers.items()
        }
        for row_no, row in sorted(rows.items())
    }


def reference_intake(files):
    """Return the expected ledger entries and the rows loaded from each sheet."""
    workbooks = {
        path: {
            sheet: reference_sheet(cells, sheet, headers)
            for sheet, headers in SHEET_HEADERS.items()
        }
        for path, cells in sorted(files.items())
        if path.startswith("bureau/")
    }
    ledger = {
        (path, 0, 0): (None, "unreadable")
        for path, workbook in workbooks.items()
        if None in workbook.values()
    }
    workbooks = {
        path: workbook
        for path, workbook in workbooks.items()
        if (path, 0, 0) not in ledger
    }
    latest_path_by_lead = {
        row["lead_id"]: path
        for path, workbook in workbooks.items()
        for row in workbook[1].values()
    }
    loaded = defaultdict(list)
    for path, workbook in workbooks.items():
        known_lead_ids = {row["lead_id"] for row in workbook[1].values()}
        seen = set()
        for sheet, rows in workbook.items():
            for row_no, row in rows.items():
                lead_id = row["lead_id"]
                rejection_flags = {
                    "no_id": lead_id is None,
                    "unknown_lead": lead_id not in known_lead_ids,
                    "superseded": latest_path_by_lead.get(lead_id) != path,
                    "repeated": sheet in (1, 4) and (sheet, lead_id) in seen,
                }
                seen.add((sheet, lead_id))
                ledger[path, sheet, row_no] = (
                    lead_id,
                    next(filter(rejection_flags.get, rejection_flags), "loaded"),
                )
                loaded[sheet] += [] if any(rejection_flags.values()) else [row]
    return ledger, loaded


def write_loans(spark, source_dir, incomes_sql: str, target_dir: Path) -> None:
    """Write disbursements: the `incomes_sql` rows, then the latest portfolio snapshot as outstanding loans."""
    portfolio_path = target_dir / "drop.parquet"
    pq.write_table(
        intake.latest_portfolio_drop(spark, source_dir).toArrow(), portfolio_path
    )
    loans_sql = f"""{incomes_sql} UNION ALL BY NAME
        SELECT 10000000000 + row_number() OVER () AS row_seq, cust_id, loan_product, true AS in_portfolio,
            25000 AS total_monthly_income, NULL::DATE AS disbursement_date
        FROM '{portfolio_path}'"""
    pq.write_table(run_sql(loans_sql, source_dir), target_dir / "disbursements.parquet")


def test_workbook_decisions_match_parquet_decisions(
    spark, larger_sample_dir, tmp_path, output_dir
):
    export_files = pq.read_table(
        f"{larger_sample_dir}/export_files.parquet"
    ).to_pylist()
    files = {
        file["file_path"]: list(reference_cells(file["file_bytes"]))
        for file in export_files
    }
    ledger, loaded = reference_intake(files)

    fresh_reports = {
        row["lead_id"]: row
        for row in loaded[3]
        if (row["ccr_date"] or datetime.min) >= datetime(2026, 9, 7)
        and (row["retail_date"] or datetime.min) >= datetime(2026, 8, 8)
    }
    dob_by_lead = {row["lead_id"]: row["dob"] for row in loaded[4]}
    leads = [
        row
        | fresh_reports.get(row["lead_id"], {"ccr_date": None})
        | {"dob": dob_by_lead.get(row["lead_id"])}
        for row in loaded[1]
    ]
    override_sheets = (
        reference_sheet(files[path], 3, {"cust_id": "CUST ID"})
        for path in files
        if "override/" in path
    )
    override_rows = [
        row | {"list_name": "override"}
        for rows in override_sheets
        if rows
        for row in rows.values()
    ]
    policy = [
        row | {"sheet": Path(name).stem}
        for name, headers in [
            ("master.csv", policy_files.HEADERS),
            ("supplement.csv", dict(list(policy_files.HEADERS.items())[-4:])),
            (
                "aliases.xlsx",
                {"alias_from": "Bureau Name", "alias_to": "Combined Name"},
            ),
        ]
        for row in reference_sheet(
            files[f"policy/{name}"], 1, headers, lambda x: x.strip().upper()
        ).values()
    ]
    tables = {
        "leads": leads,
        "tradelines": loaded[2],
        "lead_lists": override_rows,
        "policy_sheet": policy,
    }
    tables["policy_lists"] = pq.read_table(
        f"{larger_sample_dir}/policy_lists.parquet"
    ).to_pylist()
    for name, rows in tables.items():
        write_table(tmp_path / f"{name}.parquet", name, rows)
    incomes_sql = "SELECT row_seq, cust_id, total_monthly_income FROM disbursements"
    write_loans(spark, larger_sample_dir, incomes_sql, tmp_path)

    for no_hit, statement in [(False, "underwrite"), (True, "underwrite_no_hit")]:
        report = score_workbooks(
            Inputs(spark, larger_sample_dir), output_dir, TODAY, no_hit=no_hit
        )
        expected = run_sql(STATEMENTS[statement], str(tmp_path))
        assert expected.num_rows
        assert_same_rows(
            report.table("decisions").select(expected.column_names), expected
        )

    ledger_df = Report(spark, output_dir, "bureau_workbooks", TODAY).table("ledger")
    assert (
        collect_by_key(
            ledger_df, "struct(file_path, sheet_no, row_no)", "lead_id", "status"
        )
        == ledger
    )
    rejection_reasons = collect_by_key(
        report.table("set_aside"), "struct(file_path, sheet_no, row_no)", "reason"
    )
    rejection_reasons |= {
        (row.file_path, 0, 0): "unreadable"
        for row in report.table("unreadable_files").collect()
    }
    assert all(
        rejection_reasons.get(row_key, "loaded") == status
        for row_key, (_, status) in ledger.items()
    )
    assert (
        not report.table("loanwise")
        .dropna(subset=["branch_name", "coapp_relation"])
        .isEmpty()
    )


def test_declared_income_decisions_on_realistic_data(
    spark, larger_sample_dir, tmp_path
):
    for name in ("leads", "tradelines", "lead_lists", "policy_sheet", "policy_lists"):
        pq.write_table(
            run_sql(f"FROM {name}", larger_sample_dir), tmp_path / f"{name}.parquet"
        )
    write_loans(spark, larger_sample_dir, "FROM disbursements WHERE false", tmp_path)
    prior_income_expr = "CASE WHEN d.cust_id IS NULL THEN 25000 ELSE prior_income END"
    expected = run_sql(
        STATEMENTS["underwrite"].replace(prior_income_expr, "declared_income"),
        str(tmp_path),
    )

    actual_df = standard.declared_income_decisions(spark, larger_sample_dir)
    common_columns = [
        name for name in actual_df.columns if name in expected.column_names
    ]
    assert_same_rows(actual_df.select(common_columns), expected.select(common_columns))


def test_declared_income_needs_no_disbursements_and_can_change_decision(
    spark, tmp_path
):
    def build_report_file(path, cust_id):
        content = f"CUST ID,Loan Product\n{cust_id},IGL Repeat\n{cust_id},IGL Repeat"
        return {"file_path": f"portfolio/{path}.csv", "file_bytes": content.encode()}

    leads = [
        {"lead_id": 1, "declared_income": 40_000},
        {"lead_id": 2, "cust_id": 2, "loan_cycle": "MTL"},
        {"lead_id": 3, "cust_id": 3, "loan_cycle": "MTL", "declared_income": 0},
    ]
    source_dir = write_tables(
        tmp_path / "all",
        leads=leads,
        tradelines=[{"installment_amount": 12_000}],
        report_files=[
            build_report_file("north/2026-10-06", 3),
            build_report_file("north/2026-10-07", 2),
        ],
    )
    for table_path in Path(source_dir).iterdir():
        if table_path.stem != "disbursements":
            (tmp_path / table_path.name).write_bytes(table_path.read_bytes())

    assert (
        collect_by_key(standard.decisions(spark, source_dir), "lead_id", "decision")[1]
        == "FOIR"
    )
    columns = ("product", "monthly_income", "income_missing", "first_foir", "decision")
    assert collect_by_key(
        standard.declared_income_decisions(spark, str(tmp_path)), "lead_id", *columns
    ) == {
        1: ("IGL 1", 40_000, False, 0.38, "Approve"),
        2: ("MTL R", None, True, 0, "Approve"),
        3: ("MTL", 0, True, 0, "Approve"),
    }
