"""Build input tables from source system exports: spreadsheets, text reports and SQL query results.

Exports have system-specific headers and loosely typed cells. This module maps them to the declared schemas.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions.dates import UNIX_EPOCH, parse_date, parse_timestamp
from creditloom.functions.numbers import parse_id, parse_number
from creditloom.functions.sql import Sql, literal
from creditloom.operators.numbering import renumber_consecutively
from creditloom.operators.relational import derive_columns, deduplicate_columns
from creditloom.operators.sheets import (
    SHEET_KEYS,
    find_column_by_name,
    detect_headers,
    get_first_row_headers,
    to_decimal_string,
    read_columns,
)
from creditloom.schemas import InputError, get_column_types
from creditloom.scratch import materialise
from creditloom.session import get_shuffle_partitions
from creditloom.sources.drop_folder import read_sheet_rows

# Source system headers for each column. The column name itself is also accepted, in upper
# or lower case, so columns that are exported under that name are not listed.
HEADER_ALIASES = {
    "lead_id": ("LEAD ID", "Lead ID"),
    "cust_id": ("ICUST_ID", "CUST ID", "Cust ID", "Customer ID", "CUSTOMER ID"),
    "report_id": ("EQUIFAXID", "EQUIFAX_ID"),
    "first_name": ("FirstName",),
    "customer_name": ("Customer Name",),
    "cust_name": ("Cust Name",),
    "member_address": ("Members s Address", "Members's Address"),
    "state_name": ("State", "STATE"),
    "branch_name": ("Branch Name", "Branch_Name"),
    "branch": ("Branch",),
    "loan_cycle": ("LOAN CYCLE",),
    "product": ("Product",),
    "loan_product": ("Loan Product",),
    "loan_type": ("Loan Type",),
    "loan_category": ("LOAN_CATEGORY_OWNERSHIP_TYPE",),
    "account_status": ("ACCOUNT STATUS",),
    "stage": ("Stage",),
    "credit_score": ("CCR_CREDIT_SCR", "Credit Score"),
    "mfi_credit_score": ("MFI Credit Score",),
    "cb_remarks": ("CB REMARKS",),
    "cb_date": ("CB DATE",),
    "coapp_cb_date": ("Co Applicant CB Date", "Blank Intentionally_2"),
    "scored_cb_date": ("CB DATE as on model run day",),
    "cams_date": ("CAMS Submission Date",),
    "disbursement_date": ("Disbursement Date",),
    "date_reported": ("Date_Reported",),
    "decided_on": ("Date",),
    "household_income": ("Household Total Monthly Income", "Blank Intentionally_7"),
    "family_income": ("Family Monthly Income",),
    "declared_income": ("COB_INCOME",),
    "total_monthly_income": ("Total Monthly Income",),
    "monthly_income": ("Monthly Income",),
    "new_monthly_income": ("New Monthly Income",),
    "revised_installment": ("Revised Monthly Installment",),
    "total_installment": ("Total Installment",),
    "sanction_amount": ("Sanction_Amount",),
    "current_balance": ("Current_Balance",),
    "mfi_outstanding": ("MFI Outstanding",),
    "mfi_past_due": ("MFI PastDue & Overdue",),
    "lender_count": ("Lender Count",),
    "decision": ("Comments",),
    "voter_id": ("CUSTOMER VOTER ID",),
    "national_id": ("CUSTOMER AADHAR NO",),
    "bank_code": ("IFSC_CODE",),
    "account_no": ("AC_NO",),
    "line_source": ("Source",),
    "entered_emi": ("Adjusted_EMI",),
    "entered_flag": ("Include_in_FOIR",),
    "entered_remarks": ("Remarks",),
    "cust_rental": ("RentalIncomeCust",),
    "cust_pension": ("PensionCust",),
    "cust_daily": ("DailyEarningsCust",),
    "cust_salary": ("SalaryCust",),
    "cust_agriculture": ("AgricultureCust",),
    "cust_allied": ("OtherAlliedActivitiesCust",),
    "cust_govt": ("HOUSE_GOVT_TF",),
    "cust_remittances": ("HOUSE_REMITTANCES",),
    "cust_house_agri": ("HOUSE_AGRI_ALLIED",),
    "cust_total": ("TotalHouseHoldIncomeCust",),
    "coapp_rental": ("RentalIncomeCoApp",),
    "coapp_pension": ("PensionCoApp",),
    "coapp_daily": ("DailyEarningsCoApp",),
    "coapp_salary": ("SalaryCoApp",),
    "coapp_agriculture": ("AgricultureCoApp",),
    "coapp_allied": ("OtherAlliedActivitiesCoApp",),
    "coapp_govt": ("COAPP_HOUSE_GOVT_TF",),
    "coapp_remittances": ("COAPP_HOUSE_REMITTANCES",),
    "coapp_house_agri": ("COAPP_HOUSE_AGRI_ALLIED",),
    "coapp_total": ("TotalHouseHoldIncomeCoApp",),
}
# If an export has only one of these columns, it populates both.
COLUMN_SYNONYMS = {
    "household_income": "family_income",
    "family_income": "household_income",
}
# Columns that default to null when missing from an export.
OPTIONAL_COLUMNS = {
    "leads": ("first_name", "declared_income", "dob"),
    "applications": ("member_address",),
    "disbursements": ("loan_product", "in_portfolio"),
    "lead_lists": ("lead_id", "cust_id", "cb_date"),
    "decision_history": ("decided_on", "scored_cb_date"),
}
# String columns that the rules parse as numbers or dates.
NUMERIC_TEXT_COLUMNS = (
    "interest_rate",
    "mfi_credit_score",
    "household_income",
    "family_income",
    "revised_installment",
    "coapp_cb_date",
    "cams_date",
    "date_opened",
    "date_reported",
)
REJECTED_ROW_COLUMNS = (*SHEET_KEYS, "row_no", "reason", "cells")
# Sequence number that orders rows across all files of an export.
ROW_SEQ_EXPR = "shiftleft(sheet_seq, 32) + row_no"

_PARSERS = {
    "bigint": parse_id,
    "double": parse_number,
    "date": parse_date,
    "timestamp_ntz": parse_timestamp,
}
# Columns derived from the file path rather than from cell values.
_PATH_DERIVED_COLUMNS = {
    "applications": {
        "snapshot_date": "date(regexp_extract(file_path, '([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$'))"
    },
    "lead_lists": {"list_name": "regexp_extract(file_path, '^([^/.]*)')"},
}
# A fetched row's row_seq stores the day above these low bits, so values never collide across days.
_FETCHED_ROW_BITS = 46


class ParsedExport(NamedTuple):
    """A table parsed from export files, along with the rejected rows and unreadable files.

    ``rows`` also includes ``file_path`` and ``row_no``. ``set_aside`` has the location, ``reason`` and
    ``cells`` of each rejected row, and ``unreadable`` has the ``file_path`` and ``problem`` of each
    skipped file.
    """

    rows: DataFrame
    set_aside: DataFrame
    unreadable: DataFrame


def read_export(
    files: DataFrame,
    table: str,
    sheet: int | str = 1,
    *,
    exact_headers: Mapping[str, str] | None = None,
    **overrides: Sql,
) -> ParsedExport:
    """Read an input table from one sheet of each file, sequenced by path and row number.

    Headers are detected below any title rows and matched against their aliases. With ``exact_headers``,
    the header must be in row 1, only the mapped columns are read, and only the first of them is required.
    Columns in ``overrides`` use the given SQL expression instead of being read. By default, an application
    snapshot takes its date from the file name, and a lead list is named after its file or subfolder. Rows
    without any id, such as footers, are rejected.
    """
    rows, headers = parse_sheets(files, sheet, header_first=exact_headers is not None)
    column_types = get_column_types(table)
    overrides = (
        {"row_seq": ROW_SEQ_EXPR} | _PATH_DERIVED_COLUMNS.get(table, {}) | overrides
    )
    if exact_headers is None:
        positions = {
            name: find_column_position(name)
            for name in column_types
            if name not in overrides
        }
        required = [
            name for name in positions if name not in OPTIONAL_COLUMNS.get(table, ())
        ]
    else:
        positions = {
            name: find_column_by_name(header) for name, header in exact_headers.items()
        }
        overrides = {
            name: f"CAST(NULL AS {column_types[name]})"
            for name in column_types
            if name not in positions
        } | overrides
        required = list(positions)[:1]

    headers = derive_columns(
        headers, absent=format_missing_columns(positions, required)
    )
    unreadable = files.join(headers, "file_path", "left").filter(
        "absent IS DISTINCT FROM ''"
    )
    problem_expr = "coalesce('no column for ' || absent, 'no readable sheet with a header') AS problem"
    data_rows = read_columns(rows, headers.filter("absent = ''"), **positions)
    column_exprs = {
        name: overrides.get(name) or parse_typed_cell(name, dtype)
        for name, dtype in column_types.items()
    }
    has_id = (
        " OR ".join(
            f"{column_exprs[name]} IS NOT NULL" for name in _get_id_columns(table)
        )
        or "true"
    )
    select_exprs = (f"{expr} AS {name}" for name, expr in column_exprs.items())
    return ParsedExport(
        data_rows.filter(has_id).selectExpr(*select_exprs, "file_path", "row_no"),
        derive_columns(
            data_rows.filter(f"NOT ({has_id})"), reason="'no_id'"
        ).selectExpr(*REJECTED_ROW_COLUMNS),
        unreadable.selectExpr("file_path", problem_expr),
    )


def convert_query_result(rows: DataFrame, table: str, day: date) -> DataFrame:
    """Convert one day's SQL result to an input table. Write it out once to make ``row_seq`` stable."""
    rows = deduplicate_columns(rows)
    source_types = dict(rows.dtypes)
    first_seq = (day - UNIX_EPOCH).days << _FETCHED_ROW_BITS
    defaults = {
        "row_seq": f"{first_seq} + monotonically_increasing_id()",
        "snapshot_date": literal(day),
    }
    defaults |= dict.fromkeys(OPTIONAL_COLUMNS.get(table, ()), "NULL")

    def build_column_expr(name: str, dtype: str) -> Sql:
        for header in (
            *_get_header_aliases(name),
            *_get_header_aliases(COLUMN_SYNONYMS.get(name, name)),
        ):
            if header in source_types:
                return _convert_to_type(f"`{header}`", source_types[header], dtype)
        if name not in defaults:
            raise InputError(f"{table}: the result has no column for {name}")
        return f"CAST({defaults[name]} AS {dtype})"

    target_types = get_column_types(table).items()
    return rows.selectExpr(
        *(f"{build_column_expr(name, dtype)} AS {name}" for name, dtype in target_types)
    )


def parse_sheets(
    files: DataFrame, sheet: int | str | None, header_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the files' rows and headers, with the headers numbered by ``sheet_seq`` in path order."""
    rows = read_sheet_rows(files, sheet)
    headers = get_first_row_headers(rows) if header_first else detect_headers(rows)
    partitioned = headers.repartitionByRange(
        get_shuffle_partitions(files.sparkSession), *SHEET_KEYS
    )
    numbered = derive_columns(
        partitioned.sortWithinPartitions(*SHEET_KEYS),
        sheet_seq="monotonically_increasing_id()",
    )
    return rows, renumber_consecutively(materialise(numbered), "sheet_seq")


def find_column_position(column: str) -> Sql:
    """Return SQL for a column's position in the header row, matching any alias and falling back to its synonym."""
    position = find_column_by_name(*_get_header_aliases(column))
    if column not in COLUMN_SYNONYMS:
        return position
    return f"coalesce({position}, {find_column_by_name(*_get_header_aliases(COLUMN_SYNONYMS[column]))})"


def format_missing_columns(
    positions: Mapping[str, Sql], required: Sequence[str]
) -> Sql:
    """Return SQL for a comma-separated list of the required columns missing from a header row."""
    name_exprs = (
        f"IF({positions[name]} IS NULL, {literal(name)}, NULL)" for name in required
    )
    return f"concat_ws(', ', {', '.join(['string(NULL)', *name_exprs])})"


def parse_typed_cell(column: str, dtype: str) -> Sql:
    """Parse a column from ``read_columns`` into its declared type."""
    is_free_text = dtype == "string" and column not in NUMERIC_TEXT_COLUMNS
    return column if is_free_text else _parse_as_type(to_decimal_string(column), dtype)


def _get_id_columns(table: str) -> list[str]:
    """Return the id columns, at least one of which must be non-null in each row."""
    id_columns = [
        name for name in ("lead_id", "cust_id") if name in get_column_types(table)
    ]
    return (
        id_columns
        if table in ("lead_lists", "demographics", "appraisal_lines")
        else id_columns[:1]
    )


def _get_header_aliases(column: str) -> tuple[str, ...]:
    return (column, column.upper(), *HEADER_ALIASES.get(column, ()))


def _parse_as_type(text: Sql, dtype: str) -> Sql:
    return (
        _PARSERS[dtype](text) if dtype in _PARSERS else f"try_cast({text} AS {dtype})"
    )


def _convert_to_type(value: Sql, source_type: str, target_type: str) -> Sql:
    """Convert a value to its declared type. String output uses a format that the lenient parsers accept."""
    if source_type == "string":
        return _parse_as_type(value, target_type)
    if target_type == "string" and source_type in ("float", "double"):
        value = f"CAST({value} AS DECIMAL(38, 6))"
    elif target_type == "string" and source_type.startswith("timestamp"):
        value = f"date({value})"
    return f"CAST({value} AS {target_type})"
