"""Parse credit bureau workbooks, whose four sheets contain leads, accounts, credit pulls and birth dates."""

from functools import cached_property

from pyspark.sql import DataFrame

from creditloom.functions.sql import Sql, case_when
from creditloom.operators.leads import BUREAU_EXPIRY_DATE
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    last_per_key,
    join_lookup,
    add_optimiser_barrier,
    union_all,
)
from creditloom.operators.sheets import SHEET_KEYS, find_column_by_name, read_columns
from creditloom.schemas import get_column_types
from creditloom.scratch import materialise
from creditloom.sources import exports

LEADS, ACCOUNTS, PULLS, BIRTH_DATES = 1, 2, 3, 4
# For each sheet, maps column names to the headers that the bureau uses.
SHEET_HEADERS = {
    LEADS: {
        "lead_id": "LEAD_ID",
        "cust_id": "ICUST_ID",
        "loan_cycle": "LOAN CYCLE",
        "state_name": "STATE",
        "branch_name": "BRANCH_NAME",
        "first_name": "FirstName",
        "coapp_relation": "COAPP_RELATION",
        "credit_score": "CCR_CREDIT_SCR",
        "declared_income": "COB_INCOME",
    },
    ACCOUNTS: {
        name: name.upper()
        for name in get_column_types("tradelines")
        if name != "row_seq"
    }
    | {"loan_category": "LOAN_CATEGORY_OWNERSHIP_TYPE"},
    PULLS: {"lead_id": "LEAD_ID", "ccr_date": "CCR_DATE", "retail_date": "RETAIL_DATE"},
    BIRTH_DATES: {"lead_id": "LEAD_ID", "dob": "DOB"},
}

_COLUMN_TYPES = get_column_types("leads") | get_column_types("tradelines")


class BureauWorkbooks:
    """Parses workbooks into typed tables. Every file and row is either loaded or rejected with a reason.

    Each lead is loaded from the last workbook, in path order, whose first sheet lists it. ``exact`` requires
    all four sheets, with the bureau's exact headers in row 1. Otherwise, headers may follow title rows and
    use any common spelling, and birth dates may be on the first sheet or missing.
    """

    def __init__(self, files_df: DataFrame, exact: bool = True):
        self._files, self._exact = files_df, exact
        self._rows, headers_df = exports.parse_sheets(
            files_df, None, header_first=exact
        )
        optional_columns = () if exact else exports.OPTIONAL_COLUMNS["leads"]

        def missing_columns_expr(sheet_no: int) -> Sql:
            positions = self._positions(sheet_no)
            return exports.format_missing_columns(
                positions, [name for name in positions if name not in optional_columns]
            )

        valid_headers_df = headers_df.filter(
            case_when(
                (f"sheet_no = {n}", f"{missing_columns_expr(n)} = ''")
                for n in SHEET_HEADERS
            )
        )
        num_required_sheets = BIRTH_DATES if exact else PULLS
        sheet_counts_df = aggregate(
            valid_headers_df,
            ["file_path"],
            found=f"count_if(sheet_no <= {num_required_sheets})",
        )
        self._headers = materialise(
            valid_headers_df.join(
                sheet_counts_df.filter(f"found = {num_required_sheets}"),
                "file_path",
                "left_semi",
            )
        )

    @property
    def unreadable(self) -> DataFrame:
        """The files that cannot be opened or lack a required sheet or header. They contribute no leads."""
        unreadable_df = self._files.select("file_path").join(
            self._headers, "file_path", "left_anti"
        )
        return derive_columns(
            unreadable_df, problem="'no readable set of sheets with their headers'"
        )

    @cached_property
    def judged(self) -> DataFrame:
        """Every data row with its ``lead_id`` and ``status``, which is either 'loaded' or a rejection reason."""
        data_df = read_columns(
            self._rows, self._headers, lead_id=self._positions(LEADS)["lead_id"]
        )
        lead_id_expr = f"{exports.parse_typed_cell('lead_id', 'bigint')} AS lead_id"
        rows_df = add_optimiser_barrier(
            data_df.selectExpr(
                *SHEET_KEYS, "row_no", "cells", "plain_numbers", lead_id_expr
            ),
            "lead_id",
        )
        lead_files_df = aggregate(
            rows_df.filter(
                f"sheet_no IN ({LEADS}, {BIRTH_DATES}) AND lead_id IS NOT NULL"
            ),
            ["lead_id", "file_path"],
            first_listing=f"min(row_no) FILTER (WHERE sheet_no = {LEADS})",
            first_birth_date=f"min(row_no) FILTER (WHERE sheet_no = {BIRTH_DATES})",
        ).filter("first_listing IS NOT NULL")
        lead_files_df = join_lookup(
            lead_files_df,
            aggregate(lead_files_df, ["lead_id"], last_file="max(file_path)"),
            ["lead_id"],
        )
        status_expr = f"""CASE
            WHEN lead_id IS NULL THEN 'no_id'
            WHEN first_listing IS NULL THEN 'unknown_lead'
            WHEN last_file > file_path THEN 'superseded'
            WHEN sheet_no = {LEADS} AND row_no > first_listing THEN 'repeated'
            WHEN sheet_no = {BIRTH_DATES} AND row_no > first_birth_date THEN 'repeated'
            ELSE 'loaded' END AS status"""
        return materialise(
            join_lookup(rows_df, lead_files_df, ["lead_id", "file_path"]).selectExpr(
                *rows_df.columns, status_expr
            )
        )

    @property
    def set_aside(self) -> DataFrame:
        """The rejected rows, with their raw cells and rejection reason."""
        rejected_df = self.judged.filter("status <> 'loaded'")
        return derive_columns(rejected_df, reason="status").selectExpr(
            *exports.REJECTED_ROW_COLUMNS
        )

    @property
    def ledger(self) -> DataFrame:
        """An audit log of every row's status, plus one entry at sheet 0, row 0 for each unreadable file."""
        unreadable_df = self.unreadable.selectExpr(
            "file_path", "0 AS sheet_no", "0 AS row_no", "'unreadable' AS status"
        )
        return union_all(
            self.judged.selectExpr(*SHEET_KEYS, "row_no", "lead_id", "status"),
            unreadable_df,
        )

    def loaded(self, sheet_no: int) -> DataFrame:
        """Return the loaded rows of one sheet as typed columns, with their ``row_seq`` and ``file_path``."""
        positions = self._positions(sheet_no)
        loaded_df = self.judged.filter(
            f"sheet_no = {sheet_no} AND status = 'loaded'"
        ).drop("lead_id")
        return read_columns(loaded_df, self._headers, **positions).selectExpr(
            f"{exports.ROW_SEQ_EXPR} AS row_seq",
            "file_path",
            *(
                f"{exports.parse_typed_cell(name, _COLUMN_TYPES[name])} AS {name}"
                for name in positions
            ),
        )

    def export(self, table_name: str) -> exports.ParsedExport:
        """Return the ``leads`` or ``tradelines`` input table, with the rejected rows and unreadable files."""
        if table_name == "leads":
            df = assemble_leads(*map(self.loaded, (LEADS, PULLS, BIRTH_DATES)))
        else:
            df = self.loaded(ACCOUNTS)
        return exports.ParsedExport(
            df.selectExpr(*get_column_types(table_name)),
            self.set_aside,
            self.unreadable,
        )

    def _positions(self, sheet_no: int) -> dict[str, Sql]:
        if self._exact:
            return {
                name: find_column_by_name(header)
                for name, header in SHEET_HEADERS[sheet_no].items()
            }
        column_names = (
            [*SHEET_HEADERS[sheet_no], "dob"]
            if sheet_no == LEADS
            else SHEET_HEADERS[sheet_no]
        )
        return {name: exports.find_column_position(name) for name in column_names}


def assemble_leads(
    leads_df: DataFrame, pulls_df: DataFrame, birth_dates_df: DataFrame
) -> DataFrame:
    """Join leads to their credit pulls and birth dates, returning one row per lead.

    If a lead has several pulls, the one with the latest expiry date is used. Dates from different pulls
    are never mixed.
    """
    pull_date_columns = ["ccr_date", "retail_date"]
    freshest_pulls_df = last_per_key(
        pulls_df,
        ["lead_id"],
        pull_date_columns,
        order=f"struct({BUREAU_EXPIRY_DATE}, row_seq)",
    )
    dob_df = birth_dates_df.selectExpr("lead_id", "dob AS born")
    leads_df = (
        leads_df
        if "dob" in leads_df.columns
        else derive_columns(leads_df, dob="date(NULL)")
    )
    joined_df = leads_df.join(freshest_pulls_df, "lead_id", "left").join(
        dob_df, "lead_id", "left"
    )
    return replace_columns(joined_df, dob="coalesce(dob, born)").selectExpr(
        *get_column_types("leads")
    )
