"""Header detection and table extraction for manually edited sheets with title rows and blank margins."""

from pyspark.sql import DataFrame

from creditloom.functions.dates import parse_date
from creditloom.functions.numbers import parse_id, parse_number
from creditloom.functions.sql import Sql, is_in
from creditloom.operators.relational import aggregate, derive_columns, join_lookup

SHEET_KEYS = ("file_path", "sheet_no")

# Header aliases for application extracts: the staff-facing name and the raw SQL export name.
APPLICATION_HEADERS = {
    "lead_id": ("LEAD ID", "LEAD_ID"),
    "state_name": ("State", "STATE"),
    "branch_name": ("Branch Name", "Branch_Name"),
    "cb_date": ("CB DATE", "CB_DATE"),
    "member_address": ("Members s Address", "Members's Address"),
    "household_income": ("Household Total Monthly Income", "Blank Intentionally_7"),
    "family_income": ("Family Monthly Income",),
}


def detect_headers(rows: DataFrame, min_fill_ratio: float = 0.5) -> DataFrame:
    """Detect each sheet's header, if any: the first row with at least ``min_fill_ratio`` of columns filled.

    Margins are often padded with zeros, so a ``0`` counts as empty. Only the first row for each
    count of filled cells can be the header, so one pass reduces a sheet of any length to a few
    candidates.
    """
    row_stats = derive_columns(
        rows,
        filled="array_compact(transform(cells, (cell, place) -> IF(cell <> '0', place + 1, NULL)))",
        last_cell="array_max(transform(cells, (cell, place) -> nvl2(cell, place + 1, NULL)))",
    )
    candidates = aggregate(
        row_stats,
        [*SHEET_KEYS, "size(filled) AS n_filled"],
        candidate="min_by(struct(row_no, ordinal, cells), row_no)",
        first_filled="min(get(filled, 0))",
        last_cell="max(last_cell)",
        n_rows="count(*)",
    )
    sheet_window = f"OVER (PARTITION BY {', '.join(SHEET_KEYS)})"
    candidates_with_bounds = derive_columns(
        candidates,
        first_column=f"min(first_filled) {sheet_window}",
        width=f"max(last_cell) {sheet_window} - min(first_filled) {sheet_window} + 1",
        sheet_rows=f"sum(n_rows) {sheet_window}",
    )
    headers = aggregate(
        candidates_with_bounds.filter(f"n_filled >= width * {float(min_fill_ratio)}"),
        [*SHEET_KEYS, "first_column", "width", "sheet_rows"],
        header="min_by(candidate, candidate.row_no)",
    )
    return headers.selectExpr(
        *SHEET_KEYS,
        "first_column",
        "header.row_no AS header_row",
        """transform(sequence(first_column, first_column + width - 1),
            col_no -> coalesce(try_element_at(header.cells, col_no), '')) AS column_names""",
        "sheet_rows - header.ordinal AS data_rows",
    )


def get_first_row_headers(rows: DataFrame) -> DataFrame:
    """Return row 1, where present, as each sheet's header. Use for exports known to start with a header."""
    return rows.filter("row_no = 1").selectExpr(
        *SHEET_KEYS,
        "1 AS first_column",
        "row_no AS header_row",
        "cells AS column_names",
    )


def find_column_where(condition: Sql) -> Sql:
    """Return SQL for the 1-based position of the first header whose ``name`` meets ``condition``, or null."""
    # Avoid nullif here: it would double the optimiser's inferred constraints for each column.
    return f"array_min(transform(column_names, (name, place) -> IF({condition}, place + 1, NULL)))"


def find_column_by_name(*aliases: str) -> Sql:
    """Return SQL for the 1-based position of the first header that exactly matches an alias, or null."""
    return find_column_where(is_in("name", aliases))


def read_columns(
    rows: DataFrame, headers: DataFrame, /, **positions: Sql | int
) -> DataFrame:
    """Return the rows below each header, adding a column with the text at each position (null if missing)."""
    layout = headers.selectExpr(
        "* EXCEPT (column_names)",
        *(
            f"int(first_column + {position} - 1) AS {name}_at"
            for name, position in positions.items()
        ),
    )
    data_rows = join_lookup(rows, layout, SHEET_KEYS, "inner").filter(
        "row_no > header_row"
    )
    return derive_columns(
        data_rows, **{name: f"try_element_at(cells, {name}_at)" for name in positions}
    )


def to_decimal_string(column: str) -> Sql:
    """Return SQL for a :func:`read_columns` column as a decimal string, expanding scientific notation."""
    return f"coalesce(plain_numbers[{column}_at], {column})"


def repeated_headers(headers: DataFrame) -> DataFrame:
    """Return one row per sheet and duplicated column name."""
    names = headers.selectExpr(
        *SHEET_KEYS, "explode(array_remove(column_names, '')) AS column_name"
    )
    return aggregate(names, [*SHEET_KEYS, "column_name"], n_columns="count(*)").filter(
        "n_columns > 1"
    )


def portfolio_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse portfolio reports into typed columns. Footers and repeated headers have a null ``cust_id``."""
    return read_columns(
        rows,
        headers,
        cust_id=find_column_by_name("CUST ID"),
        loan_product=find_column_by_name("Loan Product"),
        outstanding=find_column_by_name("Principal Outstanding"),
    ).selectExpr(
        "split_part(file_path, '/', -2) AS office",
        "file_path",
        "row_no",
        f"{parse_id('cust_id')} AS cust_id",
        "loan_product",
        f"{parse_number('outstanding')} AS outstanding",
        "cells",
    )


def application_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse application extracts into typed columns. If only one income column exists, use it for both."""
    positions = {
        name: find_column_by_name(*aliases)
        for name, aliases in APPLICATION_HEADERS.items()
    }
    income_positions = {
        "household_income": f"coalesce({positions['household_income']}, {positions['family_income']})",
        "family_income": f"coalesce({positions['family_income']}, {positions['household_income']})",
    }
    return read_columns(rows, headers, **(positions | income_positions)).selectExpr(
        "file_path",
        "row_no",
        f"{parse_id('lead_id')} AS lead_id",
        "state_name",
        "branch_name",
        f"{parse_date('cb_date')} AS cb_date",
        "member_address",
        *(f"nullifzero({parse_number(name)}) AS {name}" for name in income_positions),
        "cells",
    )
