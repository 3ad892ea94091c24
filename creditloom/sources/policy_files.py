"""Build the policy sheet from the files that the credit team maintains manually.

A policy folder may contain ``master``, ``supplement`` and ``aliases``, each as a CSV file or a workbook.
"""

from pyspark.sql import DataFrame

from creditloom.functions.numbers import parse_number
from creditloom.functions.sql import Sql, literal, is_in
from creditloom.functions.text import match_key
from creditloom.operators.relational import replace_columns, derive_columns
from creditloom.operators.sheets import (
    SHEET_KEYS,
    find_column_where,
    to_decimal_string,
    read_columns,
)
from creditloom.schemas import get_column_types
from creditloom.scratch import materialise
from creditloom.sources.drop_folder import read_sheet_rows

FILE_NAMES = ("master", "supplement", "aliases")
# Headers of the master and supplement files. The column name itself is also accepted.
HEADERS = {
    "product_list": "Product List",
    "proposed_emi": "Proposed EMI",
    "loan_name": "Name of the Loan",
    "loan_kind": "Loan Type",
    "default_rate": "Interest Rate Min (months)",
    "default_tenure": "Tenure Min (months)",
    "branch": "Branch",
    "product": "Product",
    "good_limit": "Credit Limit - Good Score",
    "bad_limit": "Credit Limit - Bad Score",
}
# Default headers of the alias file, and fallback keywords for its reported-name and standard-name columns.
ALIAS_HEADERS = ("Bureau Name", "Combined Name")
ALIAS_SOURCE_KEYWORDS = (
    "raw",
    "bureau",
    "original",
    "old",
    "from",
    "source",
    "institution",
)
ALIAS_TARGET_KEYWORDS = (
    "comb",
    "map",
    "stand",
    "new",
    "final",
    "group",
    "to",
    "target",
)


def read_policy_files(files: DataFrame) -> DataFrame:
    """Read the ``policy_sheet`` table. A missing file or column is treated as empty.

    The first row of each file is its header, matched ignoring case and surrounding whitespace.
    """
    file_stem = "substring_index(file_path, '.', 1)"
    expected_paths = [
        f"{name}.{extension}" for name in FILE_NAMES for extension in ("csv", "xlsx")
    ]
    rows = read_sheet_rows(files.filter(is_in("file_path", expected_paths)), sheet=1)
    headers = rows.filter("ordinal = 1").selectExpr(
        *SHEET_KEYS,
        "row_no AS header_row",
        "1 AS first_column",
        "cells AS column_names",
    )
    positions = {
        column: _find_column_by_header(header, column)
        for column, header in HEADERS.items()
    }
    alias_positions = {
        name: f"IF({file_stem} = 'aliases', {position}, NULL)"
        for name, position in _resolve_alias_columns().items()
    }
    file_no = (
        f"array_position(array({', '.join(map(literal, expected_paths))}), file_path)"
    )
    raw_rows = derive_columns(
        read_columns(rows, headers, **positions, **alias_positions),
        row_seq=f"shiftleft({file_no}, 32) + row_no",
        sheet=file_stem,
    )
    column_types = get_column_types("policy_sheet")
    numeric_exprs = {
        name: parse_number(to_decimal_string(name))
        for name, dtype in column_types.items()
        if dtype == "double"
    }
    numeric_exprs |= {
        name: to_decimal_string(name) for name in ("proposed_emi", "default_rate")
    }
    return materialise(
        replace_columns(raw_rows, **numeric_exprs).selectExpr(*column_types)
    )


def _find_column_by_header(*headers: str) -> Sql:
    return find_column_where(is_in(match_key("name"), map(str.upper, headers)))


def _resolve_alias_columns() -> dict[str, Sql]:
    """Locate each alias column by its default header, then by keyword, then as one of the first two columns."""
    is_source_header = f"lower(name) RLIKE {literal('|'.join(ALIAS_SOURCE_KEYWORDS))}"
    is_target_header = f"lower(name) RLIKE {literal('|'.join(ALIAS_TARGET_KEYWORDS))} AND NOT {is_source_header}"
    source_position, target_position = (
        f"coalesce({_find_column_by_header(default_header)}, {find_column_where(keyword_predicate)})"
        for default_header, keyword_predicate in zip(
            ALIAS_HEADERS, (is_source_header, is_target_header)
        )
    )
    return {
        "alias_from": f"coalesce({source_position}, IF({target_position} = 1, 2, 1))",
        "alias_to": f"coalesce({target_position}, IF({source_position} = 2, 1, 2))",
    }
