"""Match manually entered appraisal obligations to scored bureau accounts.

The two share no account number, so the join key is lead, source, two dates and two amounts.
Accounts are always deduplicated on the join key first, so joins never fan out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.dates import (
    SPREADSHEET_EPOCH,
    UNIX_EPOCH,
    calendar_date,
    date_key,
    date_from_offset,
)
from creditloom.functions.numbers import extract_decimal, parse_number
from creditloom.functions.sql import Sql, case_when, literal, map_lookup, is_in
from creditloom.functions.text import trim_whitespace
from creditloom.operators.accounts import COAPPLICANT, MFI, RETAIL
from creditloom.operators.adjustments import DISPLAY_REMARK
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    first_per_key,
    join_lookup,
)

# Maps each bureau source to its name in appraisals.
LINE_SOURCES = {
    MFI: "CCIR(Microfinance)",
    RETAIL: "CCIR(Retail)",
    COAPPLICANT: "Retail(CoApplicant)",
}
MATCH_KEYS = ("opened_key", "reported_key", "sanction_key", "balance_key")
IS_UNMATCHED = "match_status = 'unmatched'"
# Identifies the line for the proposed loan, which has no bureau account.
IS_PROPOSED_LOAN = "line_source <=> 'MFI'"

# Monthly instalment of the proposed loan, by product.
PROPOSED_INSTALMENTS = {
    "IGL1": 3_000,
    "IGL2": 4_000,
    "IGL3": 4_000,
    "IGL4": 4_000,
    "IGL5": 4_000,
    "MTL": 1_600,
    "MTL R": 1_600,
    "CTL": 1_200,
}
# Incremental instalment when a later loan cycle replaces an outstanding loan.
REPLACEMENT_LOAN_INSTALMENT = 850
REPLACEMENT_CYCLES = tuple(f"IGL{cycle}" for cycle in range(2, 8))

# Maps a median threshold to units per day, for epoch units from nanoseconds down to seconds.
_EPOCH_UNITS_PER_DAY = {
    1e15: 86_400 * 10**9,
    1e12: 86_400 * 10**6,
    1e9: 86_400 * 10**3,
    1e6: 86_400,
}
_LEAD_SOURCE_KEYS = ("lead_id", "line_source")


def with_match_keys(lines: DataFrame) -> DataFrame:
    """Trim ``line_source`` and add the four match keys."""
    units_per_day = _infer_epoch_units(lines, ["date_opened", "date_reported"])

    def date_expr(column: str) -> Sql:
        integer_part = (
            f"try_cast(substring_index({extract_decimal(column)}, '.', 1) AS BIGINT)"
        )
        epoch = SPREADSHEET_EPOCH if units_per_day[column] == 1 else UNIX_EPOCH
        offset_date = date_from_offset(
            epoch, f"({integer_part} DIV {units_per_day[column]})"
        )
        return f"coalesce({calendar_date(column)}, {offset_date})"

    parsed_df = derive_columns(
        lines, opened=date_expr("date_opened"), reported=date_expr("date_reported")
    )
    return parsed_df.selectExpr(
        "* EXCEPT (line_source, opened, reported)",
        *_keys("line_source", "sanction_amount", "current_balance"),
    )


def _infer_epoch_units(lines: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Infer the units per day of each date column from the median of its absolute numeric values.

    The median only needs to be compared with a threshold. Counting the values on either side gives
    an exact answer without sorting. An even split is resolved by averaging the two middle values.
    """

    def is_median_above(column: str, threshold: float) -> Sql:
        is_above = f"{column} > {literal(threshold)}"
        midpoint = f"(min({column}) FILTER (WHERE {is_above}) + max({column}) FILTER (WHERE NOT {is_above})) / 2"
        return f"""CASE sign(2 * count_if({is_above}) - count({column}))
            WHEN 1 THEN true WHEN 0 THEN {midpoint} > {literal(threshold)} END"""

    magnitudes = lines.selectExpr(
        *(f"abs({parse_number(name)}) AS {name}" for name in columns)
    )
    unit_exprs = {
        name: case_when(
            (
                (is_median_above(name, cutoff), str(units))
                for cutoff, units in _EPOCH_UNITS_PER_DAY.items()
            ),
            "1",
        )
        for name in columns
    }
    return aggregate(magnitudes, [], **unit_exprs).first().asDict()


def _keys(source: Sql, sanction: Sql, balance: Sql) -> list[Sql]:
    return [
        f"{trim_whitespace(source)} AS line_source",
        f"{date_key('opened')} AS opened_key",
        f"{date_key('reported')} AS reported_key",
        f"rint({sanction}) AS sanction_key",
        f"rint({balance}) AS balance_key",
    ]


def _select_account_keys(accounts: DataFrame, *columns: Sql) -> DataFrame:
    source = f"coalesce({map_lookup('cb_type', LINE_SOURCES, 'STRING')}, cb_type)"
    return accounts.selectExpr(
        "row_seq AS account_seq",
        "lead_id",
        *_keys(source, "sanction", "balance"),
        *columns,
    )


def match_lines(
    lines: DataFrame, accounts: DataFrame, *account_columns: Sql
) -> DataFrame:
    """Add ``match_status`` and an ``account`` struct with the first match's ``account_columns``.

    Only lines from the first bureau report referenced for their lead and source can match. The
    line for the proposed loan gets a null status.
    """
    join_keys = (*_LEAD_SOURCE_KEYS, *MATCH_KEYS)
    account_struct = f"struct({', '.join(['row_seq', *account_columns])}) AS candidate"
    candidates = first_per_key(
        _select_account_keys(accounts, account_struct),
        join_keys,
        ["candidate"],
        "account_seq",
    )
    first_reports = aggregate(
        lines, _LEAD_SOURCE_KEYS, first_report="min_by(report_id, row_seq)"
    )
    lines = join_lookup(
        lines, first_reports, _LEAD_SOURCE_KEYS, nulls_match=["line_source"]
    )
    return derive_columns(
        join_lookup(lines, candidates, join_keys, nulls_match=["line_source"]),
        account="IF(report_id <=> first_report, candidate, NULL)",
        match_status=f"""CASE
            WHEN {IS_PROPOSED_LOAN} THEN NULL
            WHEN account IS NOT NULL THEN 'matched'
            WHEN balance_key <= 0 THEN 'zero_balance'
            ELSE 'unmatched' END""",
    ).drop("candidate", "first_report")


def match_obligations(lines: DataFrame, scored_accounts: DataFrame) -> DataFrame:
    """Add ``match_status`` and each line's modelled EMI, FOIR flag and remark, using appraisal codes."""
    account_columns = (
        "adjusted_emi",
        "IF(in_foir, '1', '2') AS flag",
        f"{DISPLAY_REMARK} AS remark",
    )
    is_paid_off = "match_status = 'zero_balance'"
    return derive_columns(
        match_lines(lines, scored_accounts, *account_columns),
        account_seq="account.row_seq",
        emi=f"IF({is_paid_off}, 0, account.adjusted_emi)",
        foir_flag=f"IF({is_paid_off}, '2', account.flag)",
        remarks=f"IF({is_paid_off}, 'Balance is 0', account.remark)",
    ).drop("account")


def find_near_matches(unmatched_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find each line's first account that matches on all four keys, or else three, and the differing field.

    Both sides are expanded to one row with the full key and one with each key column nulled out.
    This turns the fuzzy match into an equi-join that scales with the number of rows, not pairs.
    """
    omitted_keys = {"report_id": None} | {
        key.removesuffix("_key"): key for key in MATCH_KEYS
    }
    stack_args = ", ".join(
        f"'{name}', "
        + ", ".join("NULL" if key == omitted_key else key for key in MATCH_KEYS)
        for name, omitted_key in omitted_keys.items()
    )
    stack_expr = f"stack({len(omitted_keys)}, {stack_args}) AS (differs_in, {', '.join(MATCH_KEYS)})"
    join_keys = (*_LEAD_SOURCE_KEYS, "differs_in", *MATCH_KEYS)

    # Account keys are never null, so a null key on a line can only match an omitted key.
    candidates = _select_account_keys(accounts).selectExpr(
        "account_seq", *_LEAD_SOURCE_KEYS, stack_expr
    )
    joined_df = join_lookup(
        unmatched_df.selectExpr("row_seq", *_LEAD_SOURCE_KEYS, stack_expr),
        aggregate(candidates, join_keys, account_seq="min(account_seq)"),
        join_keys,
        nulls_match=["line_source", *MATCH_KEYS],
    )
    return aggregate(
        joined_df,
        ["row_seq", "lead_id"],
        best="""min(struct(differs_in <> 'report_id', account_seq, differs_in))
            FILTER (WHERE account_seq IS NOT NULL)""",
    ).selectExpr(
        "row_seq",
        "lead_id",
        "best.account_seq",
        "coalesce(best.differs_in, 'no_candidate') AS differs_in",
    )


def get_first_igl_loans(portfolio: DataFrame) -> DataFrame:
    """Return each customer's first outstanding income-generating loan (IGL)."""
    loans = portfolio.filter("cust_id IS NOT NULL AND contains(loan_product, 'IGL')")
    return first_per_key(loans, ["cust_id"], ["row_seq", "loan_product"])


def update_appraisal_lines(
    matched_df: DataFrame, open_leads: DataFrame, igl_loans: DataFrame
) -> DataFrame:
    """Return the lines for ``open_leads``, updated with modelled values and the proposed loan's instalment."""
    igl_customers = igl_loans.selectExpr("cust_id", "true AS holds_igl")
    lines = join_lookup(
        join_lookup(matched_df, open_leads, ["lead_id"], "inner"),
        igl_customers,
        ["cust_id"],
    )
    proposed_emi = f"""CASE
        WHEN holds_igl AND {is_in("loan_cycle", REPLACEMENT_CYCLES)} THEN {REPLACEMENT_LOAN_INSTALMENT}
        ELSE coalesce({map_lookup("loan_cycle", PROPOSED_INSTALMENTS)}, entered_emi) END"""
    return lines.selectExpr(
        "row_seq",
        *_LEAD_SOURCE_KEYS,
        "stage",
        "loan_cycle",
        f"IF({IS_PROPOSED_LOAN}, {proposed_emi}, emi) AS emi",
        f"IF({IS_PROPOSED_LOAN}, entered_flag, foir_flag) AS foir_flag",
        f"IF({IS_PROPOSED_LOAN}, entered_remarks, remarks) AS remarks",
        "report_id",
        *MATCH_KEYS,
    )
