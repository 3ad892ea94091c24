"""Cleaning of bureau accounts (tradelines), and rule expressions shared by both policies.

An account's ``institution`` is a lender on microfinance (MFI) rows and a loan type on retail rows.
"Home" accounts are our own loans. SHG stands for self-help group.
"""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.dates import UNIX_EPOCH
from creditloom.functions.numbers import parse_number
from creditloom.functions.sql import Sql, null_as_false, literal
from creditloom.functions.text import is_missing
from creditloom.operators.relational import derive_columns
from creditloom.policy import Policy, is_on_list

MFI = "CCR- MFI"
RETAIL = "CCR- RETAIL"
COAPPLICANT = "COAPP- RETAIL"
# Accounts last reported before this date are treated as stale.
STALE_REPORT_CUTOFF = date(2022, 9, 30)
# Monthly interest rate for group loans (18% a year).
GROUP_LOAN_RATE = literal(0.015)

IS_MFI = f"cb_type = {literal(MFI)}"
IS_STALE = f"reported < {literal(STALE_REPORT_CUTOFF)}"
NORMALISED_FREQUENCY = f"IF({is_missing('term_frequency')} OR term_frequency = '0', 'Monthly', term_frequency)"

# Group loans often omit the instalment or report the full loan amount instead.
GROUP_INSTALMENT_UNUSABLE = """
    (instalment = 0 OR abs(instalment - sanction) <= 100 OR abs(instalment - balance) <= 100)"""
RETAIL_INSTALMENT_UNUSABLE = """
    (instalment = 0 OR instalment = sanction OR instalment > 0.2 * principal)"""
# Null for a frequency that microfinance lenders do not use.
MFI_PAYMENTS_PER_MONTH = """CASE
    WHEN frequency IN ('Monthly', 'Others', 'On-Demand') THEN 1D
    WHEN frequency = 'Weekly' THEN 4D
    WHEN frequency = 'Bi-weekly' THEN 2D
    WHEN frequency = 'Bimonthly' THEN 0.5D END"""

# Months between payments for non-monthly frequencies.
RETAIL_PERIOD_MONTHS = {"Quarterly": 3.0, "Semiannually": 6.0, "Annually": 12.0}
MFI_PERIOD_MONTHS = {"Weekly": 0.25, "Bi-weekly": 0.5, "Bimonthly": 2.0}

_LOAN_TYPE_TERMS = (
    "loan_kind",
    "default_rate",
    "default_tenure",
    "senior_count",
    "benchmark_count",
    "balance_cap",
    "no_hit_balance_cap",
)


def fill_missing_values(tradelines: DataFrame, zero_closed: bool) -> DataFrame:
    """Rename the amount, date and frequency columns and fill missing values with defaults.

    A missing opened or reported date becomes 1970-01-01, so the account counts as old or stale.
    With ``zero_closed``, amounts are set to 0 for any account that has a close date.
    """

    def amount_expr(*columns: str) -> Sql:
        total = " + ".join(f"coalesce({column}, 0)" for column in columns)
        return f"IF(date_closed IS NULL, {total}, 0)" if zero_closed else total

    return tradelines.selectExpr(
        "row_seq",
        "lead_id",
        "report_id",
        "institution",
        "cb_type",
        "account_status",
        "loan_category",
        "ac_open",
        "interest_rate",
        "date_closed",
        f"{amount_expr('sanction_amount')} AS sanction",
        f"{amount_expr('current_balance')} AS balance",
        f"{amount_expr('installment_amount')} AS instalment",
        f"{amount_expr('no_of_installments')} AS reported_count",
        f"{amount_expr('past_due_amount', 'writtenoff_amount')} AS arrears",
        f"coalesce(date_opened, {literal(UNIX_EPOCH)}) AS opened",
        f"coalesce(date_reported, {literal(UNIX_EPOCH)}) AS reported",
        f"{NORMALISED_FREQUENCY} AS frequency",
    )


def classify_accounts(
    accounts: DataFrame, policy: Policy, extra_waiver_condition: Sql = "false"
) -> DataFrame:
    """Add policy lookup columns, non-null classification flags, and ``past_due`` after waivers."""
    accounts = policy.consult(accounts, "institution", *_LOAN_TYPE_TERMS)
    for column in ("account_status", "loan_category"):
        accounts = policy.consult(accounts, column)
    flags = {
        "closed": f"date_closed > {literal(UNIX_EPOCH)}",
        "is_mfi": IS_MFI,
        "is_retail": f"cb_type IN ({literal(RETAIL)}, {literal(COAPPLICANT)})",
        "is_coapplicant": f"cb_type = {literal(COAPPLICANT)}",
        "is_home": is_on_list("home", "institution"),
        "is_bullet": "policy_loan_kind = 'Bullet'",
        "is_severe": is_on_list("severe", "account_status"),
        "is_shg_group": is_on_list("shg_group", "loan_category"),
        "is_shg_individual": is_on_list("shg_individual", "loan_category"),
        "excluded_coapp": f"is_coapplicant AND {is_on_list('excluded_relation', 'coapp_relation')}",
    }
    is_waived = f"{is_on_list('waived', 'institution')} OR is_shg_group OR ({extra_waiver_condition})"
    return derive_columns(
        accounts,
        **{name: null_as_false(condition) for name, condition in flags.items()},
        past_due=f"IF({is_waived}, 0, arrears)",
    )


def with_interest_rates(accounts: DataFrame) -> DataFrame:
    """Add the loan type's defaults and ``annual_rate``. Retail loans with no rate use the default."""
    return derive_columns(
        accounts,
        default_rate="IF(is_retail, policy_default_rate, NULL)",
        default_tenure="IF(is_retail, policy_default_tenure, NULL)",
        bureau_rate=f"coalesce({parse_number('interest_rate')}, 0)",
        annual_rate="greatest(IF(bureau_rate = 0, default_rate, bureau_rate), 0)",
    )
