"""Monthly obligation (EMI) calculation for bureau accounts under the standard policy."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.finance import annuity_payment, per_month
from creditloom.functions.sql import StepFunction, literal, map_lookup
from creditloom.operators.accounts import (
    GROUP_INSTALMENT_UNUSABLE,
    GROUP_LOAN_RATE,
    IS_STALE,
    MFI_PAYMENTS_PER_MONTH,
    MFI_PERIOD_MONTHS,
    RETAIL_INSTALMENT_UNUSABLE,
    RETAIL_PERIOD_MONTHS,
    with_interest_rates,
)
from creditloom.operators.adjustments import STANDARD, exclude_ended_loans
from creditloom.operators.relational import derive_columns, add_optimiser_barrier
from creditloom.policy import is_on_list

# Default instalment count by loan size, used when the bureau reports ten or fewer.
DEFAULT_PAYMENT_COUNTS = StepFunction(
    {10_000: 4, 25_000: 10, 50_000: 20, 80_000: 32}, beyond=52
)
# Repayment tenure in months, by the size of one member's share of a self-help-group loan.
GROUP_LOAN_MONTHS = StepFunction(
    {10_000: 6, 25_000: 12, 50_000: 18, 80_000: 30}, beyond=42
)
# Default monthly rate (23.5% a year) for microfinance loans with no reported instalment.
DEFAULT_MFI_RATE = literal(23.5 / 1200)


def resolve_loan_terms(accounts: DataFrame) -> DataFrame:
    """Add ``monthly_rate``, ``principal``, and the unadjusted and age-adjusted tenures."""
    accounts = derive_columns(
        with_interest_rates(accounts),
        monthly_rate=per_month("annual_rate"),
        principal="IF(sanction = 0, balance, sanction)",
        period_months=f"""coalesce(CASE
            WHEN is_retail THEN {map_lookup("frequency", RETAIL_PERIOD_MONTHS)}
            WHEN is_mfi THEN {map_lookup("frequency", MFI_PERIOD_MONTHS)} END, 1)""",
        payment_count=f"""CASE
            WHEN reported_count > 10 THEN reported_count
            WHEN default_tenure > 0 THEN default_tenure
            ELSE {DEFAULT_PAYMENT_COUNTS.of("principal")} END""",
        payments_by_age=f"""CASE
            WHEN NOT is_retail THEN NULL
            WHEN age >= 60 THEN policy_senior_count
            WHEN age > 40 AND {is_on_list("housing", "institution")} THEN (60 - age) * 12 END""",
        months="payment_count * period_months",
        age_months="coalesce(payments_by_age, payment_count) * period_months",
    )
    return add_optimiser_barrier(accounts, "months")


def with_zero_reason(accounts: DataFrame) -> DataFrame:
    """Add ``zero_reason``: the reason an account has no obligation, or null if it has one."""
    is_shg = "(is_shg_group OR is_shg_individual)"
    is_terminal = is_on_list("terminal", "account_status")
    return derive_columns(
        accounts,
        zero_reason=f"""CASE
            WHEN closed THEN 'closed'
            WHEN ac_open = 'No' THEN 'not_open'
            WHEN {is_terminal} AND NOT {is_shg} AND NOT is_home THEN 'terminal'
            WHEN loan_category = 'Guarantor' THEN 'guarantor'
            WHEN balance <= 0 AND NOT {is_shg} THEN 'no_balance'
            WHEN {IS_STALE} THEN 'stale'
            WHEN excluded_coapp THEN 'relation' END""",
    )


def with_base_emi(accounts: DataFrame) -> DataFrame:
    """Add ``base_emi``: the reported instalment as a monthly amount if plausible, otherwise an estimate.

    Groups are assumed to have ten members, or fifteen for the largest loans. Retail loan estimates
    use whichever of the unadjusted and age-adjusted tenures gives the lower payment.
    """
    accounts = derive_columns(
        accounts,
        member_share="""CASE
            WHEN is_shg_group THEN principal / IF(principal >= 1500000, 15, 10)
            WHEN is_shg_individual THEN IF(balance = 0, sanction, balance) END""",
        member_months=GROUP_LOAN_MONTHS.of("member_share"),
        payments_per_month=f"IF(is_mfi, {MFI_PAYMENTS_PER_MONTH}, NULL)",
        base_emi=f"""CASE
            WHEN zero_reason IS NOT NULL THEN 0
            WHEN is_shg_group AND NOT {GROUP_INSTALMENT_UNUSABLE} THEN instalment / 10
            WHEN member_share IS NOT NULL
                THEN {annuity_payment(GROUP_LOAN_RATE, "member_months", "member_share")}
            WHEN instalment > 10000 AND {is_on_list("tenth_bank", "institution")}
                THEN instalment / 10
            WHEN is_mfi AND instalment = 0 THEN {annuity_payment(DEFAULT_MFI_RATE, "months", "sanction")}
            WHEN payments_per_month IS NOT NULL THEN instalment * payments_per_month
            WHEN is_bullet THEN principal * monthly_rate
            WHEN is_retail AND {RETAIL_INSTALMENT_UNUSABLE} THEN least(
                {annuity_payment("monthly_rate", "months", "principal")},
                {annuity_payment("monthly_rate", "age_months", "principal")})
            ELSE instalment END""",
    )
    return add_optimiser_barrier(accounts, "base_emi")


def with_final_emi(accounts: DataFrame, run_date: date) -> DataFrame:
    """Add ``final_emi`` and its remark. ``final_emi`` equals ``base_emi`` unless the loan has ended."""
    return exclude_ended_loans(accounts, "base_emi", STANDARD, run_date)
