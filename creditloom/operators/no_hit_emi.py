"""Compute the monthly obligation (EMI) of each bureau account under the more lenient no-hit policy."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.finance import annuity_payment, per_month
from creditloom.functions.sql import StepFunction, Sql, literal, map_lookup
from creditloom.functions.text import trim_whitespace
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
from creditloom.operators.adjustments import NO_HIT, exclude_ended_loans
from creditloom.operators.relational import (
    replace_columns,
    derive_columns,
    add_optimiser_barrier,
)
from creditloom.policy import QUALIFYING_INSTALMENT, Policy, is_on_list

# Default instalment count by sanctioned amount, used when a microfinance lender reports implausibly few.
DEFAULT_PAYMENT_COUNTS = StepFunction({10_000: 4, 25_000: 12, 50_000: 26}, beyond=52)
# Tenure in months by the size of a member's share of a self-help-group loan.
GROUP_LOAN_MONTHS = StepFunction(
    {10_000: 6, 25_000: 12, 50_000: 24, 80_000: 36}, beyond=48
)
# Months per microfinance payment. Not a typo: the policy counts a daily payment as 30 months.
PERIOD_MONTHS = MFI_PERIOD_MONTHS | {
    "Semiannually": 6.0,
    "Annually": 12.0,
    "Daily": 30.0,
}
# Loans against shares use a 10% annual rate. The base EMI and the benchmark match different spellings.
SHARES_LOAN_RATE = literal(0.1)
BASE_SHARES_LOAN_TYPE = literal("Loan Against Shares / Securities")
BENCHMARK_SHARES_LOAN_TYPE = literal("Loan Against Shares/ Securities")
# A business loan's EMI is capped at its balance amortised over ten years at 10%.
BUSINESS_LOAN_EMI_CAP = annuity_payment(literal(10 / 1200), "120", "balance")
# Run-off exclusions do not apply to leads whose total EMI is below this threshold.
RUN_OFF_MIN_TOTAL = 10_000
# An account's contribution to the applicant's own obligations; null for co-applicant accounts.
APPLICANT_EMI = "IF(is_coapplicant, NULL, adjusted_emi)"


def has_regional_waiver() -> Sql:
    """Return a predicate for whether an account's arrears are waived based on the lead's state."""
    is_waived_institution = is_on_list("regional_waived", "institution")
    return f"{is_waived_institution} AND {is_on_list('special_state', 'state_name')}"


def resolve_loan_terms(accounts: DataFrame) -> DataFrame:
    """Add ``monthly_rate``, ``payment_count``, ``months`` and ``principal``."""
    accounts = derive_columns(
        with_interest_rates(accounts),
        is_housing=is_on_list("housing", "institution"),
        monthly_rate=f"""IF(institution = {BASE_SHARES_LOAN_TYPE},
            {SHARES_LOAN_RATE} / 12, {per_month("annual_rate")})""",
        payment_count=f"""CASE
            WHEN is_mfi AND reported_count <= IF(sanction <= 10000, 3, 10)
                THEN {DEFAULT_PAYMENT_COUNTS.of("sanction")}
            WHEN reported_count > 0 THEN reported_count
            ELSE coalesce(default_tenure, 0) END""",
        period_months=f"""coalesce(CASE
            WHEN is_retail THEN {map_lookup("frequency", RETAIL_PERIOD_MONTHS)}
            WHEN is_mfi THEN {map_lookup("frequency", PERIOD_MONTHS)} END, 1)""",
        months="payment_count * period_months",
        principal="""CASE
            WHEN is_housing AND age > 40 AND age < 60 THEN balance
            WHEN sanction <> 0 AND sanction < balance THEN sanction
            ELSE balance END""",
    )
    return add_optimiser_barrier(accounts, "months")


def with_base_emi(accounts: DataFrame) -> DataFrame:
    """Add ``base_emi`` and ``shg_emi``, the per-member EMI of a self-help-group loan."""
    has_no_obligation = f"""
        closed OR ac_open = 'No' OR {is_on_list("no_hit_terminal", "account_status")}
        OR loan_category = 'Guarantor' OR balance <= 0 OR {IS_STALE} OR excluded_coapp"""
    return derive_columns(
        accounts,
        group_loan="""CASE WHEN is_shg_group OR loan_category = 'SHG Individual'
            THEN IF(sanction = 0, balance, sanction) END""",
        member_share="""group_loan
            / CASE WHEN group_loan >= 1500000 THEN 15 WHEN group_loan >= 100000 THEN 10 ELSE 1 END""",
        member_months=GROUP_LOAN_MONTHS.of("member_share"),
        shg_emi=f"""CASE
            WHEN group_loan IS NULL THEN NULL
            WHEN {GROUP_INSTALMENT_UNUSABLE}
                THEN {annuity_payment(GROUP_LOAN_RATE, "member_months", "member_share")}
            ELSE instalment / 10 END""",
        payments_per_month=f"IF(is_mfi, {MFI_PAYMENTS_PER_MONTH}, NULL)",
        base_emi=f"""CASE
            WHEN {has_no_obligation} THEN 0
            WHEN shg_emi IS NOT NULL THEN shg_emi
            WHEN is_mfi AND NOT is_home AND instalment = 0
                THEN {annuity_payment(GROUP_LOAN_RATE, "months", "sanction")}
            WHEN payments_per_month IS NOT NULL THEN instalment * payments_per_month
            WHEN is_bullet THEN principal * monthly_rate
            WHEN is_retail AND months > 0 AND {RETAIL_INSTALMENT_UNUSABLE}
                THEN {annuity_payment("monthly_rate", "months", "principal")}
            ELSE instalment END""",
    )


def cap_by_benchmark(accounts: DataFrame) -> DataFrame:
    """Add ``benchmark``, the EMI on the policy's terms, and ``lowered_emi``, the base EMI capped at it.

    The benchmark uses the lower rate and the longer tenure of the reported and policy values. Rates
    containing a percent sign are ignored, and the policy tenure defaults to 30 years without a valid age.
    """
    accounts = derive_columns(
        accounts,
        trusted_rate=f"""CASE
            WHEN institution = {BENCHMARK_SHARES_LOAN_TYPE} THEN {SHARES_LOAN_RATE}
            WHEN contains(interest_rate, '%') THEN 0
            ELSE bureau_rate END""",
        lower_rate="""IF(trusted_rate > 0 AND trusted_rate < default_rate,
            trusted_rate, coalesce(default_rate, 0))""",
        benchmark_rate=per_month("lower_rate"),
        benchmark_months="""CASE WHEN is_retail THEN period_months * greatest(payment_count,
            coalesce(
                policy_benchmark_count,
                CASE
                    WHEN coalesce(age, 0) <= IF(institution = 'Housing Loan', 1, 0) THEN 360
                    WHEN is_housing AND age >= 60 THEN 120
                    WHEN is_housing AND age > 40 THEN (60 - age) * 12 END,
                default_tenure,
                reported_count)) END""",
        benchmark=f"""CASE
            WHEN shg_emi IS NOT NULL THEN shg_emi
            WHEN is_mfi AND NOT is_home THEN {annuity_payment(GROUP_LOAN_RATE, "months", "principal")}
            WHEN benchmark_months > 0
                THEN {annuity_payment("benchmark_rate", "benchmark_months", "principal")} END""",
        lowered_emi="least(base_emi, benchmark)",
    )
    return add_optimiser_barrier(accounts, "lowered_emi")


def with_final_emi(accounts: DataFrame, policy: Policy, run_date: date) -> DataFrame:
    """Add ``final_emi`` and its remark. Requires the lead's total EMI in ``lead_emi``."""
    normalised_accounts = derive_columns(
        accounts, plain_type=f"lower({trim_whitespace('institution')})"
    )
    return exclude_ended_loans(
        policy.consult(normalised_accounts, "plain_type"),
        "lowered_emi",
        NO_HIT,
        run_date,
        applies=f"lead_emi >= {RUN_OFF_MIN_TOTAL}",
        ceiling=f"IF({is_on_list('business', 'plain_type')}, {BUSINESS_LOAN_EMI_CAP}, NULL)",
    )


def zero_ended_accounts(accounts: DataFrame) -> DataFrame:
    """Zero the amounts of ended accounts, and use the raw instalment as ``final_emi`` for our own loans."""
    is_ended = (
        f"closed OR NOT is_home AND {is_on_list('no_hit_wiped', 'account_status')}"
    )
    return replace_columns(
        accounts,
        **{
            name: f"IF({is_ended}, 0, {name})"
            for name in ("sanction", "balance", "past_due")
        },
        final_emi="IF(is_home, instalment, final_emi)",
    )


def flag_coapplicant_loans(accounts: DataFrame) -> DataFrame:
    """Add ``no_hit_flag`` to the active co-applicant loans of first-cycle leads.

    ``NH`` marks a husband's loan where the applicant's ``own_emi`` is at most ``QUALIFYING_INSTALMENT``.
    """
    return derive_columns(
        accounts,
        no_hit_flag=f"""CASE
            WHEN NOT (is_coapplicant AND in_foir AND loan_cycle <=> 'IGL 1') THEN ''
            WHEN coapp_relation IS DISTINCT FROM 'Husband' THEN 'Coapp other than husband'
            WHEN own_emi <= {QUALIFYING_INSTALMENT} THEN 'NH'
            ELSE '' END""",
    )
