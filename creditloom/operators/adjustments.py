"""Exclusions and caps that determine how much of an account's obligation counts against income.

Each step writes its own amount and remark columns, because downstream checks read different ones::

    final_emi, base_remark       after excluding ended loans
    capped_emi, capped_remark    after exclusions and caps by balance
    tiered_emi, tiered_remark    after caps by sanctioned amount
    adjusted_emi, final_remark   after adjusting for over-reporting, delinquency and joint loans

Both policies run these steps. :class:`AdjustmentConfig` holds the settings that differ between them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.numbers import to_micros
from creditloom.functions.sql import Sql, null_as_false, literal, map_lookup
from creditloom.operators.accounts import IS_STALE
from creditloom.operators.relational import derive_columns, add_optimiser_barrier
from creditloom.policy import is_on_list

# Maximum monthly payment per 1,000 sanctioned, by tier: below 80,000, up to 200,000, and above.
PERSONAL_SANCTION_CAPS = {
    "Consumer Loan": (65, 40, 30),
    "Two-Wheeler Loan": (35, 30, 30),
    "Personal Loan": (55, 35, 25),
    "Auto Loan (Personal)": (35, 30, 20),
    "Housing Loan": (10, 10, 10),
}
BUSINESS_SANCTION_CAPS = {
    "Business Loan - Unsecured": (55, 50, 40),
    "Business Loan - Secured": (35, 25, 25),
}

_IS_OLD_MFI_LOAN = "(is_mfi AND NOT is_home AND opened < DATE '2022-01-01')"


@dataclass(frozen=True)
class AdjustmentConfig:
    """Policy-specific lookup lists, caps and remark text."""

    named_statuses: str
    balance_caps: str
    overreporters: str
    delinquent_statuses: str
    joint_loan_types: str
    sanction_caps: Mapping[str, tuple[int, int, int]]
    names_old_loans: bool
    closed_early_remark: str
    group_loan_remark: str


STANDARD = AdjustmentConfig(
    named_statuses="terminal",
    balance_caps="balance_cap",
    overreporters="overreporter",
    delinquent_statuses="delinquent",
    joint_loan_types="joint_zero",
    sanction_caps=PERSONAL_SANCTION_CAPS | BUSINESS_SANCTION_CAPS,
    names_old_loans=True,
    closed_early_remark="Closed acc/incorrect data",
    group_loan_remark="SHG not considered",
)
NO_HIT = AdjustmentConfig(
    named_statuses="no_hit_named",
    balance_caps="no_hit_balance_cap",
    overreporters="no_hit_overreporter",
    delinquent_statuses="no_hit_delinquent",
    joint_loan_types="no_hit_joint_zero",
    sanction_caps=PERSONAL_SANCTION_CAPS,
    names_old_loans=False,
    closed_early_remark="Closed Account/Incorrect",
    group_loan_remark="-",
)

# Group loans count against income despite their remark, so show them to field staff as ordinary active loans.
DISPLAY_REMARK = (
    f"IF(final_remark = {literal(STANDARD.group_loan_remark)}, '-', final_remark)"
)


def exclude_ended_loans(
    accounts: DataFrame,
    emi: Sql,
    config: AdjustmentConfig,
    run_date: date,
    applies: Sql = "true",
    ceiling: Sql = "NULL",
) -> DataFrame:
    """Add ``final_emi`` and ``base_remark``.

    Where ``applies`` is true, another lender's loan is excluded if the estimated payments since its
    last report cover the balance, or if it is a retail loan in severe arrears. Remaining amounts are
    capped at ``ceiling`` unless it is null.
    """
    paid_since_report = f"{emi} * datediff({literal(run_date)}, reported) / 30"
    accounts = derive_columns(
        accounts,
        repaid=f"{to_micros(f'balance - {paid_since_report}')} <= 0",
        final_emi=f"""CASE
            WHEN {applies} AND NOT is_home AND (repaid OR is_retail AND is_severe) THEN 0
            WHEN {emi} > 0 THEN least({emi}, {ceiling})
            ELSE {emi} END""",
        base_remark=f"""CASE
            WHEN closed AND date_closed < opened THEN {literal(config.closed_early_remark)}
            WHEN closed THEN 'Closed Account'
            WHEN final_emi > 0 AND is_bullet THEN 'Bullet payment calculation'
            WHEN final_emi > 0 THEN IF(instalment = 0, 'Calculated EMI', '-')
            WHEN ac_open = 'No' OR account_status = 'Closed Account' THEN 'Account not Open'
            WHEN loan_category = 'Guarantor' THEN 'Guarantor'
            WHEN {literal(config.names_old_loans)} AND {_IS_OLD_MFI_LOAN} THEN 'Old Loan'
            WHEN {is_on_list(config.named_statuses, "account_status")} THEN account_status
            WHEN balance <= 0 THEN 'Balance is 0'
            WHEN {IS_STALE} THEN 'Old Reported'
            WHEN excluded_coapp THEN 'Co-App is ' || coapp_relation
            WHEN final_emi = 0 AND is_severe THEN '180+ Past Due'
            WHEN final_emi = 0 AND repaid THEN 'Account closed'
            ELSE 'No Remarks Found' END""",
    )
    return add_optimiser_barrier(accounts, "final_emi")


def cap_by_balance(accounts: DataFrame, config: AdjustmentConfig) -> DataFrame:
    """Exclude duplicate, old and out-of-scope loans, and cap revolving loans at a fraction of the balance.

    The amount uses the caps in ``config``, but the remark is always based on the ``STANDARD`` caps.
    """
    return derive_columns(
        accounts,
        exclusion=f"""CASE
            WHEN final_emi <= 0 THEN NULL
            WHEN duplicate_rank > 1 THEN 'Joint/Duplicate Account'
            WHEN {is_on_list("unregistered", "institution")} THEN 'Not a registered entity'
            WHEN institution = 'Other' THEN 'Unrecognized Loan'
            WHEN opened < DATE '2023-01-01' AND {is_on_list("gold", "institution")}
                THEN 'Old Gold Loan'
            WHEN {_IS_OLD_MFI_LOAN} THEN 'Old Loan'
            WHEN institution IN ('Tractor Loan', 'Commercial Vehicle Loan') THEN 'Guarantor'
            WHEN institution = 'Construction Equipment Loan' THEN 'Not Considered' END""",
        balance_cap=f"policy_{config.balance_caps} * balance",
        remark_cap=f"policy_{STANDARD.balance_caps} * balance",
        capped_emi=f"""CASE
            WHEN exclusion IS NOT NULL THEN 0
            WHEN final_emi > 0 AND {_is_cap_below("balance_cap", "final_emi")} THEN balance_cap
            ELSE final_emi END""",
        capped_remark=f"""CASE
            WHEN exclusion IS NOT NULL THEN exclusion
            WHEN final_emi > 0 AND {_is_cap_below("remark_cap", "final_emi")} THEN 'Calculated EMI'
            ELSE base_remark END""",
    )


def cap_by_sanction(accounts: DataFrame, config: AdjustmentConfig) -> DataFrame:
    """Cap retail obligations at a fraction of the sanctioned amount, by loan type and size tier.

    A sanctioned amount of 0 applies no cap but still changes the remark, except on housing loans.
    """
    small_cap, medium_cap, large_cap = (
        map_lookup(
            "institution",
            {loan_type: caps[tier] for loan_type, caps in config.sanction_caps.items()},
        )
        for tier in range(3)
    )
    accounts = derive_columns(
        accounts,
        sanction_cap=f"""CASE
            WHEN sanction < 80000 THEN {small_cap}
            WHEN sanction <= 200000 THEN {medium_cap}
            ELSE {large_cap} END * sanction / 1000""",
        over_sanction_cap=_is_cap_below("sanction_cap", "capped_emi"),
        tiered_emi="IF(over_sanction_cap AND sanction <> 0, sanction_cap, capped_emi)",
        tiered_remark="""IF(over_sanction_cap AND (sanction <> 0 OR institution <> 'Housing Loan'),
            'Calculated EMI', capped_remark)""",
    )
    return add_optimiser_barrier(accounts, "tiered_emi", "tiered_remark")


def finalise_obligations(accounts: DataFrame, config: AdjustmentConfig) -> DataFrame:
    """Add ``adjusted_emi``, ``in_foir`` and ``final_remark``.

    Some lenders report the instalment for a whole group, so it is divided by 10. Delinquent and
    auctioned loans from other lenders are excluded, as are joint micro-loans.
    """
    is_overreporter = is_on_list(config.overreporters, "institution")
    return derive_columns(
        accounts,
        scaled=null_as_false(f"tiered_emi >= 10000 AND {is_overreporter}"),
        is_delinquent=f"NOT is_home AND {is_on_list(config.delinquent_statuses, 'account_status')}",
        is_live_joint="final_emi > 0 AND loan_category = 'Joint Account'",
        adjusted_emi=f"""CASE
            WHEN final_emi > 0 AND is_delinquent THEN 0
            WHEN final_emi > 0 AND NOT is_home AND account_status = 'Auctioned & Settled' THEN 0
            WHEN is_live_joint AND {is_on_list(config.joint_loan_types, "institution")} THEN 0
            WHEN scaled THEN tiered_emi / 10
            ELSE tiered_emi END""",
        in_foir="adjusted_emi > 0",
        final_remark=f"""CASE
            WHEN tiered_emi <> 0 AND is_delinquent THEN 'Past Due/ Write-Off'
            WHEN tiered_emi <> 0 AND is_shg_group THEN {literal(config.group_loan_remark)}
            WHEN is_live_joint AND {is_on_list("joint_remark", "institution")}
                THEN 'Joint/Duplicate Account'
            ELSE tiered_remark END""",
    )


def _is_cap_below(cap: Sql, amount: Sql) -> Sql:
    return f"{to_micros(cap)} < {to_micros(amount)}"
