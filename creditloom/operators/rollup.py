"""Per-lead totals of scored accounts: instalments, arrears, exposure and distinct lenders.

Each check covers a different subset of accounts, but all measures are computed in one pass. Accounts
are aggregated by lead and lender, then by lead. Both steps use map-side partial aggregation, so the
distinct counts are exact and no task has to hold all of a lead's accounts or lenders.
"""

from pyspark.sql import DataFrame

from creditloom.functions.numbers import round_to_micros
from creditloom.functions.sql import Sql, is_in
from creditloom.operators.relational import aggregate, replace_columns, derive_columns
from creditloom.policy import Policy, is_on_list

# Remarks that exempt an account from the overdue check because its arrears are too old or too small.
EXEMPT_REMARKS = (
    "Old Loan",
    "Old Gold Loan",
    "Old Reported",
    "Balance is 0",
    "Account closed",
)
EXPOSURE_COMPONENTS = ("ordinary", "shg_group", "shg_individual", "loss")
SUBTOTAL_KEYS = ("lead_id", "lender")

_LENDER_COUNT_COLUMNS = ("lenders", "shown_lenders")
_MEMBER_BALANCE = "balance / IF(balance > 1500000, 15, 10)"


def with_check_flags(accounts: DataFrame, policy: Policy) -> DataFrame:
    """Flag the standard checks and exposure components that each account is included in."""
    return derive_columns(
        policy.consult(accounts, "final_remark"),
        is_owed=f"NOT is_home AND {is_on_list('exposure_remark', 'final_remark')}",
        in_shg_group="is_owed AND is_shg_group",
        in_shg_individual="is_owed AND is_shg_individual AND balance >= 150000",
        in_ordinary="is_owed AND is_mfi AND NOT in_shg_group AND NOT in_shg_individual",
        in_loss="is_mfi AND NOT is_home AND final_remark = 'Loss'",
        in_exposure="in_ordinary OR in_shg_group OR in_shg_individual OR in_loss",
        in_lenders=f"is_mfi AND NOT is_home AND {is_on_list('lender_remark', 'final_remark')}",
        in_overdue=f"""is_mfi AND duplicate_rank = 1
            AND NOT {is_in("final_remark", EXEMPT_REMARKS)}""",
    )


def compute_standard_subtotals(
    accounts: DataFrame, policy: Policy, weight: Sql = "1"
) -> DataFrame:
    """Compute standard policy subtotals by lead and lender. A ``weight`` of -1 retracts an account."""
    flagged = with_check_flags(policy.consult(accounts, "institution"), policy)
    accounts = policy.consult(
        policy.with_lender(flagged, "IF(in_lenders, institution, NULL)"), "lender"
    )
    is_group_balance = f"scaled AND {is_on_list('scaled_balance', 'institution')}"
    return _subtotals(
        accounts,
        weight,
        ordinary=f"IF(in_ordinary, IF({is_group_balance}, {_MEMBER_BALANCE}, balance), 0)",
        shg_group=f"IF(in_shg_group, {_MEMBER_BALANCE}, 0)",
        shg_individual=f"IF(in_shg_individual, {_MEMBER_BALANCE}, 0)",
        loss="IF(in_loss, balance, 0)",
        mfi_past_due="IF(in_overdue, past_due, 0)",
        base_total="base_emi",
        final_total="IF(duplicate_rank = 1, final_emi, 0)",
        adjusted_total="adjusted_emi",
        lenders=f"IF(in_lenders AND NOT {is_on_list('home', 'lender')}, 1, 0)",
    )


def compute_no_hit_subtotals(accounts: DataFrame, policy: Policy) -> DataFrame:
    """Compute no-hit policy subtotals by lead and lender.

    Every self-help-group loan is counted at one member's share, and recent loans that have run off
    are still included. Lender names are used as reported. ``lenders`` is used by the lender check,
    while ``shown_lenders`` is counted before exclusions and displayed to staff.
    """
    accounts = derive_columns(
        policy.consult(accounts, "final_remark"),
        is_owed=f"NOT is_home AND {is_on_list('exposure_remark', 'final_remark')}",
        is_shg="is_shg_group OR is_shg_individual",
        is_other_mfi="is_mfi AND NOT is_home",
        lender="IF(is_other_mfi, institution, NULL)",
    )
    return _subtotals(
        accounts,
        weight="1",
        ordinary="IF(is_owed AND is_mfi AND NOT is_shg, balance, 0)",
        shg_group=f"IF(is_owed AND is_shg, {_MEMBER_BALANCE}, 0)",
        run_off="""IF(is_other_mfi AND final_remark = 'Account closed'
            AND opened >= DATE '2023-01-01', balance, 0)""",
        mfi_past_due="IF(is_mfi AND duplicate_rank = 1, past_due, 0)",
        final_total="IF(duplicate_rank = 1, final_emi, 0)",
        adjusted_total="adjusted_emi",
        lenders="IF(is_other_mfi AND is_owed AND in_foir, 1, 0)",
        shown_lenders="IF(is_other_mfi AND final_emi > 0, 1, 0)",
    )


def compute_lead_totals(subtotals: DataFrame) -> DataFrame:
    """Roll up subtotals to lead level. The input must have one row per lead and lender."""
    measures = [name for name in subtotals.columns if name not in SUBTOTAL_KEYS]
    exposure_columns = [
        name for name in measures if name in (*EXPOSURE_COMPONENTS, "run_off")
    ]

    def build_total_expr(name: str) -> Sql:
        if name in _LENDER_COUNT_COLUMNS:
            return f"count_if({name} > 0)"
        return (
            f"sum({name})"
            if name in ("accounts", *exposure_columns)
            else round_to_micros(f"sum({name})")
        )

    exposure = round_to_micros(" + ".join(map(build_total_expr, exposure_columns)))
    return aggregate(
        subtotals,
        ["lead_id"],
        exposure=exposure,
        **{name: build_total_expr(name) for name in measures},
    )


def merge_subtotals(subtotals: DataFrame) -> DataFrame:
    """Sum subtotals into one row per lead and lender."""
    measures = [name for name in subtotals.columns if name not in SUBTOTAL_KEYS]
    return aggregate(
        subtotals, SUBTOTAL_KEYS, **{name: f"sum({name})" for name in measures}
    )


def with_lead_totals(leads: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join totals to leads, defaulting to 0 for leads with no accounts."""
    measures = [name for name in totals.columns if name != "lead_id"]
    joined = leads.join(totals, "lead_id", "left")
    return replace_columns(
        joined, **{name: f"coalesce({name}, 0)" for name in measures}
    )


def _subtotals(accounts: DataFrame, weight: Sql, **amounts: Sql) -> DataFrame:
    weighted_sums = {
        name: f"sum({weight} * {amount})" for name, amount in amounts.items()
    }
    return aggregate(
        accounts, SUBTOTAL_KEYS, accounts=f"sum({weight})", **weighted_sums
    )
