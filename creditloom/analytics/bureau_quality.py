"""Data quality checks for bureau data, to be reviewed before relying on a decision."""

from pyspark.sql import DataFrame

from creditloom.functions.dates import UNIX_EPOCH
from creditloom.functions.numbers import parse_number
from creditloom.functions.sql import literal, map_lookup
from creditloom.functions.text import name_or_placeholder
from creditloom.operators.accounts import NORMALISED_FREQUENCY, fill_missing_values
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    add_optimiser_barrier,
)

PAYMENTS_PER_YEAR = {
    "Monthly": 12,
    "Weekly": 48,
    "Bi-weekly": 24,
    "Bimonthly": 6,
    "Quarterly": 4,
    "Semiannually": 2,
    "Annually": 1,
}
NEWTON_ITERATIONS = 5


def audit_inputs(leads: DataFrame, tradelines: DataFrame) -> DataFrame:
    """Return one row per lead and data quality issue, with the number of affected rows."""
    counts_by_lead = aggregate(
        tradelines,
        ["lead_id"],
        accounts="count(*)",
        closed_early=f"count_if(date_closed > {literal(UNIX_EPOCH)} AND date_closed < date_opened)",
        undated="count_if(date_opened IS NULL OR date_reported IS NULL)",
    )
    issue_exprs = {
        "no_age": "known AND dob IS NULL",
        "no_pull": "known AND (ccr_date IS NULL OR retail_date IS NULL)",
        "no_tradelines": "accounts IS NULL",
        "unknown_lead": "IF(known, 0, accounts)",
        "closed_before_opened": "closed_early",
        "undated": "undated",
    }
    stack_args = ", ".join(
        f"{literal(issue)}, bigint({expr})" for issue, expr in issue_exprs.items()
    )
    return (
        derive_columns(leads, known="true")
        .join(counts_by_lead, "lead_id", "full")
        .selectExpr(
            "lead_id", f"stack({len(issue_exprs)}, {stack_args}) AS (issue, n_rows)"
        )
        .filter("n_rows > 0")
    )


def get_lead_accounts(
    accounts: DataFrame, lead_id: int, loan_category: str | None = None
) -> DataFrame:
    """Return one lead's accounts (raw or scored), optionally filtered by loan category."""
    lead_accounts = accounts.filter(f"lead_id = {literal(lead_id)}")
    return (
        lead_accounts
        if loan_category is None
        else lead_accounts.filter(f"loan_category = {literal(loan_category)}")
    )


def find_duplicate_accounts(tradelines: DataFrame) -> DataFrame:
    """Find open accounts that the bureau reports more than once, and the balance added by the duplicates."""
    account_keys = ("lead_id", "institution", "sanction", "opened")
    totals_by_source = aggregate(
        fill_missing_values(
            tradelines.filter("date_closed IS NULL"), zero_closed=False
        ),
        [
            "lead_id",
            f"{name_or_placeholder('institution')} AS institution",
            "sanction",
            "opened",
            "cb_type",
        ],
        seq="min(row_seq)",
        n="count(*)",
        total="sum(balance)",
        first_balance="min_by(balance, row_seq)",
    )
    duplicates = aggregate(
        totals_by_source,
        account_keys,
        first_seq="min(seq)",
        n_rows="sum(n)",
        n_sources="count(cb_type)",
        repeated_balance="sum(total) - min_by(first_balance, seq)",
    ).filter("n_rows > 1")
    return duplicates.selectExpr(
        "first_seq", *account_keys, "n_rows", "n_sources", "repeated_balance"
    )


def compute_implied_interest_rates(tradelines: DataFrame) -> DataFrame:
    """Return the annual rate implied by each open loan's instalment, alongside the reported rate.

    The payment is convex in the rate, with a slope between 0.5 and 1. Starting from an upper bound,
    Newton's method therefore converges monotonically, so a small fixed number of iterations is enough.
    """
    loans = tradelines.selectExpr(
        "row_seq",
        "lead_id",
        "date_closed",
        "sanction_amount AS sanction",
        "installment_amount AS instalment",
        "no_of_installments AS n",
        f"{map_lookup(NORMALISED_FREQUENCY, PAYMENTS_PER_YEAR)} AS per_year",
        f"{parse_number('interest_rate')} AS reported",
    ).filter(
        "date_closed IS NULL AND sanction > 0 AND instalment > 0 AND n >= 2 AND per_year > 0"
    )
    solver_exprs = {
        "fit": """CASE
            WHEN 1000 * instalment * n <= 1001 * sanction THEN 'no_interest'
            WHEN instalment >= sanction THEN 'lump_sum'
            ELSE 'solved' END""",
        "payment": "IF(fit = 'solved', instalment / sanction, NULL)",
        "rate_0": "least(payment, 2 * (payment * n - 1) / (n + 1))",
    }
    for iteration in range(NEWTON_ITERATIONS):
        rate = f"rate_{iteration}"
        repaid = f"repaid_{iteration}"
        derivative = f"({repaid} - {rate} * n * (1 - {repaid}) / (1 + {rate})) / ({repaid} * {repaid})"
        solver_exprs[repaid] = f"-expm1(-n * log1p({rate}))"
        solver_exprs[f"rate_{iteration + 1}"] = (
            f"{rate} - ({rate} / {repaid} - payment) / ({derivative})"
        )
    implied_rates = derive_columns(
        loans, **solver_exprs, implied_pct=f"100 * rate_{NEWTON_ITERATIONS} * per_year"
    )
    return add_optimiser_barrier(implied_rates, "implied_pct").selectExpr(
        "row_seq",
        "lead_id",
        "fit",
        "implied_pct",
        "IF(reported > 0, IF(reported < 1, reported * 100, reported), NULL) AS reported_pct",
    )
