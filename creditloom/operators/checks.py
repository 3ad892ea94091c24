"""The four eligibility checks and the required income calculation, shared by both policies.

FOIR is the ratio of fixed monthly obligations to income.
"""

from pyspark.sql import DataFrame

from creditloom.functions.finance import implied_income
from creditloom.functions.numbers import rounded_ratio
from creditloom.functions.sql import Sql, null_as_false
from creditloom.operators.relational import derive_columns, add_optimiser_barrier
from creditloom.policy import MAX_INCOME, MAX_INSTALMENT

MAX_FOIR = 0.5
MAX_LENDERS = 3
MIN_SCORE = 650
# Bureau values below this are sentinel codes for a thin or missing credit file, not scores.
MIN_VALID_SCORE = 300
# Instalment assumed for the new loan during income reassessment, regardless of product.
NEW_LOAN_INSTALMENT = 3_000
# Maps each check's flag column to its report label.
CHECK_LABELS = {
    "exposure_ok": "O/s",
    "overdue_ok": "Overdue",
    "lenders_ok": "Lender",
    "foir_ok": "FOIR",
}


def is_poor_score(min_score: int = MIN_SCORE) -> Sql:
    """Return a non-null predicate for a valid credit score below ``min_score``."""
    return null_as_false(
        f"credit_score >= {MIN_VALID_SCORE} AND credit_score < {min_score}"
    )


def run_eligibility_checks(
    leads: DataFrame, max_lenders: Sql = str(MAX_LENDERS)
) -> DataFrame:
    """Add ``first_foir``, ``first_income`` and the four check flags, all non-null.

    A missing limit fails the exposure check, while an unknown product passes the overdue check. A
    missing income passes the FOIR check and is flagged as ``income_missing``.
    """
    leads = derive_columns(
        leads,
        first_total="final_total + coalesce(policy_proposed_emi, 0)",
        income_missing="coalesce(monthly_income, 0) = 0",
        first_foir=rounded_ratio("first_total", "monthly_income"),
        max_lenders=max_lenders,
        poor_score=is_poor_score(),
        exposure_ok=null_as_false("exposure <= exposure_limit"),
        overdue_ok="coalesce(mfi_past_due <= policy_overdue_limit, true)",
        lenders_ok="lenders <= max_lenders",
        foir_ok=f"first_foir <= {MAX_FOIR}",
        first_income=f"IF(foir_ok, monthly_income, {implied_income('first_total', 49, 10)})",
    )
    return add_optimiser_barrier(leads, "first_income", "foir_ok")


def with_required_income(leads: DataFrame) -> DataFrame:
    """Add ``total_installment`` after all adjustments, and the ``required_income`` for a 48% FOIR."""
    return derive_columns(
        leads,
        total_installment=f"IF(accounts = 0, 0, adjusted_total + {NEW_LOAN_INSTALMENT})",
        required_income=f"""least(
            {implied_income("total_installment", 48, 100)},
            IF(total_installment < {MAX_INSTALMENT}, {MAX_INCOME}, NULL))""",
    )


def use_first_decision_as_final(leads: DataFrame) -> DataFrame:
    """Populate the final columns from the first decision, for runs that skip reassessment."""
    return derive_columns(
        leads,
        decision="first_label",
        total_installment="final_total",
        foir="first_foir",
        modelled_income="first_income",
        required_income="CAST(NULL AS DOUBLE)",
    )
