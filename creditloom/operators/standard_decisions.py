"""Decisions and their reasons for checked leads under the standard policy.

``modelled_income`` is the income at which a lead would pass the affordability check. It is derived
rather than observed, and never overwrites ``monthly_income`` or ``declared_income``.
"""

from pyspark.sql import DataFrame

from creditloom.functions.numbers import safe_divide
from creditloom.functions.sql import case_when, literal, is_in
from creditloom.labels import Decision
from creditloom.operators.checks import MAX_FOIR, with_required_income
from creditloom.operators.relational import derive_columns, add_optimiser_barrier
from creditloom.policy import MAX_INCOME, QUALIFYING_INCOME, QUALIFYING_INSTALMENT

# Rejection conditions, in descending order of severity.
FAILURE_CONDITIONS = {
    Decision.OVERDUE: "NOT overdue_ok",
    Decision.OVER_3_LENDERS: "NOT lenders_ok",
    Decision.HIGH_EXPOSURE: "NOT exposure_ok",
    Decision.POOR_SCORE: "poor_score",
    Decision.UNAFFORDABLE: f"NOT foir_ok AND first_income > {QUALIFYING_INCOME}",
}
OVERRIDABLE_LABELS = tuple(
    label for label in FAILURE_CONDITIONS if label != Decision.UNAFFORDABLE
)
PLAIN_APPROVALS = (Decision.APPROVE, Decision.REASSESSED)
OVERRIDE_APPROVALS = (Decision.OVERRIDE, Decision.OVERRIDE_REASSESSED)
LENDER_RULE_LABELS = (
    *PLAIN_APPROVALS,
    Decision.OVERDUE,
    Decision.POOR_SCORE,
    Decision.OVER_3_LENDERS,
)
# Maps each decision stage to its label column and income column.
STAGE_COLUMNS = {
    "first": ("first_label", "first_income"),
    "override": ("override_label", "first_income"),
    "reassessment": ("reassessed_label", "modelled_income"),
    "income_gates": ("gated_label", "modelled_income"),
    "lender_rule": ("decision", "modelled_income"),
}


def with_first_decision(leads: DataFrame) -> DataFrame:
    """Add ``first_label`` (the most severe failure, or an approval) and ``first_reasons`` (all failures)."""
    failure_cases = [
        (condition, label.sql) for label, condition in FAILURE_CONDITIONS.items()
    ]
    approval_label = f"IF(foir_ok, {Decision.APPROVE.sql}, {Decision.REASSESSED.sql})"
    reasons = ", ".join(
        f"IF({condition}, {label}, NULL)" for condition, label in failure_cases
    )
    return derive_columns(
        leads,
        first_label=case_when(failure_cases, approval_label),
        first_reasons=f"concat_ws(' & ', {reasons})",
    )


def reassess(leads: DataFrame) -> DataFrame:
    """Override eligible rejections for listed customers and recheck affordability using modelled income."""
    stays_qualifying = f"""total_installment < {QUALIFYING_INSTALMENT}
        AND known_income <= {QUALIFYING_INCOME}"""
    leads = derive_columns(
        with_required_income(leads),
        override_label=f"""IF(listed AND {is_in("first_label", OVERRIDABLE_LABELS)},
            {Decision.OVERRIDE.sql}, first_label)""",
        known_income="coalesce(monthly_income, 0)",
        modelled_income=f"""greatest(
            known_income,
            least(required_income, IF({stays_qualifying}, {QUALIFYING_INCOME}, NULL)))""",
        foir=safe_divide("total_installment", "modelled_income"),
        reassessed_label=f"""CASE
            WHEN override_label = {Decision.UNAFFORDABLE.sql} AND foir <= {MAX_FOIR}
                THEN {Decision.REASSESSED.sql}
            WHEN override_label = {Decision.OVERRIDE.sql} AND modelled_income > monthly_income
                THEN {Decision.OVERRIDE_REASSESSED.sql}
            ELSE override_label END""",
    )
    return add_optimiser_barrier(leads, "modelled_income", "reassessed_label")


def finalise_decisions(leads: DataFrame) -> DataFrame:
    """Apply the income limits and the lender rule, then add ``decision`` and ``reasons``.

    An approval cannot be based on an income above the maximum, and only an override can move a customer
    out of the qualifying income bracket. Within that bracket, at most two other lenders are allowed.
    """
    over_2_label = Decision.OVER_2_LENDERS.sql
    over_3_label = Decision.OVER_3_LENDERS.sql
    return derive_columns(
        leads,
        qualifying=f"modelled_income <= {QUALIFYING_INCOME}",
        too_high=f"modelled_income > {MAX_INCOME}",
        gated_label=f"""CASE
            WHEN too_high AND {is_in("reassessed_label", OVERRIDE_APPROVALS)}
                THEN {Decision.OVERRIDE_REJECTED.sql}
            WHEN (too_high OR NOT qualifying AND known_income <= {QUALIFYING_INCOME})
                AND {is_in("reassessed_label", PLAIN_APPROVALS)} THEN {Decision.UNAFFORDABLE.sql}
            ELSE reassessed_label END""",
        too_many_lenders="lenders > IF(qualifying, 2, 3)",
        decision=f"""IF(too_many_lenders AND {is_in("gated_label", LENDER_RULE_LABELS)},
            IF(qualifying, {over_2_label}, {over_3_label}), gated_label)""",
        reasons=f"""CASE
            WHEN NOT (too_many_lenders AND qualifying) THEN first_reasons
            WHEN NOT lenders_ok THEN replace(first_reasons, {over_3_label}, {over_2_label})
            ELSE concat_ws(' & ', nullif(first_reasons, ''), {over_2_label}) END""",
    )


def trace(decisions: DataFrame) -> DataFrame:
    """Return one row per lead and stage, with the resulting label and income and whether either changed."""
    column_pairs = list(STAGE_COLUMNS.values())
    stack_rows = [
        f"{step_no}, {literal(name)}, {label}, {income}, "
        f"NOT ({label} <=> {prev_label} AND {income} <=> {prev_income})"
        for step_no, (name, (label, income), (prev_label, prev_income)) in enumerate(
            zip(STAGE_COLUMNS, column_pairs, [column_pairs[0], *column_pairs]), start=1
        )
    ]
    return decisions.selectExpr(
        "lead_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (step_no, step_name, decision, income, changed)",
    )
