"""Derive decisions from eligibility check results under the no-hit policy."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.functions.sql import Sql, null_as_false, is_in
from creditloom.labels import Decision
from creditloom.operators.checks import MAX_LENDERS, with_required_income
from creditloom.operators.relational import derive_columns, add_optimiser_barrier
from creditloom.policy import MAX_INCOME, QUALIFYING_INCOME, Policy, is_on_list

REJECTION_LABELS = (
    f"{Decision.OVERDUE} - Reject",
    f"{Decision.POOR_SCORE} - Reject",
    Decision.OVER_3_LENDERS,
    Decision.OVER_4_LENDERS,
    Decision.HIGH_EXPOSURE,
)


class IncomeRule(NamedTuple):
    """A rule that adjusts the modelled income. ``{income}`` is a placeholder for its previous value."""

    labels: tuple[Decision, ...]
    condition: Sql
    new_income: Sql


_PLAIN_APPROVALS = (Decision.APPROVE, Decision.REASSESSED)
_NON_OVERRIDE_APPROVALS = (*_PLAIN_APPROVALS, Decision.REGIONAL)
_APPROVALS_EXCEPT_REASSESSED_OVERRIDE = (*_NON_OVERRIDE_APPROVALS, Decision.OVERRIDE)
_ALL_APPROVALS = (*_APPROVALS_EXCEPT_REASSESSED_OVERRIDE, Decision.OVERRIDE_REASSESSED)

# Rules are applied in order, each to the output of the previous one.
INCOME_RULES = (
    IncomeRule(
        (*_ALL_APPROVALS, Decision.UNAFFORDABLE),
        "required_income <= 25000 AND monthly_income <= 25000 AND {income} > 25000",
        "required_income",
    ),
    IncomeRule(
        (Decision.REGIONAL,),
        "required_income BETWEEN 25001 AND 75000 AND {income} > 25000",
        "required_income",
    ),
    IncomeRule((*_PLAIN_APPROVALS, Decision.OVERRIDE), "{income} < 13000", "13000"),
    IncomeRule(_ALL_APPROVALS, "{income} BETWEEN 13001 AND 23500", "{income} + 1000"),
    IncomeRule(_ALL_APPROVALS, "{income} BETWEEN 24501 AND 24999", "25000"),
    IncomeRule(
        _APPROVALS_EXCEPT_REASSESSED_OVERRIDE,
        "{income} BETWEEN 25001 AND 25999",
        "26000",
    ),
    IncomeRule(_ALL_APPROVALS, "{income} BETWEEN 26001 AND 74000", "{income} + 1000"),
    IncomeRule(_NON_OVERRIDE_APPROVALS, "{income} < 13000", "13000"),
    IncomeRule(
        _NON_OVERRIDE_APPROVALS, "{income} > 25000 AND {income} < 27000", "27000"
    ),
    IncomeRule(
        _ALL_APPROVALS,
        "{income} < monthly_income AND required_income < monthly_income"
        " AND product IS DISTINCT FROM 'IGL 1'",
        "monthly_income",
    ),
)
_RULES_PER_BARRIER = 4


def max_lenders_expr() -> Sql:
    """Return an expression for the maximum number of other lenders. Requires the ``state_name`` policy lookup."""
    return f"IF({is_on_list('four_lender_state', 'state_name')}, 4, {MAX_LENDERS})"


def with_first_decision(leads: DataFrame) -> DataFrame:
    """Add ``first_label``. Arrears or a poor score reject only if the exposure or lender check also fails."""
    return derive_columns(
        leads,
        verdict="IF(exposure_ok AND lenders_ok, ' - Approve', ' - Reject')",
        first_label=f"""CASE
            WHEN NOT overdue_ok THEN {Decision.OVERDUE.sql} || verdict
            WHEN poor_score THEN {Decision.POOR_SCORE.sql} || verdict
            WHEN NOT lenders_ok THEN IF(max_lenders = 4,
                {Decision.OVER_4_LENDERS.sql}, {Decision.OVER_3_LENDERS.sql})
            WHEN NOT exposure_ok THEN {Decision.HIGH_EXPOSURE.sql}
            WHEN foir_ok THEN {Decision.APPROVE.sql}
            WHEN first_income <= {QUALIFYING_INCOME} THEN {Decision.REASSESSED.sql}
            ELSE {Decision.UNAFFORDABLE.sql} END""",
    )


def apply_overrides(leads: DataFrame, policy: Policy) -> DataFrame:
    """Add ``override_label`` by applying customer overrides and the regional first-cycle exception."""
    is_regional_exception = f"""{is_on_list("special_state", "state_name")}
        AND product = 'IGL 1' AND required_income <= {MAX_INCOME}"""
    leads = derive_columns(
        with_required_income(policy.consult(leads, "state_name")),
        override_label=f"""CASE
            WHEN listed AND {is_in("first_label", REJECTION_LABELS)} THEN {Decision.OVERRIDE.sql}
            WHEN {is_regional_exception} AND {is_in("first_label", [*REJECTION_LABELS, Decision.UNAFFORDABLE])}
                THEN {Decision.REGIONAL.sql}
            ELSE first_label END""",
    )
    return add_optimiser_barrier(leads, "required_income", "override_label")


def apply_income_rules(leads: DataFrame) -> DataFrame:
    """Add ``decision``, ``modelled_income`` and ``foir``, keeping each rule's output for the trace.

    The first rule that fires sets the lead's label to ``changed_label``; later rules leave it unchanged.
    """
    column_exprs = {"changed_label": f"""CASE override_label
            WHEN {Decision.OVERRIDE.sql} THEN {Decision.OVERRIDE_REASSESSED.sql}
            WHEN {Decision.REGIONAL.sql} THEN {Decision.REGIONAL.sql}
            ELSE {Decision.REASSESSED.sql} END"""}
    label_col = "override_label"
    income_col = "first_income"
    for step_no, rule in enumerate(INCOME_RULES, start=1):
        condition = rule.condition.format(income=income_col)
        new_income = rule.new_income.format(income=income_col)
        column_exprs[f"fired_{step_no}"] = null_as_false(
            f"{condition} AND {is_in(label_col, rule.labels)}"
        )
        column_exprs[f"income_{step_no}"] = (
            f"IF(fired_{step_no}, {new_income}, {income_col})"
        )
        column_exprs[f"label_{step_no}"] = (
            f"IF(fired_{step_no}, changed_label, {label_col})"
        )
        label_col = f"label_{step_no}"
        income_col = f"income_{step_no}"
        if step_no % _RULES_PER_BARRIER == 0:
            leads = add_optimiser_barrier(
                derive_columns(leads, **column_exprs), label_col, income_col
            )
            column_exprs = {}
    return derive_columns(
        leads,
        **column_exprs,
        decision=label_col,
        modelled_income=income_col,
        foir="try_divide(total_installment, modelled_income)",
    )


def build_decision_trace(decisions: DataFrame) -> DataFrame:
    """Return each lead's initial label and income as step 0, plus one row per rule that fired."""
    stack_rows = ["true, 0, override_label, first_income"] + [
        f"fired_{step_no}, {step_no}, changed_label, income_{step_no}"
        for step_no in range(1, len(INCOME_RULES) + 1)
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (fired, step_no, decision, income)"
    return decisions.selectExpr("lead_id", stack_expr).filter("fired").drop("fired")
