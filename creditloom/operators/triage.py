"""Assign a daily triage action to each application in onboarding.

In action codes, AA means "approved earlier" and FA "first approval". QA and NQA are the qualifying and
non-qualifying income brackets, IC is an income change and OD a customer override.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from creditloom.functions.finance import implied_income
from creditloom.functions.numbers import parse_number, safe_divide, round_half_even
from creditloom.functions.sql import Sql, differs_or_null, null_as_false, literal, is_in
from creditloom.labels import Decision, TriageRoute
from creditloom.operators.applications import NO_APPRAISAL
from creditloom.operators.checks import MAX_FOIR
from creditloom.operators.relational import (
    derive_columns,
    join_lookup,
    add_optimiser_barrier,
)
from creditloom.policy import (
    MAX_INCOME,
    MAX_INSTALMENT,
    MIN_INCOME,
    QUALIFYING_INCOME,
    QUALIFYING_INSTALMENT,
    Policy,
    is_on_list,
)

# Actions that need no further review. "NQA IC-AA" and income changes under an override still need one.
APPROVAL_ACTIONS = ("FA", "AA", "FA-OD", "AA-OD", "QA IC-FA", "QA IC-AA", "NQA IC-FA")
QUEUE_FILTERS = {
    "complete": "true",
    "to_score": f"action = {TriageRoute.RESCORE.sql}",
    "repeat_cycle": f"action = {TriageRoute.RESCORE.sql} AND loan_cycle IS DISTINCT FROM 'IGL1'",
    "rejections": f"action = {TriageRoute.REJECTED.sql}",
    "approvals": is_in("action", APPROVAL_ACTIONS),
}


def has_loan_within_year(run_date: date) -> Sql:
    """Return a predicate for prior loans too recent to allow a move to a higher income bracket."""
    return f"disbursed_on > {literal(run_date - timedelta(365))}"


def route_applications(
    applications_df: DataFrame, history_df: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``stored_label``, with legacy labels normalised, and ``route``, null if approval is next."""
    stored_labels_df = history_df.selectExpr(
        "lead_id",
        "scored_cb_date",
        f"""CASE
            WHEN startswith(decision, '{Decision.POOR_SCORE} -') THEN {Decision.POOR_SCORE.sql}
            WHEN startswith(decision, '{Decision.OVERDUE} -') THEN {Decision.OVERDUE.sql}
            WHEN decision = 'Rejection- OD' THEN {Decision.OVERRIDE_REJECTED.sql}
            ELSE decision END AS stored_label""",
    )
    return derive_columns(
        join_lookup(
            applications_df,
            policy.consult(stored_labels_df, "stored_label"),
            ["lead_id"],
        ),
        route=f"""CASE
            WHEN bureau_issue THEN {TriageRoute.BUREAU_ISSUE.sql}
            WHEN bureau_comment = {literal(NO_APPRAISAL)} OR stored_label IS NULL
                OR {differs_or_null("scored_cb_date", "cb_date")} THEN {TriageRoute.RESCORE.sql}
            WHEN {is_on_list("rejection", "stored_label")} THEN {TriageRoute.REJECTED.sql} END""",
    )


def with_target_income(routed_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add ``needs_change`` and ``target_income``, the income an approval would be based on.

    A change is needed if the instalment-to-income ratio (FOIR) exceeds ``MAX_FOIR``, or if the
    declared income is below what the customer declared for an earlier loan.
    """
    assessed_df = derive_columns(
        join_lookup(routed_df, customers_df, ["cust_id"]),
        listed="on_override_list IS NOT NULL",
        instalment=f"coalesce({parse_number('revised_installment')}, 0)",
        stated_income=parse_number("household_income"),
        income="coalesce(stated_income, 0)",
        foir=safe_divide("instalment", "stated_income"),
        needs_change=null_as_false(
            f"route IS NULL AND (foir > {MAX_FOIR} OR prior_income > stated_income)"
        ),
        target_income=f"""CASE
            WHEN needs_change THEN greatest(
                IF(prior_income > income, prior_income, NULL),
                least({implied_income("instalment", 47, 100)}, CASE
                    WHEN instalment < {QUALIFYING_INSTALMENT} THEN {QUALIFYING_INCOME}
                    WHEN instalment < {MAX_INSTALMENT} THEN {MAX_INCOME} END))
            WHEN listed THEN income
            WHEN income < {MIN_INCOME} THEN {MIN_INCOME} END""",
    )
    return add_optimiser_barrier(assessed_df, "target_income")


def with_approval_tag(
    applications_df: DataFrame, lead_lists_df: DataFrame
) -> DataFrame:
    """Add ``tag`` (AA or FA). Directly after :func:`route_applications`, this reuses its shuffle on ``lead_id``."""
    approved_df = lead_lists_df.filter("list_name = 'approved'").selectExpr(
        "lead_id", "'AA' AS earlier"
    )
    return derive_columns(
        join_lookup(applications_df, approved_df.distinct(), ["lead_id"]),
        tag="coalesce(earlier, 'FA')",
    )


def with_action(
    assessed_df: DataFrame, lead_lists_df: DataFrame, run_date: date
) -> DataFrame:
    """Add ``action`` and ``modelled_income``, plus ``tag`` if that column is missing."""
    return derive_columns(
        (
            assessed_df
            if "tag" in assessed_df.columns
            else with_approval_tag(assessed_df, lead_lists_df)
        ),
        non_qualifying=f"target_income > {QUALIFYING_INCOME} AND target_income <= {MAX_INCOME}",
        action=f"""CASE
            WHEN route IS NOT NULL THEN route
            WHEN non_qualifying AND loan_cycle = 'MTL'
                AND coalesce(prior_income, 0) <= {QUALIFYING_INCOME} THEN 'On hold (MTL NQA)'
            WHEN non_qualifying AND prior_income <= {QUALIFYING_INCOME}
                AND {has_loan_within_year(run_date)} THEN 'On hold (Recent QA)'
            WHEN NOT needs_change THEN tag || IF(listed, '-OD', '')
            WHEN target_income > {MAX_INCOME} THEN IF(tag = 'AA', 'Manual review', 'Manual Slashing')
            ELSE IF(non_qualifying, 'NQA IC-', 'QA IC-') || IF(listed, 'OD', tag) END""",
        modelled_income=f"""IF(route <=> {TriageRoute.RESCORE.sql},
            NULL, {round_half_even("target_income", 100)})""",
    )
