"""Disbursement clearance for approved leads. QA and NQA are income brackets, IC is an income change."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.dates import parse_date
from creditloom.functions.finance import implied_income
from creditloom.functions.numbers import parse_number, safe_divide
from creditloom.functions.sql import StepFunction, differs_or_null, literal
from creditloom.labels import ClearanceStatus
from creditloom.operators.applications import get_first_application
from creditloom.operators.checks import MAX_FOIR
from creditloom.operators.history import get_latest_decisions
from creditloom.operators.identity import IS_CURRENT
from creditloom.operators.leads import FIRST_LOAN_AGGREGATES
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    join_lookup,
)
from creditloom.operators.triage import has_loan_within_year
from creditloom.policy import (
    MAX_INCOME,
    MAX_INSTALMENT,
    QUALIFYING_INCOME,
    QUALIFYING_INSTALMENT,
    Policy,
    is_on_list,
)

INCOME_BRACKETS = StepFunction(
    {QUALIFYING_INCOME: "QA", MAX_INCOME: "NQA"}, beyond="HIGH"
)
INCOME_CEILINGS = StepFunction(
    {QUALIFYING_INSTALMENT: QUALIFYING_INCOME, MAX_INSTALMENT: MAX_INCOME}, None
)
# Maximum instalment at which a mid-term loan (MTL) has its income capped instead of being put on hold.
MTL_CAP_INSTALMENT = 365_000


def candidates(
    identities: DataFrame,
    decision_history: DataFrame,
    applications: DataFrame,
    disbursements: DataFrame,
    policy: Policy,
    run_date: date,
) -> DataFrame:
    """Return the identity-checked applications of approvable leads, with appraisal, prior loan and ``route``."""
    latest_decisions = get_latest_decisions(
        decision_history, "decision", "credit_score", "mfi_outstanding", "lender_count"
    )
    approvable_df = policy.consult(latest_decisions, "decision").filter(
        is_on_list("approvable", "decision")
    )
    appraisals = get_first_application(
        applications, run_date, "cams_date", "household_income", "revised_installment"
    )
    leads = replace_columns(
        approvable_df.join(appraisals, "lead_id", "left"),
        cams_date=parse_date("cams_date"),
        household_income=parse_number("household_income"),
        revised_installment=parse_number("revised_installment"),
    )
    first_loans = aggregate(disbursements, ["cust_id"], **FIRST_LOAN_AGGREGATES)
    return derive_columns(
        join_lookup(
            join_lookup(identities, leads, ["lead_id"], "inner"),
            first_loans,
            ["cust_id"],
        ),
        route=f"""CASE
            WHEN {differs_or_null("cams_date", literal(run_date))} THEN {ClearanceStatus.NO_APPRAISAL.sql}
            WHEN NOT kyc_ok THEN {ClearanceStatus.IDENTITY_ISSUE.sql}
            ELSE {ClearanceStatus.PASSED.sql} END""",
    )


def find_leads_missing_identity(
    decisions: DataFrame, demographics: DataFrame, policy: Policy
) -> DataFrame:
    """Return approvable leads that have no current identity record. Expects one decision per lead."""
    approvable_df = policy.consult(decisions, "decision").filter(
        is_on_list("approvable", "decision")
    )
    leads_with_identity = demographics.filter(IS_CURRENT).select("lead_id").distinct()
    return approvable_df.select("lead_id", "cust_id", "decision").join(
        leads_with_identity, "lead_id", "left_anti"
    )


def with_new_income(routed_df: DataFrame) -> DataFrame:
    """Add ``new_income`` and the old and new income brackets.

    A repeat customer's new income is never lower than their prior or currently declared income.
    """
    return derive_columns(
        routed_df,
        foir=safe_divide("revised_installment", "household_income"),
        needed_income=f"""IF(foir > {MAX_FOIR}, least(
            {implied_income("revised_installment", 47, 100)},
            {INCOME_CEILINGS.of("revised_installment")}), NULL)""",
        new_income="""IF(prior_income IS NULL,
            needed_income, greatest(needed_income, prior_income, household_income))""",
        old_bracket=f"coalesce({INCOME_BRACKETS.of('prior_income')}, 'QA')",
        new_bracket=INCOME_BRACKETS.of("coalesce(new_income, household_income)"),
    )


def with_outcome(assessed_df: DataFrame, run_date: date) -> DataFrame:
    """Add ``outcome`` and ``modelled_income``. A null ``new_income`` is treated as an income change."""
    return derive_columns(
        assessed_df,
        passed=f"route = {ClearanceStatus.PASSED.sql}",
        hold=f"""CASE WHEN old_bracket = 'QA' AND new_bracket = 'NQA' THEN CASE
            WHEN loan_type = 'Mid Loan' THEN 'On hold (MTL NQA)'
            WHEN {has_loan_within_year(run_date)} THEN 'On hold (Recent QA)' END END""",
        capped=f"""loan_type = 'MTL' AND new_income > {MAX_INCOME}
            AND prior_income < {QUALIFYING_INCOME} AND revised_installment <= {MTL_CAP_INSTALMENT}""",
        outcome=f"""CASE
            WHEN NOT passed THEN route
            WHEN hold IS NOT NULL THEN hold
            WHEN capped THEN 'NQA- IC'
            WHEN new_income > {MAX_INCOME} THEN 'On Hold (High Income)'
            WHEN {differs_or_null("new_income", "household_income")} AND new_bracket IN ('QA', 'NQA')
                THEN new_bracket || '- IC'
            ELSE 'Approve' END""",
        modelled_income=f"IF(passed, IF(capped, {MAX_INCOME}, new_income), NULL)",
    )
