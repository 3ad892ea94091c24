"""Prepare loan applications (leads) for scoring."""

from datetime import date

from pyspark.sql import DataFrame

from creditloom.functions.dates import age_on, midnight_before
from creditloom.functions.sql import Sql, is_in
from creditloom.functions.text import capitalise
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    join_lookup,
    union_all,
)
from creditloom.policy import Policy, is_on_list

# Monthly income assumed for a customer who has never borrowed from us.
NEW_CUSTOMER_INCOME = 25_000
# Later cycles of the income-generating loan (IGL), all scored as IGL 2.
LATER_CYCLES = tuple(f"IGL {cycle}" for cycle in range(3, 11))
# Aggregate expressions that select values from a customer's first disbursement.
FIRST_LOAN_AGGREGATES = {
    "prior_income": "min_by(total_monthly_income, row_seq)",
    "disbursed_on": "min_by(disbursement_date, row_seq)",
}
# Lead columns used by the account rules, in addition to the derived age.
BORROWER_COLUMNS = ("lead_id", "loan_cycle", "state_name", "coapp_relation")
# The normalised branch name used in prepared leads.
NORMALISED_BRANCH = capitalise("branch_name")
# The last time at which a lead's bureau reports are fresh. They expire 15 days earlier for no-hit.
BUREAU_EXPIRY_DATE = """IF(ccr_date IS NULL OR retail_date IS NULL,
    NULL, least(ccr_date + INTERVAL 30 DAYS, retail_date + INTERVAL 60 DAYS))"""


def is_fresh(run_date: date) -> Sql:
    """Return a predicate for whether both bureau reports are recent enough for the standard policy."""
    mfi_cutoff = midnight_before(run_date, 30)
    retail_cutoff = midnight_before(run_date, 60)
    return f"(ccr_date >= {mfi_cutoff} AND retail_date >= {retail_cutoff})"


def is_fresh_for_no_hit(run_date: date) -> Sql:
    """Return a predicate for whether both bureau reports meet the no-hit policy's stricter cutoffs."""
    mfi_cutoff = midnight_before(run_date, 15)
    retail_cutoff = midnight_before(run_date, 45)
    return f"(ccr_date > {mfi_cutoff} AND retail_date > {retail_cutoff})"


def get_borrower_attributes(
    leads: DataFrame, policy: Policy, run_date: date
) -> DataFrame:
    """Return the lead attributes and policy lookups required by the account rules."""
    age_expr = age_on(run_date, "dob")
    borrowers = leads.selectExpr(*BORROWER_COLUMNS, f"{age_expr} AS age")
    return policy.consult(policy.consult(borrowers, "state_name"), "coapp_relation")


def aggregate_customer_facts(
    loans: DataFrame, lead_lists: DataFrame, **extra_aggregates: Sql
) -> DataFrame:
    """Return one row per customer with first-loan details, ``on_override_list`` and ``extra_aggregates``.

    The flag is true or null. A single aggregation computes everything, so leads join to customers only once.
    """
    override_customers = lead_lists.filter("list_name = 'override'").selectExpr(
        "cust_id", "true AS on_override_list"
    )
    return aggregate(
        union_all(loans, override_customers),
        ["cust_id"],
        has_borrowed="count(row_seq) > 0",
        **FIRST_LOAN_AGGREGATES,
        on_override_list="bool_or(on_override_list)",
        **extra_aggregates,
    )


def combine_with_portfolio(disbursements: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Union the disbursements with a portfolio report, which alone determines the outstanding loans."""
    outstanding = portfolio.selectExpr(
        "cust_id", "loan_product", "true AS in_portfolio"
    )
    return union_all(disbursements.drop("in_portfolio"), outstanding)


def prepare_leads(
    leads: DataFrame,
    loans: DataFrame,
    lead_lists: DataFrame,
    policy: Policy,
    use_declared_income: bool = False,
) -> DataFrame:
    """Add the canonical ``product`` with its terms, ``branch``, ``monthly_income`` and ``listed``.

    Income comes from the customer's first loan, even if null, and defaults to ``NEW_CUSTOMER_INCOME``
    for new customers. With ``use_declared_income``, the lead's declared income is used instead.
    """
    customers = aggregate_customer_facts(
        policy.consult(loans, "loan_product"),
        lead_lists,
        holds_renewal=f"bool_or(in_portfolio AND {is_on_list('renewal', 'loan_product')})",
    )
    income_on_file = f"IF(has_borrowed, prior_income, {NEW_CUSTOMER_INCOME})"
    prepared = derive_columns(
        join_lookup(leads, customers, ["cust_id"]),
        product=f"""CASE
            WHEN loan_cycle = 'CROSS SELL' THEN 'CTL'
            WHEN {is_in("loan_cycle", LATER_CYCLES)} THEN 'IGL 2'
            WHEN loan_cycle = 'MTL' AND holds_renewal THEN 'MTL R'
            ELSE loan_cycle END""",
        branch=NORMALISED_BRANCH,
        monthly_income="declared_income" if use_declared_income else income_on_file,
        listed="on_override_list IS NOT NULL",
    )
    return policy.consult(prepared, "product", "proposed_emi", "overdue_limit")
