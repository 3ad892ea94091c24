"""Tests for account and lead scoring, with expected values calculated by hand from the written policies."""

from datetime import date, datetime

import pytest

from creditloom.plans.no_hit import NoHitScoring
from creditloom.plans.standard import StandardScoring
from tests.builders import TODAY, collect_by_key, build_inputs

RETAIL = {"cb_type": "CCR- RETAIL"}
GROUP_LOAN = {
    "loan_category": "SHG Group",
    "sanction_amount": 300_000,
    "installment_amount": 0,
}
REASSESSED = "Approve After Income Reassessment"

# Each case holds overrides to the default account (24 monthly instalments of 2,500, with 30,000 of 50,000
# outstanding), then the expected (adjusted EMI, remark) under the standard and no-hit policies.
ACCOUNT_CASES = {
    "plain": ({}, (2_500, "-"), (1_497.72, "-")),
    "weekly": (
        {"term_frequency": "Weekly", "installment_amount": 600},
        (2_400, "-"),
        (2_400, "-"),
    ),
    "no instalment": (
        {"installment_amount": 0, "no_of_installments": 0},
        (3_045.55, "Calculated EMI"),
        (1_401.96, "Calculated EMI"),
    ),
    "group loan": (GROUP_LOAN, (1_914.17, "SHG not considered"), (1_497.72, "-")),
    "run off": ({"current_balance": 2_500}, (0, "Account closed"), (124.81, "-")),
    "our own": (
        {"current_balance": 2_500, "institution": "Home Finance"},
        (2_500, "-"),
        (2_500, "-"),
    ),
    "closed": (
        {"date_closed": date(2026, 1, 1)},
        (0, "Closed Account"),
        (0, "Closed Account"),
    ),
    "closed before opened": (
        {"date_closed": date(2020, 1, 1)},
        (0, "Closed acc/incorrect data"),
        (0, "Closed Account/Incorrect"),
    ),
    "stale": (
        {"date_reported": date(2022, 9, 29)},
        (0, "Old Reported"),
        (0, "Old Reported"),
    ),
    "old": ({"date_opened": date(2021, 12, 31)}, (0, "Old Loan"), (0, "Old Loan")),
    "credit card": (
        RETAIL | {"institution": "Credit Card"},
        (1_500, "Calculated EMI"),
        (600, "-"),
    ),
    "personal loan": (
        RETAIL | {"institution": "Personal Loan", "installment_amount": 4_000},
        (2_750, "Calculated EMI"),
        (500, "-"),
    ),
    "over-reported": (
        {"institution": "Loud Finance", "installment_amount": 12_000},
        (1_200, "-"),
        (1_497.72, "-"),
    ),
}


@pytest.fixture(scope="module")
def scored_accounts(spark, tmp_path_factory):
    inputs = build_inputs(
        spark,
        tmp_path_factory.mktemp("accounts"),
        leads=[{"lead_id": lead_id} for lead_id in range(len(ACCOUNT_CASES))],
        tradelines=[
            {"lead_id": lead_id} | case[0]
            for lead_id, case in enumerate(ACCOUNT_CASES.values())
        ],
    )
    columns = ("lead_id", "round(adjusted_emi, 2)", "final_remark")
    return [
        collect_by_key(cls(inputs, TODAY).accounts, *columns)
        for cls in (StandardScoring, NoHitScoring)
    ]


@pytest.mark.parametrize(("lead", "case"), list(enumerate(ACCOUNT_CASES)))
def test_account_emi_and_remark(scored_accounts, lead, case):
    assert (
        tuple(results[lead] for results in scored_accounts) == ACCOUNT_CASES[case][1:]
    )


def build_loans(*instalments, **overrides):
    return [
        {"institution": f"Lender {n}", "installment_amount": instalment} | overrides
        for n, instalment in enumerate(instalments)
    ]


# Each case holds a lead's accounts and declared income, then the expected (first label, required income,
# modelled income, final decision, reasons) under the standard policy.
LEAD_CASES = {
    "affordable": (
        build_loans(5_000),
        25_000,
        ("Approve", 16_700, 25_000, "Approve", ""),
    ),
    "reassessed": (
        build_loans(9_000),
        20_000,
        (REASSESSED, 25_000, 25_000, REASSESSED, ""),
    ),
    "tie at 31,250": (
        build_loans(12_000),
        25_000,
        ("FOIR", 31_200, 31_200, "FOIR", "FOIR"),
    ),
    "0.504 passes": (
        build_loans(12_120),
        30_000,
        ("Approve", 31_500, 31_500, "Approve", ""),
    ),
    "0.505 fails": (
        build_loans(12_150),
        30_000,
        ("FOIR", 31_600, 31_600, REASSESSED, "FOIR"),
    ),
    "three lenders": (
        build_loans(1_000, 2_000, 2_000),
        25_000,
        ("Approve", 16_700, 25_000, "More than 2 Lenders", "More than 2 Lenders"),
    ),
    "repeated account": (
        build_loans(5_000) * 3,
        25_000,
        ("Approve", 16_700, 25_000, "Approve", ""),
    ),
    "overridden": (
        build_loans(5_000, past_due_amount=3_001),
        25_000,
        ("Overdue&WriteOff", 16_700, 25_000, "Approve- OD", "Overdue&WriteOff"),
    ),
    "earns too much": (
        build_loans(5_000),
        80_000,
        ("Approve", 16_700, 80_000, "FOIR", ""),
    ),
    "no accounts": ([], 25_000, ("Approve", 0, 25_000, "Approve", "")),
    "no income": (build_loans(5_000), None, ("Approve", 16_700, 16_700, "Approve", "")),
}


@pytest.fixture(scope="module")
def decided_leads(spark, tmp_path_factory):
    cases = dict(enumerate(LEAD_CASES.values()))
    inputs = build_inputs(
        spark,
        tmp_path_factory.mktemp("leads"),
        leads=[{"lead_id": lead_id, "cust_id": lead_id} for lead_id in cases],
        tradelines=[
            {"lead_id": lead_id} | loan
            for lead_id, case in cases.items()
            for loan in case[0]
        ],
        disbursements=[
            {"cust_id": cust_id, "total_monthly_income": case[1]}
            for cust_id, case in cases.items()
        ],
        lead_lists=[
            {"list_name": "override", "cust_id": list(LEAD_CASES).index("overridden")}
        ]
        * 2,
    )
    columns = (
        "first_label",
        "required_income",
        "modelled_income",
        "decision",
        "reasons",
    )
    return collect_by_key(StandardScoring(inputs, TODAY).decisions, "lead_id", *columns)


@pytest.mark.parametrize(("lead", "case"), list(enumerate(LEAD_CASES)))
def test_lead_decision(decided_leads, lead, case):
    assert decided_leads[lead] == LEAD_CASES[case][2]


def test_lead_freshness_is_relative_to_run_date(spark, tmp_path):
    pull_times = {1: datetime(2026, 9, 7), 2: datetime(2026, 9, 6, 23, 59, 59), 3: None}
    leads = [
        {"lead_id": lead_id, "ccr_date": pulled_at}
        for lead_id, pulled_at in pull_times.items()
    ]
    inputs = build_inputs(spark, tmp_path, leads=leads)
    for run_date, fresh_ids in {
        date(2026, 10, 6): {1, 2},
        TODAY: {1},
        date(2026, 10, 8): set(),
    }.items():
        assert {
            row.lead_id for row in StandardScoring(inputs, run_date).leads.collect()
        } == fresh_ids
