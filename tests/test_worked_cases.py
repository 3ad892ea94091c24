"""Test the business rules around scoring against hand-calculated expected values."""

import pytest

from creditloom.operators import appraisal, no_hit_decisions
from creditloom.plans.standard import StandardScoring
from creditloom.plans.workflows import (
    PayoutPipeline,
    TriagePipeline,
    build_near_matched_lines,
)
from tests.builders import PULLED_AT, TODAY, YESTERDAY, collect_by_key, build_inputs

A = "Approve"
R = "Approve After Income Reassessment"
O = "Approve- OD"
IO = "Approve After IC- OD"
IM = "Approve After IC- MT"
TOLERATED = "Overdue&WriteOff - Approve"
# Input: label, first income, declared income, required income, product.
# Expected: the new income for each triggered step, and the final label.
LADDER_CASES = [
    (("FOIR", 30_000, 20_000, 24_000, "IGL 1"), {1: 24_000}, R),
    (("FOIR", 30_000, 20_000, 25_100, "IGL 1"), {}, "FOIR"),
    (("FOIR", 30_000, 20_000, 9_000, "IGL 1"), {1: 9_000, 3: 13_000}, R),
    ((IM, 90_000, 20_000, 74_500, "IGL 1"), {2: 74_500}, IM),
    ((A, 12_999, 12_999, 5_000, "IGL 1"), {3: 13_000}, R),
    ((A, 13_000, 13_000, 5_000, "IGL 1"), {}, A),
    ((O, 23_500, 23_500, 5_000, "IGL 1"), {4: 24_500}, IO),
    ((A, 24_501, 24_501, 5_000, "IGL 1"), {5: 25_000}, R),
    ((A, 25_000, 25_000, 5_000, "IGL 1"), {}, A),
    ((O, 25_001, 25_001, 5_000, "IGL 1"), {6: 26_000}, IO),
    ((A, 25_999, 25_999, 5_000, "IGL 1"), {6: 26_000, 9: 27_000}, R),
    ((A, 74_000, 74_000, 5_000, "IGL 1"), {7: 75_000}, R),
    ((IM, 8_000, 8_000, 5_000, "IGL 1"), {8: 13_000}, IM),
    (("FOIR", 30_000, 24_000, 15_000, "IGL 2"), {1: 15_000, 4: 16_000, 10: 24_000}, R),
    (("FOIR", 30_000, 24_000, 15_000, "IGL 1"), {1: 15_000, 4: 16_000}, R),
    (("High Outstanding", 8_000, 8_000, 5_000, "IGL 1"), {}, "High Outstanding"),
    ((A, None, None, 5_000, "IGL 2"), {}, A),
]
# Input: first label, state, product, obligations, override list flag. Expected: required income, new label.
OVERRIDE_CASES = [
    (("FOIR", "South_MT", "IGL 1", 12_000, False), (31_200, IM)),
    (("High Outstanding", "South_MT", "IGL 1", 33_499, False), (75_000, IM)),
    (
        ("High Outstanding", "South_MT", "IGL 1", 33_500, False),
        (76_000, "High Outstanding"),
    ),
    (("More than 4 Lenders", "South_MT", "IGL 1", 1_800, True), (10_000, O)),
    (("FOIR", "South_MT", "IGL 2", 1_800, True), (10_000, "FOIR")),
    (("FOIR", "South", "IGL 1", 1_800, False), (10_000, "FOIR")),
    ((TOLERATED, "South_MT", "IGL 1", 1_800, True), (10_000, TOLERATED)),
]
ONE_YEAR_AGO = TODAY.replace(year=2025)
# Input: loan cycle, instalment, income, prior income, prior disbursement date, lists containing the lead.
# Expected: action, modelled income.
ACTION_CASES = [
    (("IGL1", 5_000, 20_000, None, None, ""), ("FA", None)),
    (("IGL1", 5_000, 10_000, None, None, "approved"), ("AA", 13_000)),
    (("IGL1", 5_000, 20_050, None, None, "override"), ("FA-OD", 20_000)),
    (("IGL1", 5_000, 20_150, None, None, "override approved"), ("AA-OD", 20_200)),
    (("IGL1", 9_400, 15_000, None, None, ""), ("QA IC-FA", 20_000)),
    (("IGL1", 12_499, 15_000, None, None, "approved"), ("QA IC-AA", 25_000)),
    (("IGL2", 1_000, 15_000, 18_000, YESTERDAY, "override"), ("QA IC-OD", 18_000)),
    (("IGL1", 12_500, 15_000, None, None, ""), ("NQA IC-FA", 26_600)),
    (("IGL2", 14_100, 15_000, 20_000, ONE_YEAR_AGO, "approved"), ("NQA IC-AA", 30_000)),
    (("MTL", 36_499, 15_000, 26_000, YESTERDAY, "override"), ("NQA IC-OD", 75_000)),
    (("MTL", 14_100, 15_000, None, None, ""), ("On hold (MTL NQA)", 30_000)),
    (("IGL2", 14_100, 15_000, 25_000, YESTERDAY, ""), ("On hold (Recent QA)", 30_000)),
    (("IGL1", 36_500, 15_000, None, None, ""), ("Manual Slashing", 77_700)),
    (
        ("MTL", 47_000, 15_000, None, None, "approved override"),
        ("Manual review", 100_000),
    ),
]
# Input: loan type, instalment, income, prior income, prior disbursement date.
# Expected: outcome, modelled income.
OUTCOME_CASES = [
    (("IGL", 5_000, 20_000, 18_000, ONE_YEAR_AGO), ("Approve", 20_000)),
    (("IGL", 5_000, 20_000, None, None), ("QA- IC", None)),
    (("IGL", 12_500, 20_000, None, None), ("QA- IC", 25_000)),
    (("IGL", 14_100, 20_000, 18_000, ONE_YEAR_AGO), ("NQA- IC", 30_000)),
    (("IGL", 14_100, 20_000, 18_000, YESTERDAY), ("On hold (Recent QA)", 30_000)),
    (("Mid Loan", 5_000, 30_000, None, None), ("On hold (MTL NQA)", None)),
    (("MTL", 47_000, 20_000, 24_999, ONE_YEAR_AGO), ("NQA- IC", 75_000)),
    (("MTL", 47_000, 20_000, 25_000, ONE_YEAR_AGO), ("On Hold (High Income)", 100_000)),
    (("IGL", 5_000, 20_000, 80_000, ONE_YEAR_AGO), ("On Hold (High Income)", 80_000)),
    (("IGL", 5_000, 80_000, None, None), ("Approve", None)),
]


def create_cases_df(spark, cases, columns):
    rows = [(case_id, *case[0]) for case_id, case in enumerate(cases)]
    return spark.createDataFrame(rows, f"lead_id long, {columns}").coalesce(1)


def get_expected_results(cases):
    return {case_id: result for case_id, (_, result) in enumerate(cases)}


def build_case_tables(cases):
    """Build an application, a prior approval and a prior loan per case, using the case index as their ID."""
    tables = {"applications": [], "decision_history": [], "disbursements": []}
    for case_id, (
        (cycle, instalment, income, prior_income, disbursement_date, *_),
        _,
    ) in enumerate(cases):
        ids = {"lead_id": case_id, "cust_id": case_id}
        amounts = {
            "revised_installment": str(instalment),
            "household_income": str(income),
        }
        tables["applications"].append(ids | amounts | {"loan_cycle": cycle})
        tables["decision_history"].append(ids | {"scored_cb_date": PULLED_AT})
        tables["disbursements"].append(
            ids
            | {
                "total_monthly_income": prior_income,
                "disbursement_date": disbursement_date,
            }
        )
    return tables


def test_every_income_adjustment_step(spark):
    income_columns = "first_income int, monthly_income int, required_income int"
    columns = f"override_label string, {income_columns}, product string"
    leads_df = create_cases_df(spark, LADDER_CASES, columns).selectExpr(
        "*", "3000 AS total_installment"
    )
    decisions_df = no_hit_decisions.apply_income_rules(leads_df)
    steps = collect_by_key(
        no_hit_decisions.build_decision_trace(decisions_df).filter("step_no > 0"),
        "struct(lead_id, step_no)",
        "income",
    )
    assert steps == {
        (n, step): income
        for n, case in enumerate(LADDER_CASES)
        for step, income in case[1].items()
    }
    assert {step for _, step in steps} == set(range(1, 11))
    assert collect_by_key(decisions_df, "lead_id", "decision") == {
        n: case[2] for n, case in enumerate(LADDER_CASES)
    }


def test_overrides_and_regional_exception(spark, tmp_path):
    columns = "first_label string, state_name string, product string, adjusted_total int, listed boolean"
    leads_df = create_cases_df(spark, OVERRIDE_CASES, columns).selectExpr(
        "*", "1 AS accounts"
    )
    actual_df = no_hit_decisions.apply_overrides(
        leads_df, build_inputs(spark, tmp_path).policy
    )
    assert collect_by_key(
        actual_df, "lead_id", "required_income", "override_label"
    ) == get_expected_results(OVERRIDE_CASES)


def test_every_triage_action(spark, tmp_path):
    tables = build_case_tables(ACTION_CASES)
    lead_lists = [
        {"list_name": name, "lead_id": case_id, "cust_id": case_id}
        for case_id, (case, _) in enumerate(ACTION_CASES)
        for name in case[-1].split()
    ]
    tables["applications"] += [
        {"lead_id": -1, "mfi_credit_score": "NA"},
        {"lead_id": -2},
        {"lead_id": -3},
    ]
    tables["decision_history"] += [
        {"lead_id": -3, "decision": "Rejection- OD", "scored_cb_date": PULLED_AT}
    ]
    actions_df = TriagePipeline(
        build_inputs(spark, tmp_path, lead_lists=lead_lists, **tables), TODAY
    ).actions
    expected_routing = {
        -1: ("CB Issues", None),
        -2: ("Model Run", None),
        -3: ("Rejections", None),
    }
    assert collect_by_key(
        actions_df, "lead_id", "action", "modelled_income"
    ) == expected_routing | get_expected_results(ACTION_CASES)


def test_every_payout_outcome(spark, tmp_path):
    tables = build_case_tables([*OUTCOME_CASES, OUTCOME_CASES[0], OUTCOME_CASES[0]])
    demographics = [
        {
            "lead_id": row["lead_id"],
            "cust_id": row["cust_id"],
            "loan_type": row["loan_cycle"],
            **status,
        }
        for row in tables["applications"]
        for status in ({"account_status": "Closed"}, {})
    ]
    tables["applications"][-2]["cams_date"] = str(YESTERDAY)
    demographics[-1]["account_no"] = "1"
    outcomes_df = PayoutPipeline(
        build_inputs(spark, tmp_path, demographics=demographics, **tables), TODAY
    ).outcomes
    expected = [
        *dict(OUTCOME_CASES).values(),
        ("CAMS Not Filled", None),
        ("KYC/ Bank Issue", None),
    ]
    assert collect_by_key(outcomes_df, "lead_id", "outcome", "modelled_income") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    ("median", "written"),
    [
        pytest.param("40000", "45809.9", id="days"),
        pytest.param("1000001", "1748736000", id="seconds"),
        pytest.param("1000000001", "1748736000000", id="milliseconds"),
        pytest.param("1000000000001", "1748736000000000", id="microseconds"),
        pytest.param("1000000000000001", "1748822399999999999", id="nanoseconds"),
    ],
)
def test_infers_date_unit_from_median(spark, tmp_path, median, written):
    lines = [
        {"date_opened": text} for text in ("1", median, written, "01-06-2025", "soon")
    ]
    keyed_df = appraisal.with_match_keys(
        build_inputs(spark, tmp_path, appraisal_lines=lines)["appraisal_lines"]
    )
    keys = collect_by_key(keyed_df.filter("row_seq <> 2"), "row_seq", "opened_key")
    assert keys == {1: "0", 3: "2025-06-01", 4: "2025-06-01", 5: "0"}


def test_near_matches_report_the_mismatched_field(spark, tmp_path):
    mismatches = {
        "report_id": {"report_id": 9},
        "opened": {"date_opened": "2025-06-02"},
        "reported": {"date_reported": None},
        "sanction": {"sanction_amount": None},
        "balance": {"current_balance": 30_000.6},
        "no_candidate": {"current_balance": 3_000, "sanction_amount": 5_000},
    }
    lines = [{"current_balance": 30_000.5}, *mismatches.values()]
    inputs = build_inputs(
        spark, tmp_path, leads=[{}], tradelines=[{}, {}], appraisal_lines=lines
    )
    near_matches_df = build_near_matched_lines(StandardScoring(inputs, TODAY))
    actual = collect_by_key(near_matches_df, "row_seq", "differs_in", "account_seq")
    assert actual == {
        seq: (name, None if name == "no_candidate" else 1)
        for seq, name in enumerate(mismatches, 2)
    }
