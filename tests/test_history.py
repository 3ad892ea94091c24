"""Tests for decision history persistence across runs and days."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditloom.jobs import daily, history, underwriting, workflows
from creditloom.jobs.carry_over import DecisionHistory, with_previous_approvals
from creditloom.queries.statements import StatementRegistry
from creditloom.queries.workflows import carried_over_run
from creditloom.sinks.reports import Report
from creditloom.sources.deliveries import with_delivery
from tests.builders import PULLED_AT, TODAY, YESTERDAY, collect_by_key, build_inputs
from tests.compare import assert_same_rows, run_sql

STATEMENTS = StatementRegistry()
TOMORROW = TODAY + timedelta(1)
REPULLED_AT = datetime(2026, 10, 7, 8)
DECISION_DATES = {"decided_on": date(2026, 10, 1), "scored_cb_date": PULLED_AT}


def read_stored_history(spark, output_dir, run_date=TODAY):
    return Report(spark, output_dir, "history", run_date).table("history")


def test_consolidation_keeps_latest_decision_and_does_not_restore_evicted_leads(
    spark, tmp_path, output_dir
):
    history_rows = [
        {"lead_id": 1, **DECISION_DATES},
        {"lead_id": 3, **DECISION_DATES},
        {"lead_id": 4},
    ]
    repulled = [{"lead_id": 3, "cb_date": REPULLED_AT}]
    inputs = build_inputs(
        spark, tmp_path / "first", decision_history=history_rows, applications=repulled
    )
    first_df = history.consolidate_history(inputs, output_dir, TODAY)
    assert_same_rows(history.consolidate_history(inputs, output_dir, TODAY), first_df)

    new_rows = [
        {"lead_id": 1, "decision": "Overdue&WriteOff", **DECISION_DATES},
        {"lead_id": 2, **DECISION_DATES},
    ]
    inputs = build_inputs(
        spark, tmp_path / "second", decision_history=history_rows + new_rows
    )
    second_df = history.consolidate_history(inputs, output_dir, TOMORROW)
    assert collect_by_key(second_df, "lead_id", "decision") == {
        1: "Overdue&WriteOff",
        2: "Approve",
        4: "Approve",
    }
    assert collect_by_key(second_df, "lead_id", "decided_on")[4] == TODAY
    assert collect_by_key(first_df, "lead_id", "decision") == {
        1: "Approve",
        4: "Approve",
    }


def test_rescored_leads_reach_triage_and_accept_manual_corrections(
    spark, tmp_path, output_dir
):
    tables = {
        "leads": [{"lead_id": lead_id} for lead_id in (1, 2, 3)],
        "applications": [
            {"lead_id": 2, "snapshot_date": YESTERDAY},
            *(
                {
                    "lead_id": lead_id,
                    "cb_date": REPULLED_AT if lead_id == 2 else PULLED_AT,
                }
                for lead_id in (1, 2, 3)
            ),
        ],
    }
    history_rows = [
        {"lead_id": 1, "decision": "FOIR", **DECISION_DATES},
        {"lead_id": 2, "decision": "FOIR", **DECISION_DATES},
    ]
    inputs = build_inputs(
        spark, tmp_path / "first", decision_history=history_rows, **tables
    )
    outcomes_df = history.rescore_queue(inputs, output_dir, TODAY).table("outcomes")
    first_df = read_stored_history(spark, output_dir)
    assert collect_by_key(first_df, "lead_id", "decision", "scored_cb_date") == {
        1: ("FOIR", PULLED_AT),
        2: ("Approve", REPULLED_AT),
        3: ("Approve", PULLED_AT),
    }
    assert [
        lead_id
        for _, lead_id in sorted(collect_by_key(first_df, "row_seq", "lead_id").items())
    ] == [1, 2, 3]
    assert workflows.run_triage(inputs, output_dir, TODAY).manifest()["notes"][
        "actions"
    ] == {"FA": 3}

    assert_same_rows(
        history.rescore_queue(inputs, output_dir, TODAY).table("outcomes"), outcomes_df
    )
    assert_same_rows(read_stored_history(spark, output_dir), first_df)

    corrected_rows = [
        *history_rows,
        {"lead_id": 3, "decision": "Reject- OD", **DECISION_DATES},
    ]
    inputs = build_inputs(
        spark, tmp_path / "second", decision_history=corrected_rows, **tables
    )
    final_df = history.consolidate_history(inputs, output_dir, TODAY)
    assert collect_by_key(final_df, "lead_id", "decision") == {
        1: "FOIR",
        2: "Approve",
        3: "Reject- OD",
    }


def test_decisions_retain_scored_cb_date_across_skipped_days(
    spark, tmp_path, output_dir
):
    scored_on = TODAY - timedelta(3)
    interim_pulled_at = datetime(2026, 10, 5, 8)
    pulls_by_lead = {
        1: {scored_on: PULLED_AT, TODAY: PULLED_AT},
        2: {
            scored_on: PULLED_AT,
            YESTERDAY: interim_pulled_at,
            TODAY: interim_pulled_at,
        },
        3: {scored_on: PULLED_AT, TODAY: REPULLED_AT},
        4: {YESTERDAY: PULLED_AT, TODAY: PULLED_AT},
    }
    applications = [
        {"lead_id": lead_id, "snapshot_date": snapshot_date, "cb_date": pulled_at}
        for lead_id, pulls_by_date in pulls_by_lead.items()
        for snapshot_date, pulled_at in pulls_by_date.items()
    ]
    leads = [{"lead_id": lead_id} for lead_id in pulls_by_lead]
    inputs = build_inputs(
        spark, tmp_path / "input", leads=leads, applications=applications
    )
    underwriting.run_underwriting(inputs, output_dir, scored_on)
    for _ in range(2):
        history_df = history.consolidate_history(inputs, output_dir, TODAY)
        assert collect_by_key(history_df, "lead_id", "scored_cb_date") == {
            1: PULLED_AT,
            4: PULLED_AT,
        }


def test_failed_triage_publishes_no_approvals(spark, tmp_path, output_dir, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    inputs = build_inputs(
        spark, tmp_path / "input", applications=[{}], decision_history=[DECISION_DATES]
    )
    monkeypatch.setattr(workflows, "label_counts", raise_interrupted)
    with pytest.raises(InterruptedError):
        workflows.run_triage(inputs, output_dir, TODAY)
    assert not list(Path(output_dir).rglob("_manifest.json"))
    assert with_previous_approvals(inputs, output_dir, TOMORROW)["lead_lists"].isEmpty()


def test_second_day_applies_overnight_corrections_and_is_idempotent(
    spark, tmp_path, output_dir
):
    history_rows = [{"lead_id": 1, **DECISION_DATES}]
    inputs = build_inputs(
        spark,
        tmp_path / "input",
        leads=[{"lead_id": lead_id} for lead_id in (1, 2, 3)],
        applications=[{"lead_id": lead_id} for lead_id in (1, 2, 3)],
        decision_history=history_rows,
        demographics=[{"lead_id": 3}],
        next_leads=[{"lead_id": 3, "credit_score": 400}],
        next_applications=[
            {"lead_id": 1},
            {"lead_id": 2},
            {"lead_id": 3, "cb_date": REPULLED_AT},
        ],
    )
    daily.run_day(inputs, output_dir, TODAY)
    corrected_rows = [
        *history_rows,
        {"lead_id": 2, "decision": "Reject- OD", **DECISION_DATES},
    ]
    corrected_inputs = build_inputs(
        spark, tmp_path / "corrected", decision_history=corrected_rows
    )
    merged_df = DecisionHistory(corrected_inputs, output_dir, TOMORROW).merged
    assert collect_by_key(merged_df, "lead_id", "decision") == {
        1: "Approve",
        2: "Reject- OD",
        3: "Approve",
    }

    history_dfs = []
    for _ in range(2):
        daily.run_day(
            with_delivery(inputs, TOMORROW), output_dir, TOMORROW, resume=False
        )
        history_dfs.append(read_stored_history(spark, output_dir, TOMORROW))
        summary_df = daily.build_lead_summary(spark, output_dir, TOMORROW)
        assert collect_by_key(
            summary_df, "lead_id", "history_status", "action", "outcome", "decision"
        ) == {
            1: ("kept", "AA", None, "Approve"),
            2: ("kept", "FA", None, "Approve"),
            3: ("evicted", "Model Run", "CAMS Not Filled", "Poor Credit Score"),
        }
    assert_same_rows(*history_dfs)
    assert collect_by_key(
        read_stored_history(spark, output_dir), "lead_id", "decided_on"
    ) == {1: DECISION_DATES["decided_on"]}


def test_second_day_matches_reference_sql_on_carried_over_tables(
    spark, edge_dir, tmp_path
):
    def build_subquery(name):
        return f"({STATEMENTS[name]})"

    def build_next_day_subquery(name):
        shifted_sql = re.sub(
            r"202[56]-\d\d-\d\d",
            lambda match: str(date.fromisoformat(match[0]) + timedelta(1)),
            STATEMENTS[name],
        )
        return f"({shifted_sql})"

    is_delivered = "lead_id IN (SELECT lead_id FROM next_leads)"
    second_day_sql = {
        "leads": f"FROM leads WHERE NOT {is_delivered} UNION ALL FROM next_leads",
        "tradelines": f"""
            SELECT * EXCLUDE (late) REPLACE (row_number() OVER (ORDER BY late, row_seq) AS row_seq)
            FROM (SELECT *, false AS late FROM tradelines WHERE NOT {is_delivered}
                UNION ALL SELECT *, true FROM next_tradelines WHERE {is_delivered})""",
        "applications": f"""
            SELECT * REPLACE (row_number() OVER (ORDER BY snapshot_date, row_seq) AS row_seq)
            FROM (FROM applications
                UNION ALL BY NAME SELECT *, DATE '{TOMORROW}' AS snapshot_date FROM next_applications)""",
        "decision_history": f"""
            SELECT row_number() OVER (ORDER BY decided_on NULLS LAST) AS row_seq, * FROM (
                SELECT * EXCLUDE (fresh_cb_date, same_pull, cams_date, stage)
                FROM {build_subquery("consolidate_history")}
                UNION ALL BY NAME SELECT lead_id, decision FROM {build_subquery("underwrite")})""",
        "lead_lists": f"""
            FROM lead_lists WHERE list_name <> 'approved' UNION ALL BY NAME
            SELECT 'approved' AS list_name, lead_id FROM {build_subquery("triage_queues")}
            WHERE queue_name = 'approvals'""",
        "policy_sheet": f"""
            FROM policy_sheet UNION ALL BY NAME
            SELECT 1000 + row_number() OVER () AS row_seq, 'supplement' AS sheet, branch_key AS branch,
                product_key AS product, good_limit, bad_limit
            FROM {build_subquery("limit_upsert")}""",
    }
    for name in (*second_day_sql, "disbursements", "demographics", "policy_lists"):
        pq.write_table(
            run_sql(second_day_sql.get(name, f"FROM {name}"), edge_dir),
            tmp_path / f"{name}.parquet",
        )

    expected_sql = f"""
        SELECT lead_id, coalesce(kept, on_file, 'none') AS history_status, stored_decision, decided_on,
            scored_cb_date, action, outcome, decision, total_installment, modelled_income
        FROM (SELECT DISTINCT lead_id, 'evicted' AS on_file FROM decision_history)
        FULL JOIN (
            SELECT lead_id, 'kept' AS kept, decision AS stored_decision, decided_on, scored_cb_date
            FROM {build_next_day_subquery("consolidate_history")}) USING (lead_id)
        FULL JOIN (SELECT lead_id, arg_max(action, row_seq) AS action FROM {build_next_day_subquery("triage")} GROUP BY 1)
            USING (lead_id)
        FULL JOIN {build_next_day_subquery("underwrite")} USING (lead_id)
        LEFT JOIN (
            SELECT lead_id, arg_max(outcome, row_seq) AS outcome FROM {build_next_day_subquery("final_approvals")}
            GROUP BY 1) USING (lead_id)"""
    assert_same_rows(
        carried_over_run(spark, edge_dir), run_sql(expected_sql, str(tmp_path))
    )
