"""Test that scoring decisions propagate to payout, triage and the decision history."""

import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditloom import cli
from creditloom.jobs import history, underwriting
from creditloom.jobs.handover import Handover
from creditloom.jobs.workbook_cycle import SUBFOLDER, run_workbook_cycle
from creditloom.jobs.workbook_scoring import APPLICATION_HEADERS
from creditloom.queries import workflows
from creditloom.queries.statements import StatementRegistry
from creditloom.sinks.reports import Report
from creditloom.sources.inputs import Inputs
from tests.builders import TODAY, YESTERDAY, collect_by_key, build_inputs, write_table
from tests.compare import assert_same_rows, run_sql
from tests.test_intake import reference_cells
from tests.test_workbook_scoring import reference_sheet

STATEMENTS = StatementRegistry()
TOMORROW = TODAY + timedelta(1)
LATEST_OUTCOMES_SQL = f"""(
    SELECT lead_id, arg_max(outcome, row_seq) AS outcome FROM ({STATEMENTS["final_approvals"]}) GROUP BY 1)"""


def reference_sheet_rows(
    data_dir: str, folder: str, sheet: int, headers: dict[str, str]
) -> list[dict]:
    """Return the given sheet's rows from each workbook in a folder, ordered by file path and row number."""
    files = (
        pq.read_table(f"{data_dir}/export_files.parquet")
        .sort_by("file_path")
        .to_pylist()
    )
    return [
        row | {"file_path": file["file_path"], "row_no": row_no}
        for file in files
        if file["file_path"].startswith(folder)
        for row_no, row in (
            reference_sheet(reference_cells(file["file_bytes"]), sheet, headers) or {}
        ).items()
    ]


def read_delivered_applications(data_dir: str) -> list[dict]:
    rows = reference_sheet_rows(data_dir, "applications/", 1, APPLICATION_HEADERS)
    return [
        row | {"row_seq": 10**12 + seq}
        for seq, row in enumerate(rows)
        if row["lead_id"] is not None
    ]


def build_history_sql(*reports: Report) -> str:
    """Build SQL selecting the reports' decisions as history rows, sequenced by report after all input rows."""
    selects = (
        f"""SELECT {report_seq} * 10000000000 + row_number() OVER () AS row_seq, lead_id, decision,
            modelled_income AS new_monthly_income FROM '{report.version.folder[5:]}/decisions/*.parquet'"""
        for report_seq, report in enumerate(reports, start=1)
    )
    return " UNION ALL BY NAME ".join(["FROM decision_history WHERE false", *selects])


def write_derived_tables(data_dir: str, folder: Path, **statements: str) -> str:
    folder.mkdir()
    passthrough_tables = (
        "applications",
        "disbursements",
        "demographics",
        "lead_lists",
        "policy_lists",
    )
    for name, statement in (
        {name: f"FROM {name}" for name in passthrough_tables} | statements
    ).items():
        pq.write_table(run_sql(statement, data_dir), folder / f"{name}.parquet")
    return str(folder)


def test_handover_from_three_scoring_jobs_matches_reference_sql(
    spark, larger_sample_dir, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(workflows, "scratch_folder", lambda _: output_dir)
    actual_df = workflows.scoring_handover(spark, larger_sample_dir)
    report_names = (
        "standard_declared_scoring",
        "standard_scoring",
        "standard_workbook_scoring",
    )
    reports = [Report(spark, output_dir, name, TODAY) for name in report_names]
    report_options = [report.manifest()["notes"]["options"] for report in reports]
    assert [options["use_declared_income"] for options in report_options] == [
        True,
        False,
        False,
    ]
    standalone_decisions = run_sql(STATEMENTS["underwrite"], larger_sample_dir)
    assert_same_rows(
        reports[1].table("decisions").select(standalone_decisions.column_names),
        standalone_decisions,
    )
    assert_same_rows(
        reports[1].table("metrics"),
        run_sql(STATEMENTS["run_metrics"], larger_sample_dir),
    )

    write_table(
        tmp_path / "delivered.parquet",
        "applications",
        read_delivered_applications(larger_sample_dir),
    )
    first_day_dir = write_derived_tables(
        larger_sample_dir,
        tmp_path / "first",
        decision_history=build_history_sql(*reports),
    )
    pq.write_table(
        run_sql(LATEST_OUTCOMES_SQL, first_day_dir), tmp_path / "outcomes.parquet"
    )
    second_day_dir = write_derived_tables(
        larger_sample_dir,
        tmp_path / "second",
        decision_history=f"""{build_history_sql(*reports)} UNION ALL BY NAME
            SELECT 0 AS row_seq, * EXCLUDE (fresh_cb_date, same_pull, cams_date, stage)
            FROM ({STATEMENTS["consolidate_history"]})""",
        applications=f"""FROM applications UNION ALL FROM '{tmp_path}/delivered.parquet'
            UNION ALL BY NAME SELECT *, DATE '{TOMORROW}' AS snapshot_date FROM next_applications""",
    )
    next_day_history_sql = re.sub(
        r"2026-\d\d-\d\d",
        lambda match: str(date.fromisoformat(match[0]) + timedelta(1)),
        STATEMENTS["consolidate_history"],
    )
    origins = [
        "consolidate_history",
        "declared_income_decisions",
        "underwrite",
        "bureau_workbook_scoring",
    ]
    expected_sql = f"""
        SELECT lead_id, {origins}[row_seq // 10000000000 + 1] AS origin, h.decision,
            h.new_monthly_income AS modelled_income, replaced_decision, c.lead_id IS NOT NULL AS kept,
            c.decided_on, c.scored_cb_date, outcome
        FROM (
            SELECT *, lag(IF(row_seq > 0, decision, NULL)) OVER by_turn AS replaced_decision
            FROM decision_history WINDOW by_turn AS (PARTITION BY lead_id ORDER BY row_seq)
            QUALIFY lead(row_seq) OVER by_turn IS NULL) h
        LEFT JOIN ({next_day_history_sql}) c USING (lead_id)
        LEFT JOIN '{tmp_path}/outcomes.parquet' USING (lead_id)"""
    assert_same_rows(actual_df, run_sql(expected_sql, second_day_dir))
    assert not actual_df.filter("replaced_decision <> decision AND NOT kept").isEmpty()


def test_workbook_cycle_matches_reference_sql_and_is_idempotent(
    spark, larger_sample_dir, tmp_path, output_dir
):
    inputs = Inputs(spark, larger_sample_dir)
    actual_df = run_workbook_cycle(inputs, output_dir, TODAY).table("applications")
    scored_sql = build_history_sql(
        Report(spark, output_dir, "standard_workbook_scoring", TODAY)
    )

    applications = read_delivered_applications(larger_sample_dir)
    previous_snapshot = [
        row | {"snapshot_date": YESTERDAY, "row_seq": row["row_seq"] - 10**9}
        for row in applications
    ]
    overrides = reference_sheet_rows(
        larger_sample_dir, "override/", 3, {"cust_id": "CUST ID"}
    )
    overrides_path = tmp_path / "listed.parquet"
    write_table(
        tmp_path / "both_days.parquet", "applications", applications + previous_snapshot
    )
    write_table(
        overrides_path,
        "lead_lists",
        [row | {"list_name": "override"} for row in overrides],
    )
    sql_by_table = {
        "applications": f"FROM '{tmp_path}/both_days.parquet'",
        "lead_lists": f"FROM lead_lists WHERE list_name <> 'override' UNION ALL FROM '{overrides_path}'",
    }
    payout_dir = write_derived_tables(
        larger_sample_dir,
        tmp_path / "payout",
        decision_history=scored_sql,
        **sql_by_table,
    )
    outcomes_sql = f"""SELECT lead_id, coalesce(outcome, 'No identity record') AS outcome
        FROM decision_history LEFT JOIN {LATEST_OUTCOMES_SQL} USING (lead_id)
        WHERE decision IN (SELECT entry FROM policy_lists WHERE list_name = 'approvable')"""
    pq.write_table(run_sql(outcomes_sql, payout_dir), tmp_path / "outcomes.parquet")
    sql_by_table["decision_history"] = (
        f"FROM decision_history UNION ALL BY NAME {scored_sql}"
    )
    source_locations = ", ".join(
        str((row["row_seq"], row["file_path"], row["row_no"])) for row in applications
    )
    expected_sql = f"""
        SELECT file_path, row_no, a.lead_id, decision, decided_on, scored_cb_date, bureau_comment, action,
            modelled_income, outcome
        FROM (VALUES {source_locations}) AS places(row_seq, file_path, row_no)
        JOIN applications a USING (row_seq)
        LEFT JOIN ({STATEMENTS["consolidate_history"]}) USING (lead_id)
        LEFT JOIN '{tmp_path}/outcomes.parquet' USING (lead_id)
        LEFT JOIN ({STATEMENTS["triage"]}) USING (row_seq)"""
    reference_dir = write_derived_tables(
        larger_sample_dir, tmp_path / "all", **sql_by_table
    )
    assert_same_rows(actual_df, run_sql(expected_sql, reference_dir))

    def read_published_tables() -> dict:
        cycle_reports = (
            f"{SUBFOLDER}/{name}"
            for name in ("triage", "final_approvals", "applications")
        )
        return {
            (report, name): df.toArrow()
            for report in ("history", *cycle_reports)
            for name, df in Report(spark, output_dir, report, TODAY).tables().items()
        }

    first_run_tables = read_published_tables()
    path_args = [f"--input={larger_sample_dir}", f"--output={output_dir}"]
    assert cli.main(["daily-from-workbooks", f"--run-date={TODAY}", *path_args]) == 0
    for key, table in read_published_tables().items():
        assert_same_rows(table, first_run_tables[key])

    decisions = run_sql(
        f"SELECT lead_id, decision FROM ({scored_sql})", larger_sample_dir
    ).to_pydict()
    retained_lead_ids = first_run_tables["history", "history"]["lead_id"].to_pylist()
    assert {row.lead_id for row in inputs["decision_history"].collect()} < set(
        retained_lead_ids
    )
    next_day_decisions = collect_by_key(
        history.consolidate_history(inputs, output_dir, TOMORROW), "lead_id", "decision"
    )
    assert [
        next_day_decisions[lead_id] for lead_id in decisions["lead_id"]
    ] == decisions["decision"]


def test_handover_excludes_interrupted_and_trial_runs(
    spark, tmp_path, output_dir, monkeypatch
):
    original_take_turn = Handover.take_turn

    def take_turn_then_fail(*args):
        original_take_turn(*args)
        raise InterruptedError

    eligible_inputs = build_inputs(spark, tmp_path / "sound", leads=[{}])
    low_score_inputs = build_inputs(
        spark, tmp_path / "poor", leads=[{"credit_score": 400}, {"lead_id": 2}]
    )
    underwriting.run_underwriting(eligible_inputs, output_dir, YESTERDAY)
    underwriting.run_underwriting(
        low_score_inputs, output_dir, YESTERDAY, hand_over=False
    )
    underwriting.run_no_hit_underwriting(low_score_inputs, output_dir, YESTERDAY)
    monkeypatch.setattr(Handover, "take_turn", take_turn_then_fail)
    with pytest.raises(InterruptedError):
        underwriting.run_underwriting(low_score_inputs, output_dir, TODAY)
    history_df = history.consolidate_history(eligible_inputs, output_dir, TOMORROW)
    assert collect_by_key(history_df, "lead_id", "decision") == {1: "Approve"}
