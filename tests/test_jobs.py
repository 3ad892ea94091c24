"""Tests for the jobs' secondary outputs, options and rerun behaviour."""

from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from creditloom import cli
from creditloom.jobs import (
    credit_reports,
    daily,
    history,
    limits,
    underwriting,
    workflows,
)
from creditloom.operators import history as history_operators
from creditloom.operators.reporting import LOAN_DETAIL_COLUMNS
from creditloom.plans.standard import StandardScoring
from creditloom.schemas import InputError
from creditloom.sinks.reports import Report
from creditloom.sinks.tables import VersionedTable
from creditloom.sources.inputs import Inputs
from tests.builders import (
    PULLED_AT,
    TODAY,
    YESTERDAY,
    collect_by_key,
    build_inputs,
    write_table,
    write_tables,
)
from tests.compare import assert_same_rows

REPULLED_AT = datetime(2026, 10, 7, 8)
# Lead 1 passes all checks. Lead 2 exceeds FOIR and has a newer bureau pull. Lead 3 has a stale pull and no DOB.
DAILY_TABLES = {
    "leads": [
        {"lead_id": 1},
        {"lead_id": 2, "branch_name": "Hilltop", "declared_income": 9_000},
        {
            "lead_id": 3,
            "ccr_date": datetime(2026, 1, 1),
            "dob": None,
            "branch_name": None,
        },
    ],
    "tradelines": [{"lead_id": 1}, {"lead_id": 2, "installment_amount": 12_000}],
    "applications": [
        {"lead_id": 1, "snapshot_date": TODAY - timedelta(2)},
        {"lead_id": 1, "snapshot_date": YESTERDAY},
        {"lead_id": 1},
        {"lead_id": 2, "cb_date": REPULLED_AT},
    ],
    "decision_history": [
        {"lead_id": 2, "decided_on": date(2026, 10, 1), "scored_cb_date": PULLED_AT},
        {"lead_id": 1, "decided_on": date(2026, 10, 1), "decision": "FOIR"},
        {"lead_id": 1},
    ],
    "demographics": [{"lead_id": 1}, {"account_status": "Closed"}],
    "appraisal_lines": [
        {"lead_id": 1, "line_source": "MFI"},
        {"lead_id": 2, "current_balance": 3_000},
        {"lead_id": 2},
        {"lead_id": 1},
    ],
}


@pytest.fixture
def inputs(spark, tmp_path):
    return build_inputs(spark, tmp_path / "input", **DAILY_TABLES)


def read_column_in_file_order(df, column):
    files = sorted(urlsplit(uri).path for uri in df.inputFiles())
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def get_hidden_tables(report):
    return {
        name for name, entry in report.manifest()["tables"].items() if entry["hidden"]
    }


def test_underwriting_with_stale_pulls_and_without_reassessment(inputs, output_dir):
    report = underwriting.run_underwriting(
        inputs, output_dir, TODAY, include_stale=True, reassess=False
    )
    tables = report.tables()
    assert {"obligations", "loanwise", "validation"} < set(tables)
    assert collect_by_key(
        tables["decisions"], "lead_id", "decision", "modelled_income", "declared_income"
    ) == {
        1: ("Approve", 25_000, None),
        2: ("FOIR", 30_610, 9_000),
        3: ("High Outstanding", 25_000, None),
    }
    details = collect_by_key(tables["loanwise"], "lead_id", *LOAN_DETAIL_COLUMNS)
    assert details[1] == ("Husband", "Monthly", "Current", "Individual")
    assert collect_by_key(tables["unresolved_limits"], "lead_id", "tier") == {3: "good"}
    metrics = collect_by_key(tables["metrics"], "metric", "n")
    assert (
        metrics["leads_expired"],
        metrics["obligation_rows"],
        metrics["decision=FOIR"],
    ) == (0, 2, 1)


def test_no_hit_underwriting_options(inputs, output_dir):
    report = underwriting.run_no_hit_underwriting(
        inputs, output_dir, TODAY, reassess=False
    )
    assert [row.lead_id for row in report.table("leads_without_age").collect()] == [3]
    assert collect_by_key(
        report.table("unresolved_pairs"), "branch_key", "n_leads"
    ) == {None: 1}
    assert collect_by_key(
        report.table("decisions"), "lead_id", "required_income"
    ) == dict.fromkeys([1, 2, 3])

    underwriting.run_no_hit_underwriting(inputs, output_dir, TODAY, include_stale=False)
    assert collect_by_key(report.table("decisions"), "lead_id", "required_income") == {
        1: 9_400,
        2: 9_400,
    }


def test_derived_limit_is_stored_once_and_not_overwritten(
    spark, inputs, tmp_path, output_dir
):
    derived_df = limits.upsert_limits(inputs, output_dir, TODAY)
    assert collect_by_key(derived_df, "branch_key", "good_limit") == {
        "HILLTOP": 200_000
    }

    updated_inputs = build_inputs(
        spark,
        tmp_path / "moved",
        leads=[{"branch_name": "Hilltop", "state_name": "West"}],
    )
    assert limits.upsert_limits(updated_inputs, output_dir, TODAY).isEmpty()
    scoring = limits.with_limits_recalled(
        StandardScoring(updated_inputs, TODAY), output_dir
    )
    assert collect_by_key(scoring.applicants, "lead_id", "exposure_limit") == {
        1: 200_000
    }
    stored_df = limits.get_limit_table(scoring, output_dir).read()
    assert collect_by_key(stored_df, "branch_key", "sheet") == {
        "RIVERSIDE": "master",
        "HILLTOP": "derived",
    }


def test_validation_report_falls_back_to_initial_decisions(inputs, output_dir):
    report = credit_reports.publish_validation_report(
        inputs, output_dir, TODAY, reassess=False
    )
    assert set(report.tables()) - get_hidden_tables(report) == {
        "validation",
        "obligations",
    }
    assert len(get_hidden_tables(report)) == 5
    validation_rows = collect_by_key(
        report.table("validation"), "serial_no", "final_decision", "failed_checks"
    )
    assert validation_rows == {1: ("Approve", "None"), 2: ("FOIR", "FOIR")}


def test_obligation_report_is_written_in_serial_order(
    spark, larger_sample_dir, output_dir
):
    report = credit_reports.publish_obligation_report(
        Inputs(spark, larger_sample_dir), output_dir, TODAY
    )
    serial_numbers = read_column_in_file_order(report.table("obligations"), "serial_no")
    assert len(report.table("obligations").inputFiles()) > 1
    assert serial_numbers == list(range(1, len(serial_numbers) + 1))
    assert get_hidden_tables(report) == {"by_institution", "by_remark"}


def test_traces_filter_by_lead_id(inputs, output_dir):
    trace = credit_reports.publish_decision_trace(
        inputs, output_dir, TODAY, lead_ids=[2]
    )
    changed_by_step = collect_by_key(trace.table("trace"), "step_no", "changed")
    assert changed_by_step == {1: False, 2: False, 3: True, 4: True, 5: False}
    trace = credit_reports.publish_no_hit_trace(inputs, output_dir, TODAY, lead_ids=[3])
    assert collect_by_key(trace.table("trace"), "lead_id", "decision") == {
        3: "High Outstanding"
    }


def test_history_columns_are_aligned_by_name(spark):
    stored_df = spark.sql(
        "SELECT 1 AS row_seq, 7 AS lead_id, 'FOIR' AS decision, 'IGL 1' AS product"
    )
    updates_df = spark.sql(
        "SELECT 'Approve' AS decision, 7 AS lead_id, 'x' AS decision, 2 AS row_seq"
    )
    merged_df = history_operators.upsert_decisions(stored_df, updates_df)
    assert collect_by_key(merged_df, "lead_id", "decision", "product") == {
        7: ("Approve", None)
    }


def test_interrupted_replay_resumes_after_last_completed_day(
    spark, inputs, tmp_path, monkeypatch
):
    replay_day = history_operators.replay_day
    attempted_days = []

    def fail_on_second_call(*args):
        attempted_days.append(args[-1])
        if len(attempted_days) == 2:
            raise InterruptedError
        return replay_day(*args)

    expected_df = history.replay_history(inputs, str(tmp_path / "clean"), TODAY)
    monkeypatch.setattr(history_operators, "replay_day", fail_on_second_call)
    with pytest.raises(InterruptedError):
        history.replay_history(inputs, str(tmp_path), TODAY)
    assert_same_rows(history.replay_history(inputs, str(tmp_path), TODAY), expected_df)
    assert attempted_days == [YESTERDAY, TODAY, TODAY]
    assert (
        len(
            VersionedTable(
                spark, str(tmp_path / "replayed_history")
            ).versions.published()
        )
        == 2
    )


def test_triage_without_lead_lists(spark, inputs, tmp_path, output_dir):
    required_tables = (
        "applications",
        "decision_history",
        "disbursements",
        "policy_lists",
    )
    minimal_inputs = Inputs(
        spark, str(tmp_path), **{name: inputs[name] for name in required_tables}
    )
    report = workflows.run_triage(minimal_inputs, output_dir, TODAY)
    assert report.manifest()["notes"] == {"actions": {"FA": 1, "Model Run": 1}}
    assert get_hidden_tables(report) == {"complete", "approved_list"}
    assert report.table("rejections").isEmpty()
    approved_df = report.table("approved_list")
    assert collect_by_key(approved_df, "lead_id", "list_name", "cb_date") == {
        1: ("approved", PULLED_AT)
    }


@pytest.mark.parametrize(
    ("keep_unmatched", "lines", "held_back"),
    [(False, [4, 1], 1), (True, [4, 1, 2, 3], 0)],
)
def test_appraisal_sync(inputs, output_dir, keep_unmatched, lines, held_back):
    report = workflows.sync_appraisals(inputs, output_dir, TODAY, keep_unmatched)
    assert read_column_in_file_order(report.table("lines"), "row_seq") == lines
    assert read_column_in_file_order(report.table("quarantine"), "row_seq") == [2]
    assert report.manifest()["notes"]["leads"] == {
        "kept": 2 - held_back,
        "held_back": held_back,
    }


def test_income_scenario_without_decisions(spark, tmp_path, output_dir):
    template = [
        {"lead_id": 1, "family_monthly_income": 20_000.9, "cust_rental": 500},
        {"lead_id": 2},
    ]
    write_table(tmp_path / "income_template.parquet", "income_template", template)
    report = workflows.publish_income_scenario(
        Inputs(spark, str(tmp_path)), output_dir, TODAY
    )
    columns = (
        "declared_income",
        "modelled_total",
        "modelled_family_total",
        "synthetic",
    )
    assert collect_by_key(report.table("synthetic_income"), "lead_id", *columns) == {
        1: (20_000.9, 20_000, 20_500, True),
        2: (None, 0, 0, True),
    }


def test_daily_run_with_invalid_input_writes_nothing(inputs, output_dir):
    with pytest.raises(InputError):
        daily.run_day(inputs.replacing(demographics=inputs["leads"]), output_dir, TODAY)
    assert not Path(output_dir).exists()


def test_interrupted_daily_run_resumes(spark, inputs, output_dir, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "publish_queues", raise_interrupted)
        daily.run_day(inputs, output_dir, TODAY)
    assert not Report(spark, output_dir, "manifest", TODAY).is_published()

    manifest_df = daily.run_day(inputs, output_dir, TODAY).table("manifest")
    row_counts = collect_by_key(manifest_df, "report || '/' || table_name", "n_rows")
    assert (
        len(row_counts),
        row_counts["final_approvals/passed"],
        row_counts["triage/rejections"],
    ) == (15, 1, 0)
    for name in ("history", "triage", "underwriting", "final_approvals"):
        assert len(Report(spark, output_dir, name, TODAY).versions.published()) == 1


def test_command_line(spark, tmp_path, output_dir, capsys):
    input_dir = write_tables(tmp_path / "input", **DAILY_TABLES)
    common_args = ["--run-date", str(TODAY), "--input", input_dir]
    assert cli.main(["land", *common_args, "--output", f"{output_dir}/landing"]) == 0
    assert (
        cli.main(
            [
                "triage",
                *common_args,
                "--output",
                output_dir,
                "--landing",
                f"{output_dir}/landing",
            ]
        )
        == 0
    )
    assert Report(spark, output_dir, "triage", TODAY).table("approvals").count() == 1

    assert (
        cli.main(
            [
                "accounts",
                *common_args,
                "--lead-id",
                "2",
                "--loan-category",
                "Individual",
            ]
        )
        == 0
    )
    assert "12000.0" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "daily",
                *common_args[:2],
                "--input",
                str(tmp_path),
                "--output",
                output_dir,
            ]
        )
        == 1
    )
