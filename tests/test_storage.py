"""Tests for reading inputs and publishing output atomically."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditloom import cli
from creditloom.jobs import landing
from creditloom.plans.workflows import TRIAGE_TABLES
from creditloom.schemas import InputError, get_column_types
from creditloom.sinks.reports import Report
from creditloom.sinks.tables import ROW_GROUP_ROWS_SETTING, VersionedTable
from creditloom.sources.inputs import Inputs
from tests.builders import (
    TODAY,
    YESTERDAY,
    collect_by_key,
    build_inputs,
    get_plan_metrics,
    settings,
    write_tables,
)
from tests.compare import assert_same_rows


def collect_ids(df):
    return sorted(row[0] for row in df.collect())


def drop_column(path, column):
    pq.write_table(pq.read_table(path).drop_columns(column), path)


def test_invalid_inputs_fail_validation(spark, tmp_path):
    inputs = build_inputs(spark, tmp_path, leads=[{"lead_id": 4}, {"lead_id": 4}])
    drop_column(tmp_path / "tradelines.parquet", "ac_open")
    with pytest.raises(InputError, match="ac_open should be string but is absent"):
        inputs.check("tradelines")
    with pytest.raises(InputError, match="lead 4 is repeated"):
        inputs.check("leads")
    with pytest.raises(InputError, match="figure should be double but is int"):
        inputs.replacing(policy_lists=spark.sql("SELECT 1 AS figure")).check(
            "policy_lists"
        )
    with pytest.raises(InputError, match="no table"):
        Inputs(spark, str(tmp_path / "nothing")).check("demographics")


@pytest.mark.parametrize("name", ["lead_lists", "policy_sheet"])
def test_missing_manually_maintained_table_reads_as_empty(spark, tmp_path, name):
    inputs = Inputs(spark, str(tmp_path))
    inputs.check(name)
    assert inputs[name].isEmpty()
    assert dict(inputs[name].dtypes) == get_column_types(name)


def test_failed_write_keeps_previous_version_current(spark, output_dir):
    table = VersionedTable(spark, output_dir)
    assert not table.exists()
    table.publish(spark.range(2))
    with pytest.raises(Exception, match="executor lost"):
        table.publish(
            spark.range(9).selectExpr(
                "IF(id = 8, raise_error('executor lost'), id) AS id"
            )
        )
    assert collect_ids(table.read()) == [0, 1]

    table.publish(table.read().selectExpr("id + 10 AS id"), reason="shifted")
    assert collect_ids(table.read()) == [10, 11]
    assert table.notes() == {"reason": "shifted"}
    assert collect_ids(table.read(table.versions.published()[0])) == [0, 1]


def test_report_is_replaced_atomically_per_run_date(spark, output_dir):
    previous_report, report = (
        Report(spark, output_dir, "numbers", day) for day in (YESTERDAY, TODAY)
    )
    previous_report.publish({"a": spark.range(1)})
    report.publish({"a": spark.range(2), "b": spark.range(2)})
    with pytest.raises(InterruptedError), report.publishing() as draft:
        draft.write("a", spark.range(5))
        raise InterruptedError
    assert collect_ids(report.table("a")) == [0, 1]

    report.publish({"a": spark.range(3), "empty": spark.range(0)}, hidden=["empty"])
    assert {name: collect_ids(df) for name, df in report.tables().items()} == {
        "a": [0, 1, 2],
        "empty": [],
    }
    assert report.manifest()["tables"]["empty"]["hidden"]
    assert collect_ids(previous_report.table("a")) == [0]


def get_landed_row_counts(spark, folder):
    summary_df = landing.build_landing_summary(spark, folder)
    return collect_by_key(summary_df, "struct(extract_name, run_date)", "n_rows")


def test_landing_overwrites_run_date_and_appends_late_rows_to_their_partition(
    spark, tmp_path, output_dir
):
    late_row = {"snapshot_date": YESTERDAY}
    first = build_inputs(
        spark,
        tmp_path / "first",
        applications=[late_row, {}, {}],
        leads=[{}],
        demographics=[{}],
    )
    landing.land_extracts(first, output_dir, TODAY)
    second = build_inputs(
        spark,
        tmp_path / "second",
        applications=[{}, {}, {}, late_row],
        leads=[{"lead_id": 2}],
    )
    for _ in range(2):
        landing.land_extracts(second, output_dir, TODAY)

    assert get_landed_row_counts(spark, output_dir) == {
        ("applications", YESTERDAY): 2,
        ("applications", TODAY): 3,
        ("leads", TODAY): 1,
    }
    assert (
        len(list(Path(output_dir, "applications", f"run_date={YESTERDAY}").iterdir()))
        == 2
    )
    landed_inputs = landing.with_landed_extracts(first, output_dir, TODAY)
    landed_inputs.check(*landing.EXTRACTS)
    assert collect_ids(landed_inputs["leads"]) == [2]
    assert landed_inputs["applications"].count() == 5


def test_drill_down_prunes_row_groups(spark, larger_sample_dir, output_dir, capsys):
    inputs = Inputs(spark, larger_sample_dir)
    multi_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        ROW_GROUP_ROWS_SETTING: 200,
    }
    with settings(spark, multi_file_conf):
        landing.land_extracts(inputs, output_dir, TODAY)
    accounts_df = inputs["tradelines"]
    candidates_df = (
        accounts_df.groupBy("lead_id", "report_id")
        .count()
        .filter("count = 5")
        .dropna()
        .orderBy("lead_id")
    )
    target = candidates_df.collect()[100]
    total_rows = accounts_df.count()

    def get_scan_fraction(key: str) -> float:
        matched_df = landing.find_landed_records(spark, output_dir, key, target[key])[
            "tradelines"
        ].drop("run_date")
        (rows_read,) = get_plan_metrics(matched_df, "Scan", "numOutputRows")
        assert_same_rows(matched_df, accounts_df.filter(f"{key} = {target[key]}"))
        return rows_read / total_rows

    fractions_with_bloom = [
        get_scan_fraction("lead_id"),
        get_scan_fraction("report_id"),
    ]
    with settings(spark, {"parquet.filter.bloom.enabled": False}):
        assert max(fractions_with_bloom) < 0.02 < get_scan_fraction("lead_id") < 0.1
    assert (
        cli.main(["drill-down", f"--input={output_dir}", f"--value={target.lead_id}"])
        == 0
    )
    assert str(target.report_id) in capsys.readouterr().out


def test_failed_bureau_extract_does_not_block_other_extracts(
    spark, tmp_path, output_dir
):
    inputs = build_inputs(spark, tmp_path, tradelines=[{}], demographics=[{}])
    drop_column(tmp_path / "tradelines.parquet", "institution")
    failures = landing.land_extracts(inputs, output_dir, TODAY)
    assert list(failures) == ["tradelines"]
    assert get_landed_row_counts(spark, output_dir) == {("demographics", TODAY): 1}


def test_required_extracts_must_have_landed_for_run_date(spark, tmp_path, output_dir):
    folder = write_tables(tmp_path / "input", tradelines=[{}])
    drop_column(f"{folder}/tradelines.parquet", "institution")
    assert (
        cli.main(
            [
                "land",
                f"--run-date={TODAY}",
                f"--input={folder}",
                f"--output={output_dir}",
            ]
        )
        == 1
    )
    with pytest.raises(InputError, match="tradelines: nothing has landed"):
        landing.with_landed_extracts(Inputs(spark, folder), output_dir, TODAY)
    landing.with_landed_extracts(
        Inputs(spark, folder), output_dir, TODAY, TRIAGE_TABLES
    )


def test_inputs_preserve_session_case_mapping_config(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.icu.caseMappings.enabled"
    session.conf.unset(conf_key)
    Inputs(session, str(tmp_path))
    assert session.conf.get(conf_key) == "true"
