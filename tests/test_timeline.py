"""Tests for the stored timeline intervals under late, replayed and corrected snapshots."""

from datetime import timedelta

from creditloom.jobs.timeline import update_timeline
from creditloom.queries.statements import StatementRegistry
from creditloom.sinks.versions import Versions
from tests.builders import TODAY, collect_by_key, build_inputs
from tests.compare import assert_same_rows, run_sql

DAYS = [TODAY - timedelta(days_ago) for days_ago in (4, 2, 1)]
ROW_TEMPLATES = {
    "a": {},
    "b": {"cams_date": None},
    "c": {"stage": "DISBURSEMENT", "cams_date": None},
    "n": {"stage": None, "branch_name": None},
}


def build_snapshots(spark, folder, patterns: list[str]):
    """Build inputs with one lead per pattern. Each letter selects that day's row template; a dot means no row."""
    rows = [
        {"lead_id": lead_id, "snapshot_date": day, "branch_name": str(day.day)}
        | ROW_TEMPLATES[template_key]
        for lead_id, pattern in enumerate(patterns)
        for day, template_key in zip(DAYS, pattern)
        if template_key in ROW_TEMPLATES
    ]
    return build_inputs(spark, folder, applications=rows)


def test_late_and_corrected_snapshots_update_affected_intervals(
    spark, tmp_path, output_dir
):
    def update_and_verify(day_index: int, *patterns: str):
        inputs = build_snapshots(spark, tmp_path / "-".join(patterns), patterns)
        intervals_df = update_timeline(inputs, output_dir, DAYS[day_index])
        assert_same_rows(
            intervals_df,
            run_sql(StatementRegistry()["application_timeline"], inputs.folder),
        )
        return collect_by_key(
            intervals_df,
            "struct(lead_id, day(first_day))",
            "n_days",
            "branch_name",
            "ended_by",
        )

    assert update_and_verify(2, "") == {}
    update_and_verify(2, "..a", "..a", "...", "..n", "..c")
    assert update_and_verify(0, "a.a", "a.a", "b..", "n.n", "..c")[1, 3] == (
        2,
        "6",
        "open",
    )
    late_patterns = ("aaa", "a.a", "bc.", "nnn", "..c", ".a.")
    expected = {
        (0, 3): (3, "6", "open"),
        (1, 3): (1, "3", "gap"),
        (1, 6): (1, "6", "open"),
        (2, 3): (1, "3", "changed"),
        (2, 5): (1, "5", "left"),
        (3, 3): (3, None, "open"),
        (4, 6): (1, "6", "open"),
        (5, 5): (1, "5", "left"),
    }
    assert (
        update_and_verify(1, *late_patterns)
        == update_and_verify(1, *late_patterns)
        == expected
    )
    versions = Versions(spark, f"{output_dir}/timeline").published()
    written_df = spark.read.parquet(f"{versions[-1].folder}/rows")
    assert (len(versions), {row.lead_id for row in written_df.collect()}) == (
        3,
        {0, 1, 2, 3, 5},
    )

    update_and_verify(1, "aba", "aaa", "bb.", "n.n", "..c", "...")
    update_and_verify(2, "ab.", "aa.", "bb.", "n..", "...", "...")
