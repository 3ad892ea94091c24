"""Tests for concurrent writes from the same base version and for upserts into bucketed tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from creditloom.files import HadoopFileSystem
from creditloom.jobs import history, limits
from creditloom.jobs.carry_over import DecisionHistory
from creditloom.plans.standard import StandardScoring
from creditloom.sinks import bucketed
from creditloom.sinks.bucketed import BucketedTable
from creditloom.sinks.reports import Report
from creditloom.sinks.tables import VersionedTable
from creditloom.sinks.versions import WriteConflictError, Versions
from tests.builders import (
    POLICY_SHEET,
    PULLED_AT,
    TODAY,
    YESTERDAY,
    collect_by_key,
    build_inputs,
    settings,
    get_shuffle_row_counts,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
DECISION_DATES = {"decided_on": YESTERDAY, "scored_cb_date": PULLED_AT}


def run_concurrent_writers(monkeypatch, table_name: str, *jobs) -> None:
    """Run jobs concurrently so that each reads ``table_name`` before any of them commits to it."""
    original_commit = Versions.commit_exclusively
    barrier = Barrier(len(jobs), timeout=300)
    barrier_slots = iter(jobs)

    def commit_after_barrier(store, *args):
        if f"/{table_name}" in store.root and next(barrier_slots, None):
            barrier.wait()
        original_commit(store, *args)

    monkeypatch.setattr(Versions, "commit_exclusively", commit_after_barrier)
    with ThreadPoolExecutor(len(jobs)) as pool:
        for future in [pool.submit(job) for job in jobs]:
            future.result()


def collect_ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_publish_from_stale_version_raises_write_conflict(spark, output_dir):
    VersionedTable(spark, output_dir).publish(spark.range(1))
    first_writer = VersionedTable(spark, output_dir)
    second_writer = VersionedTable(spark, output_dir)
    stale_df = second_writer.read()
    first_writer.publish(first_writer.read().union(spark.range(1, 2)))
    with pytest.raises(WriteConflictError):
        second_writer.publish(stale_df.union(spark.range(2, 3)))
    assert collect_ids(
        second_writer.publish(second_writer.read().union(spark.range(2, 3)))
    ) == [0, 1, 2]


def test_concurrent_updates_are_not_lost(spark, output_dir, monkeypatch):
    def make_append_job(row_id: int):
        new_df = spark.range(row_id, row_id + 1, 1, 1)
        table = VersionedTable(spark, f"{output_dir}/numbers")
        return lambda: table.update(
            lambda stored_df, _: (
                new_df if stored_df is None else stored_df.union(new_df)
            )
        )

    run_concurrent_writers(monkeypatch, "numbers", *map(make_append_job, range(5)))
    table = VersionedTable(spark, f"{output_dir}/numbers")
    assert collect_ids(table.read()) == list(range(5))
    assert [version.number for version in table.versions.published()] == [1, 2, 3, 4, 5]


def test_concurrent_claims_return_same_owner(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for trial in range(10):
            assert (
                len(
                    set(
                        pool.map(
                            HadoopFileSystem(spark).claim,
                            8 * [f"{tmp_path}/{trial}"],
                            "abcdefgh",
                        )
                    )
                )
                == 1
            )


def test_crash_after_claim_does_not_block_other_writers(spark, output_dir, monkeypatch):
    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Versions, "commit", simulate_crash)
        VersionedTable(spark, output_dir).publish(spark.range(1))
    table = VersionedTable(spark, output_dir)
    new_df = spark.range(1, 2)
    assert not table.exists()
    assert collect_ids(
        table.update(
            lambda stored_df, _: (
                new_df if stored_df is None else stored_df.union(new_df)
            )
        )
    ) == [0, 1]


def test_concurrent_limit_upserts_with_different_policy_sheets_are_not_lost(
    spark, tmp_path, output_dir, monkeypatch
):
    def build_branch_inputs(lead_branch: str, policy_branch: str):
        policy_rows = [
            *POLICY_SHEET,
            {"branch": policy_branch, "product": "IGL 1", "good_limit": 1},
        ]
        return build_inputs(
            spark,
            tmp_path / lead_branch,
            leads=[{"branch_name": lead_branch}],
            policy_sheet=policy_rows,
        )

    hill_inputs = build_branch_inputs("Hill", "Lake")
    lake_inputs = build_branch_inputs("Lake", "Hill")
    run_concurrent_writers(
        monkeypatch,
        "standard_limits",
        lambda: limits.upsert_limits(hill_inputs, output_dir, TODAY),
        lambda: limits.upsert_limits(lake_inputs, output_dir, TODAY),
    )
    stored_df = limits.get_limit_table(
        StandardScoring(hill_inputs, TODAY), output_dir
    ).read()
    derived_versions = collect_by_key(
        stored_df.filter("sheet = 'derived'"), "branch_key", "derived_in"
    )
    assert (sorted(derived_versions), sorted(derived_versions.values())) == (
        ["HILL", "LAKE"],
        [1, 2],
    )
    assert len(collect_by_key(stored_df.filter("in_force"), "branch_key", "sheet")) == 3


def test_concurrent_rescoring_keeps_both_updates_without_rewriting_or_shuffling_history(
    spark, tmp_path, output_dir, monkeypatch
):
    history_rows = [
        {"lead_id": lead_id, "decision": "FOIR", **DECISION_DATES}
        for lead_id in range(2, 5_002)
    ]

    def build_rescore_inputs(lead_id: int, rows: list[dict]):
        tables = {
            "leads": [{"lead_id": lead_id}],
            "applications": [{"lead_id": lead_id, "cams_date": None}],
        }
        return build_inputs(
            spark, tmp_path / f"{lead_id}", decision_history=rows, **tables
        )

    first_inputs = build_rescore_inputs(1, history_rows)
    second_inputs = build_rescore_inputs(2, history_rows)
    history.consolidate_history(first_inputs, output_dir, TODAY)
    run_concurrent_writers(
        monkeypatch,
        "history/",
        lambda: history.rescore_queue(first_inputs, output_dir, TODAY),
        lambda: history.rescore_queue(second_inputs, output_dir, TODAY),
    )
    report = Report(spark, output_dir, "history", TODAY)
    expected = dict.fromkeys(range(3, 5_002), "FOIR") | {1: "Approve", 2: "Approve"}
    assert collect_by_key(report.table("history"), "lead_id", "decision") == expected
    layer_row_counts = [
        spark.read.parquet(f"{output_dir}/{layer_dir}").count()
        for layer_dir in report.layers().folders
    ]
    assert layer_row_counts == [5_000, 1, 1]

    corrected_inputs = build_rescore_inputs(
        3, [*history_rows, {"lead_id": 2, "decision": "Reject- OD", **DECISION_DATES}]
    )
    late_inputs = build_rescore_inputs(
        4, [*history_rows, {"row_seq": 0, "lead_id": 0, **DECISION_DATES}]
    )
    with settings(spark, NO_BROADCAST_CONF):
        consolidated_df = DecisionHistory(
            corrected_inputs, output_dir, TODAY
        ).consolidated
        assert collect_by_key(consolidated_df, "lead_id", "decision") == expected | {
            2: "Reject- OD"
        }
        assert sum(get_shuffle_row_counts(consolidated_df)) < 10
        merged_df = DecisionHistory(late_inputs, output_dir, TODAY).merged
        assert collect_by_key(merged_df, "lead_id", "decision") == expected | {
            0: "Approve"
        }


def test_layers_merge_on_read_and_stay_within_max_layers(spark, tmp_path):
    root, expected = str(tmp_path / "odd name #1 100%"), {}
    for step, keys in enumerate(
        [range(100), range(0), *(range(n, 200, 7 * n) for n in range(1, 6))]
    ):
        updates_df = spark.range(keys.start, keys.stop, keys.step).selectExpr(
            f"{step} AS step", "id"
        )
        layers = BucketedTable(spark, root, "id").upsert(updates_df)
        expected |= dict.fromkeys(keys, step)
        assert collect_by_key(layers.read(), "id", "step") == expected
        assert len(layers.folders) <= bucketed.MAX_LAYERS
    assert spark.catalog.listTables(pattern="creditloom*") == []


def test_bucket_count_grows_with_table_size(spark, output_dir):
    n_rows = 10_000 * (bucketed.MAX_LAYERS + 1)
    with settings(spark, NO_BROADCAST_CONF | {bucketed.BUCKET_BYTES_SETTING: 25_000}):
        for start_id in range(0, n_rows, 10_000):
            batch_df = spark.range(start_id, start_id + 10_000).selectExpr(
                "id", "xxhash64(id) AS noise"
            )
            layers = BucketedTable(spark, output_dir, "id").upsert(batch_df)
        assert get_shuffle_row_counts(layers.read().groupBy("id").count()) == []
    file_sizes = [
        file.stat().st_size
        for file in Path(output_dir, layers.folders[0]).glob("*.parquet")
    ]
    assert len(file_sizes) == layers.buckets and max(file_sizes) < 25_000
    assert collect_ids(layers.read()) == list(range(n_rows))
