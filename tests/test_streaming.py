"""Tests that streaming jobs match the full batch result despite out-of-order input and restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom import cli
from creditloom.operators import key_filter
from creditloom.operators.relational import aggregate
from creditloom.plans.standard import StandardScoring
from creditloom.queries.statements import StatementRegistry
from creditloom.sources.inputs import Inputs
from creditloom.streaming import tables
from creditloom.streaming.base import read_parquet_stream
from creditloom.streaming.decisions import HistoryStreamJob, UnderwritingStreamJob
from creditloom.streaming.intake import ReportIntake
from creditloom.streaming.monitors import (
    BureauStatusCounts,
    IdentityFailures,
    RepullAlerts,
)
from tests.builders import (
    TODAY,
    collect_by_key,
    build_inputs,
    settings,
    get_shuffle_row_counts,
    build_workbook,
)
from tests.compare import assert_same_rows, run_sql

STATEMENTS = StatementRegistry()


def inject_failure_after_write(job):
    """Make a job fail after writing a micro-batch but before Spark commits it to the checkpoint."""
    original_on_batch = job.on_batch

    def failing_on_batch(batch_df, batch_id):
        original_on_batch(batch_df, batch_id)
        raise InterruptedError

    job.on_batch = failing_on_batch
    return job


def run_with_failure_and_replay(spark, create_job, data_dir, table, folder):
    """Stream a table in three micro-batches, failing during the second so that it is replayed."""
    source_table = pq.read_table(f"{data_dir}/{table}.parquet")
    feed_dir = folder / "feed"
    feed_dir.mkdir()

    def feed_batch(index):
        pq.write_table(
            source_table.take(list(range(index, source_table.num_rows, 3))),
            feed_dir / f"{index}.parquet",
        )
        return read_parquet_stream(spark, str(feed_dir), table, files_per_batch=1)

    state_dir = str(folder / "state")
    create_job(state_dir).drain(feed_batch(0))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        inject_failure_after_write(create_job(state_dir)).drain(feed_batch(1))
    return create_job(state_dir).drain(feed_batch(2))


def test_streaming_underwriting_matches_batch(spark, edge_dir, tmp_path):
    def create_job(folder):
        return UnderwritingStreamJob(
            StandardScoring(Inputs(spark, edge_dir), TODAY), folder
        )

    result_df = run_with_failure_and_replay(
        spark, create_job, edge_dir, "tradelines", tmp_path
    )
    assert_same_rows(
        result_df, run_sql(STATEMENTS["underwrite"], edge_dir).select(result_df.columns)
    )


def test_leads_are_decided_before_any_account_arrives(spark, tmp_path, output_dir):
    job = UnderwritingStreamJob(
        StandardScoring(build_inputs(spark, tmp_path, leads=[{}]), TODAY), output_dir
    )
    assert collect_by_key(job.result(), "lead_id", "decision", "total_installment") == {
        1: ("Approve", 0)
    }


def test_streaming_history_matches_batch_and_ignores_redelivered_rows(
    spark, edge_dir, tmp_path
):
    def create_job(folder):
        return HistoryStreamJob(spark, folder, TODAY)

    expected_sql = f"""
        SELECT * REPLACE (coalesce(decided_on, DATE '{TODAY}') AS decided_on),
            count(*) OVER (PARTITION BY lead_id) AS n_versions
        FROM decision_history QUALIFY row_seq = max(row_seq) OVER (PARTITION BY lead_id)"""
    result_df = run_with_failure_and_replay(
        spark, create_job, edge_dir, "decision_history", tmp_path
    )
    assert_same_rows(result_df, run_sql(expected_sql, edge_dir))

    feed_dir = tmp_path / "feed"
    state_dir = tmp_path / "state"
    (feed_dir / "again.parquet").write_bytes((feed_dir / "0.parquet").read_bytes())
    assert (
        cli.main(
            [
                "stream-history",
                f"--feed={feed_dir}",
                f"--output={state_dir}",
                f"--run-date={TODAY}",
            ]
        )
        == 0
    )
    assert_same_rows(create_job(str(state_dir)).result(), result_df)


@pytest.mark.parametrize(
    ("kind", "table", "statement"),
    [
        (RepullAlerts, "applications", "repull_alerts"),
        (BureauStatusCounts, "applications", "bureau_status_counts"),
        (IdentityFailures, "demographics", "identity_failures"),
    ],
)
def test_streaming_monitors_match_batch(
    spark, edge_dir, tmp_path, kind, table, statement
):
    result_df = run_with_failure_and_replay(
        spark, lambda folder: kind(spark, folder), edge_dir, table, tmp_path
    )
    assert_same_rows(result_df, run_sql(STATEMENTS[statement], edge_dir))


def test_each_report_is_loaded_exactly_once(spark, tmp_path, output_dir):
    # Synthetic files; "cut.xlsx" is deliberately truncated.
    workbook = build_workbook({"One": "<row><c><v>1</v></c></row>"})
    file_batches = [
        {"a.csv": b"x,y\n1,2", "cut.xlsx": workbook[:50], "empty.csv": b""},
        {"copy.csv": b"x,y\n1,2", "book.xlsx": workbook, "sparse.csv": b"a\n,,b"},
        {"late and empty.csv": b""},
    ]
    office_dir = tmp_path / "drop" / "_north"
    office_dir.mkdir(parents=True)
    for index, files in enumerate(file_batches):
        for name, content in files.items():
            (office_dir / name).write_bytes(content)
        job = ReportIntake(spark, output_dir, str(office_dir.parent))
        if index == 1:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                inject_failure_after_write(job).drain(job.watch())
        else:
            job.drain(job.watch())

    columns = ("file_kind", "n_bytes", "n_cells", "data_rows", "intake_status")
    assert collect_by_key(job.result(), "substr(file_path, 8)", *columns) == {
        "a.csv": ("text", 7, 4, 1, "loaded"),
        "copy.csv": ("text", 7, 4, 1, "loaded"),
        "book.xlsx": ("workbook", len(workbook), 1, 0, "loaded"),
        "sparse.csv": ("text", 5, 2, 0, "no_header"),
        "cut.xlsx": ("workbook", 50, 0, 0, "unreadable"),
        "empty.csv": ("text", 0, 0, 0, "unreadable"),
        "late and empty.csv": ("text", 0, 0, 0, "unreadable"),
    }
    assert job.cells.read().count() == 9
    quarantined = collect_by_key(job.quarantine.read(), "file_path", "file_bytes")
    assert (len(quarantined), quarantined["_north/cut.xlsx"]) == (4, workbook[:50])


def test_keyed_table_reads_are_consistent_across_snapshots(spark, output_dir):
    table = tables.KeyedTable(
        spark, output_dir, "k bigint, v bigint", ["k"], snapshot_every=2
    )
    expected = {}
    for batch_id, changes in enumerate(
        [{1: 1, 2: 2}, {1: 0, 3: 3}, {1: 5, 2: 0}, {4: 4}, {3: 6}]
    ):
        changes_df = spark.createDataFrame(
            pa.table({"k": list(changes), "v": list(changes.values())})
        )
        table.upsert(batch_id, changes_df, keep="v > 0")
        expected = {
            key: value for key, value in (expected | changes).items() if value > 0
        }
        assert collect_by_key(table.read(), "k", "v") == expected


def test_batch_reads_bounded_number_of_layers_and_no_raw_history(spark, output_dir):
    def sum_by_key(df):
        return aggregate(df, ["k"], n="sum(n)")

    state = tables.CompactedState(
        spark, output_dir, "k bigint, n bigint", ["k"], sum_by_key
    )
    batch_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "xxhash64(id % 50) AS k", "1L AS n"
    )
    with settings(spark, {tables.BUCKETS_SETTING: 3}):
        for batch_id in range(30):
            _, prior_state_df = state.record(batch_id, batch_df)
            assert len(prior_state_df.inputFiles()) <= 3 * (
                tables.LAYERS_PER_BUCKET + 1
            )
    assert spark.read.parquet(*prior_state_df.inputFiles()).count() <= 50 * (
        tables.LAYERS_PER_BUCKET + 1
    )
    assert list(collect_by_key(prior_state_df, "k", "n").values()) == 50 * [29 * 40]

    _, prior_state_df = state.record(30, batch_df.limit(1))
    assert len({Path(file).parent.name for file in prior_state_df.inputFiles()}) == 1
    assert sorted(collect_by_key(state.read(), "k", "n").values()) == [
        *49 * [1_200],
        1_201,
    ]


@pytest.mark.parametrize(
    "filter_bytes", [key_filter.DEFAULT_MAX_BYTES, 0], ids=["filtered", "joined"]
)
def test_prior_state_lookup_avoids_shuffle_when_key_filter_is_enabled(
    spark, output_dir, filter_bytes
):
    state = tables.CompactedState(
        spark, output_dir, "k double, n bigint", ["k"], lambda df: df.distinct()
    )
    state.append(
        0, spark.range(10_000).selectExpr("double(nullif(id DIV 2, 7)) AS k", "id AS n")
    )
    batch_df = spark.createDataFrame(
        pa.table({"k": [None, -0.0, 3.0, -1.0], "n": [0, 0, 0, 0]})
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        key_filter.MAX_BYTES_SETTING: filter_bytes,
    }
    with settings(spark, conf):
        _, prior_state_df = state.append(1, batch_df)
        assert bool(get_shuffle_row_counts(prior_state_df)) == (filter_bytes == 0)
    assert sorted(row.n for row in prior_state_df.collect()) == [0, 1, 6, 7, 14, 15]
