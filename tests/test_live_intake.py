"""Tests for streaming report ingestion while synthetic source files are written, renamed and removed."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from creditloom.streaming.intake import ReportIntake
from tests.builders import collect_by_key, drop


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "drop").mkdir()
    return tmp_path / "drop"


@pytest.fixture
def job(spark, folder, output_dir) -> ReportIntake:
    return ReportIntake(
        spark, output_dir, str(folder), seconds_between_listings=1, seconds_to_settle=0
    )


def test_files_changed_after_queueing_are_reported_then_fully_loaded(
    spark, job, folder, tmp_path
):
    drop(
        folder,
        {
            name: "x,y\n1,2"
            for name in ("a.csv", ".b.csv.part", "away.csv", "growing.csv")
        },
    )
    stream = job.watch()
    (folder / ".b.csv.part").rename(folder / "b.csv")
    (folder / "away.csv").rename(tmp_path / "away.csv")
    drop(folder, {"growing.csv": "x,y\n1,2\n3,4"})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    assert collect_by_key(job.drain(stream), "file_path", "n_cells") == {"a.csv": 4}
    assert collect_by_key(job.incidents.read(), "file_path", "problem") == {
        ".b.csv.part": "vanished",
        "away.csv": "vanished",
        "growing.csv": "changed",
    }

    # Restore one file unchanged, and extend a loaded file to simulate a paused write resuming.
    (tmp_path / "away.csv").rename(folder / "away.csv")
    drop(folder, {"a.csv": "x,y\n1,25\n3"})
    expected_counts = {"a.csv": 5, "away.csv": 4, "b.csv": 4, "growing.csv": 6}
    assert (
        collect_by_key(job.drain(job.watch()), "file_path", "n_cells")
        == expected_counts
    )
    cells = collect_by_key(
        job.current_cells(), "struct(file_path, row_no, col_no)", "cell"
    )
    assert (len(cells), cells["a.csv", 2, 2]) == (sum(expected_counts.values()), "25")

    job.drain(job.watch())
    assert list(job.ledger.batches()) == [0, 1]
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints


def test_backlog_is_loaded_in_one_batch(job, folder):
    drop(folder, {f"office {n % 50}/{n}.csv": f"x,y\n{n},2" for n in range(2_100)})
    assert job.drain(job.watch()).filter("n_cells = 4").count() == 2_100
    assert list(job.ledger.batches()) == [0]


def test_files_per_batch_limits_batch_size(job, folder):
    drop(folder, {"a.csv": "x,y", "b.csv": "x,y"})
    assert job.drain(job.watch(files_per_batch=1)).count() == 2
    assert list(job.ledger.batches()) == [0, 1]


def test_file_queued_twice_in_one_batch_uses_latest_listing(job, folder):
    drop(folder, {"a.csv": "x,y\n1", "b.csv": "x,y"})
    job.look_for_files()
    drop(folder, {"a.csv": "x,y\n1,2"})
    assert collect_by_key(job.drain(job.watch()), "file_path", "n_cells") == {
        "a.csv": 4,
        "b.csv": 2,
    }
    assert collect_by_key(job.incidents.read(), "file_path", "problem", "listing") == {
        "a.csv": ("changed", 0)
    }
    assert (job.cells.read().count(), list(job.ledger.batches())) == (6, [0])


def write_files_with_same_mtime(folder: Path, files: dict[str, str]) -> None:
    drop(folder, files)
    for name in files:
        os.utime(folder / name, (1_000, 1_000))


def test_file_renamed_after_loading_is_not_duplicated(job, folder, tmp_path):
    identical_files = {"twin 1.csv": "t,t", "twin 2.csv": "t,t"}
    write_files_with_same_mtime(
        folder,
        {
            "draft.csv": "x,y\n1,2",
            "kept.csv": "k,k",
            "cleared.csv": "c,,d",
            **identical_files,
        },
    )
    job.drain(job.watch())

    (folder / "draft.csv").rename(folder / "final.csv")
    (folder / "twin 1.csv").rename(folder / "twin 3.csv")
    for name in ("cleared.csv", "twin 2.csv"):
        (folder / name).rename(tmp_path / name)
    # Neither is a rename: the source of copy.csv still exists, and unrelated.csv has a cell in a different column.
    write_files_with_same_mtime(folder, {"copy.csv": "k,k", "unrelated.csv": "c,d,"})
    job.drain(job.watch())
    not_renamed = dict.fromkeys(
        ["kept.csv", "copy.csv", "cleared.csv", "unrelated.csv", "twin 2.csv"]
    )
    former_paths = not_renamed | {"final.csv": "draft.csv", "twin 3.csv": "twin 1.csv"}
    assert collect_by_key(job.deliveries(), "file_path", "former_path") == former_paths
    assert collect_by_key(
        job.incidents.read(), "file_path", "problem"
    ) == dict.fromkeys(["draft.csv", "twin 1.csv"], "renamed")
    cell_counts = collect_by_key(
        job.current_cells().groupBy("file_path").count(), "file_path", "count"
    )
    assert cell_counts == dict.fromkeys(former_paths, 2) | {"final.csv": 4}


def test_rename_is_applied_after_restart_and_can_be_reverted(job, folder, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    drop(folder, {"a.csv": "x,y\n1,2"})
    job.drain(job.watch())
    (folder / "a.csv").rename(folder / "b.csv")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job.ledger, "append", raise_interrupted)
        job.drain(job.watch())
    assert collect_by_key(job.result(), "file_path", "n_cells") == {"a.csv": 4}
    assert collect_by_key(job.drain(job.watch()), "file_path", "n_cells") == {
        "b.csv": 4
    }

    (folder / "b.csv").rename(folder / "a.csv")
    job.drain(job.watch())
    assert collect_by_key(job.deliveries(), "file_path", "n_loads", "former_path") == {
        "a.csv": (2, "b.csv")
    }
    assert job.current_cells().count() == 4


def test_partial_upload_matching_ignore_pattern_is_skipped_until_renamed(job, folder):
    job.ignore = ["**.part", "**/~$*"]
    drop(folder, {"east/b.csv.part": "x,y\n1", "east/~$open.xlsx": "lock"})
    assert job.drain(job.watch()).isEmpty()
    drop(folder, {"east/b.csv.part": "x,y\n1,2"})
    (folder / "east/b.csv.part").rename(folder / "east/b.csv")
    assert collect_by_key(job.drain(job.watch()), "file_path", "n_cells") == {
        "east/b.csv": 4
    }


def test_file_still_being_written_is_deferred(job, folder, monkeypatch, caplog):
    drop(folder, {"slow.csv": "x,y\n1"})
    with monkeypatch.context() as patch:
        patch.setattr(
            job, "_let_settle", lambda _: drop(folder, {"slow.csv": "x,y\n1,2"})
        )
        assert job.drain(job.watch()).isEmpty()
    assert "slow.csv" in caplog.text and not job.ledger.batches()
    assert collect_by_key(job.drain(job.watch()), "file_path", "n_cells") == {
        "slow.csv": 4
    }


def test_running_stream_discovers_new_files(job, folder):
    query = job.start(job.watch())
    try:
        drop(folder, {"late.csv": "a"})
        deadline = time.monotonic() + 120
        while (
            job.result().filter("n_bytes = 1").isEmpty() and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_by_key(job.result(), "file_path", "intake_status") == {
        "late.csv": "loaded"
    }


def test_listing_error_propagates_to_caller(job, folder, tmp_path):
    stream = job.watch()
    folder.rename(tmp_path / "unmounted")
    query = job.start(stream)
    with pytest.raises(Exception, match="FileNotFoundError"):
        query.awaitTermination(120)
    assert not query.isActive and query.exception()
