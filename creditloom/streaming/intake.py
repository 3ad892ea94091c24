"""Watch the drop folder and ingest each report atomically and exactly once."""

import logging
import math
import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.files import HadoopFileSystem
from creditloom.functions.sql import literal
from creditloom.observing import measured
from creditloom.operators.packing import estimate_task_count
from creditloom.operators.relational import (
    aggregate,
    derive_columns,
    last_per_key,
    join_lookup,
    union_all,
)
from creditloom.operators.sheets import detect_headers
from creditloom.scratch import materialise, temporary_intermediates
from creditloom.session import run_concurrently
from creditloom.sources import drop_folder
from creditloom.sources.dropped_files import FileProblem
from creditloom.streaming.base import DEFAULT_FILES_PER_BATCH, StreamJob
from creditloom.streaming.tables import AppendOnlyTable

log = logging.getLogger(__name__)

DEFAULT_SECONDS_BETWEEN_LISTINGS = 60
DEFAULT_SECONDS_TO_SETTLE = 1.0
RENAMED = "renamed"

_FILE_VERSION_KEY = ["file_path", "n_bytes", "modified"]
_LOAD_KEY = ["file_path", "listing"]
# File attributes that are unchanged by a rename.
_RENAME_MATCH_KEY = ["n_bytes", "modified", "cells_digest"]


class ReportIntake(StreamJob):
    """Ingest files from ``drop_dir``, tracking them in ``ledger`` and storing their contents in ``cells``.

    Files with no cells, or no header on any sheet, are copied to ``quarantine`` instead.
    The drop folder is never modified. It is listed at startup and then polled at intervals,
    and each batch reads only its own files.

    A file is identified by its path, size and modification time, and is queued once these have been stable for
    ``seconds_to_settle``. If it is renamed, deleted or modified before it is read, this is recorded in
    ``incidents`` and whatever the next listing finds is queued. A file modified after loading is
    reloaded, and the new load supersedes the previous one.

    Deleting a loaded file does not remove its data, so the drop folder can be cleared at any time.
    A file renamed after loading is reported only under its new path. A rename is detected when the size,
    modification time and cells match and the old path no longer exists; a copy is a separate file. Paths
    matching a pattern in ``ignore`` are never queued, which excludes stalled uploads with temporary names.
    """

    ARRIVALS = "file_path string, n_bytes bigint, modified bigint, listing bigint"
    LEDGER = """
        file_path string, file_kind string, n_bytes bigint, n_cells bigint, data_rows bigint,
        intake_status string, listing bigint, modified bigint, cells_digest bigint"""
    CELLS = """
        file_path string, sheet_no int, sheet_name string, row_no int, col_no int, cell string,
        listing bigint"""
    QUARANTINE = "file_path string, intake_status string, start bigint, file_bytes binary, listing bigint"
    INCIDENTS = "file_path string, problem string, listing bigint, new_path string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        drop_dir: str,
        seconds_between_listings: int = DEFAULT_SECONDS_BETWEEN_LISTINGS,
        seconds_to_settle: float = DEFAULT_SECONDS_TO_SETTLE,
        ignore: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self.drop_dir = drop_dir
        self.seconds_between_listings = seconds_between_listings
        self.seconds_to_settle = seconds_to_settle
        self.ignore = ignore
        self._arrivals = f"{folder}/arrivals"
        self._files_per_batch: int | None = None
        self.ledger = AppendOnlyTable(spark, f"{folder}/ledger", self.LEDGER)
        self.cells = AppendOnlyTable(spark, f"{folder}/cells", self.CELLS)
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", self.QUARANTINE
        )
        self.incidents = AppendOnlyTable(spark, f"{folder}/incidents", self.INCIDENTS)

    def watch(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the stream of stable files to pass to :meth:`start` or :meth:`drain`.

        Even a small batch costs dozens of Spark jobs and a ledger scan, so each batch takes all
        queued files unless ``files_per_batch`` is set.
        """
        self._files_per_batch = files_per_batch
        self.look_for_files()
        reader = self.spark.readStream.schema(self.ARRIVALS).option(
            "maxFileAge", "36500d"
        )
        return (
            reader.option("maxFilesPerTrigger", 1) if files_per_batch else reader
        ).parquet(self._arrivals)

    def look_for_files(self) -> None:
        """List the drop folder on the executors and queue new or modified files that are stable."""
        HadoopFileSystem(self.spark).create_folder(self._arrivals)
        queued = self.spark.read.schema(self.ARRIVALS).parquet(self._arrivals)
        known_files = _get_latest_per_file(queued).join(
            self.incidents.read(), _LOAD_KEY, "left_anti"
        )
        with temporary_intermediates(self.spark):
            listed = drop_folder.read_drop_folder(self.spark, self.drop_dir)
            candidates = drop_folder.exclude_by_globs(listed, self.ignore)
            listed_at = time.monotonic()
            unseen = join_lookup(
                candidates,
                known_files,
                _FILE_VERSION_KEY,
                "left_anti",
                nulls_match=_FILE_VERSION_KEY,
            )
            new_files, metrics = measured(materialise, unseen, new="count(*)")
            if metrics["new"]:
                (listing_id,) = queued.selectExpr(
                    "coalesce(max(listing) + 1, 0)"
                ).first()
                self._let_settle(listed_at)
                self._queue_settled(
                    drop_folder.detect_file_changes(new_files, metrics["new"]),
                    listing_id,
                )

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        query = super().start(stream, **trigger)
        if trigger.get("availableNow"):
            return query
        return _FolderWatchQuery(
            query, self.spark, self.look_for_files, self.seconds_between_listings
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A file modified while queued appears in several listings, so load only the latest version.
        is_latest = "listing = max(listing) OVER (PARTITION BY file_path)"
        with temporary_intermediates(self.spark):
            queued = materialise(
                self._located(derive_columns(batch, is_last=is_latest))
            )
            files = queued.filter("is_last").drop("is_last")
            outdated = queued.filter("NOT is_last").selectExpr(
                *_LOAD_KEY, f"'{FileProblem.CHANGED}' AS problem"
            )
            self._load(batch_id, files, drop_folder.read_sheets(files), outdated)

    def result(self) -> DataFrame:
        """Return the ledger entry for the latest load of each file."""
        return self._loads_in_force().drop("listing", "modified", "cells_digest")

    def current_cells(self) -> DataFrame:
        """Return the cells from the latest load of each file."""
        return join_lookup(
            self.cells.read(), self._loads_in_force(), _LOAD_KEY, "left_semi"
        ).drop("listing")

    def deliveries(self) -> DataFrame:
        """Summarise the delivery history of each file in the ledger, to show which offices resend reports.

        ``n_loads`` is the number of loads at the file's path and ``first_bytes`` is the size of the first.
        ``former_path`` is the path it was last renamed from, if it had been loaded under that path.
        """
        aggregations = {
            "n_loads": "count(*)",
            "first_bytes": "min_by(n_bytes, listing)",
        }
        load_stats = aggregate(self.ledger.read(), ["file_path"], **aggregations)
        renames = aggregate(
            self.incidents.read().filter(f"problem = '{RENAMED}'"),
            ["new_path"],
            former_path="max_by(file_path, struct(listing, file_path))",
        )
        files = (
            self.result()
            .select("file_path", "file_kind", "n_bytes")
            .join(load_stats, "file_path")
        )
        return files.join(
            renames.withColumnRenamed("new_path", "file_path"), "file_path", "left"
        )

    def _located(self, files: DataFrame) -> DataFrame:
        return derive_columns(
            files, folder=literal(HadoopFileSystem(self.spark).task_uri(self.drop_dir))
        )

    def _loads_in_force(self, before: int | None = None) -> DataFrame:
        """Return active loads. A rename applies only once its batch is in the ledger, so readers never miss a file."""
        before = (
            max(self.ledger.batches(), default=-1) + 1 if before is None else before
        )
        return join_lookup(
            _get_latest_per_file(self.ledger.read(before)),
            self.incidents.read(before),
            _LOAD_KEY,
            "left_anti",
        )

    def _let_settle(self, listed_at: float) -> None:
        time.sleep(max(listed_at + self.seconds_to_settle - time.monotonic(), 0))

    def _queue_settled(self, new_files: DataFrame, listing_id: int) -> None:
        """Queue the stable files. If the batch size is limited, each Parquet file written becomes one batch."""
        count_exprs = {
            "settled": "count_if(change IS NULL)",
            "restless": "count(change)",
        }
        example_expr = "min(nvl2(change, file_path, NULL))"
        rechecked, metrics = measured(
            materialise, new_files, **count_exprs, example=example_expr
        )
        if metrics["restless"]:
            log.warning(
                "%(restless)d files, such as %(example)s, have not settled yet", metrics
            )
        if n_files := metrics["settled"]:
            if self._files_per_batch:
                n_partitions = math.ceil(n_files / self._files_per_batch)
            else:
                n_partitions = estimate_task_count(
                    self.spark, n_files, DEFAULT_FILES_PER_BATCH
                )
            stable_files = rechecked.filter("change IS NULL").selectExpr(
                *_FILE_VERSION_KEY, f"{listing_id}L AS listing"
            )
            stable_files.repartition(n_partitions).write.mode("append").parquet(
                self._arrivals
            )

    def _load(
        self,
        batch_id: int,
        files: DataFrame,
        sheets: drop_folder.ParsedSheets,
        outdated: DataFrame,
    ) -> None:
        """Write the batch. The ledger is written last, so every file in it has its cells or a quarantined copy."""
        read_results = sheets.files.join(
            files.select(*_LOAD_KEY, "modified"), "file_path"
        )
        was_available = f"coalesce(problem = '{FileProblem.BROKEN}', true)"
        entries = materialise(
            _build_ledger_entries(read_results.filter(was_available), sheets.rows)
        )
        loaded = entries.filter("intake_status = 'loaded'")
        rejected = entries.filter("intake_status <> 'loaded'")
        cells = drop_folder.cells(
            join_lookup(sheets.rows, loaded, ["file_path"], "inner"), "listing"
        )
        rejected_bytes = drop_folder.read_file_bytes(
            files.join(rejected, "file_path", "left_semi")
        )
        incidents = derive_columns(
            union_all(read_results.filter(f"NOT {was_available}"), outdated),
            new_path="string(NULL)",
        )
        if (
            batch_id
            and not self.ledger.read(batch_id)
            .join(entries, _RENAME_MATCH_KEY, "left_semi")
            .isEmpty()
        ):
            incidents = union_all(incidents, self._renames(batch_id, entries))
        run_concurrently(
            self.spark,
            lambda: self.cells.append(batch_id, cells),
            lambda: self.quarantine.append(
                batch_id, join_lookup(rejected_bytes, rejected, ["file_path"], "inner")
            ),
            lambda: self.incidents.append(batch_id, incidents),
        )
        self.ledger.append(batch_id, entries)

    def _renames(self, batch_id: int, entries: DataFrame) -> DataFrame:
        """Detect renames by pairing each prior load whose file no longer exists with a matching new entry."""
        candidates = self._loads_in_force(before=batch_id).join(
            entries, _RENAME_MATCH_KEY, "left_semi"
        )
        candidates, metrics = measured(
            materialise, self._located(candidates), n_files="count(*)"
        )
        missing = drop_folder.detect_file_changes(candidates, **metrics).filter(
            f"change = '{FileProblem.VANISHED}'"
        )
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_RENAME_MATCH_KEY)} ORDER BY file_path) AS nth"
        old_loads = missing.selectExpr(
            *_RENAME_MATCH_KEY, rank_expr, *_LOAD_KEY, f"'{RENAMED}' AS problem"
        )
        return old_loads.join(
            entries.selectExpr(*_RENAME_MATCH_KEY, rank_expr, "file_path AS new_path"),
            [*_RENAME_MATCH_KEY, "nth"],
        )


class _FolderWatchQuery(StreamingQuery):
    """A query with a folder polling thread. A polling error stops it and is re-raised by ``awaitTermination``."""

    def __init__(
        self,
        query: StreamingQuery,
        spark: SparkSession,
        poll: Callable[[], None],
        seconds: int,
    ):
        super().__init__(query._jsq)
        self._failure: Exception | None = None

        def poll_until_terminated() -> None:
            try:
                while not query.awaitTermination(seconds):
                    poll()
            except Exception as error:
                self._failure = error
                query.stop()

        self._watcher = InheritableThread(
            poll_until_terminated, session=spark, daemon=True
        )
        self._watcher.start()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        if self._failure:
            raise self._failure
        return terminated

    def exception(self) -> Exception | None:
        return super().exception() or self._failure

    def stop(self) -> None:
        super().stop()
        self._watcher.join()


def _get_latest_per_file(df: DataFrame) -> DataFrame:
    return last_per_key(df, ["file_path"], df.columns[1:], order="listing")


def _build_ledger_entries(files: DataFrame, rows: DataFrame) -> DataFrame:
    # xxhash64 skips nulls, so hash the cells as JSON to preserve the positions of missing cells.
    digest_expr = "xxhash64(sheet_no, row_no, to_json(cells)) AS cells_digest"
    file_stats = union_all(
        files,
        rows.selectExpr(
            "file_path", "size(array_compact(cells)) AS n_cells", digest_expr
        ),
        detect_headers(rows).selectExpr("file_path", "data_rows"),
    )
    return aggregate(
        file_stats,
        ["file_path"],
        **{
            name: f"max({name})"
            for name in ("file_kind", "n_bytes", "listing", "modified")
        },
        cells_digest="coalesce(bit_xor(cells_digest), 0)",
        n_cells="coalesce(sum(n_cells), 0)",
        data_rows="coalesce(sum(data_rows), 0)",
        intake_status="""CASE
            WHEN count(n_cells) = 0 THEN 'unreadable'
            WHEN count(data_rows) = 0 THEN 'no_header'
            ELSE 'loaded' END""",
    )
