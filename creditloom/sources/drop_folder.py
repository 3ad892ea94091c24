"""Read the drop folder of office reports into a table of files and a table of rows.

Each file has a ``file_path`` relative to the folder. Files come either from a directory listing, in which
case tasks read only the parts they need, or from a table that holds their ``file_bytes``. Extensions are
unreliable, so the format (workbook or CSV) is detected from the leading bytes.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.files import HadoopFileSystem
from creditloom.functions.sql import Sql, literal
from creditloom.observing import measured
from creditloom.operators.packing import estimate_task_count
from creditloom.operators.relational import (
    aggregate,
    replace_columns,
    derive_columns,
    join_lookup,
    union_all,
)
from creditloom.scratch import materialise
from creditloom.shipping import ship_library
from creditloom.sources import work_units
from creditloom.sources.dropped_files import DroppedFile, FileUnavailableError

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "modified": pa.int64(),
    }
)
_FILE_CHUNK_SCHEMA = pa.schema(
    {"file_path": pa.string(), "start": pa.int64(), "file_bytes": pa.binary()}
)
# Listing a folder or fetching a file's metadata counts as one file system request.
_REQUESTS_PER_TASK = 64
_ENTRIES_PER_BATCH = 5_000


class ParsedSheets(NamedTuple):
    """The materialised ``rows`` and their source ``files``, with ``file_kind``, ``n_bytes`` and ``problem``.

    A file with a ``problem`` contributes no rows, even if it was partially readable.
    """

    rows: DataFrame
    files: DataFrame

    def files_without(self, rows: DataFrame) -> DataFrame:
        """Return the files that have no records in ``rows``."""
        return self.files.join(
            rows.select("file_path").distinct(), "file_path", "left_anti"
        )


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under a folder with ``n_bytes`` and ``modified``, breadth-first on the executors.

    Spark's built-in file sources would skip empty files and names that start with ``_`` or ``.``. File
    contents are not read yet, so ``file_bytes`` is null.
    """
    ship_library(spark)
    list_folders = partial(_list_folders, *HadoopFileSystem(spark).for_tasks(folder))
    folders = spark.sql("SELECT '' AS prefix")
    n_folders = 1
    files_by_level = []
    while n_folders:
        n_tasks = estimate_task_count(spark, n_folders, _REQUESTS_PER_TASK)
        listing = folders.repartition(n_tasks).mapInArrow(
            list_folders, from_arrow_schema(_LISTING_SCHEMA)
        )
        entries, metrics = measured(materialise, listing, folders="count_if(is_folder)")
        files_by_level.append(entries.where("NOT is_folder").drop("is_folder"))
        folders = entries.where("is_folder").selectExpr("file_path || '/' AS prefix")
        n_folders = metrics["folders"]
    uri = literal(HadoopFileSystem(spark).task_uri(folder))
    return derive_columns(
        union_all(*files_by_level), folder=uri, file_bytes="binary(NULL)"
    )


def detect_file_changes(listing: DataFrame, n_files: int) -> DataFrame:
    """Recheck the metadata of the ``n_files`` listed files and add a ``change`` column, null if unchanged."""

    def add_change_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = [DroppedFile.of(row).change() for row in batch.to_pylist()]
            yield batch.append_column("change", pa.array(changes, pa.string()))

    files = listing.repartition(
        estimate_task_count(listing.sparkSession, n_files, _REQUESTS_PER_TASK)
    )
    return files.mapInArrow(
        add_change_column, derive_columns(files, change="string(NULL)").schema
    )


def read_file_bytes(listing: DataFrame) -> DataFrame:
    """Read the listed files as one row per byte range from ``start``. Unavailable files get null ``file_bytes``."""

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in work_units.iter_rows(batches):
            try:
                with DroppedFile.of(byte_range).opened() as stream:
                    stream.seek(byte_range["start"])
                    content = stream.read(byte_range["stop"] - byte_range["start"])
            except FileUnavailableError:
                content = None
            yield pa.RecordBatch.from_pylist(
                [byte_range | {"file_bytes": content}], _FILE_CHUNK_SCHEMA
            )

    ranges = work_units.split_into_ranges(listing.select(*work_units.LISTING_COLUMNS))
    return ranges.mapInArrow(read_ranges, from_arrow_schema(_FILE_CHUNK_SCHEMA))


def filter_by_glob(files: DataFrame, pattern: str) -> DataFrame:
    """Return the files whose path matches the glob. ``**`` matches across ``/``; ``*`` and ``?`` do not."""
    return files.where(_build_glob_predicate(pattern))


def exclude_by_globs(files: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Return the files that match none of the patterns. See :func:`filter_by_glob` for the syntax."""
    return files.where(
        " AND ".join(
            [
                "true",
                *(f"NOT ({_build_glob_predicate(pattern)})" for pattern in patterns),
            ]
        )
    )


def filter_by_subfolder(files: DataFrame, subfolder: str) -> DataFrame:
    """Return the files under a subfolder, with their paths made relative to it."""
    subfolder_files = files.where(f"startswith(file_path, {literal(f'{subfolder}/')})")
    folder_override = (
        {"folder": f"folder || {literal(f'/{quote(subfolder)}')}"}
        if "folder" in files.columns
        else {}
    )
    return replace_columns(
        subfolder_files,
        file_path=f"substr(file_path, {len(subfolder) + 2})",
        **folder_override,
    )


def get_latest_file_per_folder(files: DataFrame, pattern: str) -> DataFrame:
    """Return the matching file whose path sorts last in each folder."""
    candidates = filter_by_glob(files, pattern)
    parent_expr = "regexp_replace(file_path, '[^/]+$', '') AS parent"
    latest = aggregate(candidates, [parent_expr], file_path="max(file_path)")
    return candidates.join(latest, "file_path", "left_semi")


def read_sheets(
    files: DataFrame, sheet: int | str | None = None, kind: str | None = None
) -> ParsedSheets:
    """Parse all sheets, or one selected by 1-based index or name, optionally only from files of one ``kind``.

    A text file is treated as an unnamed sheet 1. Its byte ranges, like the sheets of a workbook, are read by
    separate tasks. A file that is corrupt, or is modified or deleted during the read, does not fail the job.
    """
    ship_library(files.sparkSession)
    plan_metrics = {
        "n_units": "count(weight)",
        "total_weight": "coalesce(sum(weight), 0)",
    }
    plan, plan_metrics = measured(
        materialise, work_units.plan_work_units(files, sheet, kind), **plan_metrics
    )
    units = work_units.partition_work_units(plan, files, **plan_metrics)
    rows, read_metrics = measured(
        materialise, work_units.read_work_units(units), failures="count(problem)"
    )

    matches_kind = f"coalesce(file_kind = {literal(kind)}, true)"
    file_status = plan.where(f"leads_file AND {matches_kind}").select(
        "file_path", "file_kind", "n_bytes", "problem"
    )
    if read_metrics["failures"]:
        failed_files = materialise(
            aggregate(
                rows.where("problem IS NOT NULL"), ["file_path"], late="max(problem)"
            )
        )
        file_status = replace_columns(
            file_status.join(failed_files, "file_path", "left"),
            problem="coalesce(late, problem)",
        )
        rows = join_lookup(rows, failed_files, ["file_path"], "left_anti")
    return ParsedSheets(rows.drop("problem"), file_status.drop("late"))


def read_sheet_rows(files: DataFrame, sheet: int | str | None = None) -> DataFrame:
    """Parse the files with :func:`read_sheets` and return only the rows."""
    return read_sheets(files, sheet).rows


def cells(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to one row per non-null cell, with a 1-based ``col_no`` and any ``extra_columns`` of its row."""
    row_columns = ("file_path", "sheet_no", "sheet_name", "row_no", *extra_columns)
    exploded = rows.selectExpr(*row_columns, "posexplode(cells)").where(
        "col IS NOT NULL"
    )
    return exploded.selectExpr(*row_columns, "pos + 1 AS col_no", "col AS cell")


def _build_glob_predicate(pattern: str) -> Sql:
    wildcards = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    parts = re.split(r"(\*\*|\*|\?)", pattern)
    regex = literal(
        r"(?s)\A" + "".join(wildcards.get(p) or re.escape(p) for p in parts) + r"\z"
    )
    return f"startswith(file_path, {literal(parts[0])}) AND file_path RLIKE {regex}"


def _list_folders(
    system: arrow_fs.FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's entries. The root must exist, but subfolders deleted since being listed are skipped."""
    entries = (
        (prefix + entry.base_name, not entry.is_file, entry.size, entry.mtime_ns)
        for batch in batches
        for prefix in batch["prefix"].to_pylist()
        for entry in system.get_file_info(
            arrow_fs.FileSelector(f"{root}/{prefix}", allow_not_found=bool(prefix))
        )
        if entry.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
    )
    return (
        pa.record_batch(list(zip(*chunk)), schema=_LISTING_SCHEMA)
        for chunk in batched(entries, _ENTRIES_PER_BATCH)
    )
