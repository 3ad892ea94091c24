"""Split input files into work units and read them in evenly sized tasks.

A work unit is one sheet of a workbook, or the records that start in one byte range of a text file. All files
go through the same steps, regardless of size:

1. A parallel scan of the ranges reads each workbook's directory and counts each range's quotes and records.
2. Cumulative sums over a file's ranges determine each range's exact bounds, first row number and encoding.
3. The units are packed into tasks by size and parsed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.functions.text import MISSING_MARKERS
from creditloom.operators.packing import pack_into_tasks, estimate_task_count
from creditloom.operators.relational import replace_columns, derive_columns
from creditloom.sources import delimited, xlsx
from creditloom.sources.dropped_files import (
    DroppedFile,
    FileProblem,
    FileUnavailableError,
)

RANGE_BYTES_SETTING = "spark.creditloom.rangeBytes"
DEFAULT_RANGE_BYTES = 8 << 20
RANGES_PER_TASK = 8
# The minimum task size is the range size divided by this value.
TASKS_PER_RANGE = 64
TEXT, WORKBOOK = "text", "workbook"
LISTING_COLUMNS = ("file_path", "folder", "n_bytes", "modified")
# Schema of a non-empty row. ``cells`` starts at column 1 and has nulls for missing cells. ``plain_numbers``
# maps column numbers to the plain decimal form of numeric cells stored in scientific notation. ``ordinal``
# is the row's position among the sheet's non-empty rows.
ROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "plain_numbers": pa.map_(pa.int32(), pa.string()),
        "ordinal": pa.int32(),
    }
)

_ROW_SCHEMA_WITHOUT_ORDINAL = ROW_SCHEMA.remove(ROW_SCHEMA.get_field_index("ordinal"))
_ROW_SCHEMA_WITH_PROBLEM = ROW_SCHEMA.append(pa.field("problem", pa.string()))
_RECORD_STATS_TYPE = pa.struct(dict.fromkeys(delimited.RecordStats._fields, pa.int64()))
_SCAN_SCHEMA = pa.schema(
    dict.fromkeys(
        ["file_path", "folder", "file_kind", "problem", "encoding"], pa.string()
    )
    | dict.fromkeys(
        ["n_bytes", "modified", "part", "sheet_bytes", "quotes"], pa.int64()
    )
    | dict.fromkeys(["outside", "inside", "unmarked"], _RECORD_STATS_TYPE)
    | {"is_valid": pa.bool_()}
)
# Opening a unit costs about as much as parsing this many bytes.
_FILE_HEAD_BYTES = 1 << 10
_ROWS_PER_BATCH = 5_000


def get_range_bytes(spark: SparkSession) -> int:
    """Return the range size from :data:`RANGE_BYTES_SETTING`, aligned to a multiple of four bytes."""
    return (
        max(int(spark.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))) // 4, 1)
        * 4
    )


def split_into_ranges(files: DataFrame) -> DataFrame:
    """Return one row per byte range of each file, with ``start`` and ``stop``, repartitioned across tasks."""
    range_bytes = get_range_bytes(files.sparkSession)
    n_ranges, total_weight = files.selectExpr(
        f"coalesce(sum(n_bytes DIV {range_bytes} + 1), 1)",
        f"coalesce(sum(n_bytes + {_FILE_HEAD_BYTES}), 0)",
    ).first()
    n_tasks = min(
        n_ranges,
        estimate_task_count(
            files.sparkSession, total_weight, _get_min_task_bytes(range_bytes)
        ),
    )
    starts = derive_columns(
        files, start=f"explode(sequence(0L, greatest(n_bytes - 1, 0), {range_bytes}))"
    )
    ranges = derive_columns(starts, stop=f"least(start + {range_bytes}, n_bytes)")
    return ranges.repartition(n_tasks, "file_path", "start")


def plan_work_units(
    files: DataFrame, sheet: int | str | None, kind: str | None
) -> DataFrame:
    """Split each file into one or more parts. Parts with a non-null ``weight`` are the work units to read.

    Every part includes its file's ``file_kind`` and ``problem``. ``leads_file`` flags one part per file.
    """
    if "folder" in files.columns:
        ranges = split_into_ranges(files.select(*LISTING_COLUMNS))
    else:
        size_expr = "bigint(coalesce(octet_length(file_bytes), 0))"
        ranges = derive_columns(
            files.select("file_path", "file_bytes"),
            n_bytes=size_expr,
            start="0L",
            stop="n_bytes",
        )
    scan_fn = partial(_scan_ranges, sheet, kind, get_range_bytes(files.sparkSession))

    file_window = "OVER (PARTITION BY file_path)"
    running_window = "OVER (PARTITION BY file_path ORDER BY part)"
    parts = replace_columns(
        derive_columns(
            ranges.mapInArrow(scan_fn, from_arrow_schema(_SCAN_SCHEMA)),
            in_quotes=f"(sum(quotes) {running_window} - quotes) % 2 = 1",
            is_cut_off=f"sum(quotes) {file_window} % 2 = 1",
            leads_file=f"row_number() {running_window} = 1",
        ),
        is_valid=f"bool_and(is_valid) {file_window}",
        problem=f"max(problem) {file_window}",
    )
    is_corrupt = f"is_cut_off OR (NOT is_valid AND encoding <> '{delimited.UTF_8}')"
    parts = replace_columns(
        derive_columns(
            parts,
            own="IF(in_quotes, inside, coalesce(IF(is_valid, NULL, unmarked), outside))",
        ),
        encoding=f"IF(is_valid, encoding, '{delimited.LATIN_1}')",
        problem=f"coalesce(problem, IF({is_corrupt}, '{FileProblem.BROKEN}', NULL))",
    )
    units = parts.selectExpr(
        *LISTING_COLUMNS,
        *("file_kind", "problem", "leads_file", "part", "sheet_bytes", "encoding"),
        "IF(own.filled > 0, own.first, NULL) AS start",
        f"coalesce(lead(own.first) IGNORE NULLS {running_window}, n_bytes) AS stop",
        f"sum(own.records) {running_window} - own.records AS records_before",
        f"coalesce(sum(own.filled) {running_window} - own.filled, 0) AS filled_before",
    )
    weight_expr = f"coalesce(sheet_bytes, stop - start) + {_FILE_HEAD_BYTES}"
    return derive_columns(units, weight=f"IF(problem IS NULL, {weight_expr}, NULL)")


def partition_work_units(
    parts: DataFrame, files: DataFrame, n_units: int, total_weight: int
) -> DataFrame:
    """Repartition the work units by task. If ``files`` holds the file contents, attach each unit's bytes."""
    range_bytes = get_range_bytes(parts.sparkSession)
    units = parts.where("weight IS NOT NULL")
    max_task_bytes = RANGES_PER_TASK * range_bytes
    min_task_bytes = _get_min_task_bytes(range_bytes)
    units, n_tasks = pack_into_tasks(
        units, "file_path, part", n_units, total_weight, max_task_bytes, min_task_bytes
    )
    if "folder" not in files.columns:
        units = replace_columns(
            units.join(files.select("file_path", "file_bytes"), "file_path"),
            file_bytes="IF(start IS NULL, file_bytes, substr(file_bytes, int(start + 1), int(stop - start)))",
            start="0L",
            stop="stop - start",
        )
    return units.repartitionById(n_tasks, "task")


def read_work_units(units: DataFrame) -> DataFrame:
    """Parse work units into rows. A unit that cannot be fully read yields a single row with ``problem`` set."""
    return units.mapInArrow(_read_batches, from_arrow_schema(_ROW_SCHEMA_WITH_PROBLEM))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Convert Arrow batches to Python dicts one row at a time, since a row may hold an entire file."""
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _get_min_task_bytes(size: int) -> int:
    return max(size // TASKS_PER_RANGE, 1)


def _scan_ranges(
    sheet: int | str | None,
    kind: str | None,
    size: int,
    spans: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for span in iter_rows(spans)
        for part in _scan_file_range(span, sheet, kind, size)
    )
    return (
        pa.RecordBatch.from_pylist(chunk, _SCAN_SCHEMA)
        for chunk in batched(parts, _ROWS_PER_BATCH)
    )


def _scan_file_range(
    span: dict, sheet: int | str | None, kind: str | None, size: int
) -> list[dict]:
    metadata, parts = {name: span.get(name) for name in LISTING_COLUMNS}, []
    try:
        with DroppedFile.of(span).opened() as stream:
            magic_bytes = stream.read(4)
            metadata["file_kind"] = WORKBOOK if magic_bytes.startswith(b"PK") else TEXT
            selected_kind = (
                metadata["file_kind"] if kind in (None, metadata["file_kind"]) else None
            )
            if selected_kind == TEXT and sheet in (None, 1):
                for start in range(span["start"], span["stop"], size):
                    stats = delimited.scan_range(
                        stream, magic_bytes, start, min(start + size, span["stop"])
                    )
                    parts.append({"part": start} | stats._asdict())
            elif selected_kind == WORKBOOK and span["start"] == 0:
                workbook = xlsx.Workbook(stream)
                worksheets = (
                    ws for ws in workbook.sheets if sheet in (None, ws.number, ws.name)
                )
                parts = [
                    {"part": ws.number, "sheet_bytes": workbook.bytes_to_parse(ws)}
                    for ws in worksheets
                ]
    except (FileUnavailableError, *xlsx.PARSE_ERRORS) as error:
        return [metadata | {"problem": _classify_error(error)}]
    return [metadata | part for part in parts] or [metadata]


def _read_batches(units: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in iter_rows(units):
        try:
            with DroppedFile.of(unit).opened() as stream:
                buffer, row_numbers = _buffer_rows(_iter_unit_rows(unit, stream))
        except (FileUnavailableError, *xlsx.PARSE_ERRORS) as error:
            error_row = {
                "file_path": unit["file_path"],
                "problem": _classify_error(error),
            }
            yield pa.RecordBatch.from_pylist([error_row], _ROW_SCHEMA_WITH_PROBLEM)
            continue
        for batch in pa.ipc.open_stream(buffer):
            ordinals = (
                unit["filled_before"]
                + row_numbers.searchsorted(batch["row_no"].to_numpy())
                + 1
            )
            columns = [
                *batch.columns,
                pa.array(ordinals, pa.int32()),
                pa.nulls(len(batch), pa.string()),
            ]
            yield pa.record_batch(columns, schema=_ROW_SCHEMA_WITH_PROBLEM)


def _classify_error(error: Exception) -> FileProblem:
    return (
        error.problem if isinstance(error, FileUnavailableError) else FileProblem.BROKEN
    )


def _iter_unit_rows(unit: dict, stream: BinaryIO) -> Iterator[tuple]:
    if unit["file_kind"] == WORKBOOK:
        workbook = xlsx.Workbook(stream)
        worksheet = workbook.sheets[unit["part"] - 1]
        sheet_no = worksheet.number
        sheet_name = worksheet.name
        rows = workbook.rows(worksheet)
    else:
        stream.seek(unit["start"])
        text = stream.read(unit["stop"] - unit["start"]).decode(unit["encoding"])
        records = (
            dict(enumerate(fields, start=1)) for fields in delimited.parse_records(text)
        )
        sheet_no = 1
        sheet_name = None
        rows = enumerate(records, start=unit["records_before"] + 1)
    for row_no, values in rows:
        if cells := {
            col: text for col, text in values.items() if text not in MISSING_MARKERS
        }:
            plain_numbers = [
                (col, text.plain())
                for col, text in cells.items()
                if type(text) is xlsx.ScientificNumber
            ]
            columns = range(1, max(len(values), *cells) + 1)
            yield unit["file_path"], sheet_no, sheet_name, row_no, list(
                map(cells.get, columns)
            ), plain_numbers


def _buffer_rows(rows: Iterator[tuple]) -> tuple[pa.Buffer, np.ndarray]:
    """Buffer rows as bounded, compressed batches and sort their row numbers, as sheets may be out of order."""
    sink = pa.BufferOutputStream()
    row_numbers = [np.empty(0, np.int32)]
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(
        sink, _ROW_SCHEMA_WITHOUT_ORDINAL, options=options
    ) as writer:
        for chunk in batched(rows, _ROWS_PER_BATCH):
            writer.write(
                batch := pa.record_batch(
                    list(zip(*chunk)), schema=_ROW_SCHEMA_WITHOUT_ORDINAL
                )
            )
            row_numbers.append(batch["row_no"].to_numpy())
    return sink.getvalue(), np.sort(np.concatenate(row_numbers))
