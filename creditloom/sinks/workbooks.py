"""Write one .xlsx workbook per key value on the executors.

Each file has a single writer, but keys can be heavily skewed. Rows are therefore sorted, rendered and
compressed in evenly sized range partitions across the cluster, and the task that writes a file only
concatenates the compressed chunks.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.files import HadoopFileSystem
from creditloom.operators.relational import union_all
from creditloom.session import get_shuffle_partitions
from creditloom.shipping import ship_library
from creditloom.sinks import xlsx
from creditloom.sources import xlsx as xlsx_source

# The .xlsx row limit, minus the header row.
MAX_SHEET_ROWS = 1_048_575

_CHUNK_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "sheet": pa.int32(),
        "place": pa.int64(),
        "n_rows": pa.int32(),
        "size": pa.int64(),
        "checksum": pa.int64(),
        "data": pa.binary(),
    }
)


class SheetSpec(NamedTuple):
    """A sheet to write to every workbook. ``rows`` must include the key column, and ``order`` must have no ties."""

    name: str
    rows: DataFrame
    order: Sequence[str]
    hidden: bool = False


def write_workbooks(
    sheets: Sequence[SheetSpec],
    key: str,
    folder: str,
    max_sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Return each key with the ``file_name`` of its workbook. The files are written when the result is evaluated.

    Every workbook contains every sheet. Rows beyond ``max_sheet_rows`` overflow into "name (2)", "name (3)"
    and so on. Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    spark = sheets[0].rows.sparkSession
    ship_library(spark)
    fs, root = HadoopFileSystem(spark).for_tasks(folder)
    sheet_layouts = [
        (sheet.name, sheet.hidden, sheet.rows.drop(key).columns) for sheet in sheets
    ]

    def write_sheets(writer: xlsx.WorkbookWriter, chunks: Iterator[dict]) -> None:
        chunk = next(chunks, None)
        for sheet_index, (name, hidden, columns) in enumerate(sheet_layouts):
            part = 0
            while part == 0 or chunk and chunk["sheet"] == sheet_index:
                part = part + 1
                remaining_rows = max_sheet_rows
                sheet_chunks = []
                while (
                    chunk
                    and chunk["sheet"] == sheet_index
                    and chunk["n_rows"] <= remaining_rows
                ):
                    sheet_chunks.append(
                        xlsx.Piece(chunk["size"], chunk["checksum"], chunk["data"])
                    )
                    remaining_rows -= chunk["n_rows"]
                    chunk = next(chunks, None)
                writer.add_sheet(
                    name if part == 1 else f"{name} ({part})",
                    hidden,
                    columns,
                    sheet_chunks,
                )
        writer.finish()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs.create_dir(root)
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for key_value, workbook_chunks in groupby(chunks, itemgetter("workbook")):
            slug = re.sub("[^A-Za-z0-9]+", "-", key_value).strip("-")[:60] or "unnamed"
            file_name = (
                f"{slug}-{hashlib.sha256(key_value.encode()).hexdigest()[:16]}.xlsx"
            )
            temp_path = f"{root}/_{uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                write_sheets(xlsx.WorkbookWriter(stream), workbook_chunks)
            fs.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch({key: [key_value], "file_name": [file_name]})

    return (
        union_all(
            *(
                _build_compressed_chunks(sheet, key, index, max_sheet_rows)
                for index, sheet in enumerate(sheets)
            )
        )
        .repartition(get_shuffle_partitions(spark), "workbook")
        .sortWithinPartitions("workbook", "sheet", "place")
        .mapInArrow(write_partition, f"{key} string, file_name string")
    )


def count_sheet_rows(workbooks_df: DataFrame, key: str, folder: str) -> DataFrame:
    """Read back the written workbooks and count the data rows of each sheet, including its overflow sheets."""
    spark = workbooks_df.sparkSession
    ship_library(spark)
    fs, root = HadoopFileSystem(spark).for_tasks(folder)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in (row for batch in batches for row in batch.to_pylist()):
            counts_by_sheet = {}
            with fs.open_input_file(f"{root}/{record['file_name']}") as stream:
                workbook = xlsx_source.Workbook(stream)
                for sheet in workbook.sheets:
                    base_name = re.sub(r" \(\d+\)$", "", sheet.name)
                    default_entry = {
                        key: record[key],
                        "sheet_name": base_name,
                        "hidden": sheet.hidden,
                        "n_rows": 0,
                    }
                    with workbook.archive.open(sheet.member) as sheet_xml:
                        counts_by_sheet.setdefault(base_name, default_entry)[
                            "n_rows"
                        ] += xlsx.count_data_rows(sheet_xml)
            yield pa.RecordBatch.from_pylist(list(counts_by_sheet.values()))

    return workbooks_df.repartition(get_shuffle_partitions(spark), key).mapInArrow(
        count_rows, f"{key} string, sheet_name string, hidden boolean, n_rows bigint"
    )


def _build_compressed_chunks(
    sheet: SheetSpec, key: str, sheet_index: int, max_rows: int
) -> DataFrame:
    """Render a sheet's rows as compressed chunks, each for a single workbook. ``place`` is the chunk sort key."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_values, row_ids, *columns = batch.columns
            xml_rows, chunks = xlsx.render_rows(columns), []
            for run_start, run_end in pairwise(
                [0, *pc.run_end_encode(key_values).run_ends.to_pylist()]
            ):
                for offset in range(run_start, run_end, max_rows):
                    chunk_rows = xml_rows[offset : min(offset + max_rows, run_end)]
                    chunk_key = (
                        key_values[offset].as_py(),
                        sheet_index,
                        row_ids[offset].as_py(),
                    )
                    chunks.append(
                        (
                            *chunk_key,
                            len(chunk_rows),
                            *xlsx.deflate_chunk(xlsx.get_row_buffer(chunk_rows)),
                        )
                    )
            yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)

    sort_columns = (key, *sheet.order)
    return (
        sheet.rows.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(key, "monotonically_increasing_id()", f"* EXCEPT ({key})")
        .mapInArrow(compress_batches, from_arrow_schema(_CHUNK_SCHEMA))
    )
