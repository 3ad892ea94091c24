"""Tests for reading files by byte range and sheet. The files are synthetic, and many are deliberately corrupt."""

import io
import random
from collections import defaultdict
from itertools import count

import pyarrow as pa
import pytest

from creditloom.operators import packing
from creditloom.sources import drop_folder, dropped_files, work_units
from creditloom.sources.inputs import Inputs
from creditloom.sources.work_units import RANGE_BYTES_SETTING
from tests.builders import collect_by_key, drop, settings, build_workbook

CSV_FRAGMENTS = [
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    '""',
    '"a\nb"',
    '"\n,\r\n"',
    '"N"',
    "NA",
    "NULL",
    "A",
    "x",
    "é",
]
# In UTF-16, these include the byte values of a newline and a quote.
UNICODE_FRAGMENTS = ["🙂", "\u0a22", "\u220a", "\ufeff"]


def reference_rows(content: bytes) -> list[tuple]:
    """Return (row number, ordinal, cells) for each non-empty row, parsing one character at a time."""
    is_utf16 = content[:2] in (b"\xff\xfe", b"\xfe\xff")
    try:
        text = content.decode("utf-16" if is_utf16 else "utf-8-sig")
    except UnicodeDecodeError:
        text = '"' if is_utf16 else content.decode("latin-1")
    records, fields, in_quotes, in_record = [], [""], False, False
    for prev_char, char, next_char in zip(f" {text}", text, f"{text[1:]} "):
        if char == '"':
            fields[-1] += '"' * (not in_quotes and prev_char == '"')
            in_quotes, in_record = not in_quotes, True
        elif not in_quotes and char == "\n":
            records, fields, in_record = records + [fields] * in_record, [""], False
        elif not in_quotes and char == ",":
            fields, in_record = [*fields, ""], True
        elif in_quotes or char + next_char != "\r\n":
            fields[-1], in_record = fields[-1] + char, True
    records = [] if in_quotes else records + [fields] * in_record
    rows = (
        [None if x in ("", "NA", "NULL") else x for x in record] for record in records
    )
    ordinals = count(1)
    return [
        (row_no, next(ordinals), cells)
        for row_no, cells in enumerate(rows, start=1)
        if any(cells)
    ]


def random_file(rng: random.Random) -> bytes:
    encoding = rng.choice(["utf-8", "utf-8", "utf-16-le", "utf-16-be", "latin-1"])
    text = "".join(
        rng.choices(
            CSV_FRAGMENTS + UNICODE_FRAGMENTS * (encoding != "latin-1"),
            k=rng.randrange(40),
        )
    )
    has_bom = "16" in encoding or (encoding == "utf-8" and rng.random() < 0.5)
    content = ("\ufeff" * has_bom + text).encode(encoding)
    return rng.choice(
        [content, content, content, content + b"\xe9", content[: rng.randrange(60)]]
    )


def collect_rows_by_file(files_df) -> dict[str, list[tuple]]:
    rows_by_file = defaultdict(list)
    for row in sorted(
        drop_folder.read_sheet_rows(files_df).collect(), key=lambda row: row.row_no
    ):
        rows_by_file[row.file_path].append((row.row_no, row.ordinal, row.cells))
    return rows_by_file


def collect_units_by_task(files_df) -> list[list]:
    parts_df = work_units.plan_work_units(files_df, None, None)
    units_df = work_units.partition_work_units(
        parts_df, files_df, *parts_df.selectExpr("count(weight)", "sum(weight)").first()
    )
    units_by_task = defaultdict(list)
    for unit in units_df.selectExpr(
        "spark_partition_id() AS task", "file_path", "part", "weight"
    ).collect():
        units_by_task[unit.task].append(unit)
    return list(units_by_task.values())


@pytest.mark.parametrize(
    ("size", "as_table"), [(4, False), (12, True), (32, False), (1 << 20, True)]
)
def test_parsed_rows_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, size, as_table
):
    monkeypatch.setattr(work_units, "RANGES_PER_TASK", 1 << 20)
    rng = random.Random(size)
    contents = {f"{number}.csv": random_file(rng) for number in range(400)}
    contents["wide.csv"] = b"a\n" + 2_500 * b"," + b"\n" + 2_500 * b"," + b"b"
    contents["marked but latin.csv"] = b"\xef\xbb\xbf\n\xe9"
    if as_table:
        files_df = spark.createDataFrame(
            pa.table(list(zip(*contents.items())), ["file_path", "file_bytes"])
        )
    else:
        drop(tmp_path, contents)
        files_df = drop_folder.read_drop_folder(spark, str(tmp_path))
    with settings(spark, {RANGE_BYTES_SETTING: size}):
        rows_by_file = collect_rows_by_file(files_df)
    for path, content in contents.items():
        assert rows_by_file[path] == reference_rows(content), content


def test_large_file_is_split_evenly_across_tasks(spark, tmp_path):
    content = "".join(f'{n},"line\r\nbreak, ""{n}"""\r\n' for n in range(1, 20_001))
    drop(tmp_path, {"large.csv": content})
    files_df = drop_folder.read_drop_folder(spark, str(tmp_path))
    with settings(spark, {RANGE_BYTES_SETTING: 8_000}):
        task_weights = [
            sum(unit.weight for unit in task)
            for task in collect_units_by_task(files_df)
        ]
        rows = collect_rows_by_file(files_df)["large.csv"]
    assert len(task_weights) >= 8 and max(task_weights) < sum(task_weights) / 7
    assert rows == [(n, n, [str(n), f'line\r\nbreak, "{n}"']) for n in range(1, 20_001)]


def test_small_files_use_few_tasks_regardless_of_shuffle_partitions(spark, tmp_path):
    drop(tmp_path, {f"{number}.csv": 100 * "a,b\n" for number in range(200)})
    files_df = drop_folder.read_drop_folder(spark, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": 500}):
        step_dfs = work_units.split_into_ranges(
            files_df
        ), drop_folder.detect_file_changes(files_df, 200)
        assert [df.rdd.getNumPartitions() for df in step_dfs] == [3, 4]
        assert sorted(map(len, collect_units_by_task(files_df))) == [66, 67, 67]


def test_largest_sheet_gets_dedicated_task(spark, larger_sample_dir):
    tasks = collect_units_by_task(
        drop_folder.filter_by_glob(
            Inputs(spark, larger_sample_dir)["export_files"], "bureau/**"
        )
    )
    (largest, *colocated_units), *other_tasks = sorted(
        tasks, key=lambda task: -max(unit.weight for unit in task)
    )
    assert (largest.part, colocated_units) == (2, [])
    assert any(
        unit.file_path == largest.file_path for task in other_tasks for unit in task
    )


@pytest.mark.parametrize("units_per_lane", [1_000, 10**6])
def test_packing_isolates_oversized_units_and_balances_small_ones(
    spark, monkeypatch, units_per_lane
):
    monkeypatch.setattr(packing, "UNITS_PER_LANE", units_per_lane)
    units_df = spark.range(3_000).selectExpr(
        "id", "IF(id < 7, 5000 * (id + 1), id % 100 + 1) AS weight"
    )
    packed_df, n_tasks = packing.pack_into_tasks(
        units_df, "id", 3_000, 291_472, most_per_task=4_000
    )
    tasks = defaultdict(list)
    for unit in packed_df.collect():
        tasks[unit.task].append(unit.weight)
    assert max(tasks) < n_tasks and sum(map(sum, tasks.values())) == 291_472
    assert all(
        len(weights) == 1 if max(weights) > 4_000 else sum(weights) < 4_100
        for weights in tasks.values()
    )


def test_large_sheet_yields_bounded_batches_or_only_an_error():
    reversed_xml = "".join(
        f'<row r="{n}"><c><v>{n}</v></c></row>' for n in range(24_000, 0, -2)
    )

    def read_batches(rows_xml):
        unit = {
            "file_path": "large",
            "file_kind": "workbook",
            "part": 1,
            "filled_before": 0,
        }
        units = pa.RecordBatch.from_pylist(
            [unit | {"file_bytes": build_workbook({"One": rows_xml})}]
        )
        return list(work_units._read_batches([units]))

    batches = read_batches(reversed_xml)
    assert [batch.num_rows for batch in batches] == [5_000, 5_000, 2_000]
    assert all(
        row["row_no"] == 2 * row["ordinal"]
        for batch in batches
        for row in batch.to_pylist()
    )
    (error_batch,) = read_batches(reversed_xml + "<row>")
    assert error_batch.select(["row_no", "problem"]).to_pylist() == [
        {"row_no": None, "problem": "broken"}
    ]


def test_file_failing_in_any_task_yields_no_rows_and_is_reported(spark, tmp_path):
    corrupt_workbook = build_workbook(
        {"Good": "<row><c><v>1</v></c></row>", "Bad": "<row>"}
    )
    contents = {"half.xlsx": corrupt_workbook, "cut.csv": 12_000 * "a,b\n" + '"'}
    contents |= {"gone/c.csv": "a", "grown.csv": "a"}
    drop(tmp_path, contents | {"sound.csv": "a"})
    files_df = drop_folder.read_drop_folder(spark, str(tmp_path))
    (tmp_path / "gone").rename(tmp_path / "elsewhere")
    drop(tmp_path, {"grown.csv": "a,b"})
    with settings(spark, {RANGE_BYTES_SETTING: 4_000}):
        sheets = drop_folder.read_sheets(files_df)
    assert collect_by_key(sheets.rows, "file_path", "cells") == {"sound.csv": ["a"]}
    problems = collect_by_key(sheets.files_without(sheets.rows), "file_path", "problem")
    assert problems == dict(zip(contents, ["broken", "broken", "vanished", "changed"]))


@pytest.mark.parametrize("error", [TimeoutError, PermissionError])
def test_storage_error_is_not_treated_as_file_corruption(error):
    class FailingFile:
        def read_at(self, *_):
            raise error

    expected = (
        dropped_files.FileUnavailableError
        if error is PermissionError
        else dropped_files.RetryableStorageError
    )
    stream = io.BufferedReader(dropped_files._RandomAccessReader(FailingFile(), 1_000))
    with pytest.raises(expected):
        list(work_units._iter_unit_rows({"file_kind": "workbook"}, stream))
