"""Round-trip tests that write workbooks and read them back cell by cell."""

import cProfile
import io
from concurrent.futures import ProcessPoolExecutor
from datetime import date
from multiprocessing import get_context

import pyarrow as pa

from creditloom.scratch import materialise
from creditloom.sinks import xlsx
from creditloom.sinks.workbooks import SheetSpec, count_sheet_rows, write_workbooks
from creditloom.sources.xlsx import Workbook
from tests.builders import collect_by_key, settings, build_workbook


def read_workbook_contents(path):
    with path.open("rb") as stream:
        workbook = Workbook(stream)
        assert workbook.archive.testzip() is None
        return {
            (sheet.name, sheet.hidden): [
                list(values.values()) for _, values in workbook.rows(sheet)
            ]
            for sheet in workbook.sheets
        }


def test_round_trip_with_long_and_empty_sheets(spark, tmp_path):
    numbers_df = spark.range(100).selectExpr(
        "IF(id < 95, 'a/b', 'A B') AS branch", "id"
    )
    notes = {
        "branch": ["a/b", "a/b", ""],
        "note": [" <b>&</row>\r\n_x0041_ गाँव", "bell\x07", None],
        "amount": [1.5, None, 3.0],
        "day": [date(2026, 10, 7), None, None],
    }
    sheets = [
        SheetSpec("Numbers", numbers_df, ["id"]),
        SheetSpec(
            "Notes & more",
            spark.createDataFrame(pa.table(notes)),
            ["note"],
            hidden=True,
        ),
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        manifest_df = materialise(
            write_workbooks(sheets, "branch", str(tmp_path), max_sheet_rows=40)
        )

    files = collect_by_key(manifest_df, "branch", "file_name")
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(files.values())
    *number_sheets, notes_sheet = read_workbook_contents(
        tmp_path / files["a/b"]
    ).items()
    assert [name for (name, _), _ in number_sheets][:3] == [
        "Numbers",
        "Numbers (2)",
        "Numbers (3)",
    ]
    assert all(rows[0] == ["id"] and len(rows) <= 41 for _, rows in number_sheets)
    assert [row for _, rows in number_sheets for row in rows[1:]] == [
        [str(n)] for n in range(95)
    ]
    assert notes_sheet == (
        ("Notes & more", True),
        [
            ["note", "amount", "day"],
            [notes["note"][0], "1.5", "2026-10-07"],
            ["bell�", "", ""],
        ],
    )

    row_counts_df = count_sheet_rows(manifest_df, "branch", str(tmp_path))
    assert collect_by_key(row_counts_df, "struct(branch, sheet_name)", "n_rows") == {
        ("a/b", "Numbers"): 95,
        ("a/b", "Notes & more"): 2,
        ("A B", "Numbers"): 5,
        ("A B", "Notes & more"): 0,
        ("", "Numbers"): 0,
        ("", "Notes & more"): 1,
    }


def test_renders_rows_into_one_buffer_and_sets_xml_space_only_when_needed():
    rows = xlsx.render_rows(
        [
            pa.array(["skipped", "a b", None, "é ", "a b"]),
            pa.array([0, 1.5, None, -0.0, 1.5]),
        ]
    )
    plain_row = '<row><c t="inlineStr"><is><t>a b</t></is></c><c><v>1.5</v></c></row>'
    trailing_space_row = '<row><c t="inlineStr"><is><t xml:space="preserve">é </t></is></c><c><v>-0</v></c></row>'
    assert (
        xlsx.get_row_buffer(rows[1:]).to_pybytes().decode()
        == f"{plain_row}<row><c/><c/></row>{trailing_space_row}{plain_row}"
    )


def rows_and_python_calls(content):
    workbook = Workbook(io.BytesIO(content))
    with cProfile.Profile(builtins=False) as profile:
        rows = dict(workbook.rows(workbook.sheets[0]))
    return rows, sum(entry.callcount for entry in profile.getstats())


def test_reading_a_cell_takes_about_one_python_call():
    cells = '<c r="A{0}"><v>4100000017</v></c><c r="C{0}"><v>1.5e3</v></c><c r="AA{0}"><v>2</v></c><c/>'
    sheet = "".join(f"<row>{cells.format(row_no)}</row>" for row_no in range(1, 1_001))
    # Use a new process: the profiler is process-wide and would count the cleanup of other tests' JVM objects.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        rows, call_count = pool.submit(
            rows_and_python_calls, build_workbook({"One": sheet})
        ).result()
    assert rows == dict.fromkeys(
        range(1, 1_001), {1: "4100000017", 3: "1.5e3", 27: "2", 28: ""}
    )
    assert rows[1][3].plain() == "1500"
    assert call_count < 2 * 4_000
