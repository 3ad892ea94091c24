"""Tests for ingesting manually created reports, using synthetic files (some deliberately corrupt)."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from html import unescape

import pyarrow.parquet as pq
import pytest

from creditloom.jobs import intake
from creditloom.operators.limits import get_effective_limits
from creditloom.operators.sheets import (
    find_column_by_name,
    detect_headers,
    read_columns,
)
from creditloom.sources import drop_folder
from creditloom.sources.inputs import Inputs
from tests.builders import TODAY, collect_by_key, drop, build_workbook

MISSING_VALUES = ("", "NA", "NULL")


def create_drop_folder_inputs(spark, folder, files):
    drop(folder / "report_files", files)
    return Inputs(spark, str(folder))


def unreadable(report):
    return set(collect_by_key(report.table("unreadable_files"), "file_path", "n_bytes"))


def test_scan_text_reports(spark, tmp_path, output_dir):
    files = {
        "quoted.csv": 'a,"b,\r\n""c""",NA\r\n\r\n,,\n"", d ,""""\n\nlone\rreturn',
        "odd name #1 100%/utf8.xlsx": "﻿é".encode(),
        "little.csv": "﻿é,🙂".encode("utf-16-le"),
        "big.csv": "﻿é".encode("utf-16-be"),
        "latin.csv": "é".encode("latin-1"),
        "_north/deep/down/.hidden.csv.gz": "x",
        "odd name #1 100%/empty.csv": "",
        "cut in a quote.csv": 'a,"b',
        "cut in a character.csv": "ab".encode("utf-16")[:-1],
    }
    report = intake.scan_text_reports(
        create_drop_folder_inputs(spark, tmp_path, files), output_dir, TODAY
    )
    assert collect_by_key(
        report.table("cells"), "struct(file_path, row_no, col_no)", "cell"
    ) == {
        ("quoted.csv", 1, 1): "a",
        ("quoted.csv", 1, 2): 'b,\r\n"c"',
        ("quoted.csv", 3, 2): " d ",
        ("quoted.csv", 3, 3): '"',
        ("quoted.csv", 4, 1): "lone\rreturn",
        ("odd name #1 100%/utf8.xlsx", 1, 1): "é",
        ("little.csv", 1, 1): "é",
        ("little.csv", 1, 2): "🙂",
        ("big.csv", 1, 1): "é",
        ("latin.csv", 1, 1): "é",
        ("_north/deep/down/.hidden.csv.gz", 1, 1): "x",
    }
    assert unreadable(report) == set(list(files)[-3:])


def test_long_records_are_not_truncated(spark, tmp_path):
    text = 'say ""hi"", ' * 50_000
    files_df = create_drop_folder_inputs(
        spark, tmp_path, {"long.csv": f'"{text}",end'}
    )["report_files"]
    assert drop_folder.read_sheet_rows(files_df).first().cells == [
        text.replace('""', '"'),
        "end",
    ]


SAMPLE_WORKBOOK = build_workbook(
    {
        "Front": '<row r="3"><c r="B3" t="s"><v>0</v></c><c r="AA3"><v>1.50</v></c></row>',
        "Back": '<row><c/><c t="inlineStr"><is><t> a &amp; b_x000D_</t></is></c><c><v>NA</v></c></row>',
    },
    shared_strings="<si><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si>",
)


def test_ingest_workbooks(spark, tmp_path, output_dir):
    partially_corrupt = build_workbook(
        {"Good": "<row><c><v>1</v></c></row>", "Bad": "<row>"}
    )
    files = {
        "book.xlsx": SAMPLE_WORKBOOK,
        "cut.xlsx": SAMPLE_WORKBOOK[:200],
        "half.xlsx": partially_corrupt,
        "a.csv": "a",
    }
    report = intake.ingest_workbooks(
        create_drop_folder_inputs(spark, tmp_path, files), output_dir, TODAY
    )
    assert sorted(map(tuple, report.table("cells").collect())) == [
        ("book.xlsx", 1, "Front", 3, 2, "bold"),
        ("book.xlsx", 1, "Front", 3, 27, "1.50"),
        ("book.xlsx", 2, "Back", 1, 2, " a & b\r"),
    ]
    assert unreadable(report) == {"cut.xlsx", "half.xlsx"}


@pytest.mark.parametrize("sheet", [2, "Back"])
def test_selects_sheet_by_name_or_position(spark, tmp_path, sheet):
    files_df = create_drop_folder_inputs(
        spark, tmp_path, {"book.xlsx": SAMPLE_WORKBOOK, "a.csv": "a"}
    )["report_files"]
    assert collect_by_key(
        drop_folder.read_sheet_rows(files_df, sheet), "sheet_no", "sheet_name"
    ) == {2: "Back"}


def test_selects_columns_by_name_or_position(spark, tmp_path):
    files_df = create_drop_folder_inputs(
        spark, tmp_path, {"a.csv": "0,Title\n0,x,y,z\n0,1,2,3"}
    )["report_files"]
    rows_df = drop_folder.read_sheet_rows(files_df)
    selected_df = read_columns(
        rows_df, detect_headers(rows_df), first=1, z=find_column_by_name("z"), none=9
    )
    assert collect_by_key(selected_df, "row_no", "first", "z", "none") == {
        3: ("1", "3", None)
    }


def reference_cells(content):
    """Yield ((sheet, row, column), value) for each cell, using only the standard library."""
    if not content.startswith(b"PK"):
        try:
            text = content.decode(
                "utf-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "utf-8-sig"
            )
        except UnicodeDecodeError:
            text = content.decode("latin-1")
        records = (
            []
            if text.count('"') % 2
            else filter(None, csv.reader(io.StringIO(text, newline="")))
        )
        for row_no, record in enumerate(records, start=1):
            yield from (
                ((1, row_no, col_no), cell)
                for col_no, cell in enumerate(record, start=1)
            )
    elif zipfile.is_zipfile(io.BytesIO(content)):
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name.removeprefix("xl/"): archive.read(name).decode()
            for name in archive.namelist()
        }
        for sheet_no, relationship_id in enumerate(
            re.findall('r:id="(.*?)"', parts["workbook.xml"]), start=1
        ):
            sheet_path = re.search(
                f'Id="{relationship_id}".*?Target="(.*?)"',
                parts["_rels/workbook.xml.rels"],
            )[1]
            cell_matches = re.findall(
                r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[sheet_path], re.DOTALL
            )
            for col_letter, row_no, attributes, body in cell_matches:
                if 't="s"' in attributes:
                    body = parts["sharedStrings.xml"].split("<si>")[
                        int(re.sub("<.*?>", "", body)) + 1
                    ]
                yield (sheet_no, int(row_no), ord(col_letter) - 64), unescape(
                    re.sub("<.*?>", "", body)
                )


def reference_header(cells):
    nonzero_positions = [position for position, cell in cells.items() if cell != "0"]
    columns = range(
        min((col for _, col in nonzero_positions), default=0),
        max(col for _, col in cells) + 1,
    )
    rows = sorted({row for row, _ in cells})
    for row_rank, row in enumerate(rows, start=1):
        if 2 * sum(cell_row == row for cell_row, _ in nonzero_positions) >= len(
            columns
        ):
            return (
                columns[0],
                row,
                [cells.get((row, col), "") for col in columns],
                len(rows) - row_rank,
            )
    return None


def test_cells_and_headers_match_reference_parser(spark, larger_sample_dir):
    expected_cells = {}
    cells_by_sheet = defaultdict(dict)
    for file in pq.read_table(f"{larger_sample_dir}/report_files.parquet").to_pylist():
        for (sheet_no, *cell_key), cell in reference_cells(file["file_bytes"]):
            if cell not in MISSING_VALUES:
                expected_cells[file["file_path"], sheet_no, *cell_key] = cell
                cells_by_sheet[file["file_path"], sheet_no][*cell_key] = cell
    expected_headers = {
        sheet: header
        for sheet, cells in cells_by_sheet.items()
        if (header := reference_header(cells))
    }

    rows_df = drop_folder.read_sheet_rows(
        Inputs(spark, larger_sample_dir)["report_files"]
    )
    cell_key = "struct(file_path, sheet_no, row_no, col_no)"
    assert (
        collect_by_key(drop_folder.cells(rows_df), cell_key, "cell") == expected_cells
    )
    headers_df = detect_headers(rows_df)
    assert (
        collect_by_key(
            headers_df, "struct(file_path, sheet_no)", *headers_df.columns[2:]
        )
        == expected_headers
    )


def test_loads_only_latest_portfolio_report(spark, tmp_path, output_dir):
    files = {
        "portfolio/a/2026-10-05.csv": "CUST ID\n1",
        "portfolio/a/2026-10-06.csv": (
            "Loans,,\nPrincipal Outstanding,CUST ID,CUST ID\n"
            '"1,200.50",12.0,99\n-,9007199254740993,\n5,Total,'
        ),
        "portfolio/b/2026-10-05.csv": "CUST ID\n2",
        "portfolio/b/2026-10-06.csv": "",
        "scrub/a/2026-10-07.csv": "CUST ID\n3",
    }
    report = intake.load_latest_portfolio(
        create_drop_folder_inputs(spark, tmp_path, files), output_dir, TODAY
    )
    assert collect_by_key(
        report.table("rows"),
        "cust_id",
        "office",
        "row_no",
        "loan_product",
        "outstanding",
    ) == {
        12: ("a", 3, None, 1_200.5),
        2**53 + 1: ("a", 4, None, None),
    }
    assert collect_by_key(report.table("set_aside"), "row_no", "cells") == {
        5: ["5", "Total", None]
    }
    assert unreadable(report) == {"portfolio/b/2026-10-06.csv"}


def test_application_headers_are_conformed(spark, tmp_path, output_dir):
    files = {
        "scrub/a/raw.xlsx": "LEAD_ID,STATE,State,CB_DATE,Blank Intentionally_7\n1, North,x,46302,9000",
        "scrub/b/standard.xlsx": (
            "Family Monthly Income,Household Total Monthly Income,LEAD ID,LEAD ID\n"
            "8000,,2,7\n0,7000,2,7\n1,1,,7"
        ),
    }
    report = intake.conform_applications(
        create_drop_folder_inputs(spark, tmp_path, files), output_dir, TODAY
    )
    assert sorted(
        map(tuple, report.table("rows").drop("branch_name", "member_address").collect())
    ) == [
        ("scrub/a/raw.xlsx", 2, 1, " North", date(2026, 10, 7), 9_000, 9_000),
        ("scrub/b/standard.xlsx", 2, 2, None, None, None, 8_000),
        ("scrub/b/standard.xlsx", 3, 2, None, None, 7_000, None),
    ]
    duplicate_headers = collect_by_key(
        report.table("repeated_headers"), "file_path", "column_name"
    )
    assert duplicate_headers == {"scrub/b/standard.xlsx": "LEAD ID"}
    assert report.table("set_aside").count() == 1


@pytest.mark.parametrize(
    "aliases",
    ["No,Combined Name,Bureau Name\n1,Alder,Alder Ltd", "One,Two\nAlder Ltd,Alder"],
)
def test_loads_policy_from_manually_maintained_files(spark, tmp_path, aliases):
    files = {
        "master.csv": (
            "PRODUCT LIST ,proposed emi, Branch ,Product,Credit Limit - Good Score\n"
            'IGL 1,"2,000",Hill,MTL,100\nIGL 1,"3,000",Lake,MTL,200'
        ),
        "supplement.csv": "Branch,Product,Credit Limit - Bad Score\nHILL,MTL,50",
        "aliases.xlsx": aliases,
    }
    drop(tmp_path / "policy", files)
    inputs = Inputs(spark, str(tmp_path))
    assert collect_by_key(inputs.terms.names, "name", "proposed_emi") == {
        "IGL 1": 3_000
    }
    assert collect_by_key(inputs.terms.aliases, "name", "alias_to") == {
        "Alder Ltd": "Alder"
    }
    limits = collect_by_key(
        get_effective_limits(inputs["policy_sheet"]),
        "branch_key",
        "good_limit",
        "bad_limit",
    )
    assert limits == {"HILL": (None, 50), "LAKE": (200, None)}
