"""Parse cell values from .xlsx files. Spark has no built-in .xlsx reader, so this runs on the executors."""

import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from functools import cached_property, lru_cache
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

# Exceptions that a truncated, encrypted or otherwise corrupt workbook can raise.
PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_CHUNK_BYTES = 1 << 14
_SCIENTIFIC_NOTATION_RE = re.compile(
    r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)[Ee][+-]?[0-9]+"
)
_ESCAPED_CHARACTER_RE = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class ScientificNumber(str):
    """The raw value of a numeric cell stored in scientific notation. Never used for text cells."""

    def plain(self) -> str:
        """Return the number in plain decimal notation, or unchanged if it is far outside the range of a double."""
        number = Decimal(self)
        return format(number, "f") if abs(number.adjusted()) < 400 else str(self)


class Sheet(NamedTuple):
    """Worksheet metadata, including the archive member that holds its cells."""

    number: int
    name: str
    hidden: bool
    member: str


class Workbook:
    """An .xlsx reader. Numbers are returned as stored; formats and formulas are not applied."""

    def __init__(self, stream: BinaryIO):
        self.archive = zipfile.ZipFile(stream)
        relationships = ElementTree.fromstring(
            self.archive.read("xl/_rels/workbook.xml.rels")
        )
        members_by_id = {
            rel.attrib["Id"]: posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            for rel in relationships
        }
        sheet_elements = ElementTree.fromstring(
            self.archive.read("xl/workbook.xml")
        ).iterfind("{*}sheets/*")
        self.sheets = [
            Sheet(
                number,
                element.attrib["name"],
                element.get("state", "visible") != "visible",
                members_by_id[
                    {_strip_namespace(key): value for key, value in element.items()}[
                        "id"
                    ]
                ],
            )
            for number, element in enumerate(sheet_elements, start=1)
        ]
        self._string_members = [
            members_by_id[rel.attrib["Id"]]
            for rel in relationships
            if rel.attrib["Type"].endswith("/sharedStrings")
        ]

    def bytes_to_parse(self, sheet: Sheet) -> int:
        """Return the uncompressed size of the sheet and shared strings XML, as listed in the ZIP directory."""
        return sum(
            self.archive.getinfo(name).file_size
            for name in (sheet.member, *self._string_members)
        )

    def rows(self, sheet: Sheet) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each stored row's number and its values keyed by column number. Both numbers are 1-based."""
        shared_strings = self._shared_strings
        row_no = 0
        for row in self._elements(sheet.member, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"no such row: {row_no}")
            col_no, values = 0, {}
            for cell in row:
                col_no = (
                    _parse_column_number(cell.get("r", "").rstrip("0123456789"))
                    or col_no + 1
                )
                values[col_no] = _parse_cell_value(cell, shared_strings)
            yield row_no, values

    @cached_property
    def _shared_strings(self) -> list[str]:
        return [
            _extract_text(item)
            for member in self._string_members
            for item in self._elements(member, "si")
        ]

    def _elements(self, member: str, tag: str) -> Iterator[ElementTree.Element]:
        """Stream ``tag`` elements, pruning the tree. Parser events would cost several Python calls per cell."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(member) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                yield from _pop_completed_elements(document, tag, is_open=True)
        parser.close()
        yield from _pop_completed_elements(document, tag, is_open=False)


def _pop_completed_elements(
    parent: ElementTree.Element, tag: str, is_open: bool
) -> list[ElementTree.Element]:
    """Remove the fully parsed descendants of ``parent`` and return those matching ``tag``."""
    completed = parent[:-1] if is_open else parent[:]
    matches = []
    del parent[: len(completed)]
    for child in completed:
        matches += (
            [child]
            if _strip_namespace(child.tag) == tag
            else _pop_completed_elements(child, tag, is_open=False)
        )
    if len(parent) and _strip_namespace(parent[0].tag) != tag:
        matches += _pop_completed_elements(parent[0], tag, is_open=True)
    return matches


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    for child in cell:
        if (tag := _strip_namespace(child.tag)) == "is":
            return _extract_text(child)
        if tag == "v" and (text := child.text):
            if (cell_type := cell.get("t", "n")) == "s":
                return shared_strings[int(text)]
            is_scientific = (
                cell_type == "n"
                and ("E" in text or "e" in text)
                and _SCIENTIFIC_NOTATION_RE.fullmatch(text)
            )
            return ScientificNumber(text) if is_scientific else text
    return ""


@lru_cache(maxsize=256)
def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


@lru_cache(maxsize=16_384)
def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= 16_384:
        raise ValueError(f"no such column: {letters}")
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if _strip_namespace(child.tag) == "r" else [child])
    ]
    text = "".join(
        node.text or "" for node in nodes if _strip_namespace(node.tag) == "t"
    )
    return _ESCAPED_CHARACTER_RE.sub(lambda match: chr(int(match[1], 16)), text)
