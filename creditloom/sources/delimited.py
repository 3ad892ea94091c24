"""Parse CSV records from a file, one byte range at a time.

Spark's CSV source uses one encoding for all files, provides no record numbers, and cannot split a file with
quoted line breaks. Whether a line break ends a record depends on the preceding quotes, so each range is
first scanned assuming it starts outside quotes and assuming it starts inside them (Ge et al., "Speculative
distributed CSV data parsing", 2019). A cumulative quote count then determines which assumption holds.
"""

import codecs
import re
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO, NamedTuple

import numpy as np

from creditloom.functions.text import MISSING_MARKERS

UTF_8, LATIN_1 = "utf-8", "latin-1"

_BOMS = {
    "utf-16-le": codecs.BOM_UTF16_LE,
    "utf-16-be": codecs.BOM_UTF16_BE,
    UTF_8: codecs.BOM_UTF8,
}
_UTF16_DTYPES = {"utf-16-le": "<u2", "utf-16-be": ">u2"}
_RECORD_RE = re.compile(r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++')
_FIELD_AND_COMMA_RE = re.compile(r'((?:"[^"]*+"|[^",]++)*+),')
# Captures a quoted segment's content, plus one quote if another segment follows directly (an escaped quote).
_QUOTED_RE = re.compile(r'"([^"]*+)"(?=("?))')
# A record whose cells are all missing contains only these characters.
_BLANK_ROW_CHARS = re.escape('",' + "".join(MISSING_MARKERS))
_BLANK_ROW_CANDIDATE_RE = re.compile(
    rf"\n([{_BLANK_ROW_CHARS}]*+)(?=\r?\n|\Z)".encode()
)
_NON_BLANK_CHAR_RE = re.compile(rf"[^{_BLANK_ROW_CHARS}\r]".encode())
_LOOKAHEAD_SIZE = 1 << 10


class RecordStats(NamedTuple):
    """The first byte offset and the counts of the records that follow a range's line breaks.

    ``records`` excludes empty lines. ``filled`` counts records with at least one non-missing cell.
    """

    first: int | None
    records: int
    filled: int


class RangeScan(NamedTuple):
    """A range's encoding validity and its record stats if it starts ``outside`` or ``inside`` quotes.

    ``unmarked`` applies to the first range of a file that turns out to be Latin-1, where the BOM bytes
    are ordinary text.
    """

    encoding: str
    is_valid: bool
    quotes: int
    outside: RecordStats
    inside: RecordStats
    unmarked: RecordStats | None


def scan_range(stream: BinaryIO, head: bytes, start: int, stop: int) -> RangeScan:
    """Scan a byte range of the file that begins with ``head``. ``start`` must be a multiple of four."""
    encoding = next(
        (name for name, bom in _BOMS.items() if head.startswith(bom)), UTF_8
    )
    unit_size = 2 if encoding in _UTF16_DTYPES else 1
    stream.seek(start)
    data = stream.read(stop - start + _LOOKAHEAD_SIZE)
    n_units = (stop - start) // unit_size
    while not _NON_BLANK_CHAR_RE.search(
        units := _to_ascii_units(data, encoding), n_units
    ) and (chunk := stream.read(len(data))):
        data += chunk

    def scan_from_file_start(skip_units: int) -> tuple[RecordStats, RecordStats]:
        """Compute record stats with a line break prepended, so that the first record is counted."""
        return _compute_record_stats(
            b"\n" + units[skip_units:],
            n_units - skip_units + 1,
            unit_size * (skip_units - 1),
            unit_size,
        )

    if start:
        stats = (*_compute_record_stats(units, n_units, start, unit_size), None)
    elif head.startswith(_BOMS[encoding]):
        stats = (
            *scan_from_file_start(len(_BOMS[encoding]) // unit_size),
            scan_from_file_start(0)[0],
        )
    else:
        stats = (*scan_from_file_start(0), None)
    aligned_start = _align_to_char_boundary(data, 0, encoding) if start else 0
    is_valid = _is_decodable(
        data[aligned_start : _align_to_char_boundary(data, stop - start, encoding)],
        encoding,
    )
    return RangeScan(encoding, is_valid, units.count(b'"', 0, n_units), *stats)


def parse_records(text: str) -> Iterator[list[str]]:
    """Yield the fields of each non-empty record. ``text`` must start and end outside quotes."""
    return (_fields(match[0]) for match in _RECORD_RE.finditer(text))


def _fields(record: str) -> list[str]:
    if '"' not in record:
        return record.split(",")
    return [
        _QUOTED_RE.sub(r"\1\2", field)
        for field in _FIELD_AND_COMMA_RE.findall(f"{record},")
    ]


def _compute_record_stats(
    units: bytes, n_units: int, offset: int, unit_size: int
) -> tuple[RecordStats, RecordStats]:
    """Return stats for the line breaks in the first ``n_units`` code units, by quote parity (even, odd)."""
    codes = np.frombuffer(units, np.uint8, n_units)
    line_breaks = np.flatnonzero(codes == ord("\n"))
    parities = np.flatnonzero(codes == ord('"')).searchsorted(line_breaks) % 2
    is_record, is_filled = np.ones((2, len(line_breaks)), bool)
    for match in takewhile(
        lambda match: match.start() < n_units, _BLANK_ROW_CANDIDATE_RE.finditer(units)
    ):
        record, index = match[1].decode(), line_breaks.searchsorted(match.start())
        if record.count('"') % 2 == 0 and all(
            field in MISSING_MARKERS for field in _fields(record)
        ):
            is_record[index], is_filled[index] = bool(record), False

    def build_stats(is_terminator: np.ndarray) -> RecordStats:
        first_offset = (
            offset + unit_size * (int(line_breaks[is_terminator.argmax()]) + 1)
            if is_terminator.any()
            else None
        )
        return RecordStats(
            first_offset,
            np.count_nonzero(is_terminator & is_record),
            np.count_nonzero(is_terminator & is_filled),
        )

    return build_stats(parities == 0), build_stats(parities == 1)


def _to_ascii_units(data: bytes, encoding: str) -> bytes:
    """Return one byte per code unit, preserving ASCII and keeping all other units outside the ASCII range."""
    if encoding not in _UTF16_DTYPES:
        return data
    return (
        np.frombuffer(data, _UTF16_DTYPES[encoding], len(data) // 2)
        .clip(max=0x80)
        .astype("u1")
        .tobytes()
    )


def _align_to_char_boundary(data: bytes, position: int, encoding: str) -> int:
    """Advance ``position`` to the next character boundary if it falls inside a character."""
    if encoding in _UTF16_DTYPES:
        unit = int.from_bytes(
            data[position : position + 2],
            "little" if encoding.endswith("le") else "big",
        )
        return position + 2 * (0xDC00 <= unit <= 0xDFFF)
    return position + re.match(rb"[\x80-\xbf]*", data[position : position + 3]).end()


def _is_decodable(data: bytes, encoding: str) -> bool:
    try:
        data.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True
