"""Encode .xlsx files in two stages that run in separate tasks: compress rows into chunks, then assemble them."""

import zipfile
import zlib
from collections.abc import Iterable, Sequence
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_FROZEN_HEADER_XML = (
    '<sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
    "</sheetView></sheetViews>"
)
_TEXT_CELL_TAGS = ('<c t="inlineStr"><is><t>', "</t></is></c>")
# Spreadsheet applications trim and collapse whitespace unless the cell sets xml:space="preserve".
_PRESERVE_SPACE_OPEN_TAGS = '<c t="inlineStr"><is><t xml:space="preserve">'
_SIGNIFICANT_WHITESPACE_PATTERN = r"^\pZ|\pZ$|  |[\t\n\r\x85]"
_NUMBER_CELL_TAGS = ("<c><v>", "</v></c>")
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "_x": "_x005F_x"}
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_UINT32_MAX = 0xFFFFFFFF


class Piece(NamedTuple):
    """An independently compressed chunk of text. Concatenated chunks form a single deflate stream."""

    size: int
    checksum: int
    data: bytes


def render_rows(columns: Sequence[pa.Array]) -> pa.StringArray:
    """Render each row as XML. Integers and floats become numeric cells, and all other types become text."""
    cells = []
    for column in columns:
        encoded = column.dictionary_encode(null_encoding="encode")
        cells.append(_cells(encoded.dictionary).take(encoded.indices))
    return pc.binary_join_element_wise("<row>", *cells, "</row>", "")


def get_row_buffer(xml_rows: pa.StringArray) -> pa.Buffer:
    """Return the bytes of the rendered rows. This is zero-copy, since Arrow stores them contiguously."""
    _, offsets_buffer, data_buffer = xml_rows.buffers()
    offsets = memoryview(offsets_buffer).cast("i")
    return data_buffer[
        offsets[xml_rows.offset] : offsets[xml_rows.offset + len(xml_rows)]
    ]


def deflate_chunk(text: str | pa.Buffer, last: bool = False) -> Piece:
    """Compress one chunk. Set ``last`` on the final chunk to terminate the deflate stream."""
    raw = text.encode() if isinstance(text, str) else text
    compressor = zlib.compressobj(level=1, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(raw) + compressor.flush(
        zlib.Z_FINISH if last else zlib.Z_FULL_FLUSH
    )
    return Piece(len(raw), zlib.crc32(raw), compressed)


class WorkbookWriter:
    """Writes sheets to a stream sequentially, keeping only one compressed sheet in memory at a time."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._members: list[zipfile.ZipInfo] = []
        self._tabs: list[str] = []

    def add_sheet(
        self,
        name: str,
        hidden: bool,
        columns: Sequence[str],
        row_chunks: Iterable[Piece],
    ) -> None:
        """Add a sheet consisting of a header row followed by the compressed ``row_chunks``."""
        sheet_id = len(self._tabs) + 1
        state = "hidden" if hidden else "visible"
        self._tabs.append(
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" state="{state}" r:id="r{sheet_id}"/>'
        )
        (header,) = render_rows([pa.array([column]) for column in columns]).to_pylist()
        opening_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}">{_FROZEN_HEADER_XML}<sheetData>{header}'
        self._add(
            f"xl/worksheets/sheet{sheet_id}.xml",
            "</sheetData></worksheet>",
            deflate_chunk(opening_xml),
            *row_chunks,
        )

    def finish(self) -> None:
        """Write the content types, workbook and relationship parts, then the ZIP central directory."""
        sheet_paths = [
            f"worksheets/sheet{sheet_id}.xml"
            for sheet_id in range(1, len(self._tabs) + 1)
        ]
        content_types = {"workbook.xml": "sheet.main"} | dict.fromkeys(
            sheet_paths, "worksheet"
        )
        self._add(
            "[Content_Types].xml",
            f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
            f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
            + "".join(
                f'<Override PartName="/xl/{part}" '
                f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{content_type}+xml"/>'
                for part, content_type in content_types.items()
            )
            + "</Types>",
        )
        self._add(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f"<sheets>{''.join(self._tabs)}</sheets></workbook>",
        )
        self._add(
            "_rels/.rels",
            _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        )
        self._add(
            "xl/_rels/workbook.xml.rels",
            _build_relationships_xml("worksheet", sheet_paths),
        )
        with zipfile.ZipFile(self._stream, "w") as archive:
            archive.infolist().extend(self._members)

    def _add(self, name: str, final_text: str, *leading_chunks: Piece) -> None:
        chunks = [*leading_chunks, deflate_chunk(final_text, last=True)]
        member = zipfile.ZipInfo(name)
        member.compress_type = zipfile.ZIP_DEFLATED
        member.header_offset = self._stream.tell()
        member.file_size = sum(chunk.size for chunk in chunks)
        member.compress_size = sum(len(chunk.data) for chunk in chunks)
        member.CRC = 0
        for chunk in chunks:
            # CRC-32 is linear, so the running checksum can be extended from a chunk's length and checksum alone.
            member.CRC = (
                zlib.crc32(bytes(chunk.size), member.CRC ^ _UINT32_MAX)
                ^ _UINT32_MAX
                ^ chunk.checksum
            )
        self._stream.write(member.FileHeader())
        for chunk in chunks:
            self._stream.write(chunk.data)
        self._members.append(member)


def count_data_rows(sheet_xml: BinaryIO) -> int:
    """Count the rows, excluding the header, in a sheet written by :class:`WorkbookWriter`."""
    end_tag, row_count, overlap = b"</row>", 0, b""
    while block := sheet_xml.read(1 << 20):
        block = overlap + block
        row_count += block.count(end_tag)
        overlap = block[1 - len(end_tag) :]
    return row_count - 1


def _cells(values: pa.Array) -> pa.StringArray:
    text = values.cast(pa.string())
    is_numeric = pa.types.is_integer(values.type) or pa.types.is_floating(values.type)
    open_tags, close_tags = _NUMBER_CELL_TAGS if is_numeric else _TEXT_CELL_TAGS
    if not is_numeric:
        open_tags = pc.if_else(
            pc.match_substring_regex(text, _SIGNIFICANT_WHITESPACE_PATTERN),
            _PRESERVE_SPACE_OPEN_TAGS,
            open_tags,
        )
        text = pc.replace_substring_regex(
            text, _INVALID_XML_CHARS_PATTERN, "\N{REPLACEMENT CHARACTER}"
        )
        for unescaped, escaped in _XML_ESCAPES.items():
            text = pc.replace_substring(text, unescaped, escaped)
    return pc.binary_join_element_wise(open_tags, text, close_tags, "").fill_null(
        "<c/>"
    )


def _build_relationships_xml(relationship_type: str, targets: Sequence[str]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{relationship_type}" Target="{target}"/>'
        for index, target in enumerate(targets, start=1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{relationships}</Relationships>'
