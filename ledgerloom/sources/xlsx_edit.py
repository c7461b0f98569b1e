"""Add a column to sheets of a single .xlsx file within a task.

New cells are spliced into the sheet's raw XML, so all other content is preserved exactly.
"""

from __future__ import annotations

import io
import re
import shutil
import zipfile
from collections.abc import Collection, Mapping
from xml.parsers import expat

from ledgerloom.scaling.staging import register_module_by_value
from ledgerloom.sources.xlsx import (
    ADDRESS_CHARS,
    Workbook,
    cell_xml,
    column_letters,
    column_number,
)

register_module_by_value(__name__)


def with_columns(
    data: bytes, columns: Mapping[int, tuple[int, Mapping[int, object]]]
) -> bytes:
    """Return a copy of a valid workbook with new values in one column of each given sheet.

    `columns` maps a sheet index to (column index, values by row index). The rows must already exist.
    """
    source_zip = zipfile.ZipFile(io.BytesIO(data))
    out = io.BytesIO()
    workbook = Workbook(source_zip)
    edits = {workbook.sheet_member(index): edit for index, edit in columns.items()}
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as target_zip:
        for name in dict.fromkeys(source_zip.namelist()):
            with source_zip.open(name) as source, target_zip.open(name, "w") as target:
                if name in edits:
                    target.write(
                        _splice_column(
                            source.read(), *edits[name], workbook.date_styles()
                        )
                    )
                else:
                    shutil.copyfileobj(source, target)
    return out.getvalue()


def _splice_column(
    xml: bytes, column: int, values: Mapping[int, object], date_styles: Collection[str]
) -> bytes:
    """Insert `values` into one column of a sheet's XML.

    An empty formatted cell in that column is replaced, and the new cell inherits its style unless
    it is a date style.
    """
    if xml[:2] in (b"\xff\xfe", b"\xfe\xff"):
        xml = re.sub(r"^<\?xml.*?\?>", "", xml.decode("utf-16")).encode()
    parser, pending, chunks = expat.ParserCreate(), dict(values), []
    offset = row = current_col = 0
    is_replacing = False

    def maybe_insert_cell(
        prefix: str, should_insert: bool, style: str | None = None
    ) -> bool:
        nonlocal offset, is_replacing
        if is_replacing:
            offset, is_replacing = parser.CurrentByteIndex, False
        if not should_insert or row not in pending:
            return False
        cell = cell_xml(row, column, pending.pop(row))
        if style and style.isdecimal() and style not in date_styles:
            cell = cell.replace("<c ", f'<c s="{style}" ', 1)
        cell = re.sub("</?", lambda match: match[0] + prefix, cell)
        chunks.extend([xml[offset : parser.CurrentByteIndex], cell.encode()])
        offset = parser.CurrentByteIndex
        return True

    def on_start_element(tag: str, attributes: dict[str, str]) -> None:
        nonlocal row, current_col, is_replacing
        name, address = tag.rpartition(":")[2], attributes.get("r", "")[:ADDRESS_CHARS]
        letters = address.rstrip("0123456789")
        if name == "row":
            row, current_col = int(address) if address.isdecimal() else row + 1, 0
        elif name == "c":
            row = int(address[len(letters) :] or row)
            current_col = column_number(letters) if letters else current_col + 1
            style = attributes.get("s") if current_col == column else None
            is_replacing = (
                maybe_insert_cell(tag[:-1], current_col >= column, style)
                and current_col == column
            )

    def on_end_element(tag: str) -> None:
        if tag.rpartition(":")[2] == "row":
            maybe_insert_cell(tag[:-3], should_insert=current_col > 0)

    def extend_dimension(match: re.Match) -> bytes:
        last_col = column_letters(max(column_number(match[2].decode()), column))
        return match[1] + last_col.encode()

    parser.StartElementHandler, parser.EndElementHandler = (
        on_start_element,
        on_end_element,
    )
    parser.Parse(xml, True)
    edited_xml = b"".join([*chunks, xml[offset:]])
    dimension_re = rb'(<(?:\w+:)?dimension ref="\w+:)([A-Z]{1,3})(?![A-Z])'
    return re.sub(dimension_re, extend_dimension, edited_xml, count=1)
