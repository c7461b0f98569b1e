"""Read and write a single .xlsx file (ECMA-376) within a task. Spark has no built-in source."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from typing import BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

from ledgerloom.scaling.staging import register_module_by_value

register_module_by_value(__name__)

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Members above this size are parsed incrementally, which is slower but uses little memory.
_STREAMING_THRESHOLD_BYTES = 4 * 2**20

# Real sheets compress about 20:1. A large member with a far higher ratio is treated as a zip bomb.
_HARMLESS_BYTES, _MAX_INFLATION = 32 * 2**20, 200

# Cell addresses are truncated to this length. Anything this long is far outside the sheet limits.
ADDRESS_CHARS = 20

# XML disallows most control characters, so the format escapes them as _xHHHH_.
_NEEDS_ESCAPING = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_PACKAGE_NS = f"{_OOXML_BASE_URI}/package/2006"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_MAIN_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# (column index, value type, text, formula)
Cell = tuple[int, str | None, str | None, str | None]


def open_workbook(data: bytes | None) -> tuple[str, str | None, Workbook | None]:
    """Return (status, reason, workbook), with a workbook if the status is `ok`, else a reason."""
    if data is None:
        return "absent", "the file is gone", None
    try:
        if not zipfile.is_zipfile(io.BytesIO(data)):
            return "not_zip", "the file has no zip directory", None
        return "ok", None, Workbook(zipfile.ZipFile(io.BytesIO(data)))
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input raises many unrelated exception types from zlib, zipfile and expat.
        return "corrupt", f"{type(error).__name__}: {error}", None


class Workbook:
    """A validated workbook: all members decompress, all XML is well formed, and all sheets exist."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        for member in archive.infolist():
            if member.file_size > max(
                _HARMLESS_BYTES, _MAX_INFLATION * member.compress_size
            ):
                raise ValueError(
                    f"{member.filename} would unpack to {member.file_size} bytes"
                )
        self._archive = archive
        main_part = dict(self._relations("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        root = self._tree(main_part)
        relationships = self._relations(main_part)
        if root.tag.rpartition("}")[2] != "workbook":
            raise ValueError(f"the archive's main member, {main_part}, is no workbook")
        self._parts = dict(relationships.values())
        sheets = root.findall("{*}sheets/{*}sheet")
        self.sheet_names = [_unescape_text(sheet.get("name", "")) for sheet in sheets]
        rel_ids = [
            {key.rpartition("}")[2]: v for key, v in s.items()}["id"] for s in sheets
        ]
        self._sheets = [
            archive.getinfo(relationships[rel_id][1]).filename for rel_id in rel_ids
        ]
        tab = _get_attribute(root, "{*}bookViews/{*}workbookView", "activeTab")
        self.active_index = (
            int(tab) + 1 if tab.isdecimal() and int(tab) < len(sheets) else 1
        )
        self._is_1904 = _get_attribute(root, "{*}workbookPr", "date1904") in (
            "1",
            "true",
        )
        self._strings: dict[str, str] | None = None
        self._check_members()

    def _check_members(self) -> None:
        required = {
            *self._sheets,
            self._parts.get("sharedStrings"),
            self._parts.get("styles"),
        }
        for member in self._archive.infolist():
            with self._archive.open(member) as stream:
                if member.filename in required or member.filename.lower().endswith(
                    (".xml", ".rels")
                ):
                    parser = expat.ParserCreate(namespace_separator="}")
                    parser.SkippedEntityHandler = parser.ExternalEntityRefHandler = (
                        _reject_entity
                    )
                    parser.ParseFile(stream)
                while stream.read(1 << 20):
                    pass

    def rows(self, sheet_index: int) -> Iterator[tuple[int, list[Cell]]]:
        """Lazily yield (row index, cells) for each row that contains a value or a formula."""
        if self._strings is None:
            self._strings, self._date_styles = (
                self._shared_strings(),
                self.date_styles(),
            )
        row_index, shared_formulas = 0, {}
        for row in self._elements(self.sheet_member(sheet_index), "row"):
            namespace = row.tag[:-3]
            row_ref = row.get("r", "")[:ADDRESS_CHARS]
            row_index = int(row_ref) if row_ref.isdecimal() else row_index + 1
            col_index, cells = 0, []
            for cell in row:
                address = cell.get("r", "")[:ADDRESS_CHARS]
                letters = address.rstrip("0123456789")
                col_index = column_number(letters) if letters else col_index + 1
                if not row_ref and letters != address:
                    row_index = int(address[len(letters) :])
                value_type, text = self._content(cell, namespace)
                formula = cell.find(namespace + "f")
                if formula is not None:
                    formula = _resolve_formula(
                        formula, shared_formulas, row_index, col_index
                    )
                if (value_type or formula) and 1 <= col_index <= MAX_COLUMNS:
                    cells.append((col_index, value_type, text, formula))
            if cells and row_index < 2**31:
                yield row_index, cells

    def _content(
        self, cell: ElementTree.Element, namespace: str
    ) -> tuple[str | None, str | None]:
        cell_type = cell.get("t", "n")
        text = cell.findtext(namespace + "v")
        if cell_type == "s":
            text = self._strings.get(text)
        elif (
            cell_type == "inlineStr"
            and (inline := cell.find(namespace + "is")) is not None
        ):
            text = _join_text_runs(inline)
        elif cell_type == "str" and text:
            text = _unescape_text(text)
        if cell_type in ("s", "str", "inlineStr") and text is not None:
            return "text", text
        if not text:
            return None, None
        if cell_type == "b":
            return "boolean", "true" if text in ("1", "true") else "false"
        if cell_type == "e":
            return "error", text
        if cell_type == "d" or cell.get("s", "0") in self._date_styles:
            try:
                return "date", self._moment(text, cell_type).isoformat(" ", "seconds")
            except (ValueError, OverflowError):
                pass
        return "number", text

    def _moment(self, text: str, cell_type: str) -> datetime:
        if cell_type == "d":
            return datetime.fromisoformat(text).replace(tzinfo=None) + timedelta(
                seconds=0.5
            )
        serial = float(text)
        # The 1900 date system counts the nonexistent 1900-02-29 as serial day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self._is_1904
            else datetime(1899, 12, 30 + (serial < 60))
        )
        return epoch + timedelta(seconds=round(serial * 86_400))

    def _shared_strings(self) -> dict[str, str]:
        member = self._parts.get("sharedStrings", "xl/sharedStrings.xml")
        items = (
            self._elements(member, "si") if member in self._archive.NameToInfo else ()
        )
        return {str(index): _join_text_runs(item) for index, item in enumerate(items)}

    def sheet_member(self, sheet_index: int) -> str:
        """Return the archive member name for a 1-based sheet index."""
        return self._sheets[sheet_index - 1]

    def date_styles(self) -> set[str]:
        """Return the indexes of the cell styles that have a date or time format."""
        member = self._parts.get("styles", "xl/styles.xml")
        if member not in self._archive.NameToInfo:
            return set()
        styles = self._tree(member)
        is_date_format = {str(fmt_id): True for fmt_id in _DATE_FORMAT_IDS}
        for custom_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
            codes = re.sub(
                r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_fmt.get("formatCode", "")
            )
            is_date_format[custom_fmt.get("numFmtId")] = bool(
                re.search("(?i)[dmyhs]", codes)
            )
        fmt_ids = [
            style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        return {
            str(index)
            for index, fmt_id in enumerate(fmt_ids)
            if is_date_format.get(fmt_id)
        }

    def _relations(self, member: str) -> dict[str, tuple[str, str]]:
        """Map each of a member's relationship IDs to its (type, target member)."""
        folder, name = posixpath.split(member)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        relationships = (
            self._tree(rels_path) if rels_path in self._archive.NameToInfo else ()
        )
        return {
            rel.get("Id"): (
                posixpath.basename(rel.get("Type", "")),
                posixpath.normpath(
                    posixpath.join(folder, rel.get("Target", ""))
                ).lstrip("/"),
            )
            for rel in relationships
        }

    def _tree(self, member: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(member))

    def _elements(self, member: str, name: str) -> Iterator[ElementTree.Element]:
        if self._archive.getinfo(member).file_size <= _STREAMING_THRESHOLD_BYTES:
            root = self._tree(member)
            yield from root.iter(root.tag[: root.tag.find("}") + 1] + name)
            return
        with self._archive.open(member) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.rpartition("}")[2] == name:
                    yield element
                    element.clear()


def _reject_entity(*_: object) -> None:
    raise ValueError("an XML member uses an entity whose text it doesn't hold")


def _get_attribute(root: ElementTree.Element, path: str, name: str) -> str:
    element = root.find(path)
    return "" if element is None else element.get(name, "")


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic guides."""
    t_tag = item.tag[:-2] + "t"
    r_tag = item.tag[:-2] + "r"
    if len(item) == 1 and item[0].tag == t_tag:
        return _unescape_text(item[0].text or "")
    parts = (
        p.text if p.tag == t_tag else p.findtext(t_tag)
        for p in item
        if p.tag in (t_tag, r_tag)
    )
    return _unescape_text("".join(filter(None, parts)))


def _unescape_text(text: str) -> str:
    if "_x" not in text:
        return text
    return re.sub(
        r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text
    )


def column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) % 32
    return number


def column_letters(number: int) -> str:
    return (
        column_letters((number - 1) // 26) + chr(65 + (number - 1) % 26)
        if number > 0
        else ""
    )


def _resolve_formula(
    formula: ElementTree.Element, shared_formulas: dict, row: int, col: int
) -> str:
    """Return a cell's formula as displayed to the user.

    A shared formula is stored once per range, so its relative references are shifted by this
    cell's offset from the anchor cell.
    """
    text = formula.text or ""
    shared_index = formula.get("si")
    if shared_index is not None and text:
        shared_formulas[shared_index] = text, row, col
    elif shared_index in shared_formulas:
        anchor_formula, anchor_row, anchor_col = shared_formulas[shared_index]

        def shift_reference(match: re.Match) -> str:
            if match[0].startswith("$"):
                return match[0]
            if match[0].isdecimal():
                return str(int(match[0]) + row - anchor_row)
            return column_letters(column_number(match[0]) + col - anchor_col)

        col_re = r"\$?[A-Z]{1,3}"
        row_re = r"\$?[0-9]{1,7}"
        reference_re = f"{col_re}{row_re}|{col_re}:{col_re}|{row_re}:{row_re}"
        text = re.sub(
            rf""""[^"]*"|'[^']*'|(?<![\w.$])({reference_re})(?![\w(!])""",
            lambda m: (
                re.sub(f"{col_re}|{row_re}", shift_reference, m[1]) if m[1] else m[0]
            ),
            anchor_formula,
        )
    return "=" + text


def write_workbook(out: BinaryIO, sheet_name: str, rows: Iterable[Sequence]) -> None:
    """Stream rows of text and numbers into a single-sheet workbook."""

    def build_rels_xml(rel_type: str, target: str) -> str:
        rel = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        return (
            f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{rel}</Relationships>'
        )

    sheet_path = "worksheets/sheet1.xml"
    members = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/{sheet_path}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>',
        "_rels/.rels": build_rels_xml("officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": build_rels_xml("worksheet", sheet_path),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
        f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>',
    }
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, xml in members.items():
            archive.writestr(name, xml)
        with io.TextIOWrapper(
            archive.open(f"xl/{sheet_path}", "w"), "utf-8", newline=""
        ) as stream:
            stream.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>')
            for row_index, row in enumerate(rows, 1):
                cells = (
                    cell_xml(row_index, column, value)
                    for column, value in enumerate(row, 1)
                )
                stream.write(f'<row r="{row_index}">{"".join(cells)}</row>')
            stream.write("</sheetData></worksheet>")


def cell_xml(row: int, column: int, value: object) -> str:
    address = f"{column_letters(column)}{row}"
    if not isinstance(value, str):
        return f'<c r="{address}"><v>{value}</v></c>'
    text = escape(
        _NEEDS_ESCAPING.sub(lambda m: f"_x{ord(m[0]):04X}_", value), {"\r": "&#13;"}
    )
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
