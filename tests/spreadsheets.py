"""Synthetic workbook builders and a naive reference reader for testing the production reader."""

from __future__ import annotations

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

_NAMESPACES = (
    'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def zip_members(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def text(value: str) -> str:
    return f' t="inlineStr"><is><t>{html.escape(value)}</t></is>'


def number(value, style: int = 0) -> str:
    return f' s="{style}"><v>{value}</v>'


def formula(expression: str, cached_value=None) -> str:
    return f"><f>{html.escape(expression)}</f>" + (
        "" if cached_value is None else f"<v>{cached_value}</v>"
    )


def place(address: str) -> tuple[int, int]:
    letters, digits = re.fullmatch(r"\$?([A-Z]+)\$?(\d+)", address).groups()
    return int(digits), sum(
        26**n * (ord(c) - 64) for n, c in enumerate(reversed(letters))
    )


def members(
    sheets: dict[str, dict[str, str]],
    active: int | None = None,
    is_1904: bool = False,
    shared="",
) -> dict[str, str]:
    """Build a workbook's XML parts. Style 1 is a date, 2 a custom time and 3 a custom number."""
    parts, sheets_xml, relationships_xml = {}, "", ""
    for index, (name, cells) in enumerate(sheets.items()):
        rows: dict[int, str] = {}
        for address in sorted(cells, key=place):
            row = place(address)[0]
            rows[row] = rows.get(row, "") + f'<c r="{address}"{cells[address]}</c>'
        body = "".join(f'<row r="{row}">{xml}</row>' for row, xml in rows.items())
        sheet_path = f"xl/worksheets/sheet{len(sheets) - index}.xml"
        parts[sheet_path] = (
            f"<worksheet {_NAMESPACES}><sheetData>{body}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="{html.escape(name)}" r:id="r{index}"/>'
        relationships_xml += (
            f'<Relationship Id="r{index}" Type="x/worksheet" Target="/{sheet_path}"/>'
        )
    view_xml = (
        ""
        if active is None
        else f'<bookViews><workbookView activeTab="{active}"/></bookViews>'
    )
    return parts | {
        "xl/workbook.xml": f'<workbook {_NAMESPACES}><workbookPr date1904="{int(is_1904)}"/>'
        f"{view_xml}<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {_NAMESPACES}>{shared}</sst>",
        "xl/styles.xml": f'<styleSheet {_NAMESPACES}><numFmts><numFmt numFmtId="164" '
        'formatCode="hh:mm"/><numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;\\m"/>'
        '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
        '<xf numFmtId="165"/></cellXfs></styleSheet>',
    }


def make_workbook(*args, **kwargs) -> bytes:
    return zip_members(members(*args, **kwargs))


def table(*rows: list) -> dict[str, str]:
    """Convert rows of strings to text cells keyed by A1 address, skipping None values."""
    return {
        f"{chr(65 + column)}{row}": text(value)
        for row, values in enumerate(rows, 1)
        for column, value in enumerate(values)
        if value is not None
    }


def reference_read_workbook(data: bytes) -> dict[str, dict[tuple[int, int], tuple]]:
    """Return {sheet: {(row, column): (kind, text, formula)}}, assuming the sample workbook layout."""
    archive = zipfile.ZipFile(io.BytesIO(data))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<t\b[^>]*>([^<]*)", xml)))

    shared_strings = [
        extract_text(item)
        for item in parts.get("xl/sharedStrings.xml", "").split("<si>")[1:]
    ]
    workbook_xml = parts["xl/workbook.xml"]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    sheets = {}
    for name, relationship_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', workbook_xml
    ):
        cells = sheets[html.unescape(name)] = {}
        cell_pattern = r'(?s)<c r="(\w+)"([^>/]*)>(.*?)</c>'
        sheet_path = "xl/" + targets[relationship_id].removeprefix("/xl/")
        for address, attributes, xml in re.findall(cell_pattern, parts[sheet_path]):
            elements = {
                tag: html.unescape(t) for tag, t in re.findall(r"<([fv])>([^<]*)", xml)
            }
            kind, value = "number", elements.get("v")
            if 't="s"' in attributes:
                kind, value = "text", shared_strings[int(value)]
            elif "inlineStr" in attributes:
                kind, value = "text", extract_text(xml)
            elif value is None:
                kind = None
            elif 't="b"' in attributes:
                kind, value = "boolean", str(value == "1").lower()
            elif "t=" in attributes:
                kind = "error" if 't="e"' in attributes else "text"
            elif re.search('s="[12]"', attributes):
                kind = "date"
                value = str(epoch + timedelta(seconds=round(float(value) * 86400)))
            cells[place(address)] = (
                kind,
                value,
                "=" + elements["f"] if "f" in elements else None,
            )
    return sheets
