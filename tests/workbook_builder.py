"""Build ``.xlsx`` files from Python values to test the reader against known contents."""

import io
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


class RawXml(str):
    """XML written verbatim: either a cell's attributes and content, or an entire worksheet."""


ERROR_CELL = RawXml('t="e"><v>#N/A</v>')


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | RawXml], shared_text: bool = True
) -> bytes:
    """Serialize the sheets to ``.xlsx`` bytes, numbering worksheet files in reverse tab order."""
    shared_strings: list[str] | None = [] if shared_text else None
    parts, sheets_xml, rels_xml = {}, "", ""
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        parts[part] = (
            rows if isinstance(rows, RawXml) else _build_sheet_xml(rows, shared_strings)
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{9 - index}" r:id="r{index}"/>'
        )
        target = f"/xl/{part}" if index % 2 else part
        rels_xml += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_URI}/worksheet" Target="{target}"/>'
    if shared_strings:
        parts["sharedStrings.xml"] = (
            f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
        )
        rels_xml += f'<Relationship Id="s" Type="{_RELATIONSHIPS_URI}/sharedStrings" Target="sharedStrings.xml"/>'
    sheets_xml = f'<sheets xmlns:r="{_RELATIONSHIPS_URI}">{sheets_xml}</sheets>'
    parts["workbook.xml"] = f"<workbook {_SPREADSHEET_XMLNS}>{sheets_xml}</workbook>"
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships {_PACKAGE_XMLNS}>{rels_xml}</Relationships>"
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for part, text in parts.items():
            archive.writestr(f"xl/{part}", text)
    return buffer.getvalue()


def _build_sheet_xml(rows: Sequence[Sequence], shared_strings: list[str] | None) -> str:
    """Build the worksheet XML, omitting empty rows and cells whose value is None."""
    rows_xml = ""
    for row_no, row in enumerate(rows, 1):
        cells_xml = "".join(
            f'<c r="{chr(ord("A") + column)}{row_no}" {_build_cell_xml(value, shared_strings)}</c>'
            for column, value in enumerate(row)
            if value is not None
        )
        rows_xml += f'<row r="{row_no}">{cells_xml}</row>' if row else ""
    return (
        f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
    )


def _build_cell_xml(value, shared_strings: list[str] | None) -> str:
    match value:
        case RawXml():
            return value
        case bool():
            return f't="b"><v>{int(value)}</v>'
        case datetime():
            return f"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1):.8f}</v>"
        case date():
            return f"><v>{(value - date(1899, 12, 30)).days}</v>"
        case str() if shared_strings is None:
            return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
        case str():
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f't="s"><v>{len(shared_strings) - 1}</v>'
    return f"><v>{value!r}</v>"
