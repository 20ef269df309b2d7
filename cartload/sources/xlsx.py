"""Parse raw cell values from an ``.xlsx`` file. Casting to column types is left to Spark."""

import posixpath
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

# Errors raised for files that are truncated, encrypted or not workbooks. Storage errors are
# excluded so that the task is retried.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")


class Cell(NamedTuple):
    """A cell's value. All fields are None for error cells such as #N/A."""

    text: str | None = None
    flag: bool | None = None
    number: float | None = None
    digits: str | None = None


class Workbook:
    """An open workbook. ``sheets`` lists each sheet's name and XML part path, in tab order."""

    def __init__(self, archive: ZipFile):
        self._archive = archive
        parts_by_id, self._shared_text = {}, []
        for relationship in self._elements(
            "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts_by_id[relationship.attrib["Id"]] = part
            if relationship.attrib["Type"].endswith("/sharedStrings"):
                self._shared_text = [
                    _extract_text(item) for item in self._elements(part, "si")
                ]
        self.sheets: list[tuple[str, str]] = []
        for sheet in self._elements("xl/workbook.xml", "sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            self.sheets.append(
                (_unescape(attributes["name"]), parts_by_id[attributes["id"]])
            )

    def rows(self, part: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each non-empty row's number and its cells keyed by column number."""
        row_no = 0
        for row in self._elements(part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, column_no = {}, 0
            for cell in row:
                column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                if (value := self._value(cell)) is not None:
                    cells[column_no] = value
            if cells:
                yield row_no, cells

    def _value(self, cell: ElementTree.Element) -> Cell | None:
        cell_type, raw_value = cell.get("t", "n"), None
        for child in cell:
            if child.tag.endswith("}is"):
                raw_value = _extract_text(child)
            elif child.tag.endswith("}v") and child.text:
                raw_value = (
                    self._shared_text[int(child.text)]
                    if cell_type == "s"
                    else child.text
                )
        if not raw_value:
            return None
        if cell_type in ("s", "str", "inlineStr"):
            return Cell(text=raw_value)
        if cell_type == "n":
            return Cell(number=float(raw_value), digits=raw_value)
        return Cell(flag=raw_value in ("1", "true")) if cell_type == "b" else Cell()

    def _elements(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """Stream a part's elements with this tag, clearing each after use to limit memory usage."""
        tag_suffix = "}" + tag
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(tag_suffix):
                    yield element
                    element.clear()


def _extract_text(element: ElementTree.Element) -> str:
    """Extract the content of a plain or rich text element, skipping phonetic hints."""
    nodes = (
        node
        for child in element
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    )


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
