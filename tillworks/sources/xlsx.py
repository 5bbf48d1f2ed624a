"""Parse cell values from ``.xlsx`` files (ECMA-376), for which Spark has no built-in reader."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

Cell = str | float

# Exceptions raised when reading a truncated or otherwise corrupt file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


class Workbook:
    """A workbook reader that parses sheets incrementally, one row at a time."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        relationships = self._links(workbook_part)
        root = ElementTree.fromstring(self._archive.read(workbook_part))
        self._namespace = root.tag.removesuffix("workbook")
        self._counts_from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.findall("{*}workbookPr")
        )
        self.sheets = {
            sheet.attrib["name"]: relationships[value]
            for sheet in root.findall("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        }
        strings_part = relationships.get("sharedStrings")
        self._strings = (
            [self._text(si) for si in self._stream(strings_part, "si")]
            if strings_part
            else []
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield the row number and values, keyed by column number, of each non-empty row."""
        row_number = 0
        for row in self._stream(self.sheets[sheet], "row"):
            row_number = int(row.get("r", row_number + 1))
            column_number, values = 0, {}
            for cell in row:
                column_number = (
                    _parse_column_number(cell.get("r", "")) or column_number + 1
                )
                if (value := self._value(cell)) != "":
                    values[column_number] = value
            if values:
                yield row_number, values

    def time_text(self, serial_date: float) -> str | None:
        """Format an Excel serial date as ``yyyy-MM-dd HH:mm:ss``, rounded to the nearest second.

        Return None if the date is out of range, such as after year 9999.
        """
        if self._counts_from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            epoch = datetime(1899, 12, 31 if 0 < serial_date < 60 else 30)
        try:
            return (
                epoch + timedelta(seconds=(serial_date * 86400 + 0.5) // 1)
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return None

    def _links(self, part: str) -> dict[str, str]:
        """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_xml = self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        return {
            key: posixpath.normpath(
                posixpath.join("/", folder, rel.attrib["Target"])
            ).lstrip("/")
            for rel in ElementTree.fromstring(rels_xml)
            for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
        }

    def _stream(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        qualified_tag = self._namespace + tag
        with self._archive.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()

    def _text(self, item: ElementTree.Element) -> str:
        text = item.findtext(self._namespace + "t", "")
        for run in item.findall(self._namespace + "r"):
            text += run.findtext(self._namespace + "t", "")
        return _ESCAPED_CHARACTER_PATTERN.sub(
            lambda match: chr(int(match[1], 16)), text
        )

    def _value(self, cell: ElementTree.Element) -> Cell:
        """Return the cell's text or number, or an empty string for an empty or error cell."""
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self._namespace + "is")))
        raw_value = cell.findtext(self._namespace + "v")
        if not raw_value or cell_type == "e":
            return ""
        if cell_type == "n":
            return float(raw_value)
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        return raw_value


def cell_to_text(value: Cell) -> str:
    """Convert a cell value to a string, formatting whole numbers without decimals."""
    return (
        str(int(value))
        if isinstance(value, float) and value.is_integer()
        else str(value)
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
