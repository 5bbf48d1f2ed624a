"""Build minimal ``.xlsx`` files that spreadsheet applications can open."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

from tillworks.sources.workbooks import YEARLY_SHEETS

HEADERS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]
SALE = [1001, "A1", "MUG", 2, 40513.5, 2.5, 10, "UK"]

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """Raw cell XML starting at the type attribute, for cell types plain values cannot express."""


def build_yearly_workbook(
    first_sheet: Sequence, second_sheet: Sequence = (HEADERS,), **options
) -> bytes:
    """Build a workbook with the two yearly sheets."""
    return build_workbook(
        dict(zip(YEARLY_SHEETS, (first_sheet, second_sheet))), **options
    )


def build_workbook(
    sheets: Mapping[str, Sequence],
    inline_strings: bool = False,
    from_1904: bool = False,
) -> bytes:
    """Build a workbook from a mapping of sheet names to rows. ``None`` skips a row or a cell."""
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        non_null_cells = [
            pair for pair in zip(ascii_uppercase, values) if pair[1] is not None
        ]
        cells_xml = "".join(
            render_cell(f"{letter}{row_number}", value)
            for letter, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'

    parts = {}
    for sheet_index, rows in enumerate(sheets.values()):
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, 1)
            if values is not None
        )
        sheet_xml = f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_index}.xml"] = sheet_xml
    targets = [("worksheet", f"/{part}") for part in parts] + [
        ("sharedStrings", "strings.xml")
    ]
    sheet_entries = "".join(
        f'<sheet name="{name}" r:id="rId{index}"/>' for index, name in enumerate(sheets)
    )
    parts |= {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(*targets),
        "xl/strings.xml": f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheet_entries}</sheets></workbook>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
