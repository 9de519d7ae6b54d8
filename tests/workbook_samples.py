"""Builders for minimal XLSX workbooks, and a reference reader independent of the library's parser."""

import io
import zipfile
from xml.dom import minidom

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def text_cell(address: str, text: str) -> str:
    return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def number_cell(address: str, number: object, style: int = 0) -> str:
    return f'<c r="{address}" s="{style}"><v>{number}</v></c>'


def workbook(sheets: dict[str, dict[int, str]], shared: str = "") -> bytes:
    """Build an XLSX workbook with worksheet files numbered in reverse tab order. Style 1 is a date format."""
    parts, sheets_xml = {}, ""
    rel_types = "sharedStrings", "styles"
    rels_xml = "".join(
        f'<Relationship Id="{rel_type}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{rel_type}.xml"/>'
        for rel_type in rel_types
    )
    for sheet_no, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        sheets_xml += f'<sheet name="{name}" r:id="s{sheet_no}"/>'
        rels_xml += f'<Relationship Id="s{sheet_no}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet{sheet_no}.xml"/>'
        rows_xml = "".join(
            f'<row r="{row_no}">{cells}</row>' for row_no, cells in rows.items()
        )
        parts[f"worksheets/sheet{sheet_no}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    parts["workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["sharedStrings.xml"] = f"<sst {_MAIN_XMLNS}>{shared}</sst>"
    parts[
        "styles.xml"
    ] = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>"""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def read_sheets(
    content: bytes | None,
) -> dict[str, dict[int, dict[int, tuple[str, bool]]]]:
    """Return non-empty cells as {sheet: {row_no: {column_no: (text, is_numeric)}}}, or {} for non-ZIP content."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        part_exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    shared = [
        get_text(entry, "t") for entry in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            cell_type = cell.getAttribute("t")
            address = cell.getAttribute("r")
            text = (
                shared[int(get_text(cell, "v"))]
                if cell_type == "s"
                else get_text(cell, "v") + get_text(cell, "t")
            )
            if text:
                rows.setdefault(int(address[1:]), {})[ord(address[0]) - 64] = (
                    text,
                    cell_type in ("", "n"),
                )
    return sheets
