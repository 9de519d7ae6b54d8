"""Write pre-rendered XML rows to a single .xlsx file."""

import re
import zipfile
from collections.abc import Iterable
from itertools import batched
from typing import BinaryIO
from xml.sax.saxutils import quoteattr

# Placeholder for the row number in a row's XML. It cannot occur in escaped text.
ROW_NUMBER = "<>"
DATE_STYLE = 1
TIME_STYLE = 2

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"

# Static package parts that every workbook needs in addition to its worksheet and workbook.xml.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.styles+xml"/>
</Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>
</Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="3"><xf numFmtId="0"/>
<xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/></cellXfs>
</styleSheet>""",
}
# Characters that are invalid in XML, plus the carriage return, which XML parsers normalize to a line feed.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ROWS_PER_WRITE = 1_000


def column_letters(index: int) -> str:
    """Convert a zero-based column index to spreadsheet letters: A for 0, Z for 25, AA for 26."""
    quotient, remainder = divmod(index, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def write_workbook(
    stream: BinaryIO, sheet_name: str, rows: Iterable[str], zip64: bool = False
) -> int:
    """Stream rows, including the header, into a single-sheet workbook and return the number written.

    A sheet larger than 2 GiB needs ``zip64``, which some older spreadsheet programs cannot open.
    """
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(name, xml)
        sheets = f'<sheets><sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</workbook>',
        )
        row_count = 0
        with archive.open("xl/worksheets/sheet1.xml", "w", force_zip64=zip64) as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
            for batch in batched(rows, _ROWS_PER_WRITE):
                xml = "".join(
                    row.replace(ROW_NUMBER, str(row_no))
                    for row_no, row in enumerate(batch, row_count + 1)
                )
                sheet.write(
                    _NEEDS_ESCAPE.sub(
                        lambda match: f"_x{ord(match[0]):04X}_", xml
                    ).encode()
                )
                row_count += len(batch)
            sheet.write(b"</sheetData></worksheet>")
    return row_count
