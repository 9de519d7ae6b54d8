"""Read the cells of an .xlsx file (zipped XML) as strings."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree

from quayside.operators.grids import DATE_CELL, NUMBER_CELL, TEXT_CELL

# Exceptions that can be raised when reading a corrupt or non-XLSX file.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
_DAYS_FROM_1900_TO_1904 = 1462
_MAX_ROWS = 1_048_576
_ESCAPE_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def _get_namespace(element: ElementTree.Element) -> str:
    """Return the tag's '{uri}' prefix. Searching by qualified tag is several times faster than using a wildcard."""
    return element.tag[: element.tag.find("}") + 1]


def _extract_text(element: ElementTree.Element) -> str:
    """Extract plain or rich text, skipping phonetic hints and decoding _xHHHH_ escapes."""
    namespace = _get_namespace(element)
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in [element, *element.findall(f"{namespace}r")]
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"{letters!r} is not a column")
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


class Workbook:
    """Reader for an .xlsx workbook. ``sheet_names`` are in tab order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        relationships = self._part("xl/_rels/workbook.xml.rels")
        paths_by_id = {
            rel.attrib["Id"]: posixpath.join("/xl", rel.attrib["Target"])
            for rel in relationships
        }
        paths_by_type = {
            posixpath.basename(rel.attrib["Type"]): paths_by_id[rel.attrib["Id"]]
            for rel in relationships
        }
        root = self._part("xl/workbook.xml")
        self._tags = {
            name: _get_namespace(root) + name for name in ("row", "c", "v", "is")
        }
        self._sheet_paths = {
            sheet.attrib["name"]: paths_by_id[rel_id]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.sheet_names = list(self._sheet_paths)
        self._starts_in_1904 = any(
            entry.get("date1904") in ("1", "true")
            for entry in root.iterfind("{*}workbookPr")
        )
        shared_strings = (
            self._part(paths_by_type["sharedStrings"]).iterfind("{*}si")
            if "sharedStrings" in paths_by_type
            else ()
        )
        self._shared_texts = [_extract_text(entry) for entry in shared_strings]
        self._date_styles = (
            self._find_date_styles(self._part(paths_by_type["styles"]))
            if "styles" in paths_by_type
            else set()
        )

    def rows(self, sheet_name: str) -> Iterator[dict]:
        """Yield each stored row's ``row_no``, ``fields`` (column A to the last non-empty cell) and cell ``kinds``."""
        row_no, column_index = 0, cache(_column_index)
        for _, element in ElementTree.iterparse(
            self._open(self._sheet_paths[sheet_name])
        ):
            if element.tag != self._tags["row"]:
                continue
            row_no = int(element.get("r", row_no + 1))
            if not 0 < row_no <= _MAX_ROWS:
                raise ValueError(f"{row_no} is not a row number")
            non_empty, index = {}, -1
            for cell in element.findall(self._tags["c"]):
                address = cell.get("r")
                index = (
                    column_index(address.rstrip("0123456789")) if address else index + 1
                )
                kind, text = self._cell(cell)
                if text:
                    non_empty[index] = kind, text
            element.clear()
            cells = [
                non_empty.get(index, (TEXT_CELL, None))
                for index in range(max(non_empty, default=-1) + 1)
            ]
            kinds, fields = zip(*cells) if cells else ((), ())
            yield {"row_no": row_no, "fields": fields, "kinds": "".join(kinds)}

    def _cell(self, cell: ElementTree.Element) -> tuple[str, str | None]:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return TEXT_CELL, "".join(
                map(_extract_text, cell.findall(self._tags["is"]))
            )
        value = cell.findtext(self._tags["v"])
        if not value:
            return TEXT_CELL, None
        if cell_type == "s":
            return TEXT_CELL, self._shared_texts[int(value)]
        if cell_type == "b":
            return TEXT_CELL, "TRUE" if value == "1" else "FALSE"
        if cell_type != "n":
            return TEXT_CELL, value
        if cell.get("s", "0") not in self._date_styles:
            return NUMBER_CELL, value
        return DATE_CELL, (
            str(float(value) + _DAYS_FROM_1900_TO_1904)
            if self._starts_in_1904
            else value
        )

    def _open(self, path: str) -> io.IOBase:
        return self._archive.open(posixpath.normpath(path).lstrip("/"))

    def _part(self, path: str) -> ElementTree.Element:
        return ElementTree.parse(self._open(path)).getroot()

    @staticmethod
    def _find_date_styles(styles: ElementTree.Element) -> set[str]:
        date_formats = set(_DATE_FORMAT_IDS)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            without_literals = re.sub(
                r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.attrib["formatCode"]
            )
            if re.search("[dmyhs]", without_literals, re.IGNORECASE):
                date_formats.add(int(custom_format.attrib["numFmtId"]))
        cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
        return {
            str(index)
            for index, style in enumerate(cell_styles)
            if int(style.get("numFmtId", 0)) in date_formats
        }
