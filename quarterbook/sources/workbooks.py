"""Read the first sheet of an ``.xlsx`` workbook as text records, like those of a delimited file."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from quarterbook.sources.decoders import ZIP_ERRORS, UnreadableFileError

# IDs of the built-in number formats that display a date.
DATE_FORMAT_IDS = ("14", "15", "16", "17", "22")
# Dates are stored as days since one of these epochs, depending on the workbook's date system.
USUAL_EPOCH = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)

# Quoted text, colors and escaped characters, whose letters are not day or year format codes.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|\\.')


class Workbook:
    """An ``.xlsx`` workbook reader. Raises ``UnreadableFileError`` if the file is corrupt."""

    def __init__(self, content: bytes):
        with _translate_workbook_errors():
            self._parts = zipfile.ZipFile(io.BytesIO(content))
            workbook = self._tree("xl/workbook.xml")
            styles = self._tree("xl/styles.xml")
            sheets = workbook.findall(".//{*}sheet")
            self.unread_sheets = [sheet.get("name", "") for sheet in sheets[1:]]
            self._sheet = self._part_of(sheets[0].attrib if sheets else {})
            self._shared = list(
                map(_extract_rich_text, self._stream("xl/sharedStrings.xml", "si"))
            )
        date1904_flags = {
            props.get("date1904") for props in workbook.iterfind("{*}workbookPr")
        }
        self._epoch = EPOCH_1904 if date1904_flags & {"1", "true"} else USUAL_EPOCH
        date_format_ids = set(DATE_FORMAT_IDS) | {
            num_format.get("numFmtId")
            for num_format in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "(?i)[dy]", _FORMAT_LITERALS.sub("", num_format.get("formatCode", ""))
            )
        }
        self._date_styles = {
            str(index)
            for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
            if style.get("numFmtId") in date_format_ids
        }

    def records(self) -> Iterator[list[str]]:
        """Yield non-blank rows, with ISO dates, plain decimals and empty strings for errors."""
        with _translate_workbook_errors():
            for row in self._stream(self._sheet, "row"):
                cells, column = {}, 0
                for cell in row.iterfind("{*}c"):
                    column = _column_number(cell.get("r", "")) or column + 1
                    if text := self._text(cell):
                        cells[column] = "" if cell.get("t") == "e" else text
                if cells:
                    yield [cells.get(index, "") for index in range(1, max(cells) + 1)]

    def _text(self, cell: ElementTree.Element) -> str:
        if (inline_string := cell.find("{*}is")) is not None:
            return _extract_rich_text(inline_string)
        value = cell.findtext("{*}v", "")
        cell_type = cell.get("t", "n")
        if not value or cell_type not in ("n", "s"):
            return value
        if cell_type == "s":
            return self._shared[int(value)]
        try:
            if cell.get("s") in self._date_styles:
                return (self._epoch + timedelta(days=float(value))).isoformat()
            # Use the shortest decimal that round-trips: 1234.56 for 1234.5599999999999.
            return f"{Decimal(repr(float(value))).normalize():f}"
        except (ValueError, OverflowError):
            return value

    def _part_of(self, sheet_attrs: dict[str, str]) -> str:
        relationship_ids = [
            value for name, value in sheet_attrs.items() if name.endswith("}id")
        ]
        for relationship in self._tree("xl/_rels/workbook.xml.rels"):
            if relationship.get("Id") in relationship_ids:
                return posixpath.join("/xl", relationship.attrib["Target"]).lstrip("/")
        return "xl/worksheets/sheet1.xml"

    def _tree(self, part: str) -> ElementTree.Element:
        """Parse a small XML part in memory. Return an empty element if the part is missing."""
        return ElementTree.XML(
            self._parts.read(part) if part in self._parts.namelist() else "<a/>"
        )

    def _stream(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        """Stream the ``tag`` elements, in any namespace, from a large XML part if it exists."""
        if part not in self._parts.namelist():
            return
        parents = []
        for event, element in ElementTree.iterparse(
            self._parts.open(part), ("start", "end")
        ):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag.rpartition("}")[2] == tag:
                yield element
                # Remove the element to free memory; cleared ones would accumulate in the parent.
                if parents:
                    parents[-1].remove(element)


@contextmanager
def _translate_workbook_errors() -> Iterator[None]:
    try:
        yield
    except (*ZIP_ERRORS, ElementTree.ParseError, LookupError) as error:
        raise UnreadableFileError("not a readable .xlsx workbook") from error


def _column_number(cell_ref: str) -> int:
    """Return the column number: 1 for ``A7``, 28 for ``AB7`` and 0 for a missing reference."""
    letters = re.match("[A-Z]{0,3}", cell_ref).group()
    return sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )
