"""The cell values of a workbook's first sheet, read inside a task."""

import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# What a cut-off or corrupt workbook raises, by the layer at which it breaks.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    RuntimeError,
)
# The width of a sheet, from column A to XFD.
_MAX_COLUMNS = 16_384


class NumericCell(str):
    """A number cell, in the digits that the workbook stores."""


def iter_first_sheet_rows(file: BinaryIO) -> Iterator[list[str | None]]:
    """Every row that has a cell, one at a time, as its values from the first column on.

    Only the parts that are needed are fetched from the seekable ``file``, and only its shared strings are held.
    """
    with zipfile.ZipFile(file) as book:
        if not all(
            0 <= part.header_offset < book.start_dir for part in book.infolist()
        ):
            # Seeking there would fail like the storage itself.
            raise zipfile.BadZipFile("a part lies outside the file")
        links = list(ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")))
        parts = {
            link.get("Id"): posixpath.normpath(
                posixpath.join("/xl", link.attrib["Target"])
            )[1:]
            for link in links
        }
        shared = [
            _text(item)
            for link in links
            if link.attrib["Type"].endswith("/sharedStrings")
            for item in _iter_elements(book, parts[link.get("Id")], "si")
        ]
        first_tab = ElementTree.fromstring(book.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )[0]
        (link_id,) = (
            value for name, value in first_tab.items() if name.endswith("}id")
        )
        for row in _iter_elements(book, parts[link_id], "row"):
            cells, column = [], -1
            for cell in row.iterfind("{*}c"):
                column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                if not 0 <= column < _MAX_COLUMNS:
                    raise ValueError("a cell lies outside the sheet")
                cells.extend([None] * (column + 1 - len(cells)))
                cells[column] = _parse_cell_value(cell, shared)
            if cells:
                yield cells


def _iter_elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream a part's elements of one kind, freeing each after use."""
    with book.open(part) as xml:
        open_elements = [Element("document")]
        for event, element in ElementTree.iterparse(xml, ("start", "end")):
            if event == "start":
                open_elements.append(element)
            elif open_elements.pop().tag.rpartition("}")[2] == tag:
                yield element
                open_elements[-1].clear()


def _column_index(cell_name: str) -> int:
    index = 0
    for letter in cell_name.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _text(item: Element) -> str:
    """Plain text or formatted runs, joined; pronunciation guides are left out."""
    return "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )


def _parse_cell_value(cell: Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    stored = cell.findtext("{*}v")
    if kind == "inlineStr":
        return "".join(map(_text, cell.iterfind("{*}is")))
    if not stored or kind == "e":
        return None
    if kind == "s":
        return shared[int(stored)]
    return NumericCell(stored) if kind == "n" else stored
