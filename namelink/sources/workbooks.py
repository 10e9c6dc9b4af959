"""Read the cells of an Excel workbook's first sheet as text."""

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
)
# The XLSX format's limit on columns per sheet.
_MAX_COLUMNS = 16_384


def read_workbook_rows(content: bytes) -> Iterator[list[str | None]]:
    """Yield each non-empty row, from column A to its last value. Raises ``ValueError`` if the workbook is corrupt.

    Strings are resolved to their full text. Other cells are returned as stored, without number formatting.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_path, shared_strings = _load_first_sheet_info(archive)
            for row in _iter_elements(archive, sheet_path, "row"):
                if cells := _parse_row_cells(row, shared_strings):
                    yield [cells.get(column) for column in range(1, max(cells) + 1)]
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise ValueError(f"no intact workbook: {error}") from error


def _load_first_sheet_info(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the path of the first sheet in workbook order, and the shared strings."""
    workbook_path = _links(archive, "")["officeDocument"]
    sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    relationship_id = [
        value for attribute, value in sheet.items() if attribute.endswith("}id")
    ][0]
    relationships = _links(archive, workbook_path)
    string_items = (
        _iter_elements(archive, relationships["sharedStrings"], "si")
        if "sharedStrings" in relationships
        else []
    )
    return relationships[relationship_id], [
        _extract_text(item) for item in string_items
    ]


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of the relationships of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(
            posixpath.join("/", folder, relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = path
    return paths


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with this tag, so that a large sheet's full XML tree is never held in memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str]:
    """Return a row's non-empty values, keyed by 1-based column number."""
    values, column = {}, 0
    for cell in row.iterfind("{*}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        value = cell.findtext("{*}v")
        if (inline_string := cell.find("{*}is")) is not None:
            value = _extract_text(inline_string)
        elif value and cell.get("t") == "s":
            value = shared_strings[int(value)]
        if value:
            values[column] = value
    return values


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip(string.digits).upper():
        number = 26 * number + string.ascii_uppercase.index(letter) + 1
    if number > _MAX_COLUMNS:
        raise ValueError(f"the cell {address} lies outside any sheet")
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Return a string item's plain text or concatenated rich-text runs, excluding phonetic hints."""
    return "".join(
        text.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for text in item.iterfind(path)
    )
