"""Reference implementation for parsing and staging landing files, one file at a time."""

import csv
import io
import re
import zipfile
from types import SimpleNamespace
from xml.dom import minidom

COLUMN_ROLES = ("i", "source", "supplier_name")


def detect_encoding(file):
    if file.path.endswith(".xlsx") or not file.content:
        return None
    if file.content.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig"
    if file.content.startswith((b"\xff\xfe", b"\xfe\xff")):
        return "utf-16"
    return (
        "utf-8"
        if file.content.decode("utf-8", "ignore").encode() == file.content
        else "windows-1252"
    )


def parse_csv_rows(file):
    try:
        text = file.content.decode(detect_encoding(file) or "utf-8")
        rows = [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
    except (UnicodeError, csv.Error):
        return []
    return [] if "\0" in text or any(len(row) > len(rows[0]) for row in rows) else rows


def parse_workbook_rows(file):
    if not zipfile.is_zipfile(io.BytesIO(file.content)):
        return []
    archive = zipfile.ZipFile(io.BytesIO(file.content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag):
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    targets_by_id = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = []
    for row in find_elements(
        "xl/"
        + targets_by_id[
            find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
        ],
        "row",
    ):
        values = {}
        for cell in row.getElementsByTagName("c"):
            value = get_text(cell, "v") or get_text(cell, "t")
            if value := (
                shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
            ):
                values[ord(cell.getAttribute("r")[0]) - ord("A")] = value
        if values:
            rows.append([values.get(column) for column in range(max(values) + 1)])
    return rows


def resolve_column_name(file, header, index):
    if header is None:
        return f"unnamed: {index}"
    column_mapping = {
        file.id_column: "i",
        file.source_column: "source",
        file.name_column: "supplier_name",
    }
    return (
        column_mapping.get(header)
        or (header[0] + re.sub("([A-Z])", r"_\1", header[1:])).lower().strip()
    )


def stage_deliveries(deliveries):
    """Parse and validate each delivery, returning it with its header, rows, column names, table name and status."""
    files, used_table_names = [], set()
    for delivery in sorted(deliveries, key=lambda delivery: delivery.file_id):
        file = SimpleNamespace(**vars(delivery))
        rows = (
            parse_workbook_rows(file)
            if file.path.endswith(".xlsx")
            else parse_csv_rows(file)
        )
        width = len(rows[0]) if rows else 0
        file.header, *file.rows = [
            [cell or None for cell in (row + [None] * width)[:width]] for row in rows
        ] or [[]]
        file.names = [
            resolve_column_name(file, header, index)
            for index, header in enumerate(file.header)
        ]
        file.table_name = (
            f"{file.customer}_{file.project}_source_{file.received_at:%Y%m%d_%H%M%S}"
        )
        if not rows:
            file.status = "unreadable"
        elif (
            len(
                {file.id_column, file.source_column, file.name_column}
                & set(file.header)
            )
            < 3
        ):
            file.status = "missing_column"
        elif len(set(file.names)) < width:
            file.status = "column_clash"
        else:
            file.status = (
                "name_taken" if file.table_name in used_table_names else "staged"
            )
            used_table_names.add(file.table_name)
        files.append(file)
    return files


def staged_rows(file):
    """``(row_no, i, source, supplier_name, other_cells)`` for each row of an accepted file."""
    for row_no, row in enumerate(file.rows, 1):
        cells = dict(zip(file.names, row))
        yield row_no, *[cells.pop(role) for role in COLUMN_ROLES], list(cells.values())
