"""A small edge-case dataset for tests. All names, amounts and corrupt files are synthetic."""

import io
import random
import zipfile
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 4, 5, 11, 30, 15, 999_999, tzinfo=UTC)
HOT_NAME = "Zorvath Office Mart"
LONG_NAME = " ".join(
    f"{prefix}{letter}lix"
    for prefix in ("bra", "clo", "dwe", "fru")
    for letter in "mnprst"
)
# Consecutive names differ by two characters, forming a long chain of transitive matches.
NAME_CHAIN = [
    "zyxwvutsrqponmlk"[:offset] + "abcdefghijabcdef"[offset:]
    for offset in range(0, 17, 2)
]
NAMES = [
    *[f"{HOT_NAME} {suffix}" for suffix in ("Inc.", "#12", "Leeds")],
    "Mart Office Zorvath",
    "Zorvat Ofice Mart",
    *[
        "Plimko Printing",
        "PLIMKO PRINTING LLC",
        "Plimko Printing Ltd",
        "Plimko Printing Limited",
        "Plimko Printng",
    ],
    *[
        "Drevni Tools Ltd",
        "Drevni Tools Limited",
        "drevni tools",
        "Drevni Drevni Tools",
        "DrevniTools",
        "Drevni_Tools",
    ],
    *[
        "hello world",
        "hello",
        "Walmort",
        "Wallmort",
        "wal mort",
        "Q4Z, INC.",
        "q",
        "qq",
        "a a b",
        "a b",
        "NA",
    ],
    *[
        "ΟΔΟΣ ΑΛΦΑ",
        "οδος αλφα ΕΠΕ",
        "Café Lumière",
        "Cafe\u0301 Lumie\u0300re",
        "m² ٣ Floors",
        "𐐀𐐁𐐂 Trading",
        "ｚ 𐐨𐐩𐐪 trading",
    ],
    *[
        "キニアマ商事",
        "キニアマ商事 😀",
        "Tab\tand\r\nbreak",
        'Quote "me", back\\slash',
        "no\u00a0break",
        " padded ",
    ],
    *[LONG_NAME, LONG_NAME.replace("clomlix", "klomlix"), *NAME_CHAIN],
    *[None, "", "   ", "0071", "#!"],
]
STORED_NAMES = [
    "",
    " ",
    "Plimko  Printing",
    " plimko printing ",
    "zorvath office mart 2",
]
SOURCES = ["Payables", "Payables ", "payables", "Cards", "", None]
SPEND_VALUES = [
    *["$1,204.50 ", "17.3", "($8.00)", "-$8.00", "9" * 15],
    *["N/A", " $-   ", "1.2E+05", "1.234", "(-3)", "5\n", "9" * 16, None],
]
TEXT_IDS = [
    *["7", "007", " 7 ", "+7", "-3", "9", "10", str(-(2**63))],
    *["41.0", "3.3E+09", "ABC", "٣", "9" * 19, "", " ", None],
]


def build_workbook(rows, shared=False):
    """Build an XLSX workbook with ``rows`` in its first sheet, which is stored second in the archive.

    Each string is split into two rich-text runs and written inline, or to the shared string table if ``shared``.
    """
    shared_strings = []

    def build_cell(address, value):
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(
            f'<r><t xml:space="preserve">{escape(run)}</t></r>'
            for run in (value[:2], value[2:])
        )
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = ""
    for row_no, row in enumerate(rows, 1):
        cells = "".join(
            build_cell(f"{letter}{row_no}", value)
            for letter, value in zip("ABCDEFG", row)
        )
        rows_xml += f'<row r="{row_no}">{cells}</row>'
    return build_workbook_from_xml(rows_xml, "".join(shared_strings))


def build_workbook_from_xml(sheet_rows, shared_strings=""):
    """Build an XLSX workbook from XML fragments for the sheet rows and shared strings."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://example.org/links"

    def build_relationships(*targets):
        entries = "".join(
            f'<Relationship Id="r{index}" Type="{rels_ns}/{rel_type}" Target="{path}"/>'
            for index, (rel_type, path) in enumerate(targets)
        )
        return f"<Relationships>{entries}</Relationships>"

    def build_sheet(rows_xml):
        return f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}">'
            '<sheets><sheet r:id="r1"/><sheet r:id="r0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": build_sheet('<row><c r="A1"><v>0</v></c></row>'),
        "xl/worksheets/sheet2.xml": build_sheet(sheet_rows),
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def make_deliveries():
    valid_csv = (
        "No,SET ID,Unit,Société, Spend ,\r\n"
        '10,A,Cards,Plimko Printing,"$1,2",x\r\n\r\n'
        '9,A,,"Plimko ""Printing""\nLLC",back\\\r\n'
        "010,B,Cards,Café Lumière\r\n,,,,,\r\nABC,A,NA,plimko printng\r\n"
        "10,C,Wire,Plimko Printing Ltd\r\n-4,A,Wire,PLIMKO PRINTING,"
    )
    revised_csv = "Unit,No,Société\nWire,10,Plimko Press\nWire,11,Plimko Presse\n"
    sheet = [
        [],
        [None, ""],
        ["No", None, "Unit", "Société"],
        [1, "x", "Cards", "Drevni Tools ", "ignored"],
        [],
        [2.5],
    ]
    sheet += [
        [None, None, None, None, "only beyond the header"],
        [3, None, "", "Drevni <Tools> Ltd"],
    ]
    files = [
        ("a.csv", 5, valid_csv.encode("utf-8-sig")),
        ("a.csv", 5, revised_csv.encode()),
        ("a.csv", 1, revised_csv.encode("utf-16")),
        ("b.CSV", 2, b"\xfe\xff" + valid_csv.encode("utf-16-be")),
        ("b.CSV", 3, "No,Unit,Société\n".encode()),
        ("c.txt", 4, valid_csv.encode("windows-1252")),
        ("d.xlsx", 6, build_workbook(sheet)),
        ("e.xlsx", 7, build_workbook(sheet, shared=True)),
        ("f.XLSX", 8, build_workbook(sheet)),
        ("cut.xlsx", 9, build_workbook(sheet)[:300]),
        ("blank.xlsx", 10, build_workbook([[None]])),
        ("empty.csv", 11, b""),
        ("lines.csv", 12, b"\n\r\n"),
        ("open.csv", 13, (revised_csv + 'Wire,12,"Plim').encode()),
        ("long.csv", 14, (revised_csv + "a,b,c,d\n").encode()),
        ("nul.csv", 15, (revised_csv + "a,\0,c\n").encode()),
        ("undefined.csv", 16, b"No,Unit,Name\n1,a,\x81\n"),
        ("half.csv", 17, revised_csv.encode("utf-16")[:-1]),
        ("other.csv", 18, b"no,Unit,Name\n1,a,b\n"),
        ("clash.csv", 19, "No,Unit,Société,SupplierName\n1,a,b,c\n".encode()),
    ]
    ingest_config = {
        "customer": "acme",
        "project": "cards",
        "id_column": "No",
        "source_column": "Unit",
        "name_column": "Société",
    }
    return [
        {
            "file_id": file_id,
            "path": path,
            **ingest_config,
            "received_at": START_TIME + timedelta(hours=5 * arrival_order),
            "content": content,
        }
        for file_id, (path, arrival_order, content) in enumerate(files)
    ]


def tables():
    """Generate deterministic test rows, keyed by table name."""
    rng = random.Random(7)
    names = [HOT_NAME] * 130 + NAMES * 2 + rng.choices(NAMES, k=60)
    rng.shuffle(names)
    ids = [-(2**63), *range(-9, 3 * len(names) - 15, 3), 2**63 - 1]

    def random_timestamp():
        return rng.choice(
            [None, *[START_TIME + timedelta(hours=rng.randrange(90))] * 9]
        )

    records = [
        {
            "i": i,
            "source": rng.choice(SOURCES),
            "supplier_name": name,
            "category": rng.choice(
                ['Screens 27" and up', "Post, freight", "null", None]
            ),
            "spend": rng.choice(SPEND_VALUES),
            "normalized_name": (
                rng.choice(STORED_NAMES) if rng.random() < 0.06 else None
            ),
            "matched": rng.choice([False, False, True, None]),
            "loaded_at": random_timestamp(),
        }
        for i, name in zip(ids, names, strict=True)
    ]
    ledger = [
        {
            "i": rng.choice(TEXT_IDS),
            "set_id": rng.choice(["A", "B", "", None]),
            "source": rng.choice(SOURCES),
            "supplier_name": rng.choice(
                [*NAMES[:24], None, "Plimko Printers", "Only In A Ledger"]
            ),
            "voucher_count": "1",
            "payment_amount": rng.choice(SPEND_VALUES),
        }
        for _ in range(90)
    ]
    approved = (
        [f"{HOT_NAME} #{branch}" for branch in range(104)]
        + NAMES[::3]
        + ["drevni tools", "Never Seen", None]
    )
    updates = [
        {
            "update_id": index,
            "i": rng.choice([*ids[:30], 1]),
            "normalized_name": name,
            "updated_at": START_TIME,
        }
        for index, name in enumerate(
            rng.choices([None, "hello", "zorvath office mart", *STORED_NAMES], k=30)
        )
    ]
    related_ids = [
        row["i"]
        for row in records
        if (row["supplier_name"] or "").endswith(("Ltd", "Limited", "LLC"))
    ]
    decisions = [
        {
            "decision_id": index,
            "source_id": rng.choice(candidate_ids),
            "matched_id": rng.choice(candidate_ids),
            "validation_status": rng.choice(
                ["approved", " Approved ", "REJECTED", "pending", "unsure", None]
            ),
            "reviewer": rng.choice(["handle_1", "handle_2", None]),
            "decided_at": START_TIME,
        }
        for index, candidate_ids in enumerate([related_ids, [*ids, 1, 2]] * 110)
    ]
    strings = [
        None,
        "",
        " ",
        "NA",
        'a "b", c\r\nd\\',
        LONG_NAME,
        *NAMES[:22],
        *NAME_CHAIN,
    ]
    pairs = [
        *zip(NAME_CHAIN, NAME_CHAIN[1:]),
        *[("hello", "hello")] * 40,
        (None, ""),
        ("", ""),
    ]
    pairs += [rng.choices(strings, k=2) for _ in range(120)]
    pair_exports = [
        {
            "row_no": 2 * index - 6,
            "source_string": a,
            "matched_string": b,
            "similarity_score": rng.choice(["91.5", "junk", "", None]),
            "source": rng.choice(SOURCES),
            "new_name": rng.choice([a, b, "", None]),
        }
        for index, (a, b) in enumerate(pairs)
    ]
    checkpoints = [
        (4, None, START_TIME),
        (9, 200, START_TIME + timedelta(hours=70)),
        (2, 10, None),
    ]
    return {
        "supplier_records": rng.sample(records, len(records)),
        "ledger_payees": ledger + ledger[:8],
        "approved_suppliers": [
            {"approved_id": 500 - 3 * index, "supplier_name": name}
            for index, name in enumerate(approved)
        ],
        "landing_files": make_deliveries(),
        "name_updates": rng.sample(updates + updates[:9], 39),
        "review_decisions": rng.sample(decisions + decisions[:20], 240),
        "pair_exports": rng.sample(pair_exports, len(pair_exports)),
        "processing_status": [
            {
                "id": checkpoint_id,
                "last_processed_id": cursor,
                "total_records": 0,
                "processed_records": 1,
                "saved_at": saved_at,
            }
            for checkpoint_id, cursor, saved_at in checkpoints
        ],
        "detail_terms": [
            {"term": term, "kind": "legal"}
            for term in (
                "Inc.",
                " LLC ",
                "ltd",
                "Ltd",
                "Leeds",
                "hello",
                "a b",
                "",
                None,
            )
        ],
        "part": [
            {"p_partkey": index, "p_name": name, "p_brand": rng.choice(SOURCES)}
            for index, name in enumerate(names)
        ],
    }


def write_tables(data_dir, rows_by_table, row_slice=slice(None)):
    """Write each table, limited to ``row_slice``, as a Parquet file in ``data_dir`` and return the directory path."""
    for table, rows in rows_by_table.items():
        pq.write_table(
            pa.Table.from_pylist(rows)[row_slice], data_dir / f"{table}.parquet"
        )
    return str(data_dir)
