"""Synthetic edge cases that are rare in the sample tables: ties, hot keys, cycles and odd values.

Values are drawn from small pools to force duplicates and key collisions.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.settings import FILE_HEADERS, CORE_FIELDS
from ledgerloom.sources.tables import SCHEMAS
from tests.support import HEADER, make_extract, extract_name

VENDORS = ["Hotspot Supply"] * 7 + [
    "hotspot  supply ",
    "Hotspot Suply",
    "Hotspot Suplys",
    "Zed",
    "acme",
    " ",
    "NA",
    None,
    "ab",
    "Émile & <Söhne> 商会",
    "😀 Smile Traders",
    "ｚ Smile Traders",
    "Line\r\nBreak\x01_x0041_ Ltd",
]
AMOUNTS = [
    "100",
    "(100)",
    "$100.00",
    "-100",
    "50",
    "(50)",
    "150",
    "-25",
    "25.005",
    "(25.005)",
] * 3
AMOUNTS += ["0", None, "tbd", "0.0000005", "0.0000004", "75,000", "(50,000)", "1e22"]
AMOUNTS += ["123456789012345.678901"]
ACCOUNTS = ["21110"] * 5 + [
    "21117 x",
    "21109",
    "21142",
    "13150",
    "60000",
    "00915",
    None,
    "GL",
]
TYPES = ["Bill", "Bill Payment", "Journal"] * 4 + [
    "Item Receipt",
    "Bill Credit",
    "Vendor Credit",
    "VendorPrepayment",
    "Jöurnal",
    "bill paid",
    " ",
    "Vendor Prepayment Application",
    None,
]
EQUAL_AMOUNTS = [
    {"txn_type": "Bill", "gl_account": "21110", "amount": "100"},
    {"txn_type": "Journal", "gl_account": None, "amount": "100"},
    {"txn_type": "Journal", "gl_account": None, "amount": "-100"},
]
DAYS = [
    date(2025, 8, 25) - timedelta(n)
    for n in (0, 1, 2, 7, 8, 9, 31, 61, 62, 241, 242, 422, 900)
]
HEADERS = [
    "Period 1- Week 1",
    "period 01 - week 004",
    "Period 9- Week 4",
    "Period 7- Week 28",
    "Notes",
    "Period 12- Week 52",
    "Period 12- Week 53",
    "Period 0- Week 0",
    "Period 1- Week 99",
    None,
]


def _fields(rng: Random) -> dict:
    day = rng.choice(DAYS)
    return {
        "txn_date": rng.choice(
            [f"{day:%m/%d/%Y}"] * 9 + [f"{day} 23:59", "2/30/2025", None]
        ),
        "amount": rng.choice(AMOUNTS),
        "gl_account": rng.choice(ACCOUNTS),
        "txn_type": rng.choice(TYPES),
        "vendor_name": rng.choice(VENDORS),
        "merch_type": rng.choice(["Merch"] * 12 + ["merch", "NA", "", None]),
        "category": rng.choice(
            ["Home Services"] * 12 + ["\tHOME services ", " ", "NA", None]
        ),
    }


def _generate_ledger(rng: Random) -> list[dict]:
    rows = []
    for line_id in range(-1500, 1500):
        doc_numbers = (
            ["HOT"] * 3 + [None, "N/A"] + [f"D{rng.randrange(900)}" for _ in range(6)]
        )
        delay = timedelta(rng.choice([0, 0, 1, 7, 35, 60]), rng.choice([-1, 0, 0, 1]))
        line = {
            "line_id": line_id,
            **_fields(rng),
            "doc_number": rng.choice(doc_numbers),
            "ref_doc": rng.choice(doc_numbers),
            "po_number": rng.choice(doc_numbers),
            "due_date": rng.choice([None, *map(str, DAYS)]),
            "memo": rng.choice(
                [None, " ", 'a,"b"\\', "x\ry\r\nz\n", "# note", '"', "é" * 5000]
            ),
            "entered_at": datetime.combine(rng.choice(DAYS), datetime.min.time())
            + delay,
        }
        if line_id % 5 == 0:
            line |= {"vendor_name": "Hotspot Supply", "doc_number": f"E{line_id}"}
            line |= rng.choice(EQUAL_AMOUNTS)
        rows += [line] * (400 if line_id == 7 else rng.choice([1] * 9 + [3]))
    return rows


def _generate_snapshots(rng: Random) -> list[dict]:
    timestamps = [
        "20250701_000000",
        "20250811_060307",
        "20250817_235959",
        "20250825_143755",
    ]
    rows = []
    for line_id in range(200):
        versions = [_fields(rng), _fields(rng)]
        versions.append({**versions[0], "vendor_name": rng.choice([None, "NULL", ""])})
        for timestamp in timestamps:
            row = {
                "line_id": line_id,
                "file_name": extract_name(timestamp),
                **rng.choice(versions),
            }
            rows += [{**row, "copied_at": datetime(2025, 9, 1)}] * rng.choice(
                [0, 1, 1, 2]
            )
    return rows


def _generate_extracts(rng: Random) -> list[dict]:
    def quote_field(text: str | None) -> str:
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    lines = [_fields(rng) for _ in range(300)]
    records = [
        "^".join(quote_field(line[name]) for name in CORE_FIELDS) for line in lines
    ]
    quoted_csv = "﻿" + "\r\n\n".join(
        ["^".join(map(quote_field, FILE_HEADERS.names)), *records]
    )
    old_name = extract_name("20181104_003000")
    new_name = extract_name("20250825_000000")
    files = {
        new_name: quoted_csv.encode(),
        f"blank lines/{old_name}": make_extract(Acme=1),
        f"blank lines/{new_name}": b"\xef\xbb\xbf\r\n\n",
        f"spare carets/{new_name}": b"\n"
        + make_extract(Acme=2)
        + b'^^""^\n^\n8/19/2025^3',
        f"late surplus/{new_name}": make_extract(Acme=3) + b"^^^x",
        f"header only/{new_name}": HEADER.encode(),
        f"one column/{new_name}": b"Name\n \nAcme",
        f"leap/{extract_name('20250229_000000')}": make_extract(Acme=4),
        f"leap/{old_name}": make_extract(Acme=5),
        f"midnight/{extract_name('20250825_240000')}": make_extract(Acme=6),
        f"line break/{new_name}\n": make_extract(Acme=7),
    }
    modified_at = datetime(2025, 9, 1)
    return [
        {"file_path": p, "modified_at": modified_at, "file_bytes": b}
        for p, b in files.items()
    ]


def _generate_listings(rng: Random) -> list[dict]:
    return [
        {
            "listing_id": listing_id,
            "book_name": rng.choice("AB"),
            "saved_at": rng.choice([None, datetime(2025, 1, 1), datetime(2025, 1, 2)]),
            "fiscal_year": rng.choice([None, 2023, 2025, 2025, 2031]),
            "is_53_week": rng.choice([None, True, False]),
            "class_name": rng.choice(
                [None, "Bill", "other", "bill", "payment", "adjustments"]
            ),
            "headers": (
                rng.choices(HEADERS, k=rng.randrange(5)) if listing_id % 20 else None
            ),
        }
        for listing_id in range(1, 120)
    ]


def _generate_listing_rows(rng: Random) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "listing_id": rng.choice([3, rng.randrange(125)]),
            "vendor_name": rng.choice(VENDORS),
            "cells": rng.choices(AMOUNTS, k=rng.randrange(7)) if row_id % 9 else None,
        }
        for row_id in range(1500)
    ]


def write_edge_case_tables(sample_dir: str, output_dir: Path, seed: int = 1) -> str:
    """Write the sample tables, with edge-case rows appended, to `output_dir`."""
    rng = Random(seed)
    report_requests = [
        (-1, "1/1/0001", "9999-12-31", None, None),
        (-2, "2025-08-24", "8/24/2025 0:00", "NA", None),
        (-3, "2020-01-01", "2030-01-01", "", ""),
        (-4, "2020-01-01", "2030-01-01", None, "na"),
    ]
    rule_drafts = [
        (-1, "nulls", 1, "any", None, True, [None, "journal", "journal"]),
        (-2, "nulls", 1, "first", [None, 21110], None, ["journal", "vendor bill"]),
        (-3, "nulls", 0, "but", [None, 21110], True, ["vendor bill", ""]),
        (-4, "no types", 1, "never", [21110], False, None),
    ]
    edge_case_rows = {
        "ap_ledger": _generate_ledger(rng),
        "ledger_snapshots": _generate_snapshots(rng),
        "extract_files": _generate_extracts(rng),
        "week_listings": _generate_listings(rng),
        "listing_rows": _generate_listing_rows(rng),
        "report_requests": report_requests,
        "rule_drafts": rule_drafts,
    }
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = edge_case_rows.get(name, [])
        rows = [
            row if isinstance(row, dict) else dict(zip(table.schema.names, row))
            for row in rows
        ]
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)
