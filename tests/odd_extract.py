"""Generate a small extract of edge-case data. All names, contact details and malformed lines are synthetic."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from bankflow.entities import (
    ACCOUNTS,
    COUNTRIES_SCHEMA,
    CREDITS,
    CUSTOMERS,
    ENTITIES,
    ROLE_MAPPING_SCHEMA,
    TRANSACTIONS,
    WATCHLISTS,
    Entity,
)
from bankflow.sources.extract import LANDING_LINES_SCHEMA
from bankflow.sources.landing_format import header
from tests.support import add_parquet_file

# In America/New_York, the first local time is nonexistent and the second is ambiguous.
DST_TRANSITIONS = (datetime(2024, 3, 10, 2, 30), datetime(2023, 11, 5, 1, 30))
BOUNDARIES = (datetime(2023, 9, 1), datetime(2024, 5, 1), datetime(2024, 8, 1))
TIME_OFFSETS = (
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(hours=2),
    timedelta(hours=24),
)
TIMESTAMPS = [
    start + offset
    for start in (*DST_TRANSITIONS, *BOUNDARIES)
    for offset in TIME_OFFSETS
]

DATES = [date(2023, 11, 5), date(2024, 2, 29), date(2024, 5, 1), date(2024, 12, 31)]
BIRTH_DATES = [
    date(1900, 1, 1),
    date(1923, 12, 31),
    date(1924, 1, 1),
    date(1980, 2, 29),
    date(2025, 1, 1),
    *DATES,
]
AMOUNTS = [
    -250.25,
    -0.0,
    0.0,
    0.5,
    499.49,
    499.5,
    500.0,
    900.0,
    1000.0,
    1000.49,
    1000.5,
    5000.0,
    12345678.5,
]
LINE_BREAKS = ["two\nlines", "\n\n", "return\r", "both\r\nkinds"]
# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = [
    "",
    " ",
    "null",
    "NULL",
    "#1",
    "a,b",
    'say "hi"',
    '"',
    '""',
    'back\\"\\',
    "tab\t",
    *LINE_BREAKS,
    "ｚ",
    "😀",
]
COUNTRIES = [
    ("Ardavia", "ARD", ["Belmouth", "Eskford"]),
    ("Hövland", "HVL", ["Fjørvik"]),
]
ROLES = [
    "sales_team",
    "SALES_TEAM",
    "sales_team ",
    "marketing_team",
    "Customer_Service",
    "branch_001",
    "",
]
MERCHANT_NAMES = [
    "Café Lum",
    "CAFÉ  LUM ",
    "Caf Lum",
    "Evermart",
    "ever-mart",
    "Дом",
    "Long " * 300,
]

VALUES_BY_COLUMN = {
    "customer_id": ["hot"] * 20 + ["", "HOT", "😀", *(f"c{i}" for i in range(37))],
    "transaction_id": ["again"] * 30 + [f"t{i}" for i in range(200)],
    "account_id": ["again"] * 10 + [f"a{i}" for i in range(30)],
    "entity_id": [f"e{i}" for i in range(15)],
    "first_name": [
        "Ana",
        "ana",
        "Anna",
        "Ana-Lu",
        "José",
        "Ольга",
        "!!",
        "",
        " Bo ",
        "Kel",
        "Marin",
        "Nev",
    ],
    "last_name": [
        "Orbeck",
        "Orbek",
        "de la Gate",
        "St. Moor\t",
        "Ünder",
        "",
        "Hovlund",
        "Jorstad",
    ],
    "email": ["", " ", " M0@Example.org ", *(f"m{i}@example.org" for i in range(300))],
    "phone_number": ["none", "(555) 0", "5550", *(f"555-{i}" for i in range(300))],
    "entity_name": [
        "Ana Orbeck",
        "AnaOrbekc",
        "kel hovlund.",
        "Jos Orbeck",
        "Moor",
        "",
        *MERCHANT_NAMES,
    ],
    "merchant_name": [*MERCHANT_NAMES, *TEXTS, *(f"Shop {i}" for i in range(12))],
    "channel": ["online", "Online", "mobile", "ATM", " atm", "in-branch"],
    "currency": ["ARD", "ARD", "HVL", "ard"],
    "transaction_type": ["purchase", "transfer"],
    "account_type": ["savings", "credit card"],
    "account_status": ["active", "ACTIVE", "closed"],
    "income_bracket": ["Low", "High", "high"],
    "risk_category": ["Low", "Medium", "High", "HIGH"],
    "credit_score": [0, 299, 300, 579, 580, 850, 851, 999],
    "date_of_birth": BIRTH_DATES,
    "amount": [*AMOUNTS, *AMOUNTS, math.nan, math.inf, -math.inf],
    **dict.fromkeys(
        ("country", "location_country"),
        ["Ardavia", "Ardavia", "Hövland", "ARDAVIA", ""],
    ),
    **dict.fromkeys(
        ("city", "location_city"), ["Belmouth", "Eskford", "Fjørvik", "belmouth"]
    ),
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "double": AMOUNTS,
    "bigint": [-1, 0, 1, 5, 2**62],
    "boolean": [True, False],
    "date": DATES,
    "timestamp_ntz": TIMESTAMPS,
}
BAD_FIELDS = [
    '"open',
    '"a"b',
    "2023-02-29",
    "2024-1-5",
    "2024-01-05 24:00:00",
    " 1",
    "1.",
    "NaN",
    "yes",
    "1,2",
]
ROW_COUNTS = {
    TRANSACTIONS: 600,
    CUSTOMERS: 90,
    ACCOUNTS: 90,
    CREDITS: 90,
    WATCHLISTS: 40,
}


def generate_edge_case_rows(entity: Entity, count: int, seed: int = 0) -> list[dict]:
    """Generate feed rows for an entity. About 10% of values are null and 20% of rows are duplicates."""
    rng, rows = Random(f"{entity.name}{seed}"), []
    for _ in range(count):
        row = {
            column.name: rng.choice(
                VALUES_BY_COLUMN.get(column.name)
                or VALUES_BY_TYPE[column.dataType.simpleString()]
            )
            for column in entity.schema
            if rng.random() > 0.1
        }
        if rows and rng.random() < 0.2:
            row = rng.choice(rows)
        rows.append({**row, "loaded_at": rng.choice(TIMESTAMPS)})
    return rows


def generate_edge_case_lines(entity: Entity, count: int, seed: int = 0) -> list[str]:
    """Generate mostly valid CSV lines, with some malformed, blank or header lines and mixed line endings."""
    rng, lines = Random(seed), [header(entity)]
    for row in generate_edge_case_rows(entity, count, seed):
        texts = [
            str(row.get(name, "")).replace("\n", " ")
            for name in entity.file_schema.fieldNames()
        ]
        fields = [
            (
                _quote_csv_field(text)
                if set(text) & set(',"') or rng.random() < 0.05
                else text
            )
            for text in texts
        ]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(BAD_FIELDS)
        line = (
            rng.choice(["", header(entity), " "])
            if rng.random() < 0.1
            else ",".join(fields)
        )
        lines.append(line + rng.choice(["", "", "", "\r", "\r\r"]))
    return lines


def write_edge_case_extract(output_dir: Path, scale: int = 1) -> str:
    """Write each table as a directory of Parquet files. At scale 0, only the countries table has rows."""
    rng = Random(0)
    tables = {
        f"raw_{e.name}": (
            generate_edge_case_rows(e, ROW_COUNTS[e] * scale),
            e.feed_schema,
        )
        for e in ENTITIES
    }
    tables["customer_updates"] = (
        generate_edge_case_rows(CUSTOMERS, 40 * scale, seed=1),
        CUSTOMERS.feed_schema,
    )
    raw_rows = tables["raw_transactions"][0]
    altered = [
        {**row, rng.choice(["transaction_id", "currency"]): rng.choice([None, "", "x"])}
        for row in raw_rows[:12]
    ]
    tables["staged_transactions"] = (
        raw_rows[16:] + raw_rows[-5:] + altered,
        TRANSACTIONS.feed_schema,
    )
    grants = [
        (
            rng.choice([*ROLES, None]),
            rng.choice([*VALUES_BY_COLUMN["customer_id"], None]),
        )
        for _ in range(120 * scale)
    ]
    tables["role_mapping"] = (grants, ROLE_MAPPING_SCHEMA)
    tables["landing_lines"] = (_landing_lines() if scale else [], LANDING_LINES_SCHEMA)
    tables["countries"] = (COUNTRIES, COUNTRIES_SCHEMA)
    for name, (rows, schema) in tables.items():
        for part in range(3):
            add_parquet_file(output_dir / f"{name}.parquet", rows[part::3], schema)
    return str(output_dir)


def _landing_lines() -> list[tuple]:
    files = [
        ("stray", "note.txt", 9, ["not for loading"]),
        ("credits", "_only a header.gz", 13, [header(CREDITS)]),
    ]
    for entity in ENTITIES:
        files.append(
            (
                entity.name,
                f"{entity.name} 100% [a].csv",
                11,
                generate_edge_case_lines(entity, 60),
            )
        )
        files.append(
            (
                entity.name,
                f"{entity.name}+ü.csv",
                12,
                generate_edge_case_lines(entity, 30, seed=1),
            )
        )
    return [
        (
            file_name,
            line_no,
            folder,
            datetime(2024, 9, 1, hour) + timedelta(minutes=2 * (line_no - 1)),
            line,
        )
        for folder, file_name, hour, lines in files
        for line_no, line in enumerate(lines, 1)
    ]


def _quote_csv_field(text: str) -> str:
    return '"{}"'.format(text.replace('"', '""'))
