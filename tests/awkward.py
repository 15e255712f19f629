"""A small synthetic dataset covering the edge cases that the table schemas allow.

Values have low cardinality, so ties, duplicates and unmatched ids are common. Each key column is skewed,
with one hot key on about a third of the rows. One year has no sales, and one store has no revenue.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    HEADER,
    make_arrow_table,
    make_extract_filename,
    make_extract_csv,
)
from tillhouse.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    LOYALTY,
    PROGRAM_ID,
    STAGING,
    STAGING_FIELDS,
    TEXT,
    Field,
)
from tillhouse.sources.tables import EXTRACT_FILES, EXTRACT_ROWS

# The emoji sorts after the letter by code point, but before it by UTF-16 code unit.
_WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
_SMILE = "\N{GRINNING FACE}"
_ID_PREFIXES = {
    "store_id": "S",
    "customer_id": "C",
    "product_id": "P",
    PROGRAM_ID: "L",
    "order_id": "O",
}
_ID_COUNTS = {"S": 6, "C": 40, "P": 9, "L": 3, "O": 90}
_TEXTS = [
    None,
    "",
    " ",
    "Ash",
    "ash",
    "Ash ",
    "Birch",
    "NULL",
    'say "hi",\nthen\\',
    _WIDE_A,
    _SMILE,
]
_AMOUNTS = [
    None,
    "0.00",
    "0.01",
    "0.50",
    "1.00",
    "10.00",
    "10.00",
    "20.00",
    "-1.00",
    "-10.00",
    "333.33",
]
_DATES = [date(2019, 12, 30) + timedelta(days=9 * step) for step in range(180)] + [
    date(2020, 2, 29)
]
_ORDER_DATES = [day for day in _DATES if day.year != 2021] + [
    date(2023, 2, 28),
    date(2023, 3, 1),
] * 5
_BIRTH_DATES = [
    None,
    date(1900, 1, 1),
    date(1988, 2, 29),
    date(1997, 6, 1),
    date(2022, 3, 1),
]
_NUMBER_STRINGS = [
    "",
    " ",
    "N/A",
    "$1,234.50",
    "(12.00)",
    "(-5)",
    "15%",
    "1e3",
    "2.675",
    "-2.675",
    ".5",
    "\t7.",
    "1 2",
]
_DATE_STRINGS = [
    "",
    " 3/4/2024 ",
    "04-13-2024",
    "2024.2.29T10:00",
    "31-02-2024",
    "03-04-24",
    "1.1.2023 9:30",
    "soon",
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    staging_rows = _add_duplicates(rng, [_random_typed_row(rng) for _ in range(400)])
    tables = {
        STAGING: staging_rows,
        FACT: _random_fact_rows(rng),
        EXTRACT_ROWS: [{"row_id": 3 * i, **_random_raw_row(rng)} for i in range(300)],
        EXTRACT_FILES: [
            {"file_path": path, "file_text": text}
            for path, text in _random_extract_files(rng).items()
        ],
    }
    for dimension in DIMENSIONS:
        ids = sorted({row[dimension.key] for row in staging_rows} - {None})
        tables[dimension.table] = [
            {**_random_typed_row(rng), dimension.key: key}
            for key in ids
            if rng.random() < 0.85
        ]
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _random_id(rng: random.Random, prefix: str) -> str | None:
    edge_case_ids = [
        None,
        "",
        "  ",
        f"{prefix.lower()}1",
        f"{prefix}1 ",
        f" {prefix}1",
        prefix + _WIDE_A,
        prefix + _SMILE,
    ]
    regular_id = f"{prefix}{rng.randint(1, _ID_COUNTS[prefix])}"
    return rng.choices(
        [f"{prefix}0", regular_id, rng.choice(edge_case_ids)], weights=[33, 55, 12]
    )[0]


def _random_typed_value(rng: random.Random, field: Field) -> object:
    if field.name in _ID_PREFIXES:
        return _random_id(rng, _ID_PREFIXES[field.name])
    values_by_column = {
        "order_date": [None] * 12
        + _ORDER_DATES
        + [date(2019, 11, 1), date(2025, 1, 5)],
        "quantity": [None, -1, 0, 1, 1, 2, 3, 5],
        "email": [
            None,
            "",
            "na",
            "na",
            " A1@example.test",
            *(f"a{i}@example.test" for i in range(14)),
        ],
        "source_file": ["a.csv", "A.csv", "a.csv ", "b.csv"],
    }
    return rng.choice(
        values_by_column.get(field.name)
        or {TEXT: _TEXTS, DATE: _BIRTH_DATES}.get(field.type, _AMOUNTS)
    )


def _random_typed_row(rng: random.Random) -> dict:
    return {field.name: _random_typed_value(rng, field) for field in STAGING_FIELDS}


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    redelivered_rows = [
        {**row, "source_file": "again.csv"} for row in rng.sample(rows, 20)
    ]
    near_duplicates = [
        {**row, "last_name": rng.choice(_TEXTS), "unit_price": "2.00"}
        for row in rng.sample(rows, 60)
    ]
    return rows + redelivered_rows + near_duplicates + [rows[0]] * 50


def _random_fact_rows(rng: random.Random) -> list[dict]:
    required_columns = ("order_date", "store_id", "customer_id", "product_id")
    rows = [
        row
        for row in (_random_typed_row(rng) for _ in range(1500))
        if None not in map(row.get, required_columns)
    ]
    rows = [row for row in rows if row["order_date"] in _ORDER_DATES]
    # Add consecutive days of sales to give revenue anomaly detection a baseline.
    rows += [
        {**row, "order_date": date(2022, 1, 1) + timedelta(days=i % 120)}
        for i, row in enumerate(rows[:900])
    ]
    return [
        {
            **row,
            "sales_id": 2 * row_number,
            "date_key": int(f"{row['order_date']:%Y%m%d}"),
            "total_amount": None if row["store_id"] == "S2" else row["total_amount"],
            "source_file": (
                row["source_file"]
                if row["order_date"].year == 2023
                else f"old{row_number % 3}.csv"
            ),
        }
        for row_number, row in enumerate(_add_duplicates(rng, rows), 1)
    ]


def _random_raw_row(rng: random.Random) -> dict:
    def random_raw_value(field: Field) -> str | None:
        if field.type == DATE:
            return rng.choice([None, *_DATE_STRINGS])
        if field.type != TEXT:
            boundary_values = [
                "2147483647.9",
                "2147483648",
                "9999999.994",
                "9999999.995",
                "9999999999999999.99",
                "1e16",
            ]
            return rng.choice(
                boundary_values if rng.random() < 0.03 else [None, *_NUMBER_STRINGS]
            )
        if field.name != "source_file" and rng.random() < 0.01:
            return _SMILE * (field.max_length + rng.randint(0, 1))
        return _random_typed_value(rng, field)

    return {field.name: random_raw_value(field) for field in STAGING_FIELDS}


def _random_extract_files(rng: random.Random) -> dict[str, str]:
    def random_csv(header: list[str] = HEADER, line_terminator: str = "\n") -> str:
        fixed_loyalty_attributes = dict.fromkeys(LOYALTY.attributes, "1")
        return make_extract_csv(
            [_random_raw_row(rng) | fixed_loyalty_attributes for _ in range(40)],
            header,
            line_terminator,
        )

    return {
        f"inbox/{make_extract_filename(1)}": "\N{ZERO WIDTH NO-BREAK SPACE}"
        + random_csv(),
        f"inbox/{make_extract_filename('2 a+b 100%')}": random_csv(
            rng.sample(HEADER, len(HEADER)), "\r\n"
        ),
        f"inbox/{make_extract_filename('')}": "\r\n\n"
        + random_csv(["Till", *HEADER, "SourceFile"], "\r\n\r\n"),
        f"inbox/{make_extract_filename(4)}": random_csv()
        .replace("LoyalityProgramID", " LoyaltyProgramID\t")
        .rstrip("\n"),
        f"inbox/{make_extract_filename(5)}": random_csv(HEADER[:-1]),
        f"inbox/{make_extract_filename(6)}": "",
        f"inbox/{make_extract_filename(7)}.bak": random_csv(),
        "inbox/sales_8.csv": random_csv(),
        f"inbox/late/{make_extract_filename(1)}": random_csv(),
        "inbox/old/sales_9.csv": random_csv(),
        "sales_10.csv": random_csv(),
        "notes/readme.txt": "Nothing to load.\n",
    }
