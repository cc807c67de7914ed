"""Small test datasets. All people, addresses, passwords and malformed strings are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lading.schema import (
    HEADER_ALIASES,
    LINE_FOREIGN_KEYS,
    REAL,
    SOURCE_TYPES,
    TEXT,
    WHOLE,
)

_ARROW_TYPES = {TEXT: pa.string(), WHOLE: pa.int64(), REAL: pa.float64()}
LINE_SCHEMA = pa.schema(
    {
        "row_seq": pa.int64(),
        "source_file": pa.string(),
        "landed_at": pa.timestamp("us"),
        **{name: _ARROW_TYPES[dtype] for name, dtype in SOURCE_TYPES.items()},
    }
)
HEADERS = {
    **{name: name.replace("_", " ").title() for name in SOURCE_TYPES},
    **{column: header for header, column in HEADER_ALIASES.items()},
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    " pad\t",
    'say "hi", \\',
    "two\nlines",
    "cr\r\nlf\r",
    "#é😀",
    "NA",
    '"',
]
EDGE_CASE_NUMBERS = [
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    1.005,
    -2.675,
    0.125,
    987654.321,
]
EDGE_CASE_DATES = [
    "3/14/2021 2:30",
    "2020-02-29 23:59:59",
    "12/31/1969 23:59",
    "2/29/2021 1:00",
    "1/2/2021 24:00",
    " 1/2/2021 3:04",
    "1/2/2021 3:04\n",
    "001/2/2021 3:04",
    "2021-1-2 03:04:05",
    "0000-01-01 00:00:00",
    "soon",
]


def line(row_seq: int, **changes: object) -> dict:
    """Build a valid order line whose order and item IDs default to row_seq.

    Foreign keys match the IDs they reference unless overridden in changes.
    """
    record = {
        **{
            name: {TEXT: "x", WHOLE: 1, REAL: 1.0}[dtype]
            for name, dtype in SOURCE_TYPES.items()
        },
        "row_seq": row_seq,
        "source_file": "week1.csv",
        "landed_at": datetime(2021, 1, 8, 4),
        "order_id": row_seq,
        "order_item_id": row_seq,
        "order_date": "1/2/2021 3:04",
        "shipping_date": "1/3/2021 3:04",
        "customer_email": "made-up@example.com",
        "customer_password": "made-up-password",
        "customer_street": "1 made-up street",
        **changes,
    }
    return {
        **record,
        **{
            foreign_key: record[target]
            for foreign_key, target in LINE_FOREIGN_KEYS.items()
        },
        **changes,
    }


def create_order_lines_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(lines, LINE_SCHEMA))


def build_csv_export(
    lines: list[dict], columns=tuple(SOURCE_TYPES), **dialect: object
) -> bytes:
    """Serialize order lines as Latin-1 CSV. Columns outside the source schema use their name as the header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(HEADERS.get(name, name) for name in columns)
    writer.writerows([record.get(name) for name in columns] for record in lines)
    return buffer.getvalue().encode("latin-1")


def write_tables(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_order_lines(data_dir: Path, *lines: dict) -> str:
    """Write the order lines and an empty place_names table as Parquet and return the directory."""
    empty_columns = {
        name: pa.array([], pa.string())
        for name in ("kind", "source_name", "english_name")
    }
    order_lines = pa.Table.from_pylist(lines, LINE_SCHEMA)
    return write_tables(
        data_dir, {"order_lines": order_lines, "place_names": pa.table(empty_columns)}
    )


def awkward_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all input tables with nulls, duplicates, skewed keys and boundary values."""
    rng = random.Random(seed)
    lines = _generate_edge_case_lines(rng)
    place_names = [
        ("country", "México", "Mexico"),
        ("country", "Túnez", "Tunisia"),
        ("country", "Tunisia", "Republic of Tunisia"),
        ("country", "Chile", "Chile"),
        ("country", "Chilo", "Chilo"),
        ("city", "Túnez", "Tunis"),
        ("region", "US Center", "Central US"),
        ("region", "West of USA", "West US"),
    ]
    return {
        "order_lines": pa.Table.from_pylist(lines, LINE_SCHEMA),
        "place_names": pa.table(
            list(zip(*place_names)), ["kind", "source_name", "english_name"]
        ),
        "address_reviews": pa.Table.from_pylist(
            _generate_edge_case_reviews(rng, lines)
        ),
        "landing_files": pa.Table.from_pylist(_generate_edge_case_files(rng)),
        **_generate_edge_case_key_tables(rng),
    }


def _generate_edge_case_lines(rng: random.Random) -> list[dict]:
    def sample_skewed_id(num_ids: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.choice([-3, 2**40, *range(num_ids)])

    lines = []
    # Arrival time is deliberately independent of row_seq.
    for row_seq in rng.sample(range(-50, 5000), 600):
        file_index = rng.randrange(8)
        shipping_days = rng.randrange(-1, 7)
        ordered_at = datetime(2021, 1, 1) + timedelta(days=rng.randrange(0, 1100, 9))
        record = line(
            row_seq,
            source_file=["a.csv", "b c.csv", "old/é=%.csv", "001", "_e", "f", "g", "h"][
                file_index
            ],
            landed_at=datetime(2021, 3, 14, 2, 30) + timedelta(days=60 * file_index),
            order_id=sample_skewed_id(400),
            order_item_id=sample_skewed_id(900),
            customer_id=sample_skewed_id(50),
            product_card_id=sample_skewed_id(12),
            category_id=sample_skewed_id(4),
            department_id=sample_skewed_id(2),
            customer_city=rng.choice(["Ely"] * 8 + ["Rye", "Unknown", "unknown", "CA"]),
            customer_state=rng.choice(
                ["TX"] * 20 + ["95758", "91732", "90210", "90210\n"]
            ),
            customer_zipcode=rng.choice(["00725"] * 4 + ["725.0", " 00725"]),
            customer_country=rng.choice(["México", "Chila", "Atlantis"]),
            customer_email=rng.choice(["u{}@x.test", " U{}@X.TEST "]).format(
                rng.randrange(4000)
            ),
            customer_street=f"{rng.randrange(4000)} made-up street",
            market=rng.choice(["North", "North", "North", "Unknown"]),
            order_region=rng.choice(
                ["US Center", "\xa0US Center\t", "West of USA ", "us"]
            ),
            order_country=rng.choice(
                ["Túnez"] * 5 + ["Tunisia"] * 4 + [" MEXICO ", "Mejic"]
            ),
            order_state=rng.choice(["A", "a", "Unknown"]),
            order_city=rng.choice(
                ["Túnez", "Tunez", "tune ", "Tun", "Tnuez", "😀a", "😁a", "b"]
            ),
            shipping_mode=rng.choice(["Air", "Sea"]),
            delivery_status=rng.choice(["Late", "Early", "Early", "Shipping canceled"]),
            days_real=shipping_days,
            days_scheduled=rng.choice([-1, 0, 2, 4, 4, 2**40]),
            late_delivery_risk=rng.choice([0, 0, 1, 1, 2]),
            order_date=f"{ordered_at.month}/{ordered_at.day}/{ordered_at.year} 0:00",
            shipping_date=f"{ordered_at + timedelta(days=rng.choice([shipping_days, shipping_days, 12]))}",
            gross_sales=rng.choice(
                [round(rng.gauss(20, 2), 2)] * 30 + [60.0, 500.0, 9000.0]
            ),
            order_item_discount_rate=rng.choice([0.005, 0.1, 0.145, 1.0, 1.5]),
            order_item_profit_ratio=rng.choice([-0.5, 0.25]),
            order_zipcode=rng.choice([725.0, 1.5e10, -7.9, 1e30, 2.0**63]),
            product_description=None,
            product_image=None if file_index == 3 else "picture",
        )
        for name, dtype in SOURCE_TYPES.items():
            edge_values = {
                TEXT: EDGE_CASE_TEXTS,
                WHOLE: [0, 77],
                REAL: EDGE_CASE_NUMBERS,
            }[dtype]
            if rng.random() < 0.06 and name != "product_description":
                choices = EDGE_CASE_DATES if name.endswith("_date") else edge_values
                record[name] = rng.choice(
                    [None, rng.choice(choices), rng.choice(choices)]
                )
        record["benefit_per_order"] = record["order_profit_per_order"]
        record["order_item_total"] = (
            record["sales_per_customer"] if len(lines) > 5 else 3.0
        )
        lines.append(record)
    for row_seq, original in enumerate(lines[-20:], 5000):
        lines.append(
            {**original, "row_seq": row_seq, "landed_at": datetime(2022, 9, 1)}
        )
    return lines


def _generate_edge_case_reviews(rng: random.Random, lines: list[dict]) -> list[dict]:
    delays = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(minutes=119),
        timedelta(days=90),
    ]
    reviews = [
        {
            "review_id": review_id,
            "customer_id": record["customer_id"],
            "reviewed_at": rng.choice(
                [None, *(record["landed_at"] + delay for delay in delays)]
            ),
            "verdict": rng.choice(
                ["release", "release", "release", "Release", "hold", None]
            ),
            "found_city": rng.choice(["Ely", "Rye", "", "Unknown", None]),
            "remark": "made up",
        }
        for review_id, record in enumerate(rng.sample(lines, 120))
    ]
    return reviews + reviews[:10]


def _generate_edge_case_files(rng: random.Random) -> list[dict]:
    raw_numbers = [
        "1.5",
        "-2e3",
        ".5",
        "7.",
        "n/a",
        "1f",
        "Infinity",
        " 3",
        "NaN",
        "-",
        "1e",
        "",
    ]
    records = [
        line(
            row_seq,
            order_id=rng.randrange(20),
            customer_id=rng.randrange(5),
            product_card_id=rng.randrange(5),
            category_id=rng.randrange(3),
            customer_segment=f"segment {row_seq}",
            customer_city=rng.choice(["Ely", "Ely", "Unknown", "NULL"]),
            customer_state=rng.choice(["TX"] * 5 + ["95758"]),
            customer_zipcode="00725",
            order_country=rng.choice(["México", "Túnez", " Perú\xa0", "N/A", "a\x85b"]),
            product_name=rng.choice(['12" pan, red', "3\\4\\", '""', ",", "x" * 3000]),
            days_real=rng.choice(["3", "+4", "-1", "2.0", "two", "NA", str(2**63)]),
            gross_sales=rng.choice(raw_numbers),
        )
        for row_seq in range(60)
    ]
    base_csv = build_csv_export(records[:10])
    last_row = base_csv.splitlines()[-1]
    files = {
        "b.csv": b"\n\r\n"
        + base_csv
        + b"\n"
        + last_row
        + b",extra\n"
        + b'1,"cut, off\nEND OF EXPORT',
        "B crlf+%41.csv": build_csv_export(
            records[10:20], lineterminator="\r\n", quoting=csv.QUOTE_ALL
        ),
        "_hidden:é[1]*.csv": build_csv_export(records[20:30], sorted(SOURCE_TYPES)[1:]),
        "a b.csv": build_csv_export(
            records[30:40], ["Note", *SOURCE_TYPES, "Note", "MARKET", " Type"]
        ),
        "unended.csv": build_csv_export(records[40:]).rstrip(),
        "empty.csv": b"",
        "blank.csv": b"\r\n\n",
        "header.csv": build_csv_export([]),
        "copy.CSV": base_csv,
        "copy.csv.tmp": base_csv,
        "year=2021/copy.csv": base_csv,
        "folder.csv/copy.csv": base_csv,
        "../outside.csv": base_csv,
    }
    return [
        {
            "file_name": name,
            "landed_at": datetime(2021, 1, rng.randrange(1, 29)),
            "content": data,
        }
        for name, data in files.items()
    ]


def _generate_edge_case_key_tables(rng: random.Random) -> dict[str, pa.Table]:
    key_columns = {
        "region": ["r_regionkey"],
        "nation": ["n_nationkey", "n_regionkey"],
        "customer": ["c_custkey", "c_nationkey"],
        "supplier": ["s_suppkey", "s_nationkey"],
        "part": ["p_partkey"],
        "orders": ["o_orderkey", "o_custkey"],
        "lineitem": ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey"],
    }
    return {
        table: pa.table(
            {name: rng.choices([None, *range(8)], k=14) for name in columns}
        )
        for table, columns in key_columns.items()
    }
