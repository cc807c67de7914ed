"""Pure-Python reference implementation of the landing zone ingestion rules, used to verify the jobs."""

import csv
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime

import pyarrow.parquet as pq

DATE_HEADERS = ("order date (DateOrders)", "shipping date (DateOrders)")


def read_landed_files(
    data_dir: str, null_values=("", "NA", "N/A", "NULL", "null", "NaN")
) -> Iterator[tuple]:
    """Yield (file name, arrival time, records, malformed row count) per CSV file, in arrival order.

    Each record maps headers to values and omits null fields.
    """
    files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    for file in sorted(files, key=lambda file: (file["landed_at"], file["file_name"])):
        if file["file_name"].endswith(".csv") and "/" not in file["file_name"]:
            lines = filter(None, re.split("\r?\n", file["content"].decode("latin-1")))
            header, *rows = [next(csv.reader([line])) for line in lines] or [[]]
            valid_rows = [zip(header, row) for row in rows if len(row) == len(header)]
            records = [
                {name: value for name, value in row if value not in null_values}
                for row in valid_rows
            ]
            yield file["file_name"], file["landed_at"], records, len(rows) - len(
                records
            )


def parse_timestamp(text: str | None) -> datetime | None:
    for timestamp_format in ("%m/%d/%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
        with suppress(ValueError):
            return datetime.strptime(text or "", timestamp_format)
    return None


def parse_number(text: str | None) -> float | None:
    return float(text) if re.fullmatch(r"-?\d+\.?\d*(e[-+]?\d+)?", text or "") else None


def unreadable_dates(record: dict) -> int:
    return sum(
        name in record and not parse_timestamp(record[name]) for name in DATE_HEADERS
    )


def has_unknown_city(record: dict) -> bool:
    has_zip_in_state = record.get("Customer State") in ("95758", "91732")
    return has_zip_in_state or record.get("Customer City") == "Unknown"
