import csv
import io
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lading.functions import csv_fields, dates, numbers, text
from lading.schema import REAL, TEXT, WHOLE
from lading.settings import DEFAULT_RULES, DEFAULT_SOURCE


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"v {input_type}"
        )
        results = [row[0] for row in input_df.select(expression(F.col("v"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_timestamp_requires_valid_date_and_full_format_match(check):
    check(
        lambda value: dates.parse_timestamp(value, DEFAULT_RULES.date_formats),
        {
            "1/2/2021 3:04": datetime(2021, 1, 2, 3, 4),
            "01/02/2021 03:04": datetime(2021, 1, 2, 3, 4),
            "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
            "3/14/2021 2:30": datetime(2021, 3, 14, 2, 30),
            "2/29/2021 1:00": None,
            "1/2/2021 3:4": None,
            "1/2/21 3:04": None,
            "2021-01-02 03:04:60": None,
            "2021-01-02": None,
            "2021-01-02 03:04:05 ": None,
            None: None,
        },
    )


def test_parse_timestamp_accepts_custom_formats(check):
    check(
        lambda value: dates.parse_timestamp(value, ["dd.MM.yyyy", "yyyyMMddTHHmm"]),
        {
            "31.12.2021": datetime(2021, 12, 31),
            "20211231T0102": datetime(2021, 12, 31, 1, 2),
            "31x12x2021": None,
        },
    )


@pytest.mark.parametrize("date_format", ["MMM d yyyy", "M/d/yy", "H:mm"])
def test_parse_timestamp_rejects_unsupported_formats(spark, date_format):
    with pytest.raises(ValueError, match="format"):
        dates.parse_timestamp(F.col("v"), [date_format])


@pytest.mark.parametrize(
    ("grain", "start"),
    [
        ("day", date(2023, 5, 18)),
        ("week", date(2023, 5, 15)),
        ("month", date(2023, 5, 1)),
        ("quarter", date(2023, 4, 1)),
        ("year", date(2023, 1, 1)),
    ],
)
def test_period_start(check, grain, start):
    cases = {datetime(2023, 5, 18, 23): start}
    check(lambda _: dates.period_start("v", grain), cases, "timestamp_ntz")


def test_epoch_seconds_round_trip(check):
    timestamps = [
        datetime(1, 1, 2),
        datetime(2021, 3, 14, 2, 30),
        datetime(9999, 12, 30),
    ]
    check(
        lambda value: dates.from_epoch_seconds(dates.to_epoch_seconds(value)),
        dict(zip(timestamps, timestamps)),
        "timestamp_ntz",
    )


def test_strip_removes_unicode_white_space_only(check):
    cases = {"\t\xa0a  b\u3000\n": "a  b", "\u200ba": "\u200ba", " ": ""}
    check(text.strip_white_space, cases)


def test_replace_values_matches_exactly_and_does_not_chain(check):
    check(
        lambda value: text.replace_values(value, {"a": "b", "b": "c", '"é\\': "d"}),
        {"a": "b", "A": "A", "a ": "a ", '"é\\': "d", None: None},
    )


def test_digest_distinguishes_null_empty_and_column_position(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("a", None)]
    digests_df = spark.createDataFrame(rows, "x string, y string").select(
        text.digest("x", "y")
    )
    assert digests_df.distinct().count() == 4


def test_to_cents_rounds_half_away_from_zero(check):
    cases = {
        1.005: Decimal("1.01"),
        -0.125: Decimal("-0.13"),
        math.inf: 0,
        math.nan: 0,
        None: 0,
    }
    check(lambda _: numbers.to_cents("v"), cases, "double")


def test_whole_number_text(check):
    cases = {
        725.0: "725",
        1e15: "1" + "0" * 15,
        -0.5: "0",
        2.0**63: None,
        math.nan: None,
    }
    check(numbers.whole_number_text, cases, "double")


def test_field_splitting_matches_stdlib_csv(check):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        lengths = rng.choices(range(5), k=rng.randint(2, 6))
        fields = ["".join(rng.choices('a," \\é', k=length)) for length in lengths]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        cases[buffer.getvalue()] = fields
    for edge_case in ('12" pan,b', '"open,end', '"a"b,c', '"' + '""' * 20_000 + '",b'):
        cases[edge_case] = next(csv.reader([edge_case]))
    check(csv_fields.split_fields, cases)
    check(
        csv_fields.count_fields,
        {"": 0, **{line: len(fields) for line, fields in cases.items()}},
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (TEXT, {"007 ": "007 ", "na": "na", "NA": None, "N/A": None, "": None}),
        (
            WHOLE,
            {
                "-7": -7,
                "007": 7,
                "7.0": None,
                "1e3": None,
                str(2**63): None,
                "seven": None,
            },
        ),
        (
            REAL,
            {
                "7": 7.0,
                "-.5e1": -5.0,
                "1f": None,
                "Infinity": None,
                "NaN": None,
                "1.2.3": None,
            },
        ),
    ],
)
def test_parse_field(check, kind, cases):
    check(
        lambda field: csv_fields.parse_field(
            field, kind, DEFAULT_SOURCE.missing_values
        ),
        cases,
    )
