"""Numeric expressions that tolerate NaN, infinity and overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column | str) -> Column:
    """False for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def to_cents(amount_col: str) -> Column:
    """Cast an amount to a two-place decimal, rounding half away from zero; 0 if null or non-finite.

    Decimal sums are deterministic regardless of the order in which tasks aggregate them.
    """
    return F.coalesce(F.col(amount_col).try_cast("decimal(38,2)"), F.lit(0))


def whole_number_text(number: Column) -> Column:
    """Format the integer part as a string, e.g. 725.0 as '725'. Null on 64-bit overflow."""
    return F.when(number < 2.0**63, number.try_cast("bigint")).cast("string")
