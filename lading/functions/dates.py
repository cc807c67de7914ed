"""Expressions for ``timestamp_ntz`` columns. All are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for each supported date format token.
_FIELD_DIGITS = {
    "yyyy": r"(?!0000)\d{4}",
    **{letter: r"\d{1,2}" for letter in "MdHms"},
    **{letter * 2: r"\d{2}" for letter in "MdHms"},
}


def parse_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Parse text that fully matches one of ``formats``; other text and invalid dates become null.

    Formats combine ``yyyy`` with single or doubled ``M d H m s``. A single letter matches one or
    two digits. The text is rewritten in ISO order and cast, because ``try_to_timestamp`` would
    shift times that fall in a daylight-saving gap of the session time zone.
    """
    iso_candidates = [
        F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))
        for pattern, replacement in map(_iso_rewrite, formats)
    ]
    return F.coalesce(*iso_candidates).try_cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def period_start(timestamp_col: str, grain: str) -> Column:
    """Truncate to the start date of the day, week (from Monday), month, quarter or year."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown time grain: {grain!r}")
    return (
        day_of(timestamp_col)
        if grain == "day"
        else F.trunc(day_of(timestamp_col), grain)
    )


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def to_epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(_epoch(), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    return _epoch() + seconds.cast("bigint").cast("interval second")


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _iso_rewrite(date_format: str) -> tuple[str, str]:
    """Return a regex for ``date_format`` and a replacement that puts its fields in ISO order."""
    pattern, group_refs = "", {}
    for token_match in re.finditer(r"(.)\1*", date_format):
        token, letter = token_match[0], token_match[1]
        if token in _FIELD_DIGITS and letter not in group_refs:
            group_refs[letter] = f"${len(group_refs) + 1}"
            pattern += f"({_FIELD_DIGITS[token]})"
        elif token.isalpha() and token != "T":
            raise ValueError(
                f"Unsupported field {token!r} in date format {date_format!r}"
            )
        else:
            pattern += re.escape(token)
    if not set("yMd") <= set(group_refs):
        raise ValueError(f"Date format {date_format!r} needs a year, a month and a day")
    fields = {"H": "0", "m": "0", "s": "0", **group_refs}
    return rf"\A{pattern}\z", "{y}-{M}-{d} {H}:{m}:{s}".format(**fields)
