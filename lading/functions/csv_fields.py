"""Parse CSV lines whose field count isn't known in advance.

``from_csv`` requires one schema for all rows and doesn't expose a line's field count. Here fields
may be double-quoted, embedded quotes are escaped by doubling, and backslashes are literal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# Possessive quantifiers prevent backtracking, keeping matching linear in the field length.
_COMMA_AND_FIELD = r',((?:"[^"]*+"?)*+[^,]*+)'

# A cast alone would also accept surrounding spaces, "Infinity", "1f" and "0x1p3".
_NUMBER_CHARACTERS = r"\A[-+.\deE]++\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Lines without quotes (most) use a plain split."""
    unquoted = F.transform(_split_raw_fields(line), _unquote)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))


def count_fields(line: Column) -> Column:
    """Count the fields :func:`split_fields` would produce, but return 0 for an empty line."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return (
        F.when(line == "", 0)
        .when(line.contains('"'), F.size(_split_raw_fields(line)))
        .otherwise(comma_count + 1)
    )


def parse_field(
    field: Column, data_type: DataType, null_values: Sequence[str]
) -> Column:
    """Cast a field to ``data_type``, returning null for ``null_values`` and invalid numbers."""
    is_present = ~field.isin(*null_values)
    if data_type == StringType():
        return F.when(is_present, field)
    return F.when(is_present & field.rlike(_NUMBER_CHARACTERS), field).try_cast(
        data_type
    )


def _split_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"(")?', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)
