"""Row-level cleaning transforms. Each preserves all rows and skips columns missing from the input."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lading.functions.dates import parse_timestamp
from lading.functions.text import replace_values, strip_white_space
from lading.operators.conform import cast_to_declared_type
from lading.operators.joins import lookup

# Value replacements: a mapping, or a two-column lookup table of (old value, new value).
Translation = Mapping[str, str] | DataFrame


def parse_dates(
    frame: DataFrame,
    columns: Iterable[str],
    formats: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Parse date strings as timestamps. Invalid values become null, or raise if ``strict``."""

    def parse(date_str: Column) -> Column:
        timestamp = parse_timestamp(date_str, formats)
        if not strict:
            return timestamp
        parse_error = F.raise_error(F.concat(F.lit("Unreadable date: "), date_str))
        return F.coalesce(timestamp, F.when(date_str.isNotNull(), parse_error))

    dtypes = dict(frame.dtypes)
    return _transform_columns(
        frame, [name for name in columns if dtypes.get(name) == "string"], parse
    )


def cast_to_text(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast label and code columns to string. Nulls are preserved, and 725.0 becomes '725'."""
    casts = {
        field.name: cast_to_declared_type(
            F.col(field.name), field.dataType, StringType()
        )
        for field in frame.schema
        if field.name in columns and field.dataType != StringType()
    }
    return frame.withColumns(casts) if casts else frame


def fill_missing(frame: DataFrame, defaults: Mapping[str, str | float]) -> DataFrame:
    """Fill nulls with each column's default value."""
    existing = frame.columns
    filled = {
        name: F.coalesce(name, F.lit(defaults[name]))
        for name in existing
        if name in defaults
    }
    return frame.withColumns(filled) if filled else frame


def strip_columns(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing Unicode whitespace."""
    return _transform_columns(frame, columns, strip_white_space)


def translate(frame: DataFrame, translations: Mapping[str, Translation]) -> DataFrame:
    """Replace values by exact match using each column's translation. Replacements are not chained.

    Mappings are inlined in the column expression; lookup tables are joined.
    """
    replacements, temp_cols = {}, []
    for name in [name for name in frame.columns if name in translations]:
        translation = translations[name]
        if isinstance(translation, DataFrame):
            temp_cols.append(f"_new_{name}")
            frame = lookup(frame, translation.toDF(name, temp_cols[-1]), [name])
            replacements[name] = F.coalesce(temp_cols[-1], name)
        else:
            replacements[name] = replace_values(F.col(name), translation)
    return frame.withColumns(replacements).drop(*temp_cols) if replacements else frame


def _transform_columns(
    frame: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    existing = set(frame.columns)
    transformed = {name: transform(F.col(name)) for name in columns if name in existing}
    return frame.withColumns(transformed) if transformed else frame
