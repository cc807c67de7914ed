"""Text expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lading.functions.columns import string_map

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(text: Column) -> Column:
    """Strip surrounding whitespace, including tabs and non-breaking spaces that ``trim`` leaves."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase manually entered values for comparison."""
    return F.lower(F.trim(text))


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches in a single pass, leaving other values and nulls unchanged."""
    if not replacements:
        return text
    return F.coalesce(F.try_element_at(string_map(replacements), text), text)


def digest(*columns: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns. Nulls and empty strings hash differently."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
