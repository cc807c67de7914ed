"""Lookups that map place names to their English or standard form."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.cleaning import Translation

# One lookup per kind of place, because the same name can refer to both a country and a city.
PlaceNames = Mapping[str, Translation]

PLACE_KINDS = ("country", "city", "region")

# Spark scans map literals linearly, so a join is faster for larger lookups.
MAX_INLINE_ENTRIES = 500


def load_place_names(
    lookup_df: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> PlaceNames:
    """Build the lookups from a table of ``kind``, ``source_name`` and ``english_name``.

    Tables of up to ``max_inline`` rows are collected into dicts; larger ones stay distributed. If
    a name has several translations, the one that sorts first is used.
    """
    entries = lookup_df.select("kind", "source_name", "english_name").dropna()
    rows = entries.take(max_inline + 1)
    if len(rows) <= max_inline:
        rows.sort(reverse=True)
        return {
            kind: {old: new for k, old, new in rows if k == kind}
            for kind in PLACE_KINDS
        }
    deduped = entries.groupBy("kind", "source_name").agg(F.min("english_name"))
    return {
        kind: deduped.filter(F.col("kind") == kind).drop("kind") for kind in PLACE_KINDS
    }
