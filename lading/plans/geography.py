"""The geography dimension: one dense surrogate key per distinct cleaned place."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.cleaning import fill_missing
from lading.operators.joins import lookup
from lading.operators.ordered import number_rows
from lading.schema import GEOGRAPHY_COLUMNS, GEOGRAPHY_KEY, ROW_SEQ, UNKNOWN
from lading.workspace import materialise_for_size_stats


def fill_missing_places(
    lines: DataFrame, columns: Sequence[str] = GEOGRAPHY_COLUMNS
) -> DataFrame:
    """Fill missing geography values with 'Unknown' so that every cleaned line gets a key."""
    return fill_missing(lines, dict.fromkeys(columns, UNKNOWN))


def number_places(
    lines: DataFrame,
    columns: Sequence[str] = GEOGRAPHY_COLUMNS,
    existing_dim: DataFrame | None = None,
) -> DataFrame:
    """Assign surrogate keys to the distinct places in the cleaned ``lines``.

    Keys start at 1 and follow order of first appearance. If ``existing_dim`` is given, only new
    places are returned, with keys continuing from its maximum key.
    """
    places = (
        fill_missing_places(lines, columns)
        .groupBy(*columns)
        .agg(F.min(ROW_SEQ).alias(ROW_SEQ))
    )
    max_key = 0
    if existing_dim is not None:
        places = places.join(existing_dim, list(columns), "left_anti")
        max_key = existing_dim.agg(F.max(GEOGRAPHY_KEY)).first()[0] or 0
    keyed_places = number_rows(places, ROW_SEQ, GEOGRAPHY_KEY, max_key + 1)
    return materialise_for_size_stats(keyed_places.select(GEOGRAPHY_KEY, *columns))


def attach_geography_key(
    lines: DataFrame,
    geography: DataFrame,
    columns: Sequence[str] = GEOGRAPHY_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the surrogate key to cleaned ``lines`` and drop the geography columns not in ``keep``."""
    key_lookup = geography.select(GEOGRAPHY_KEY, *columns)
    return lookup(fill_missing_places(lines, columns), key_lookup, columns).drop(
        *set(columns) - set(keep)
    )
