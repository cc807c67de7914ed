"""Assign geography surrogate keys as new places arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lading.plans.cleaning import clean_lines
from lading.plans.geography import attach_geography_key, number_places
from lading.schema import DIM_GEOGRAPHY, ROW_SEQ
from lading.settings import DEFAULT_SETTINGS, Settings
from lading.sources.place_names import PlaceNames
from lading.sources.store import TableStore, Transaction
from lading.streaming.runner import commit_batches

LINE_KEYS = "line_geography_keys"


def assign_geography_keys(
    lines: DataFrame,
    store: TableStore,
    place_names: PlaceNames,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new places to ``dim_geography`` and each line's key to ``line_geography_keys``.

    Both tables are committed atomically, so a published key is never changed or reused.
    """
    columns = settings.geography_columns
    places = clean_lines(lines, place_names, settings.cleaning).select(
        ROW_SEQ, *columns
    )

    def assign_keys(transaction: Transaction, batch: DataFrame) -> None:
        existing = (
            transaction.read(DIM_GEOGRAPHY) if DIM_GEOGRAPHY in transaction else None
        )
        transaction.append({DIM_GEOGRAPHY: number_places(batch, columns, existing)})
        keyed_lines = attach_geography_key(
            batch, transaction.read(DIM_GEOGRAPHY), columns
        )
        transaction.append({LINE_KEYS: keyed_lines})

    return commit_batches(places, store, assign_keys, interval)
