"""Incremental loads into stored tables. Reruns and restarts are idempotent."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.dedup import first_per_key
from lading.plans.cleaning import QUARANTINE, accepted_lines
from lading.plans.geography import number_places
from lading.plans.star import StarSchema
from lading.schema import DIM_GEOGRAPHY, FACT_LINEITEM, LANDED_AT, PRIMARY_KEYS, ROW_SEQ
from lading.settings import DEFAULT_SETTINGS, Settings
from lading.sources.place_names import PlaceNames
from lading.sources.store import TableStore

LOAD_ID = "load_id"
CURRENT_ITEMS = "current_order_items"


def load_increment(
    store: TableStore,
    lines_df: DataFrame,
    place_names: PlaceNames,
    load_id: int,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Insert the rows of ``lines_df`` whose keys don't exist yet, tagged with ``load_id``.

    Tables are append-only, so only new rows are written and only this batch's keys are looked up.
    Existing places keep their geography key, and new ones get the next surrogate keys. Quarantined
    lines are appended in the same commit. The first run starts from an empty store.
    """
    with store.transaction() as transaction:
        existing_geography_df = (
            transaction.read(DIM_GEOGRAPHY) if DIM_GEOGRAPHY in transaction else None
        )
        places_df = StarSchema(lines_df, place_names, settings).places()
        geography_df = number_places(
            places_df, settings.geography_columns, existing_geography_df
        )
        if existing_geography_df is not None:
            geography_df = geography_df.union(
                existing_geography_df.select(*geography_df.columns)
            )

        star = StarSchema(lines_df, place_names, settings, geography_df)
        candidates = {**star.tables(one_per_key=True), QUARANTINE: star.quarantine()}

        def get_new_rows(table: str, df: DataFrame) -> DataFrame:
            key = ROW_SEQ if table == QUARANTINE else PRIMARY_KEYS[table]
            if table in transaction:
                keys_df = (
                    (geography_df if table == DIM_GEOGRAPHY else lines_df)
                    .select(key)
                    .dropna()
                )
                df = df.join(
                    transaction.read(table, matching=keys_df), key, "left_anti"
                )
            return df.withColumn(LOAD_ID, F.lit(load_id).cast("bigint"))

        transaction.append(
            {table: get_new_rows(table, df) for table, df in candidates.items()}
        )


def upsert_items(
    store: TableStore, lines_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Upsert accepted lines into the current order items, keeping the highest ``row_seq`` per key.

    Batches can therefore be applied in any order. Only new or updated items are written.
    """
    key = PRIMARY_KEYS[FACT_LINEITEM]
    value_columns = [name for name in settings.tables[FACT_LINEITEM] if name != key]
    accepted_df = accepted_lines(lines_df, settings.cleaning)
    updates_df = accepted_df.filter(F.isnotnull(key)).select(
        key, ROW_SEQ, *value_columns
    )
    with store.transaction() as transaction:
        existing_df = transaction.read_or_empty(
            CURRENT_ITEMS, updates_df, matching=updates_df.select(key)
        )
        existing_seq_df = existing_df.select(key, F.col(ROW_SEQ).alias("_held"))
        latest_df = first_per_key(updates_df, key, F.desc(ROW_SEQ)).join(
            existing_seq_df, key, "left"
        )
        upserts_df = latest_df.filter(
            F.isnull("_held") | (F.col(ROW_SEQ) > F.col("_held"))
        )
        transaction.upsert(CURRENT_ITEMS, upserts_df.drop("_held"), key)


def split_by_year(lines_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Split a backlog into one batch per arrival year, oldest first.

    Empty input yields one empty batch, so loading it still creates the tables.
    """
    arrival_year = F.year(F.col(LANDED_AT).cast("date"))
    seq_ranges = (
        lines_df.groupBy(arrival_year).agg(F.min(ROW_SEQ), F.max(ROW_SEQ)).collect()
    )
    for year, min_seq, max_seq in sorted(seq_ranges) or [(0, 0, 0)]:
        # The range filter is logically redundant but, unlike the year, enables row group pruning.
        yield year, lines_df.filter(
            (arrival_year == year) & F.col(ROW_SEQ).between(min_seq, max_seq)
        )
