"""Full rebuild of the warehouse from raw lines."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.concurrency import run_concurrently
from lading.operators.keys import validate_keys
from lading.plans.cleaning import CLEAN, QUARANTINE
from lading.plans.star import StarSchema, Tables, declared_keys
from lading.plans.validation import with_rejection_reason
from lading.schema import DIM_GEOGRAPHY, PII_COLUMNS, SOURCE_FILE
from lading.settings import DEFAULT_SETTINGS, Settings
from lading.sources.place_names import PlaceNames
from lading.sources.records import add_row_seq
from lading.sources.store import TableStore
from lading.workspace import (
    scratch_folder,
    materialise_to_parquet,
    materialise_for_size_stats,
)

WITHDRAWN_TABLE = "withdrawn_lines"


def publish_star(
    store: TableStore,
    tables: Tables,
    settings: Settings = DEFAULT_SETTINGS,
    alongside: Sequence[Callable[[], None]] = (),
) -> dict[str, int]:
    """Overwrite all of ``store`` with ``tables`` and return the row count per star schema table.

    Keys are validated on the written files before the commit. A violation raises
    :class:`lading.operators.keys.KeyViolationError` and leaves the existing tables unchanged. The
    ``alongside`` steps run concurrently and finish even if validation fails; nothing is published
    unless they succeed.
    """
    with store.transaction() as transaction:

        def write_and_validate() -> dict[str, int]:
            transaction.clear(*transaction)
            transaction.append(tables)
            written_tables = {
                table: transaction.read(table) for table in settings.tables
            }
            return validate_keys(written_tables, declared_keys(settings))

        return run_concurrently(store.spark, *alongside, write_and_validate)[-1]


def rebuild_warehouse(
    store: TableStore,
    lines_df: DataFrame,
    place_names: PlaceNames,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Publish a star schema from lines with valid keys, and quarantine the rest with a reason.

    The geography dimension is built from all lines, so a line corrected later already has a key.
    """
    with scratch_folder(store.spark) as temp_dir:
        return publish_star(
            store,
            _build_star_and_quarantine(lines_df, place_names, settings, temp_dir),
            settings,
        )


def rebuild_from_staging(spark: SparkSession, settings: Settings) -> dict[str, int]:
    """Rebuild the warehouse from all lines staged so far.

    Quarantined lines stay quarantined but still feed the geography dimension, as in a full load.
    """
    staging = TableStore(spark, settings.folders.staging).snapshot()
    lines_df = add_row_seq(staging.read(CLEAN).unionByName(staging.read(QUARANTINE)))
    # Staged lines are already cleaned. Only the place rules would change them if reapplied.
    rebuild_settings = replace(
        settings, cleaning=replace(settings.cleaning, strip_columns=())
    )
    return rebuild_warehouse(
        TableStore(spark, settings.folders.warehouse), lines_df, {}, rebuild_settings
    )


def withdraw_source_files(
    store: TableStore,
    lines_df: DataFrame,
    files_df: DataFrame,
    place_names: PlaceNames,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Restate a warehouse built from ``lines_df``, excluding each ``source_file`` in ``files_df``.

    Previously withdrawn files stay excluded, and withdrawn lines are kept in ``withdrawn_lines``.
    The geography dimension keeps all its rows and keys. In the other tables, later lines take the
    place of withdrawn ones.
    """
    snapshot = store.snapshot()
    file_names_df = files_df.select(SOURCE_FILE)
    already_withdrawn_df = snapshot.read_or_empty(
        WITHDRAWN_TABLE, like=file_names_df
    ).select(SOURCE_FILE)
    withdrawn_df = materialise_for_size_stats(
        file_names_df.union(already_withdrawn_df).distinct()
    )
    remaining_df = lines_df.join(withdrawn_df, SOURCE_FILE, "left_anti")
    with scratch_folder(store.spark) as temp_dir:
        geography_df = snapshot.read(DIM_GEOGRAPHY)
        tables = _build_star_and_quarantine(
            remaining_df, place_names, settings, temp_dir, geography_df
        )
        tables[WITHDRAWN_TABLE] = lines_df.drop(*PII_COLUMNS).join(
            withdrawn_df, SOURCE_FILE, "left_semi"
        )
        return publish_star(store, tables, settings)


def _build_star_and_quarantine(
    lines_df: DataFrame,
    place_names: PlaceNames,
    settings: Settings,
    temp_dir: str,
    geography_df: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build star schema tables from lines with valid keys, and a quarantine table from the rest."""
    validated_df = with_rejection_reason(lines_df, settings.cleaning).drop(
        *settings.cleaning.drop_columns
    )
    staged_df = materialise_to_parquet(
        validated_df.withColumn("set_aside", F.isnotnull("reason")),
        temp_dir,
        by="set_aside",
    )
    geography_df = StarSchema(staged_df, place_names, settings, geography_df).geography
    star = StarSchema(
        staged_df.filter(~F.col("set_aside")), place_names, settings, geography_df
    )
    return {
        **star.tables(temp_dir),
        QUARANTINE: staged_df.filter("set_aside").drop("set_aside"),
    }
