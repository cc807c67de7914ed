"""Helpers for loading query input tables."""

import json

from pyspark.sql import DataFrame, SparkSession

from lading.plans.star import StarSchema
from lading.schema import LINEAGE_COLUMNS
from lading.sources.files import Files
from lading.sources.place_names import PlaceNames, load_place_names
from lading.sources.store import TableStore
from lading.sources.tables import read_table, table_path
from lading.workspace import new_folder_path


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def read_source_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the order lines without their lineage columns."""
    return order_lines(spark, folder).drop(*LINEAGE_COLUMNS)


def place_names(spark: SparkSession, folder: str) -> PlaceNames:
    return load_place_names(read_table(spark, folder, "place_names"))


def build_translated_star(spark: SparkSession, folder: str) -> StarSchema:
    return StarSchema(order_lines(spark, folder), place_names(spark, folder))


def build_untranslated_star(spark: SparkSession, folder: str) -> StarSchema:
    """Build the star schema without the place name lookup, for queries needing no translation."""
    return StarSchema(order_lines(spark, folder))


def create_settings_file(spark: SparkSession, folder: str, **settings: object) -> str:
    """Write a settings file to a new folder, referencing the place names table in ``folder``."""
    files = Files(spark)
    path = f"{new_folder_path(spark, 'site')}/warehouse.json"
    lookup_path = files.qualify(table_path(folder, "place_names"))
    files.create_text(
        path, json.dumps({"place_names_table": lookup_path, **settings}, indent=2)
    )
    return path


def create_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_folder_path(spark, purpose))
