"""Deployment configuration: folders, cleaning rules, place-name lookups and table schemas."""

import json
import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

from lading.schema import (
    DIM_GEOGRAPHY,
    GEOGRAPHY_COLUMNS,
    GEOGRAPHY_KEY,
    HEADER_ALIASES,
    MOMENT,
    PII_COLUMNS,
    PRIMARY_KEYS,
    REAL,
    SOURCE_TYPES,
    TABLE_COLUMNS,
    TEXT,
    UNKNOWN,
    WAREHOUSE_TYPES,
    WHOLE,
)
from lading.sources.files import Files
from lading.sources.place_names import PlaceNames, load_place_names
from lading.sources.spanish_names import BUILT_IN_PLACE_NAMES

_TYPES_BY_NAME = {dtype.simpleString(): dtype for dtype in (TEXT, WHOLE, REAL)}


@dataclass(frozen=True)
class Folders:
    """Job input and output paths. Relative paths in a settings file resolve against its folder."""

    landing: str = "landing"
    archive: str = "archive"
    staging: str = "staging"
    quarantine: str = "quarantine"
    warehouse: str = "warehouse"
    export: str = "export"
    dashboard: str = "dashboard"
    run_log: str = "run_log"
    refused: str = "refused"


@dataclass(frozen=True)
class SourceLayout:
    """Column types, header aliases and null markers of the source export."""

    columns: Mapping[str, DataType] = field(default_factory=SOURCE_TYPES.copy)
    header_names: Mapping[str, str] = field(default_factory=HEADER_ALIASES.copy)
    missing_values: Sequence[str] = ("", "NA", "N/A", "NULL", "null", "NaN")

    def column_for(self, header_name: str) -> str:
        """Map a CSV header to its column name. Column names are returned unchanged."""
        return self.header_names.get(header_name, header_name.lower().replace(" ", "_"))


@dataclass(frozen=True)
class CleaningRules:
    """Rules for :func:`lading.plans.cleaning.clean_lines`. Columns not in the data are ignored."""

    date_columns: Sequence[str] = ("order_date", "shipping_date")
    date_formats: Sequence[str] = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")
    # An unparseable date becomes null. Optionally, it also fails the job or quarantines the line.
    strict_dates: bool = False
    quarantine_bad_dates: bool = False
    text_columns: Sequence[str] = tuple(
        name for name, dtype in WAREHOUSE_TYPES.items() if dtype == TEXT
    )
    # Columns that are unused, mostly empty, constant or duplicates of other columns.
    drop_columns: Sequence[str] = (
        "product_description",
        "product_image",
        "product_status",
        "order_zipcode",
        "benefit_per_order",
        "order_item_total",
        "order_item_product_price",
    )
    # Maps zip codes found in the state field to the correct state.
    misplaced_zips: Mapping[str, str] = field(
        default_factory=lambda: {"95758": "CA", "91732": "CA"}
    )
    fill_columns: Mapping[str, str] = field(
        default_factory=lambda: {"customer_lname": UNKNOWN}
    )
    strip_columns: Sequence[str] = ("order_region",)
    # Maps each column to the kind of place-name lookup used to translate it.
    translate_columns: Mapping[str, str] = field(
        default_factory=lambda: {
            "order_region": "region",
            "order_country": "country",
            "customer_country": "country",
            "order_city": "city",
        }
    )


@dataclass(frozen=True)
class Settings:
    """Warehouse settings. ``tables`` specifies which tables to build and their columns."""

    folders: Folders = Folders()
    source: SourceLayout = field(default_factory=SourceLayout)
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    place_names_table: str | None = None
    place_name_lists: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    geography_columns: Sequence[str] = GEOGRAPHY_COLUMNS
    tables: Mapping[str, Sequence[str]] = field(default_factory=TABLE_COLUMNS.copy)

    def __post_init__(self) -> None:
        required_columns = set(self.geography_columns)
        for table, columns in self.tables.items():
            if table not in PRIMARY_KEYS:
                raise ValueError(
                    f"Unknown table {table!r}; choose from {sorted(PRIMARY_KEYS)}"
                )
            if PRIMARY_KEYS[table] not in columns:
                raise ValueError(f"{table} needs its key column {PRIMARY_KEYS[table]}")
            if unknown := sorted(set(columns) - set(self.warehouse_types)):
                raise ValueError(f"{table} can't hold {unknown}")
            if table == DIM_GEOGRAPHY and not set(self.geography_columns) <= set(
                columns
            ):
                raise ValueError(f"{table} needs all geography columns")
            if table != DIM_GEOGRAPHY:
                required_columns.update(columns)
        if "lead_time_deviation" in required_columns:
            required_columns.update(("days_real", "days_scheduled"))
        if dropped := sorted(required_columns & set(self.cleaning.drop_columns)):
            raise ValueError(f"The tables need {dropped}, which drop_columns removes")

    @property
    def warehouse_types(self) -> dict[str, DataType]:
        """Every column that a table may declare, with its type after cleaning."""
        type_overrides = {
            **dict.fromkeys(self.cleaning.date_columns, MOMENT),
            **dict.fromkeys(self.cleaning.text_columns, TEXT),
        }
        non_pii_columns = [
            name for name in self.source.columns if name not in PII_COLUMNS
        ]
        types = {
            name: type_overrides.get(name, self.source.columns[name])
            for name in non_pii_columns
        }
        return {**types, "lead_time_deviation": WHOLE, GEOGRAPHY_KEY: WHOLE}

    def place_names(self, spark: SparkSession) -> PlaceNames:
        """Return place-name lookups from the configured table, or the built-in ones if it is unset.

        Entries in ``place_name_lists`` override the lookup of the same kind.
        """
        lookups = BUILT_IN_PLACE_NAMES
        if self.place_names_table:
            lookups = load_place_names(spark.read.parquet(self.place_names_table))
        return {**lookups, **self.place_name_lists}


DEFAULT_SETTINGS = Settings()
DEFAULT_RULES = DEFAULT_SETTINGS.cleaning
DEFAULT_SOURCE = DEFAULT_SETTINGS.source


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Load :class:`Settings` from a JSON file, using defaults for omitted fields.

    Columns may be given by column name or CSV header. Unknown fields raise ``ValueError``.
    """
    files = Files(spark)
    base_dir = posixpath.dirname(files.qualify(path))

    def resolve_path(location: str) -> str:
        return (
            location
            if location.startswith("/") or ":" in location
            else f"{base_dir}/{location}"
        )

    config = _validate_fields(Settings, json.loads(files.read_text(path)))
    source = config["source"] = _parse_source_layout(
        _validate_fields(SourceLayout, config.get("source", {}))
    )
    folders = {
        **asdict(Folders()),
        **_validate_fields(Folders, config.get("folders", {})),
    }
    config["folders"] = Folders(
        **{name: resolve_path(folder) for name, folder in folders.items()}
    )
    rules = _validate_fields(CleaningRules, config.get("cleaning", {}))
    config["cleaning"] = CleaningRules(**_resolve_column_settings(rules, source))
    if config.get("place_names_table"):
        config["place_names_table"] = resolve_path(config["place_names_table"])
    if "tables" in config:
        config["tables"] = {
            name: _resolve_column_names(columns, source)
            for name, columns in config["tables"].items()
        }
    return Settings(**_resolve_column_settings(config, source))


def _validate_fields(config_class: type, config: Mapping[str, Any]) -> dict[str, Any]:
    known = {config_field.name for config_field in fields(config_class)}
    if unknown := sorted(set(config) - known):
        raise ValueError(f"Unknown settings {unknown}; choose from {sorted(known)}")
    return dict(config)


def _parse_source_layout(overrides: Mapping[str, Any]) -> SourceLayout:
    """Merge column and header overrides into the default layout. A null type removes a column."""
    columns = dict(DEFAULT_SOURCE.columns)
    for name, type_name in overrides.get("columns", {}).items():
        if not re.fullmatch("[a-z][a-z0-9_]*", name) or type_name not in (
            *_TYPES_BY_NAME,
            None,
        ):
            raise ValueError(
                f"{name!r} needs a snake-case name and a type of {list(_TYPES_BY_NAME)}"
            )
        columns[name] = _TYPES_BY_NAME.get(type_name)
    return SourceLayout(
        {name: dtype for name, dtype in columns.items() if dtype},
        {**DEFAULT_SOURCE.header_names, **overrides.get("header_names", {})},
        tuple(overrides.get("missing_values", DEFAULT_SOURCE.missing_values)),
    )


def _resolve_column_settings(
    config: Mapping[str, Any], source: SourceLayout
) -> dict[str, Any]:
    return {
        name: (
            _resolve_column_names(value, source) if name.endswith("_columns") else value
        )
        for name, value in config.items()
    }


def _resolve_column_names(
    columns: Sequence[str] | Mapping[str, str], source: SourceLayout
) -> Sequence[str] | Mapping[str, str]:
    if isinstance(columns, Mapping):
        return {source.column_for(name): value for name, value in columns.items()}
    return tuple(map(source.column_for, columns))
