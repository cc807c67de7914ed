"""The star schema: five dimension tables, two fact tables and denormalised views over them."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.conform import conform_to_schema
from lading.operators.dedup import first_per_key, top_n_per_key
from lading.operators.joins import lookup
from lading.operators.keys import ForeignKey, Key, PrimaryKey
from lading.plans.cleaning import accepted_lines, clean_lines, quarantined_lines
from lading.plans.geography import (
    attach_geography_key,
    fill_missing_places,
    number_places,
)
from lading.schema import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DEPARTMENT,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_HEADER,
    FACT_LINEITEM,
    FOREIGN_KEYS,
    GEOGRAPHY_KEY,
    PRIMARY_KEYS,
    ROW_SEQ,
    warehouse_schema,
)
from lading.settings import DEFAULT_SETTINGS, Settings
from lading.sources.place_names import PlaceNames
from lading.workspace import materialise_to_parquet

Tables = Mapping[str, DataFrame]

# A product rarely changes category or department, so these tables' keys have few combinations.
_PRODUCT_TABLES = (DIM_PRODUCT, DIM_CATEGORY, DIM_DEPARTMENT)


class StarSchema:
    """Builds the warehouse tables from raw lines.

    Each table is deduplicated to the first accepted line per key, except that the line fact keeps
    every accepted line and the geography dimension also covers quarantined lines. Cleaning runs
    after filtering and deduplication, and each table reads only the columns it needs.

    ``row_seq`` may be any unique sortable value. Pass ``geography`` to reuse existing keys.
    """

    def __init__(
        self,
        lines: DataFrame,
        place_names: PlaceNames | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        geography: DataFrame | None = None,
    ):
        self.lines = lines
        self.place_names = place_names or {}
        self.settings = settings
        self._geography = geography

    @cached_property
    def accepted(self) -> DataFrame:
        """The raw lines that aren't quarantined."""
        return accepted_lines(self.lines, self.settings.cleaning)

    @cached_property
    def cleaned(self) -> DataFrame:
        """All lines after cleaning."""
        return self.clean(self.lines)

    @property
    def geography(self) -> DataFrame:
        """The geography dimension. Unlike the other members, first access triggers Spark jobs."""
        if self._geography is None:
            self._geography = number_places(
                self.places(), self.settings.geography_columns
            )
        return self._geography

    def clean(self, raw_lines: DataFrame) -> DataFrame:
        return clean_lines(raw_lines, self.place_names, self.settings.cleaning)

    def places(self) -> DataFrame:
        """Return each line's ``row_seq`` and cleaned geography columns."""
        return self.clean(self.lines.select(ROW_SEQ, *self.settings.geography_columns))

    def with_geography_key(
        self, cleaned: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        return attach_geography_key(
            cleaned, self.geography, self.settings.geography_columns, keep
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines, cleaned and with their geography key."""
        quarantined = quarantined_lines(self.lines, self.settings.cleaning)
        return self.with_geography_key(self.clean(quarantined))

    def orders(self) -> DataFrame:
        """Return each order's first accepted line, cleaned, with geography columns filled in."""
        orders = self.clean(_deduplicate_lines(self.accepted, "order_id"))
        return fill_missing_places(orders, self.settings.geography_columns)

    def items(self) -> DataFrame:
        """Return each order item's first accepted line, cleaned."""
        return self.clean(_deduplicate_lines(self.accepted, "order_item_id"))

    def table(
        self, name: str, keep_null_key: bool = False, one_per_key: bool = False
    ) -> DataFrame:
        """Build one table, conformed to its declared schema.

        The header's sales and profit come from the order's first line and are not order totals.
        ``keep_null_key`` keeps one row for lines with a null primary key, so checks can detect it.
        ``one_per_key`` also deduplicates the line fact, keeping the first line per key.
        """
        columns = self.settings.tables[name]
        schema = warehouse_schema(columns, self.settings.warehouse_types)
        if name == DIM_GEOGRAPHY:
            return conform_to_schema(self.geography, schema)
        lines = self.accepted.select(*self._raw_columns(columns))
        if one_per_key or name != FACT_LINEITEM:
            lines = _deduplicate_lines(lines, PRIMARY_KEYS[name], keep_null_key)
        cleaned = self.clean(lines)
        if GEOGRAPHY_KEY in columns:
            cleaned = self.with_geography_key(cleaned, keep=columns)
        return conform_to_schema(cleaned, schema)

    def tables(
        self, scratch_dir: str | None = None, **options: bool
    ) -> dict[str, DataFrame]:
        """Build all configured tables, passing ``options`` to :meth:`table`.

        If ``scratch_dir`` is given, the product tables share one scan of the lines, whose result
        is eagerly materialised there.
        """
        builders = dict.fromkeys(self.settings.tables, self)
        product_tables = [name for name in _PRODUCT_TABLES if name in builders]
        if scratch_dir and len(product_tables) > 1:
            lines = materialise_to_parquet(
                self._candidates(product_tables), scratch_dir
            )
            product_builder = StarSchema(
                lines, self.place_names, self.settings, self.geography
            )
            builders.update(dict.fromkeys(product_tables, product_builder))
        return {
            name: builder.table(name, **options) for name, builder in builders.items()
        }

    def _candidates(self, tables: Sequence[str]) -> DataFrame:
        """Return the first accepted line for each combination of the tables' primary keys.

        The result always includes the first line for each individual key.
        """
        columns = [column for table in tables for column in self.settings.tables[table]]
        lines = self.accepted.select(*self._raw_columns(columns))
        keys = [PRIMARY_KEYS[table] for table in tables]
        return top_n_per_key(lines, keys, [ROW_SEQ], 1, "_rank").drop("_rank")

    def _raw_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the source columns needed to build ``columns``, plus ``row_seq``."""
        lineage = {
            GEOGRAPHY_KEY: self.settings.geography_columns,
            "lead_time_deviation": ("days_real", "days_scheduled"),
        }
        required = {
            source
            for name in (ROW_SEQ, *columns)
            for source in lineage.get(name, [name])
        }
        return [name for name in self.lines.columns if name in required]


def _deduplicate_lines(
    lines: DataFrame, key: str, keep_null_key: bool = False
) -> DataFrame:
    return first_per_key(
        lines if keep_null_key else lines.filter(F.isnotnull(key)), key, ROW_SEQ
    )


def declared_keys(settings: Settings = DEFAULT_SETTINGS) -> list[Key]:
    """Return the primary keys of the configured tables and the foreign keys between them."""
    primary_keys = {
        table: PrimaryKey(table, [PRIMARY_KEYS[table]]) for table in settings.tables
    }
    foreign_keys = [
        ForeignKey(child, [column], primary_keys[parent])
        for child, column, parent in FOREIGN_KEYS
        if parent in primary_keys and column in settings.tables.get(child, ())
    ]
    return [*primary_keys.values(), *foreign_keys]


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace the orders' customer columns with those from the customer dimension."""
    return lookup(
        orders.drop(*customers.columns), customers, {"order_customer_id": "customer_id"}
    )


def order_view(tables: Tables) -> DataFrame:
    """Join the order header to its geography and customer, keeping one row per order."""
    orders = lookup(tables[FACT_HEADER], tables[DIM_GEOGRAPHY], [GEOGRAPHY_KEY])
    return (
        with_customer(orders, tables[DIM_CUSTOMER])
        if DIM_CUSTOMER in tables
        else orders
    )


def with_product_names(df: DataFrame, tables: Tables) -> DataFrame:
    """Look up the names for ``product_category_id`` and ``department_id``."""
    with_category = lookup(
        df, tables[DIM_CATEGORY], {"product_category_id": "category_id"}
    )
    return lookup(with_category, tables[DIM_DEPARTMENT], ["department_id"])


def item_view(tables: Tables) -> DataFrame:
    """Join the line fact to its product and order, keeping one row per line and its own price."""
    products = with_product_names(tables[DIM_PRODUCT].drop("product_price"), tables)
    items = lookup(
        tables[FACT_LINEITEM], products, {"order_item_cardprod_id": "product_card_id"}
    )
    return lookup(items, order_view(tables), ["order_id"])


def summarise_order_items(tables: Tables) -> DataFrame:
    """Count the lines and distinct product categories of each order that has lines."""
    products = tables[DIM_PRODUCT].select("product_card_id", "product_category_id")
    items = lookup(
        tables[FACT_LINEITEM], products, {"order_item_cardprod_id": "product_card_id"}
    )
    return items.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("product_category_id").alias("category_count"),
    )
