"""Per-entity projections of the raw export, before any rules are applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.operators.frames import union_all
from lading.plans.star import Tables
from lading.schema import (
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_DEPARTMENT,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_HEADER,
    SOURCE_TYPES,
    TABLE_COLUMNS,
)


def _source_columns_for(table: str) -> list[str]:
    return [name for name in TABLE_COLUMNS[table] if name in SOURCE_TYPES]


ENTITY_COLUMNS = {
    "customer": _source_columns_for(DIM_CUSTOMER),
    "product": [
        *_source_columns_for(DIM_PRODUCT),
        "product_description",
        "product_image",
        "product_status",
    ],
    "category": _source_columns_for(DIM_CATEGORY),
    "department": _source_columns_for(DIM_DEPARTMENT),
    "geography": _source_columns_for(DIM_GEOGRAPHY),
    "header": [
        *_source_columns_for(FACT_HEADER),
        "benefit_per_order",
        *_source_columns_for(DIM_GEOGRAPHY),
    ],
    "lineitem": [
        name for name in SOURCE_TYPES if name.startswith(("order_item_", "gross_sales"))
    ],
}


def split_entities(lines: DataFrame) -> dict[str, DataFrame]:
    """Return one projection per entity, keeping every line and excluding PII columns."""
    return {
        entity: lines.select(*columns) for entity, columns in ENTITY_COLUMNS.items()
    }


def measure_redundancy(entities: Tables) -> DataFrame:
    """Count total and distinct rows per table to show what deduplication would save."""
    return union_all(
        df.groupBy(*df.columns)
        .count()
        .agg(
            F.lit(entity).alias("entity"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.count("*").alias("distinct_rows"),
        )
        for entity, df in entities.items()
    )
