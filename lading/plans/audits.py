"""Load-level data quality checks on keys, source files and row counts."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.functions.columns import any_null, any_of, true_condition_names
from lading.operators.frames import union_all
from lading.operators.history import find_conflicts
from lading.operators.joins import lookup
from lading.operators.keys import ForeignKey, find_invalid_key_values
from lading.plans.cleaning import accepted_lines, is_quarantined
from lading.plans.geography import fill_missing_places
from lading.plans.star import StarSchema, declared_keys
from lading.schema import (
    NATURAL_KEYS,
    DIM_GEOGRAPHY,
    FACT_HEADER,
    FACT_LINEITEM,
    LINE_FOREIGN_KEYS,
    LINEAGE_COLUMNS,
    ROW_SEQ,
    SOURCE_FILE,
)
from lading.settings import DEFAULT_RULES, CleaningRules

# Attributes that should be consistent across all lines with the same key.
AUDITED_ATTRIBUTES = {
    "customer_id": (
        "customer_segment",
        "customer_city",
        "customer_state",
        "customer_zipcode",
    ),
    "product_card_id": (
        "product_category_id",
        "department_id",
        "product_name",
        "product_price",
    ),
    "category_id": ("category_name",),
    "department_id": ("department_name",),
    "order_id": (
        "order_customer_id",
        "shipping_mode",
        "days_real",
        "delivery_status",
        "order_status",
    ),
}


def find_primary_key_violations(star: StarSchema) -> DataFrame:
    """Check accepted lines for null keys in any table and duplicate keys in the line item fact.

    The other tables are deduplicated by key, so they can't contain duplicates.
    """
    null_checks = {table: F.isnull(key) for table, key in NATURAL_KEYS.items()}
    null_keys = (
        star.accepted.filter(any_null(NATURAL_KEYS.values()))
        .select(F.explode(true_condition_names(null_checks)).alias("table_name"))
        .groupBy("table_name")
        .agg(F.count("*").alias("line_count"))
        .withColumn("problem", F.lit("null_key"))
    )
    duplicate_keys = (
        star.accepted.filter(F.isnotnull("order_item_id"))
        .groupBy(F.col("order_item_id").alias("key_value"))
        .agg(F.count("*").alias("line_count"))
        .filter(F.col("line_count") > 1)
        .withColumns(
            {"table_name": F.lit(FACT_LINEITEM), "problem": F.lit("repeated_key")}
        )
    )
    violations = union_all([null_keys, duplicate_keys])
    return violations.select("table_name", "key_value", "problem", "line_count")


def find_orphans(star: StarSchema) -> DataFrame:
    """Return foreign key values with no parent row, and the child row count for each.

    Only foreign keys sourced from a different column than their parent key can be violated.
    Parent IDs come from the accepted lines, so the parent tables don't need to be built.
    """
    foreign_keys = [
        key
        for key in declared_keys(star.settings)
        if isinstance(key, ForeignKey) and key.columns[0] in LINE_FOREIGN_KEYS
    ]
    retargeted_keys = [
        replace(key, parent=replace(key.parent, table="lines")) for key in foreign_keys
    ]
    child_tables = {
        key.table: star.orders() if key.table == FACT_HEADER else star.table(key.table)
        for key in foreign_keys
    }
    return find_invalid_key_values(
        {**child_tables, "lines": star.accepted}, retargeted_keys
    ).select(
        F.col("table_name").alias("child_table"),
        F.col("key_columns").alias("child_column"),
        F.col("key_value")[0].alias("key_value"),
        F.col("row_count").alias("child_rows"),
    )


def find_attribute_conflicts(star: StarSchema) -> DataFrame:
    """Find conflicting attribute values hidden by deduplicating to the first line per key."""
    return find_conflicts(star.accepted, AUDITED_ATTRIBUTES, ROW_SEQ)


def validate_file_keys(
    lines: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Check whether each source file's accepted lines satisfy the key constraints in isolation."""
    is_rejected = is_quarantined(lines, rules)
    accepted = accepted_lines(lines, rules)
    item_id = F.when(~is_rejected, F.col("order_item_id")).alias("item")
    item_counts = lines.groupBy(SOURCE_FILE, item_id).agg(
        F.count("*").alias("rows_read"),
        F.count_if(is_rejected).alias("rows_quarantined"),
        F.count_if(~is_rejected & any_null(NATURAL_KEYS.values())).alias(
            "null_key_lines"
        ),
    )
    is_duplicate = F.isnotnull("item") & (F.col("rows_read") > 1)
    counts = item_counts.withColumn("repeated_items", is_duplicate.cast("int")).drop(
        "item"
    )
    metrics = union_all([counts, _count_orphan_lines(accepted)])
    metric_cols = [name for name in metrics.columns if name != SOURCE_FILE]
    violation_count = (
        F.col("null_key_lines") + F.col("repeated_items") + F.col("orphan_lines")
    )
    return (
        metrics.groupBy(SOURCE_FILE)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in metric_cols])
        .withColumn("loadable", violation_count == 0)
    )


def count_rows_by_stage(star: StarSchema) -> DataFrame:
    """Count rows and columns at each stage of a load without building the tables."""
    settings = star.settings
    is_rejected = is_quarantined(star.lines, star.settings.cleaning)
    cleaned_width = len(star.cleaned.drop(*LINEAGE_COLUMNS).columns)
    keyed_width = cleaned_width - len(settings.geography_columns) + 1

    def stage_metrics(name: str, row_count: Column, width: int | None = None) -> Column:
        column_count = F.lit(width or len(settings.tables[name])).cast("bigint")
        return F.struct(
            F.lit(name).alias("stage"),
            row_count.alias("row_count"),
            column_count.alias("column_count"),
        )

    def aggregate_stages(df: DataFrame, *stages: Column) -> DataFrame:
        return df.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))

    line_counts = aggregate_stages(
        star.lines,
        stage_metrics(
            "read", F.count("*"), len(star.lines.drop(*LINEAGE_COLUMNS).columns)
        ),
        stage_metrics("cleaned", F.count("*"), cleaned_width),
        stage_metrics("quarantined", F.count_if(is_rejected), keyed_width),
        stage_metrics("accepted", F.count_if(~is_rejected), keyed_width),
        stage_metrics(FACT_LINEITEM, F.count_if(~is_rejected)),
    )
    keys = {table: key for table, key in NATURAL_KEYS.items() if table != FACT_LINEITEM}
    ids = star.accepted.select(
        F.posexplode(F.array(*keys.values())).alias("table_no", "id")
    )
    key_counts = aggregate_stages(
        ids.dropna().distinct(),
        *[
            stage_metrics(table, F.count_if(F.col("table_no") == i))
            for i, table in enumerate(keys)
        ],
    )
    places = fill_missing_places(star.places(), settings.geography_columns)
    place_counts = aggregate_stages(
        places.select(*settings.geography_columns).distinct(),
        stage_metrics(DIM_GEOGRAPHY, F.count("*")),
    )
    return union_all([line_counts, key_counts, place_counts])


def _count_orphan_lines(accepted: DataFrame) -> DataFrame:
    """Count lines per file with a foreign key that has no parent ID in the same file.

    A foreign key equal to the parent ID on its own line is valid, so only the few remaining keys
    need a lookup.
    """
    unresolved_keys = [
        F.nullif(child_col, parent_col)
        for child_col, parent_col in LINE_FOREIGN_KEYS.items()
    ]
    child_keys = (
        accepted.filter(any_of(value.isNotNull() for value in unresolved_keys))
        .select(
            SOURCE_FILE,
            ROW_SEQ,
            F.posexplode(F.array(*unresolved_keys)).alias("link_no", "id"),
        )
        .dropna()
    )
    ids = F.posexplode(F.array(*LINE_FOREIGN_KEYS.values())).alias("link_no", "id")
    parent_keys = (
        accepted.select(SOURCE_FILE, ids).distinct().withColumn("found", F.lit(True))
    )
    return (
        lookup(child_keys, parent_keys, [SOURCE_FILE, "link_no", "id"])
        .filter(F.isnull("found"))
        .groupBy(SOURCE_FILE)
        .agg(F.count_distinct(ROW_SEQ).alias("orphan_lines"))
    )
