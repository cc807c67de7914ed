"""Primary and foreign key validation for storage that does not enforce constraints."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lading.functions.columns import any_null, int_array, quoted, string_array
from lading.operators.frames import union_all


@dataclass(frozen=True)
class PrimaryKey:
    table: str
    columns: Sequence[str]
    kind = "primary"


@dataclass(frozen=True)
class ForeignKey:
    table: str
    columns: Sequence[str]
    parent: PrimaryKey
    kind = "foreign"


Key = PrimaryKey | ForeignKey


class KeyViolationError(Exception):
    """Raised when a table violates a primary or foreign key constraint."""


def audit_keys(tables: Mapping[str, DataFrame], keys: Sequence[Key]) -> DataFrame:
    """Return one row of violation counts per declared key, including keys of empty tables.

    ``null_rows`` counts rows with a null in any key column. Among the rest, ``bad_keys`` counts
    duplicate primary or orphaned foreign key values, and ``bad_rows`` counts the affected rows.
    """
    key_counts = _count_key_values(tables, keys)
    row_count = F.col("row_count")
    metrics = {
        "row_count": row_count,
        "null_rows": F.when(F.col("is_null"), row_count),
        "bad_keys": F.when(F.col("is_bad"), 1),
        "bad_rows": F.when(F.col("is_bad"), row_count),
    }
    all_keys = key_counts.sparkSession.range(0, len(keys), 1, 1).toDF("key_no")
    return (
        union_all([key_counts, all_keys])
        .groupBy("key_no")
        .agg(
            *[F.sum(F.zeroifnull(value)).alias(name) for name, value in metrics.items()]
        )
        .select(*_key_metadata_columns(keys), *metrics)
    )


def find_invalid_key_values(
    tables: Mapping[str, DataFrame], keys: Sequence[Key]
) -> DataFrame:
    """Return the key values flagged by :func:`audit_keys`, each as an array of column values."""
    invalid_df = _count_key_values(tables, keys).filter("is_bad")
    num_key_cols = F.get(F.lit([len(key.columns) for key in keys]), F.col("key_no"))
    key_value = F.slice("key_value", 1, num_key_cols).alias("key_value")
    return invalid_df.select(*_key_metadata_columns(keys), key_value, "row_count")


def validate_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[Key]
) -> dict[str, int]:
    """Return row counts by table, or raise :class:`KeyViolationError`. Foreign keys may be null."""
    audit = audit_keys(tables, keys).collect()  # One row per declared key.
    violations = [
        r
        for r in audit
        if r.bad_rows or (r.null_rows and r.key_kind == PrimaryKey.kind)
    ]
    if violations:
        by_key = find_invalid_key_values(tables, keys).groupBy(
            "table_name", "key_kind", "key_columns"
        )
        min_values = by_key.agg(F.min("key_value")).collect()
        examples = {row[:3]: f" (such as {row[3]})" for row in min_values}
        messages = [
            f"{row.key_kind} key {row.table_name}({row.key_columns}) has {row.bad_rows} bad rows"
            f"{examples.get(row[:3], '')} and {row.null_rows} null rows"
            for row in sorted(violations)
        ]
        raise KeyViolationError("; ".join(messages))
    return {row.table_name: row.row_count for row in audit}


def _count_key_values(
    tables: Mapping[str, DataFrame], keys: Sequence[Key]
) -> DataFrame:
    """Return the row count and violation flags for each value of each declared key.

    Child and parent values are unioned and counted together. This needs no join and only one
    shuffle for any number of keys, and map-side aggregation limits skew from hot values.
    """
    # A foreign key's parent counts also validate the primary key it references, so reuse them.
    pk_to_fk = {
        keys.index(key.parent): key_no
        for key_no, key in enumerate(keys)
        if isinstance(key, ForeignKey) and key.parent in keys
    }
    keys_to_scan = {
        key_no: key for key_no, key in enumerate(keys) if key_no not in pk_to_fk
    }
    key_cols = [f"part_{i}" for i in range(max(len(key.columns) for key in keys))]
    counts = (
        _union_child_and_parent_keys(tables, keys_to_scan, key_cols)
        .groupBy("key_no", *key_cols)
        .agg(
            F.sum("is_child").alias("children"),
            F.sum(1 - F.col("is_child")).alias("parents"),
        )
    )
    fk_to_pk = {fk: pk for pk, fk in pk_to_fk.items()}
    primary_key_no = F.get(
        int_array(map(fk_to_pk.get, range(len(keys)))), F.col("key_no")
    )
    key_counts = counts.withColumn(
        "key_no", F.explode(F.array("key_no", primary_key_no))
    )

    is_foreign = F.col("key_no").isin(
        [i for i, key in enumerate(keys) if key.kind == "foreign"]
    )
    child_count = F.col("children")
    parent_count = F.col("parents")
    is_violation = F.when(is_foreign, parent_count == 0).otherwise(parent_count > 1)
    return key_counts.filter(F.isnotnull("key_no")).select(
        "key_no",
        F.array(*key_cols).alias("key_value"),
        F.when(is_foreign, child_count).otherwise(parent_count).alias("row_count"),
        any_null(key_cols).alias("is_null"),
        (~any_null(key_cols) & is_violation).alias("is_bad"),
    )


def _union_child_and_parent_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[int, Key], key_cols: Sequence[str]
) -> DataFrame:
    """Union the values of ``keys`` and their parents. ``is_child`` is 1 for foreign key values.

    A table's foreign keys share one scan. Its primary key is scanned separately, because its
    values are unique and already the most aggregation state that a task should have to hold.
    """
    scans = defaultdict(dict)
    for key_no, key in keys.items():
        for side in (key, key.parent) if isinstance(key, ForeignKey) else (key,):
            scans[side.table, side.kind][key_no] = [
                quoted(name) for name in side.columns
            ]
    all_integral = all(
        isinstance(field.dataType, IntegralType)
        for (table, _), columns_by_key in scans.items()
        for columns in columns_by_key.values()
        for field in tables[table].select(*columns).schema
    )
    common_type = "bigint" if all_integral else "string"

    def build_row_sql(key_no: int, columns: list[str]) -> str:
        padded = columns + ["0"] * (len(key_cols) - len(columns))
        return ", ".join(
            [str(key_no), *[f"cast({value} AS {common_type})" for value in padded]]
        )

    def unpivot_keys(table: str, kind: str) -> DataFrame:
        rows = [
            build_row_sql(key_no, columns)
            for key_no, columns in scans[table, kind].items()
        ]
        stack_sql = (
            f"stack({len(rows)}, {', '.join(rows)}) AS (key_no, {', '.join(key_cols)})"
        )
        return tables[table].selectExpr(
            f"{int(kind == ForeignKey.kind)} AS is_child", stack_sql
        )

    return union_all(unpivot_keys(table, kind) for table, kind in scans)


def _key_metadata_columns(keys: Sequence[Key]) -> list[Column]:
    metadata = {
        "table_name": [key.table for key in keys],
        "key_kind": [key.kind for key in keys],
        "key_columns": [",".join(key.columns) for key in keys],
    }
    key_no = F.col("key_no").cast("int")
    return [
        F.get(string_array(values), key_no).alias(name)
        for name, values in metadata.items()
    ]
