"""Conform DataFrames to a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from lading.functions.columns import quoted
from lading.functions.numbers import whole_number_text


def cast_to_declared_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, preserving nulls.

    A fractional column declared as a string is treated as a code, such as a zip code, that was
    mistakenly read as a number. It is formatted without a trailing '.0' or scientific notation.
    """
    if isinstance(source_type, FractionalType) and isinstance(target_type, StringType):
        return whole_number_text(value)
    return value.cast(target_type)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns in ``schema`` by name, filling missing columns with nulls."""
    dtypes = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        name = quoted(field.name)
        if field.name not in dtypes:
            return F.lit(None).cast(field.dataType).alias(field.name)
        if dtypes[field.name] == field.dataType:
            return name
        return cast_to_declared_type(
            F.col(name), dtypes[field.name], field.dataType
        ).alias(field.name)

    return df.select(*map(conform_column, schema))
