"""Parse the text lines of export files into typed records, using each file's own header.

Spark's CSV reader applies one column order to every file and doesn't number records. Exports
reorder, omit and add columns, and record order determines the first line for each key. These
functions therefore parse :attr:`lading.sources.landing.DropFolder.lines` directly.

A file's header is its first non-empty line, and its records are the later lines with the same
field count. Files are read twice and their text is never shuffled: the first pass builds a small
summary of headers and irregular lines, which the second uses to number each line in place.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lading.functions.columns import int_array, string_array, string_map
from lading.functions.csv_fields import count_fields, parse_field, split_fields
from lading.schema import DELIVERY, REAL, ROW_SEQ, SOURCE_FILE, TEXT, WHOLE
from lading.settings import DEFAULT_SOURCE, SourceLayout
from lading.workspace import materialise_for_size_stats

# Each input split (block) is summarised in chunks of up to 2**13 lines.
_CHUNK_KEY = ["file_name", "block", "piece"]
_CHUNK_BITS = 13


def read_records(
    lines: DataFrame,
    layout: SourceLayout = DEFAULT_SOURCE,
    with_other_lines: bool = False,
) -> DataFrame:
    """Parse well-formed lines into ``file_name``, a 1-based ``record_no`` and the source columns.

    Missing columns, missing values and unparseable numbers become null.
    ``with_other_lines`` adds a ``malformed`` column, plus a row with a null ``record_no`` for each
    malformed line and for each file's first line, so that every file can be accounted for.
    """
    indices = {dtype: _column_indices(layout, dtype) for dtype in (TEXT, WHOLE, REAL)}

    def parse_columns(dtype: DataType) -> Column:
        fields = F.transform(int_array(indices[dtype]), _field_text)
        return F.transform(
            fields, lambda field: parse_field(field, dtype, layout.missing_values)
        )

    is_record = F.col("is_record")
    is_other_line = F.col("malformed") | (F.col("line_no") == 1)
    # Use one loop per data type: an expression per column generates a method too large for the JIT.
    records = (
        _number_and_classify_lines(lines, layout)
        .filter(is_record | (is_other_line & with_other_lines))
        .withColumn("fields", F.when(is_record, split_fields(F.col("text"))))
        .withColumns({dtype.typeName(): parse_columns(dtype) for dtype in indices})
    )
    columns = [
        f"{dtype.typeName()}[{indices[dtype].index(i)}] AS `{name}`"
        for i, (name, dtype) in enumerate(layout.columns.items())
    ]
    return records.selectExpr(
        "file_name", "record_no", *["malformed"] * with_other_lines, *columns
    )


def add_row_seq(records: DataFrame) -> DataFrame:
    """Add a ``row_seq`` sort key of file name, delivery (if present) and ``record_no``."""
    sort_keys = [
        name for name in (SOURCE_FILE, DELIVERY, "record_no") if name in records.columns
    ]
    return records.withColumn(ROW_SEQ, F.struct(*sort_keys))


def find_bad_records(
    lines: DataFrame, layout: SourceLayout = DEFAULT_SOURCE
) -> DataFrame:
    """Report field count mismatches and unparseable numbers, with their line numbers."""
    numeric_indices = int_array(_column_indices(layout, WHOLE, REAL))
    width = F.col("width")
    header_width = F.col("header_width")
    column_no = F.col("column_no")

    fields = (
        _number_and_classify_lines(lines, layout)
        .filter(F.col("is_record") | F.col("malformed"))
        .withColumn("fields", split_fields(F.col("text")))
        .withColumn(
            "column_no", F.explode_outer(F.when(width == header_width, numeric_indices))
        )
        .withColumn("field_text", _field_text(column_no))
    )
    text = F.col("field_text")
    is_int = column_no.isin(_column_indices(layout, WHOLE))
    parsed = F.when(is_int, parse_field(text, WHOLE, ())).otherwise(
        parse_field(text, REAL, ())
    )
    error_type = (
        F.when(width < header_width, "too_few_fields")
        .when(width > header_width, "too_many_fields")
        .when(
            ~text.isin(*layout.missing_values) & text.isNotNull() & parsed.isNull(),
            "bad_number",
        )
    )
    return fields.select(
        "file_name",
        "line_no",
        F.get(string_array(layout.columns), column_no).alias("column_name"),
        error_type.alias("problem"),
        "field_text",
    ).filter(F.isnotnull("problem"))


def find_header_drift(
    lines: DataFrame, layout: SourceLayout = DEFAULT_SOURCE
) -> DataFrame:
    """Report missing, moved and extra columns in each file's header.

    Positions are 1-based. If several header names map to the same column, the first is used.
    """
    position = F.struct("block", "position")
    headers = (
        _add_field_count_and_position(lines)
        .filter(F.col("text") != "")
        .groupBy("file_name")
        .agg(split_fields(F.min_by("text", position)).alias("names"))
    )
    declared = string_array(layout.columns)

    def normalise_if_declared(name: Column) -> Column:
        column = _column_for_header(name, layout)
        return F.when(F.array_contains(declared, column), column).otherwise(name)

    def find_position(names: Column) -> Column:
        return F.nullifzero(F.array_position(names, F.col("column_name")))

    positions = (
        headers.select(
            "file_name", F.transform("names", normalise_if_declared).alias("found")
        )
        .withColumn("column_name", F.explode(F.array_union(declared, "found")))
        .withColumns(
            {
                "declared_position": find_position(declared),
                "found_position": find_position(F.col("found")),
            }
        )
    )
    change = (
        F.when(F.isnull("found_position"), "missing")
        .when(F.isnull("declared_position"), "extra")
        .when(F.col("found_position") != F.col("declared_position"), "moved")
    )
    return positions.select(
        "file_name",
        "column_name",
        change.alias("change"),
        "declared_position",
        "found_position",
    ).filter(F.isnotnull("change"))


def _add_field_count_and_position(lines: DataFrame) -> DataFrame:
    """Add each line's field count and a position that is consecutive within its block."""
    return lines.withColumn("position", F.monotonically_increasing_id()).select(
        "file_name",
        "block",
        F.shiftright("position", _CHUNK_BITS).alias("piece"),
        "position",
        "text",
        count_fields(F.col("text")).alias("width"),
    )


def _number_and_classify_lines(lines: DataFrame, layout: SourceLayout) -> DataFrame:
    """Add ``line_no``, ``is_record``, ``record_no``, ``malformed`` and the file's layout."""
    indexed = _add_field_count_and_position(lines)
    joined = indexed.join(
        materialise_for_size_stats(_summarise_chunks(indexed, layout)),
        _CHUNK_KEY,
        "left",
    )
    position = F.col("position")
    width = F.col("width")
    # Input splits depend on the number of cores, which could change between the two passes.
    error_msg = (
        "Files changed while being read, or spark.sql.files.minPartitionNum must be set"
    )
    is_summarised = position.between(F.col("first"), F.col("last"))
    offset = F.when(is_summarised, position - F.col("first")).otherwise(
        F.raise_error(error_msg)
    )
    line_no = F.col("lines_before") + offset + 1
    width_matches = width == F.col("header_width")
    is_data_line = (line_no > F.col("header_line_no")) & (width > 0)
    skipped_count = F.size(
        F.filter("irregular", lambda x: x < position % 2**_CHUNK_BITS)
    )
    record_no = F.col("fitting_before") + offset - skipped_count
    return joined.withColumns(
        {
            "line_no": line_no,
            "is_record": is_data_line & width_matches,
            "record_no": F.when(is_data_line & width_matches, record_no),
            "malformed": is_data_line & ~width_matches,
        }
    )


def _summarise_chunks(lines: DataFrame, layout: SourceLayout) -> DataFrame:
    """Return each chunk's ``irregular`` line offsets, preceding line counts and file layout."""
    by_width = lines.groupBy(*_CHUNK_KEY, "width").agg(
        F.collect_list((F.col("position") % 2**_CHUNK_BITS).cast("short")).alias(
            "offsets"
        ),
        F.min_by("text", "position").alias("text"),
    )
    first_line = F.struct(
        "block", "piece", F.array_min("offsets").alias("offset"), "width", "text"
    )
    by_file = Window.partitionBy("file_name")
    width_matches = F.col("width") == F.col("header.width")
    chunks = (
        by_width.withColumn(
            "header", F.min(F.when(F.col("width") > 0, first_line)).over(by_file)
        )
        .groupBy(*_CHUNK_KEY, "header")
        .agg(
            F.min(F.array_min("offsets")).alias("offset"),
            F.sum(F.size("offsets")).alias("lines"),
            F.sum(F.when(width_matches, F.size("offsets"))).alias("fitting"),
            F.flatten(F.collect_list(F.when(~width_matches, F.col("offsets")))).alias(
                "irregular"
            ),
        )
    )
    ordered_window = by_file.orderBy("block", "piece")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    header_names = split_fields(F.col("header.text"))
    with_totals = chunks.withColumns(
        {
            "first": F.shiftleft("piece", _CHUNK_BITS) + F.col("offset"),
            "lines_before": F.zeroifnull(F.sum("lines").over(preceding_window)),
            "fitting_before": F.zeroifnull(F.sum("fitting").over(preceding_window)),
            "names": F.transform(
                header_names, lambda name: _column_for_header(name, layout)
            ),
        }
    )
    has_header = F.expr("block = header.block AND piece = header.piece")
    header_line_no = (
        F.col("lines_before") + F.col("header.offset") - F.col("offset") + 1
    )
    declared = string_array(layout.columns)
    return with_totals.select(
        *[*_CHUNK_KEY, "first", "lines_before", "fitting_before"],
        (F.col("first") + F.col("lines") - 1).alias("last"),
        F.when(F.col("fitting") > 0, F.col("irregular")).alias("irregular"),
        # In all other chunks, every non-empty line comes after the header.
        F.when(has_header, header_line_no).otherwise(0).alias("header_line_no"),
        F.col("header.width").alias("header_width"),
        F.transform(declared, lambda name: F.array_position("names", name) - 1)
        .cast("array<int>")
        .alias("field_numbers"),
    )


def _column_indices(layout: SourceLayout, *dtypes: DataType) -> list[int]:
    return [i for i, dtype in enumerate(layout.columns.values()) if dtype in dtypes]


def _field_text(column_no: Column) -> Column:
    """Return a source column's raw text by its declared index, or null if the file lacks it."""
    return F.get("fields", F.get("field_numbers", column_no))


def _column_for_header(name: Column, layout: SourceLayout) -> Column:
    """Build the column expression equivalent of :meth:`lading.settings.SourceLayout.column_for`."""
    normalised = F.translate(
        name, string.ascii_uppercase + " ", string.ascii_lowercase + "_"
    )
    return F.coalesce(
        F.try_element_at(string_map(layout.header_names), name), normalised
    )
