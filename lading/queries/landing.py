"""Queries on pending files in the drop folder, which is restored from ``landing_files``."""

from pyspark.sql import DataFrame, SparkSession

from lading.queries.inputs import create_store
from lading.schema import HEADER_ALIASES, REAL, SOURCE_TYPES, TEXT, WHOLE
from lading.sources.bundles import unpack_files
from lading.sources.landing import DropFolder
from lading.sources.records import find_bad_records, find_header_drift, read_records
from lading.sources.tables import read_table
from lading.workspace import new_folder_path

_TYPED = {TEXT: "as_text", WHOLE: "as_bigint", REAL: "as_double"}
_DECLARED = [
    (name, i, _TYPED[dtype]) for i, (name, dtype) in enumerate(SOURCE_TYPES.items(), 1)
]
_IRREGULAR = " ".join(
    f"WHEN '{alias}' THEN '{column}'" for alias, column in HEADER_ALIASES.items()
)

_FILES = rf"""
WITH declared(column_name, declared_position, typed) AS (VALUES {", ".join(map(str, _DECLARED))}),
taken AS (
    SELECT file_name, octet_length(content) AS size_bytes,
        string_split(array_to_string(list_transform(
            regexp_extract_all(hex(content), '..'), lambda b: chr(('0x' || b)::INT)), ''),
            chr(10)) AS pieces
    FROM landing_files WHERE suffix(file_name, '.csv') AND NOT contains(file_name, '/')),
texts AS (
    SELECT file_name, generate_subscripts(pieces, 1) AS line_no,
        regexp_replace(unnest(pieces), '\r$', '') AS line
    FROM taken),
split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda f: if(prefix(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM texts WHERE line <> ''),
heads AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS names
    FROM split GROUP BY file_name),
written AS (
    SELECT file_name, unnest(names) AS name, generate_subscripts(names, 1) AS found_position
    FROM heads),
layout AS (
    SELECT file_name, coalesce(declared.column_name, name) AS column_name,
        min(found_position) AS found_position
    FROM written LEFT JOIN declared
        ON column_name = CASE name {_IRREGULAR} ELSE replace(lower(name), ' ', '_') END
    GROUP BY ALL),
body AS (
    SELECT file_name, line_no, fields, len(fields) - len(names) AS surplus
    FROM split JOIN heads USING (file_name) WHERE line_no > header_no),
cells AS (
    SELECT file_name, line_no, column_name, typed, fields[found_position] AS field,
        if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, field) AS as_text,
        if(field SIMILAR TO '[+-]?\d+', try_cast(field AS BIGINT), NULL) AS as_bigint,
        if(field SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?',
            try_cast(field AS DOUBLE), NULL) AS as_double
    FROM body JOIN layout USING (file_name) LEFT JOIN declared USING (column_name)
    WHERE surplus = 0)"""


def _drop_folder(spark: SparkSession, folder: str) -> DropFolder:
    landing_path = new_folder_path(spark, "landing")
    unpack_files(read_table(spark, folder, "landing_files"), landing_path)
    return DropFolder(spark, landing_path)


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV files eligible for ingestion, with their size, column count and record count."""
    return _drop_folder(spark, folder).inventory()


LANDING_SCAN_SQL = f"""{_FILES}
SELECT file_name, size_bytes, coalesce(len(names), 0) AS column_count,
    (SELECT count(*) FROM body WHERE body.file_name = taken.file_name) AS record_count
FROM taken LEFT JOIN heads USING (file_name)"""


def csv_latin1_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse well-formed records into the 53 typed source columns, numbered within each file."""
    return read_records(_drop_folder(spark, folder).lines)


CSV_LATIN1_SCAN_SQL = f"""{_FILES}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
    {", ".join(f"min({typed_column}) FILTER (column_name = '{name}') AS {name}" for name, _, typed_column in _DECLARED)}
FROM cells GROUP BY file_name, line_no"""


def landing_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing, reordered and extra columns in each file's header."""
    return find_header_drift(_drop_folder(spark, folder).lines)


LANDING_HEADER_DRIFT_SQL = f"""{_FILES}
SELECT file_name, column_name,
    CASE WHEN found_position IS NULL THEN 'missing'
        WHEN declared_position IS NULL THEN 'extra' ELSE 'moved' END AS change,
    declared_position::BIGINT AS declared_position, found_position
FROM (SELECT file_name, unnest((SELECT list(declared) FROM declared), recursive := true) FROM heads)
FULL JOIN layout USING (file_name, column_name)
WHERE found_position IS DISTINCT FROM declared_position"""


def landing_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store malformed records and unparseable numbers by file and line, for the data provider."""
    store = create_store(spark, "findings")
    store.publish({"bad_records": find_bad_records(_drop_folder(spark, folder).lines)})
    return store.read("bad_records")


LANDING_BAD_RECORDS_SQL = f"""{_FILES}
SELECT file_name, line_no, column_name, 'bad_number' AS problem, field AS field_text
FROM cells
WHERE as_text IS NOT NULL
    AND (typed = 'as_bigint' AND as_bigint IS NULL OR typed = 'as_double' AND as_double IS NULL)
UNION ALL
SELECT file_name, line_no, NULL, if(surplus < 0, 'too_few_fields', 'too_many_fields'), NULL
FROM body WHERE surplus <> 0"""
