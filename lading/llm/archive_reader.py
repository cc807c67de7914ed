"""Read ZIP-packaged web archives (WACZ) in place using byte-range reads.

Each package's ZIP directory and indexes are first loaded into a DataFrame of record positions,
which callers can filter. Only the remaining records are fetched; nothing is extracted. A package
that is corrupt, or whose records can't all be located, raises an error that includes its path.
"""

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lading.llm import zip_directory as zips
from lading.llm.warc_records import (
    PAGE_ID_FIELD,
    gunzip,
    parse_index_entries,
    parse_record,
)
from lading.llm.zip_directory import DamagedArchive
from lading.operators.frames import get_shuffle_partitions
from lading.operators.joins import with_group_aggregates
from lading.sources.files import Files, to_arrow_uri
from lading.workspace import new_folder_path, materialise_to_parquet

MANIFEST = "manifest.parquet"
SPLIT_BYTES = 4 * 2**20

# Records separated by at most this many bytes are fetched in one request.
_MAX_GAP_BYTES = 2**16

_POSITION = [("package", pa.string()), ("offset", pa.int64())]
_INDEX_FIELDS = ("url", "mime", "digest")
_INDEX_SCHEMA = pa.schema(
    [
        *_POSITION,
        ("length", pa.int64()),
        *[(name, pa.string()) for name in _INDEX_FIELDS],
    ]
)
_WARC_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": PAGE_ID_FIELD.lower(),
    "url": "warc-target-uri",
    "date": "warc-date",
    "digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    [
        *_POSITION,
        *[(name, pa.string()) for name in _WARC_FIELDS],
        ("http_headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from the folder's manifest, falling back to all ``*.wacz`` files."""
    fs = Files(spark)
    folder = fs.qualify(folder)
    if fs.exists(f"{folder}/{MANIFEST}"):
        manifest_df = spark.read.schema("name string").parquet(f"{folder}/{MANIFEST}")
        return manifest_df.select(
            F.concat(F.lit(f"{folder}/"), "name").alias("package")
        )
    files_df = spark.read.load(folder, format="binaryFile", pathGlobFilter="*.wacz")
    return files_df.select(F.col("path").alias("package"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return each record's ``package``, ``offset``, ``length``, ``url``, ``mime`` and ``digest``.

    Offsets are relative to the package. Indexes may be uncompressed, deflated or gzipped. Null and
    duplicate paths are skipped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            path for batch in batches for path in batch["package"].to_pylist()
        ):
            with _open_archive(path) as file:
                for entries in batched(_locate_records(path, file), 10_000):
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    paths_df = (
        packages_df.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages_df), "package")
    )
    return paths_df.distinct().mapInArrow(
        read_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the WARC fields, HTTP headers and payload of each record listed in ``index_df``.

    Positions are partitioned into splits of ``split_bytes``, so large packages are read in
    parallel. Payloads are returned as transmitted. A revisit record has an empty payload, and its
    ``refers_to`` identifies the original record.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for path, package_rows in groupby(positions, itemgetter(0)):
            with _open_archive(path) as file:
                for range_group in _coalesce_ranges(
                    (row[1:] for row in package_rows), split_bytes
                ):
                    yield pa.RecordBatch.from_pylist(
                        _fetch_records(path, file, range_group), _RECORD_SCHEMA
                    )

    split_id = F.floor(F.col("offset") / split_bytes)
    return (
        index_df.select("package", "offset", "length")
        .repartition(get_shuffle_partitions(index_df), "package", split_id)
        .sortWithinPartitions("package", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )


def resolve_revisits(
    records_df: DataFrame, summary: Column, *columns: str
) -> DataFrame:
    """Return each record's ``columns``, plus the original record's ``summary`` as ``response``.

    Non-revisit records get their own summary, and revisits whose original is missing get null.
    Only summaries are shuffled, so a payload shared by many pages is still read only once.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    summaries_df = records_df.select(
        F.struct(*columns).alias("record"),
        F.xxhash64("package", "offset").alias("position"),
        F.when(is_revisit, F.col("refers_to"))
        .otherwise(F.col("record_id"))
        .alias("response_id"),
        F.when(~is_revisit, summary).alias("summary"),
    )
    # Materialise first, or Spark estimates size from the package list and broadcasts the records.
    materialised_df = materialise_to_parquet(
        summaries_df, new_folder_path(records_df.sparkSession, "records")
    )
    resolved_df = with_group_aggregates(
        materialised_df, "response_id", "position", response=(F.max, "summary")
    )
    return resolved_df.select("record.*", "response")


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    fs, fs_path = FileSystem.from_uri(
        path if path.startswith("/") else to_arrow_uri(path)
    )
    with fs.open_input_file(fs_path) as file:
        try:
            yield file
        except (ValueError, KeyError) as error:
            raise DamagedArchive(f"{path}: {error}") from error


def _locate_records(path: str, file: pa.NativeFile) -> Iterator[dict]:
    members = zips.list_members(file)
    indexes = [
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    warc_members = {}
    for member in members:
        if member.name.removesuffix(".gz").endswith(".warc"):
            if member.method != zips.STORED or not indexes:
                raise DamagedArchive(
                    f"{member.name} must be stored uncompressed and be indexed"
                )
            warc_members[posixpath.basename(member.name)] = (
                zips.data_offset(file, member),
                member,
            )

    for index in indexes:
        chunks = zips.stream_member(file, index)
        for entry in parse_index_entries(
            gunzip(chunks) if index.name.endswith(".gz") else chunks
        ):
            start, member = warc_members[posixpath.basename(entry["filename"])]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset <= offset + length <= member.stored_bytes:
                raise DamagedArchive(f"{index.name} points outside {member.name}")
            yield entry | {"package": path, "offset": start + offset, "length": length}


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_span: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges so that nearby ones can be fetched in one read."""
    range_group = []
    for offset, length in ranges:
        if range_group and (
            offset - sum(range_group[-1]) > _MAX_GAP_BYTES
            or offset - range_group[0][0] > max_span
        ):
            yield range_group
            range_group = []
        range_group.append((offset, length))
    yield range_group


def _fetch_records(
    path: str, file: pa.NativeFile, ranges: list[tuple[int, int]]
) -> list[dict]:
    start = ranges[0][0]
    buffer = zips.read_range(file, start, max(map(sum, ranges)) - start)
    records = []
    for offset, length in ranges:
        fields, headers, payload = parse_record(
            buffer[offset - start : offset - start + length]
        )
        record = {
            "package": path,
            "offset": offset,
            "http_headers": headers,
            "payload": payload,
        }
        records.append(
            record | {name: fields.get(field) for name, field in _WARC_FIELDS.items()}
        )
    return records
