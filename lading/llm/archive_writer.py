"""Write pages as ZIP-packaged web archives (WACZ), deduplicating their payloads."""

import hashlib
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.llm.archive_reader import MANIFEST, list_packages
from lading.llm.key_filter import build_duplicate_key_filter
from lading.llm.warc_records import format_index_line, write_record
from lading.operators.frames import union_all
from lading.operators.joins import with_group_aggregates
from lading.sources.files import Files, to_arrow_uri

MAX_PACKAGE_BYTES = 2**30
MAX_PACKAGE_RECORDS = 100_000

_ARCHIVE_NAME = "data.warc.gz"
_ARCHIVE = f"archive/{_ARCHIVE_NAME}"
_INDEX = "indexes/index.cdxj"
_ROW_BATCH_SIZE = 256

# The base32hex alphabet that Spark's conv() emits, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's base32-encoded SHA-1 digest, as used in web archives."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), _BASE32HEX_ALPHABET, _BASE32_ALPHABET)


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    package_records: int = MAX_PACKAGE_RECORDS,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the package list.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id (then url) becomes the
    response record and the others become revisit records. Null ids sort first, a null url is
    written as ``about:blank``, and duplicate rows produce duplicate records. Other columns are
    ignored.

    ``output_dir`` must be on storage shared by all executors. Each task attempt writes to unique
    file names, and only packages in the manifest, which Spark commits last, belong to the result.
    """
    spark = pages_df.sparkSession
    files = Files(spark)
    output_dir = files.qualify(output_dir)
    files.make_folder(output_dir)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            count = _write_package(
                f"{output_dir}/{name}", chain([first], rows), date, package_records
            )
            yield pa.record_batch({"name": [name], "records": [count]})

    records_df = _mark_revisits(pages_df, min_revisit_bytes)
    records_df.mapInArrow(write_partition, "name string, records long").write.parquet(
        f"{output_dir}/{MANIFEST}"
    )
    return list_packages(spark, output_dir)


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page that each page revisits, if any. Unique pages aren't shuffled."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages_df.select(
        F.struct("page_id", "url").alias("page"),
        payload.alias("payload"),
        F.octet_length(payload).alias("bytes"),
        F.xxhash64(payload).alias("hash"),
        payload_digest(payload).alias("digest"),
    )
    flagged_df = build_duplicate_key_filter(hashed_df, "hash").mark(
        hashed_df, "repeats"
    )
    is_candidate = F.col("repeats") & (F.col("bytes") >= min_revisit_bytes)
    candidates_df = with_group_aggregates(
        flagged_df.filter(is_candidate), "digest", "page", latest=(F.max, "page")
    )
    original = F.nullif("latest", "page")
    return union_all([flagged_df.filter(~is_candidate), candidates_df]).select(
        *["page.*", "digest", "bytes"],
        original.alias("original"),
        F.when(original.isNull(), F.col("payload")).alias("payload"),
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _write_package(
    path: str, pages: Iterator[dict], date: str, max_records: int
) -> int:
    """Write pages until the package is full or the input is exhausted; return the record count."""
    filesystem, fs_path = FileSystem.from_uri(to_arrow_uri(path))
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with (
        filesystem.open_output_stream(fs_path, buffer_size=2**20) as stream,
        zipfile.ZipFile(stream, "w") as package,
    ):
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                record = write_record(page, date)
                index_lines.append(
                    format_index_line(page, date, _ARCHIVE_NAME, size, len(record))
                )
                size += archive.write(record)
                checksum.update(record)
                if size >= MAX_PACKAGE_BYTES or len(index_lines) >= max_records:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED, compresslevel=1)
        resources = [
            _resource_entry(_ARCHIVE, size, checksum.hexdigest()),
            _resource_entry(_INDEX, len(index), hashlib.sha256(index).hexdigest()),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _resource_entry(path: str, size: int, sha256: str) -> dict:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "bytes": size, "hash": f"sha256:{sha256}"}
