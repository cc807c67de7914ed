"""Read and archive the Latin-1 CSV exports that arrive in the drop folder.

Only ``.csv`` files directly in the folder are ingested. Files are read as one row per line, with
columns ``file_name``, ``size_bytes``, ``block`` (the start offset of the file split that one task
reads) and ``text``.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import AbstractContextManager
from functools import cached_property
from urllib.parse import quote, unquote, unquote_plus

import pyarrow as pa
from pyarrow.fs import copy_files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.functions.csv_fields import count_fields
from lading.operators.frames import labels, union_all
from lading.session import session_defaults
from lading.sources.files import Files, to_arrow_uri, timestamp_file_name
from lading.workspace import new_folder_path

# Marks an escaped file name. The rest of the name is the percent-encoded original.
ESCAPE_PREFIX = "~escaped~"

# Spark skips files whose names start with "_" or ".", and can't open names containing a colon.
_AWKWARD = r"\A[_.]|:"
_AWKWARD_GLOB = "{_*,.*,*:*}"

# Recursive lookup disables partition discovery for subfolders named like ``year=2023``.
_TEXT_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
}

# By default, a file stream skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def optimise_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark so the task count scales with input size, not file count.

    By default, Spark starts a listing task per file in a micro-batch and adds a 4 MB open cost per
    file when packing partitions. The extra tasks would in turn write many small files.
    """
    listing_tasks = max(spark.sparkContext.defaultParallelism, 16)
    config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": str(64 * 2**10),
    }
    return session_defaults(spark, config)


class DropFolder:
    """A snapshot of a drop folder's file listing, taken at construction time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = Files(spark)
        self.folder = self._files.qualify(folder)
        # Path depth (number of slashes) of a file directly in the folder.
        self._slashes = self.folder.rstrip("/").count("/") + 1
        self._text = spark.read.options(**_TEXT_OPTIONS).text(self.folder)
        unsupported_files = self._files.sizes(self.folder, _AWKWARD_GLOB)
        self._awkward_names = [
            name for name in unsupported_files if name.endswith(".csv")
        ]

    @cached_property
    def stored_names(self) -> list[str]:
        """Stored names of the input files, from the same listings that ``lines`` uses."""
        paths = (path.replace(":///", ":/") for path in self._text.inputFiles())
        top_level_paths = (path for path in paths if path.count("/") == self._slashes)
        return sorted(
            {
                *(unquote(path.rsplit("/", 1)[1]) for path in top_level_paths),
                *self._awkward_names,
            }
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of all input files. Files with names Spark doesn't support are read from a copy."""
        path = F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/"))
        depth = F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/")))
        # Filtering on the path prunes other files before they are opened.
        lines_df = _decode_lines(
            self._text.filter((depth == self._slashes) & ~_name().rlike(_AWKWARD))
        )
        return (
            lines_df.union(_decode_lines(self._read_copies()))
            if self._awkward_names
            else lines_df
        )

    def inventory(self) -> DataFrame:
        """Return each file's size, header column count and number of non-empty data lines."""
        lines_df = self.lines.withColumns(
            {
                "position": F.monotonically_increasing_id(),
                "width": count_fields(F.col("text")),
            }
        )
        non_empty_pos = F.when(F.col("width") > 0, F.col("position"))
        block_stats_df = lines_df.groupBy("file_name", "size_bytes", "block").agg(
            F.min_by("width", non_empty_pos).alias("width"),
            F.count(non_empty_pos).alias("lines"),
        )
        # Spark returns no rows for an empty file, so take file names from the listing.
        file_names_df = labels(self._spark, name=self.stored_names).select(
            _unescape_name_column(F.col("name")).alias("file_name")
        )
        header_width = F.min_by("width", F.when(F.col("lines") > 0, F.col("block")))
        return (
            union_all([block_stats_df, file_names_df])
            .groupBy("file_name")
            .agg(
                F.zeroifnull(F.max("size_bytes")).alias("size_bytes"),
                F.zeroifnull(header_width).cast("bigint").alias("column_count"),
                F.greatest(F.sum("lines") - 1, F.lit(0)).alias("record_count"),
            )
        )

    def archive(self, archive_folder: str, names: Iterable[str]) -> None:
        """Move the named files to ``archive_folder``, skipping any that aren't in the listing."""
        existing_names = set(names) & set(self.stored_names)
        self._files.move_all(
            self.folder, archive_folder, {name: name for name in existing_names}
        )

    def _read_copies(self) -> DataFrame:
        """Read files with unsupported names after executors copy them to the shared folder.

        The copies have escaped names so that Spark can read them.
        """
        source = self.folder
        target = new_folder_path(self._spark, "renamed-files")
        self._files.make_folder(target)

        def copy_with_escaped_names(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name in batch["name"].to_pylist():
                    copy_files(
                        to_arrow_uri(f"{source}/{name}"),
                        to_arrow_uri(f"{target}/{_escape_name(name)}"),
                    )
                yield batch

        names_df = labels(self._spark, name=self._awkward_names)
        names_df.mapInArrow(copy_with_escaped_names, names_df.schema).write.format(
            "noop"
        ).mode("append").save()
        return self._spark.read.options(**_TEXT_OPTIONS).text(target)


class Inbox:
    """Files claimed from a drop folder but not yet archived, in one subfolder per *delivery*.

    A file stream tracks files by path. Moving files here gives each arrival a unique path and
    lets the sender reuse the file name immediately.
    """

    def __init__(self, spark: SparkSession, drop_folder: str):
        self._spark = spark
        self._files = Files(spark)
        self._drop_folder = self._files.qualify(drop_folder)
        self._folder = f"{self._drop_folder}/ingesting"
        self._files.make_folder(self._folder)

    def take_delivery(self) -> None:
        """Move the drop folder's current files into the inbox as a single delivery."""
        names = DropFolder(self._spark, self._drop_folder).stored_names
        target = f"{self._folder}/{timestamp_file_name()}"
        self._files.move_all(
            self._drop_folder, target, {name: _escape_name(name) for name in names}
        )

    def deliveries(self) -> list[str]:
        return self._files.names(self._folder)

    def sizes(self, delivery: str, exclude: Collection[str] = ()) -> dict[str, int]:
        """Return a delivery's file sizes in bytes by original name, except those in ``exclude``."""
        folder = f"{self._folder}/{delivery}"
        stored_names = [
            name for name in self._files.names(folder) if name.endswith(".csv")
        ]
        included_names = [
            name for name in stored_names if _unescape_name(name) not in exclude
        ]
        sizes = {
            _unescape_name(name): self._files.size(f"{folder}/{name}")
            for name in included_names
        }
        return {name: size for name, size in sizes.items() if size is not None}

    def stream_lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the lines of every file, with ``file_name`` set to ``<delivery>/<name>``."""
        reader = self._spark.readStream.options(
            **_TEXT_OPTIONS, maxFileAge=_MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        delivery = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
        return _decode_lines(reader.text(self._folder), delivery)

    def set_aside(self, delivery: str, names: Collection[str], folder: str) -> None:
        """Move the named files from a delivery to ``<folder>/<delivery>``."""
        source = f"{self._folder}/{delivery}"
        stored_names = self._files.names(source) if names else []
        renames = {
            name: _original_name(name)
            for name in stored_names
            if _unescape_name(name) in names
        }
        self._files.move_all(source, f"{folder}/{delivery}", renames)

    def archive(self, delivery: str, folder: str) -> None:
        """Move a whole delivery to ``<folder>/<delivery>`` and restore its original file names."""
        self._files.move_all(self._folder, folder, {delivery: delivery})
        target = f"{folder}/{delivery}"
        escaped = self._files.sizes(target, f"{ESCAPE_PREFIX}*")
        self._files.move_all(
            target,
            target,
            {n: _original_name(n) for n in escaped if _original_name(n) != n},
        )


def _decode_lines(text_df: DataFrame, *folders: Column) -> DataFrame:
    # The text reader returns each line's raw bytes without validating them as UTF-8.
    raw = F.col("value").cast("binary")
    without_cr = F.substr(raw, F.lit(1), F.length(raw) - 1)
    line = F.when(F.col("value").endswith("\r"), without_cr).otherwise(raw)
    return text_df.select(
        F.concat_ws("/", *folders, _unescape_name_column(_name())).alias("file_name"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_block_start").alias("block"),
        F.decode(line, "ISO-8859-1").alias("text"),
    )


def _name() -> Column:
    """Return a line's stored file name. "+" is literal in a URI path, unlike in form encoding."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)


def _unescape_name_column(stored_name: Column) -> Column:
    decoded = F.try_url_decode(F.substr(stored_name, F.lit(len(ESCAPE_PREFIX) + 1)))
    return F.coalesce(
        F.when(stored_name.startswith(ESCAPE_PREFIX), decoded), stored_name
    )


def _unescape_name(stored_name: str) -> str:
    is_escaped = stored_name.startswith(ESCAPE_PREFIX)
    return (
        unquote_plus(stored_name.removeprefix(ESCAPE_PREFIX))
        if is_escaped
        else stored_name
    )


def _escape_name(name: str) -> str:
    encoded = re.sub("[%+:]", lambda match: quote(match[0]), name)
    return ESCAPE_PREFIX + encoded if re.search(_AWKWARD, name) else name


def _original_name(stored_name: str) -> str:
    return (
        _unescape_name(stored_name)
        if _escape_name(_unescape_name(stored_name)) == stored_name
        else stored_name
    )
