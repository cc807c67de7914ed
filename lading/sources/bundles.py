"""Restore a drop folder from a table that stores one file per row."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.sources.files import Files, to_arrow_uri
from lading.sources.landing import ESCAPE_PREFIX


def unpack_files(bundle_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its ``file_name`` under ``folder``, on the executors.

    Each file is written to a temporary path and renamed when complete, so task retries and
    streaming readers are safe. File names are escaped to prevent path traversal.
    """
    files = Files(bundle_df.sparkSession)
    files.make_folder(folder)
    uri = to_arrow_uri(files.qualify(folder))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                target = f"{root}/{name}"
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                if "/" in name:
                    fs.create_dir(target.rsplit("/", 1)[0])
                fs.move(temp_path, target)
            yield batch.select(["path"])

    path = F.array_join(
        F.transform(F.split("file_name", "/", -1), _escape_file_name), "/"
    )
    written_df = bundle_df.select(path.alias("path"), "content").mapInArrow(
        write_files, "path string"
    )
    written_df.write.format("noop").mode("append").save()


def _escape_file_name(name: Column) -> Column:
    """Escape a path segment if it is an invalid file name or starts with the escape prefix."""
    needs_escaping = name.rlike(r"\A\.{0,2}\z|\p{Cntrl}") | name.startswith(
        ESCAPE_PREFIX
    )
    return F.when(
        needs_escaping, F.concat(F.lit(ESCAPE_PREFIX), F.url_encode(name))
    ).otherwise(name)
