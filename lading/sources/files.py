"""File utilities that use the same file system Spark resolves for a path."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PARALLEL_MOVES = 16

# Matches qualified paths on the local file system.
_LOCAL_URI_PATTERN = re.compile("file:/[^/]")


def timestamp_file_name() -> str:
    """Return the current UTC timestamp as a file name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def to_arrow_uri(path: str) -> str:
    """Convert a qualified path to an Arrow file system URI for use on executors."""
    return quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@")


class Files:
    """Hadoop FileSystem wrapper for listings, moves and small control files, never table data."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_type = self._hadoop.Path
        self._gateway = spark.sparkContext._gateway
        self._config = spark._jsparkSession.sessionState().newHadoopConf()

    def qualify(self, path: str) -> str:
        """Return the absolute form of ``path``, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names directly in ``folder``, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
        return sorted(map(posixpath.basename, self._as_texts(paths)))

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` for a folder."""
        fs, hadoop_path = self._resolve(path)
        status = fs.getFileStatus(hadoop_path)
        return status.getLen() if status.isFile() else None

    def sizes(self, folder: str, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file directly in ``folder`` that matches the glob."""
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatus(hadoop_path, self._hadoop.GlobFilter(pattern))
        return {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        with self.own_path(f"{posixpath.dirname(path)}/_pending-") as temp_path:
            fs, hadoop_path = self._resolve(temp_path)
            with closing(fs.create(hadoop_path, False)) as stream:
                stream.write(text.encode())
            self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder into an existing folder, failing if ``target`` already exists."""
        if _try_local_rename(source, target):
            return
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        basenames = posixpath.basename(source) + posixpath.basename(target)
        if ":" in basenames and fs.getScheme() == "file":
            # Hadoop can't build a checksum path for a name with a colon, so there is none to move.
            fs = fs.getRawFileSystem()
        if not fs.rename(self._path_type(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def move_all(self, source: str, target: str, renames: Mapping[str, str]) -> None:
        """Move entries between folders in parallel. ``renames`` maps old names to new names."""
        if renames:
            self.make_folder(target)
        source, target = self.qualify(source), self.qualify(target)
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            futures = [
                pool.submit(self.move, f"{source}/{old}", f"{target}/{new}")
                for old, new in renames.items()
            ]
        for future in futures:
            future.result()

    @contextmanager
    def own_path(self, prefix: str, keep: bool = False) -> Iterator[str]:
        """Yield a temporary path (``prefix`` plus a random suffix) and delete it on exit.

        With ``keep``, the path is deleted only if the block fails. No other path is ever deleted.
        """
        path = prefix + uuid.uuid4().hex
        fs, hadoop_path = self._resolve(path)
        succeeded = False
        try:
            yield path
            succeeded = True
        finally:
            if not (keep and succeeded):
                fs.delete(hadoop_path, True)

    def _as_texts(self, paths: JavaObject) -> list[str]:
        """Convert a Java path array to strings in bulk to avoid a slow JVM call per path."""
        jvm, count = self._gateway.jvm, len(paths)
        objects = self._gateway.new_array(jvm.Object, count)
        jvm.System.arraycopy(paths, 0, objects, 0, count)
        joined = jvm.org.apache.commons.lang3.StringUtils.joinWith("\0", objects)
        return joined.split("\0") if count else []

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._config), hadoop_path


def _try_local_rename(source: str, target: str) -> bool:
    """Try to move a local path with ``os.rename``, which is much faster than a JVM call.

    Return ``False`` to fall back to Hadoop for other file systems, existing targets, Hadoop
    checksum files and cross-device moves.
    """
    if not (_LOCAL_URI_PATTERN.match(source) and _LOCAL_URI_PATTERN.match(target)):
        return False
    source, target = source.removeprefix("file:"), target.removeprefix("file:")
    checksum_paths = [
        f"{folder}/.{name}.crc"
        for folder, name in map(posixpath.split, (source, target))
    ]
    if any(map(os.path.lexists, (target, *checksum_paths))):
        return False
    try:
        os.rename(source, target)
    except (OSError, UnicodeError):
        return False
    return True
