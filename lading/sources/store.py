"""A file-based table store with atomic multi-table commits.

Spark's writers are atomic for one path at best, and overwriting a path deletes the old rows
before the new ones exist. Each run therefore writes to a new folder and then adds one small commit
file, which lists the folders that make up each table::

    <store>/data/00000002-5f1c.../dim_product/part-....parquet
    <store>/commits/00000002.json

Readers use the latest commit. Committed files are never modified or deleted, and uncommitted
writes are never visible. A store supports one writer at a time.
"""

import json
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lading.operators.dedup import first_per_key
from lading.operators.joins import filter_by_keys
from lading.sources.files import Files
from lading.sources.formats import PARQUET, FileFormat

_VERSION = "_version"


class Snapshot:
    """The tables of a store as of one commit. Version 0 is the empty store."""

    def __init__(self, store: "TableStore", version: int):
        self._store, self.version = store, version
        commit = {"last_batch": -1, "tables": {}}
        if self.version:
            commit = json.loads(store.files.read_text(store.commit_path(version)))
        # The streaming query that writes to this store, if any, and its last committed batch ID.
        self.stream_id: str | None = commit.get("stream_id")
        self.last_batch: int = commit["last_batch"]
        self._tables: dict[str, dict] = commit["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def paths(self, table: str) -> list[str]:
        """List the data folders of ``table``. For upserted tables, they include superseded rows."""
        if table not in self:
            raise KeyError(f"{self._store.folder} holds no table {table!r}")
        parts = self._tables[table]["parts"].values()
        return [f"{self._store.folder}/data/{path}" for path in parts]

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows of ``table``, optionally filtered to the keys in ``matching``.

        ``matching`` must only contain columns that an upsert never changes.
        """
        paths = self.paths(table)
        schema = StructType.fromJson(self._tables[table]["schema"])
        df = self._store.file_format.read(self._store.spark, paths, schema)
        if matching is not None:
            df = filter_by_keys(df, matching)
        if self.key_of(table) and len(paths) > 1:
            df = first_per_key(df, self.key_of(table), F.desc(_VERSION))
        return df.drop(_VERSION)

    def key_of(self, table: str) -> str | None:
        """Return the upsert key of ``table``, or None if it has none."""
        return self._tables[table].get("key")

    def tables(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in self}

    def read_or_empty(
        self, table: str, like: DataFrame, matching: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but a missing table is read as empty, with the schema of ``like``."""
        return self.read(table, matching) if table in self else like.limit(0)


class Transaction(Snapshot):
    """The next version of a store. Its writes are visible only to itself until it commits."""

    def __init__(self, store: "TableStore", version: int, folder: str):
        super().__init__(store, version - 1)
        self.version, self.folder = version, folder
        self._name = posixpath.basename(folder)

    def clear(self, *tables: str) -> None:
        """Drop ``tables`` from this version without deleting their data files."""
        for table in tables:
            self._tables.pop(table, None)

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to each of the given tables."""
        self._store.file_format.write(tables, self.folder)
        for table, df in tables.items():
            self._add_part(table, df, table)

    def upsert(self, table: str, df: DataFrame, key: str) -> None:
        """Upsert ``df``, which must be unique on ``key``, without rewriting existing rows.

        Readers select the latest row per key until :meth:`TableStore.compact` drops the older ones.
        """
        versioned = df.withColumn(_VERSION, F.lit(self.version)).sortWithinPartitions(
            key
        )
        self._store.file_format.write({table: versioned}, self.folder)
        self._add_part(table, versioned, table, key)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables."""
        self.clear(*tables)
        self.append(tables)

    def route(self, df: DataFrame, destination: Column, tables: Sequence[str]) -> None:
        """Append each row to its ``destination``, one of ``tables``, in a single pass."""
        name = "-".join(tables)
        routed = df.withColumn("part", destination)
        self._store.file_format.write({name: routed}, self.folder, by="part")
        folders = self._store.files.names(f"{self.folder}/{name}")
        written = {
            folder.removeprefix("part=")
            for folder in folders
            if folder.startswith("part=")
        }
        if unknown := written - set(tables):
            raise ValueError(
                f"Rows are bound for {sorted(unknown)}, not for one of {tables}"
            )
        for table in tables:
            self._add_part(
                table, df, f"{name}/part={table}" if table in written else None
            )

    def commit(self) -> None:
        stream_progress = {"stream_id": self.stream_id, "last_batch": self.last_batch}
        commit_json = json.dumps({**stream_progress, "tables": self._tables})
        self._store.files.create_text(
            self._store.commit_path(self.version), commit_json
        )

    def _add_part(
        self, table: str, df: DataFrame, path: str | None, key: str | None = None
    ) -> None:
        default_entry = {"schema": df.schema.jsonValue(), "key": key, "parts": {}}
        entry = self._tables.setdefault(table, default_entry)
        if self.key_of(table) != key:
            raise ValueError(
                f"{table!r} can be appended to or upserted by one key, but not both"
            )
        stored = {
            (f.name, f.dataType.simpleString())
            for f in StructType.fromJson(entry["schema"])
        }
        if schema_diff := stored ^ set(df.dtypes):
            raise ValueError(
                f"New and stored rows of {table!r} differ in {sorted(schema_diff)}"
            )
        if path:
            entry["parts"][self._name] = f"{self._name}/{path}"


class TableStore:
    """A collection of named tables under one root folder."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.files = Files(spark)
        self.folder = self.files.qualify(folder)
        self.file_format = file_format
        self._seen_version = 0

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, for consistent reads across tables."""
        return Snapshot(self, self._newest_version())

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        return self.snapshot().read(table, matching)

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the entire contents of the store with ``tables``."""
        with self.transaction() as transaction:
            transaction.clear(*transaction)
            transaction.append(tables)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes unless it raises. Each table can be written only once."""
        version = self._newest_version() + 1
        with self.files.own_path(
            f"{self.folder}/data/{version:08d}-", keep=True
        ) as folder:
            transaction = Transaction(self, version, folder)
            yield transaction
        # Keep the data even if this raises, because the commit may still have succeeded.
        transaction.commit()

    def compact(self, table: str) -> None:
        """Rewrite the current rows of a fragmented table into a few well-sized files."""
        with self.transaction() as transaction:
            df = transaction.read(table)
            key = transaction.key_of(table)
            transaction.clear(table)
            if key:
                transaction.upsert(table, df.repartitionByRange(key), key)
            else:
                transaction.append({table: df.hint("rebalance")})

    def unused_folders(self) -> list[str]:
        """List data folders no current table references, which a retention policy can expire."""
        snapshot = self.snapshot()
        root = f"{self.folder}/data/"
        paths = [path for table in snapshot for path in snapshot.paths(table)]
        referenced = {path.removeprefix(root).split("/")[0] for path in paths}
        candidates = [
            n
            for n in self.files.names(root)
            if int(n.split("-")[0]) <= snapshot.version
        ]
        return [root + name for name in candidates if name not in referenced]

    def commit_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. List commits only on first use or if the cached one expired."""
        if not self.files.exists(self.commit_path(self._seen_version)):
            names = self.files.names(f"{self.folder}/commits")
            versions = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._seen_version = max(versions, default=0)
        while self.files.exists(self.commit_path(self._seen_version + 1)):
            self._seen_version += 1
        return self._seen_version
