"""File formats for table storage."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lading.concurrency import run_concurrently


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, paths: list[str], schema: StructType
    ) -> DataFrame:
        return spark.read.load(
            paths, self.name, schema, recursiveFileLookup=True, **self.options
        )

    def write(
        self, tables: Mapping[str, DataFrame], folder: str, by: str | None = None
    ) -> None:
        """Write each DataFrame to a new subfolder named after its table.

        Writes run concurrently so that small jobs overlap with large ones. ``by`` is an optional
        partition column, whose values are stored in the folder names rather than in the files.
        """

        def write_table(name: str, df: DataFrame) -> None:
            df.write.save(f"{folder}/{name}", self.name, partitionBy=by, **self.options)

        if tables:
            spark = next(iter(tables.values())).sparkSession
            run_concurrently(
                spark, *[partial(write_table, name, df) for name, df in tables.items()]
            )


PARQUET = FileFormat("parquet")

# UTF-8 CSV that round-trips every value, except that empty strings become null.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        # Multi-line CSV files aren't splittable across tasks, so cap their size.
        "maxRecordsPerFile": "500000",
    },
)
