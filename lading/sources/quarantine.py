"""Store rejected lines as CSV for manual review, at a fixed path for each source file::

<folder>/current/file=<source file>/part-....csv
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lading.operators.frames import labels, get_shuffle_partitions
from lading.schema import PII_COLUMNS, SOURCE_FILE
from lading.sources.files import Files, timestamp_file_name
from lading.sources.formats import CSV


class QuarantineFolder:
    """Holds each source file's rejected lines from the latest run that processed it.

    Reprocessing a file overwrites only its own partition, even if it now has no rejected lines.
    If a run is interrupted while swapping partition folders, rerun it to recover.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = Files(spark)
        self._folder = self._files.qualify(folder)
        self.current = f"{self._folder}/current"

    def write(
        self, rejected: DataFrame, source_files: DataFrame, *sort_columns: str
    ) -> None:
        """Overwrite the ``source_files`` partitions with ``rejected`` in ``sort_columns`` order."""
        rejected = rejected.drop(*PII_COLUMNS)
        files = self._files
        run_id = timestamp_file_name()
        # Range partitioning keeps a file's lines together but splits very large files across tasks.
        lines = (
            rejected.withColumn("file", _folder_name())
            .repartitionByRange(get_shuffle_partitions(rejected), "file", *sort_columns)
            .sortWithinPartitions("file", *sort_columns)
        )
        with files.own_path(f"{self._folder}/pending-") as pending:
            CSV.write({"lines": lines}, pending, by="file")
            files.create_text(
                f"{self._folder}/columns/{run_id}.json", rejected.schema.json()
            )
            if not files.exists(self.current):
                files.move(f"{pending}/lines", self.current)
                return
            stale_partitions = {name: name for name in self._folders_of(source_files)}
            files.move_all(
                self.current, f"{self._folder}/superseded/{run_id}", stale_partitions
            )
            written = [
                name
                for name in files.names(f"{pending}/lines")
                if name.startswith("file=")
            ]
            files.move_all(
                f"{pending}/lines", self.current, {name: name for name in written}
            )

    def read(self) -> DataFrame:
        """Return the lines awaiting review, with each line's location in ``csv_path``."""
        latest = max(
            n
            for n in self._files.names(f"{self._folder}/columns")
            if n.endswith(".json")
        )
        schema_json = json.loads(
            self._files.read_text(f"{self._folder}/columns/{latest}")
        )
        lines = CSV.read(self._spark, [self.current], StructType.fromJson(schema_json))
        return lines.withColumn("csv_path", F.col("_metadata.file_path"))

    def unused_folders(self) -> list[str]:
        """List the folders superseded by later runs, which a retention policy can expire."""
        superseded = f"{self._folder}/superseded"
        return [f"{superseded}/{run_id}" for run_id in self._files.names(superseded)]

    def _folders_of(self, source_files: DataFrame) -> list[str]:
        existing = labels(self._spark, name=self._files.names(self.current))
        file_names = source_files.select(SOURCE_FILE).distinct()
        partitions = file_names.select(
            F.concat(F.lit("file="), _folder_name()).alias("name")
        )
        return [
            row.name for row in existing.join(partitions, "name", "left_semi").collect()
        ]


def _folder_name() -> Column:
    """Return the file name if it is safe on all file systems, else a sanitised name plus a hash."""
    name = F.coalesce(SOURCE_FILE, F.lit(""))
    sanitised = F.left(F.regexp_replace(name, r"[^\w. -]", "_"), F.lit(200))
    is_safe = (name == sanitised) & (name != "")
    return F.when(is_safe, name).otherwise(F.concat_ws("-", sanitised, F.sha1(name)))
