"""The run log: a folder with one JSON line per job run, readable with ``spark.read.json``.

The ``files`` subfolder holds each run's counts per input file.
"""

import json
import logging
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lading.sources.files import Files, timestamp_file_name

log = logging.getLogger(__name__)


def record_run(spark: SparkSession, folder: str, report: Any) -> None:
    """Append the fields of the ``report`` dataclass to the run log, with a finish timestamp."""
    entry = json.dumps({"finished_at": datetime.now(UTC).isoformat(), **asdict(report)})
    log.info("%s", entry)
    Files(spark).create_text(f"{folder}/{timestamp_file_name()}.json", entry + "\n")


def record_files(folder: str, counts: DataFrame) -> None:
    """Write ``counts``, one row per input file, to the run log."""
    path = f"{folder}/files/{timestamp_file_name()}"
    counts.write.json(path)
    log.info("The counts per file are in %s", path)
