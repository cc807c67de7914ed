"""Materialise intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from lading.session import CONCURRENT_WRITER_CONFIG, session_defaults
from lading.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups keep read parallelism high even when only a few tasks wrote the data.
SCRATCH_OPTIONS = {"parquet.block.size": str(4 * 2**20)}


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a session that runs on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, fully qualified path under the shared folder."""
    return Files(spark).qualify(
        f"{shared_folder(spark)}/lading-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best when readers need every column."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_to_parquet(
    df: DataFrame, folder: str, by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new path under ``folder`` and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. Set
    ``by`` to a low-cardinality column to partition the output and enable partition pruning.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    with session_defaults(df.sparkSession, CONCURRENT_WRITER_CONFIG if by else {}):
        df.write.options(**SCRATCH_OPTIONS).parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialise a result that is expected to be small, without requiring a scratch folder.

    With accurate size statistics, Spark plans a broadcast join up front if the result is small
    enough. Adaptive query execution would only switch after starting to shuffle the large side.
    """
    return materialise_to_parquet(
        df, f"{shared_folder(df.sparkSession)}/lading-small-tables"
    )


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a scratch folder for :func:`materialise_to_parquet`, deleted on context exit."""
    return Files(spark).own_path(f"{shared_folder(spark)}/lading-scratch-")


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="lading-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
