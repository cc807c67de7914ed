"""Replay historical data through a streaming job in waves, bucketed by arrival time."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lading.functions.dates import to_epoch_seconds
from lading.sources.files import Files
from lading.workspace import SCRATCH_OPTIONS, scratch_folder

WAVE = "wave"
DEFAULT_WAVE_COUNT = 3


def assign_waves(df: DataFrame, time_column: str, wave_count: int) -> DataFrame:
    """Add ``wave``, a 0-based equal-width bucket of ``time_column``. Nulls go in the last wave."""
    seconds = to_epoch_seconds(F.col(time_column))
    min_ts, max_ts = df.agg(
        F.zeroifnull(F.min(seconds)), F.zeroifnull(F.max(seconds))
    ).first()
    wave = F.floor((seconds - min_ts) * wave_count / (max_ts - min_ts + 1))
    return df.withColumn(WAVE, F.coalesce(wave, F.lit(wave_count - 1)))


def backfill(
    start_query: Callable[..., StreamingQuery],
    *tables: tuple[DataFrame, str],
    wave_count: int = DEFAULT_WAVE_COUNT,
) -> None:
    """Replay ``tables``, given as (DataFrame, time column) pairs, through a streaming job.

    ``start_query`` takes one stream per table. It is called once per wave, so the job resumes from
    its checkpoint as it would after a restart.
    """
    spark = tables[0][0].sparkSession
    files = Files(spark)
    with scratch_folder(spark) as folder:
        paths = [f"{folder}/{i}" for i in range(len(tables))]
        streams = []
        for path, (df, time_column) in zip(paths, tables):
            writer = assign_waves(df, time_column, wave_count).write.options(
                **SCRATCH_OPTIONS
            )
            writer.parquet(f"{path}/waiting", partitionBy=WAVE)
            files.make_folder(f"{path}/arrived")
            reader = spark.readStream.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            streams.append(reader.parquet(f"{path}/arrived"))
        for wave in range(wave_count):
            for path, (df, _) in zip(paths, tables):
                pending_path, input_path = (
                    f"{path}/waiting/{WAVE}={wave}",
                    f"{path}/arrived/{wave}",
                )
                if files.exists(pending_path):
                    files.move(pending_path, input_path)
                elif wave == 0:
                    # Even with empty input, the job should run once and create its tables.
                    df.limit(0).write.parquet(input_path)
            start_query(*streams).awaitTermination()
