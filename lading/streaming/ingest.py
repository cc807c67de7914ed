"""Clean incoming lines and route them to a store's ``clean`` and ``quarantine`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lading.jobs.review import export_staged_quarantine
from lading.operators.frames import labels, union_all
from lading.plans.cleaning import CLEAN, QUARANTINE, destination_table, stage_lines
from lading.plans.file_counts import DELIVERIES, REFUSED, count_lines_per_file
from lading.schema import DELIVERY, SOURCE_FILE
from lading.session import WIDE_ROW_CONFIG, session_defaults
from lading.settings import DEFAULT_RULES, CleaningRules, Folders, Settings
from lading.sources.landing import Inbox, optimise_for_small_files
from lading.sources.place_names import PlaceNames
from lading.sources.records import read_records
from lading.sources.run_log import record_files
from lading.sources.store import TableStore, Transaction
from lading.streaming.runner import commit_batches, run_batches
from lading.workspace import scratch_folder, materialise_to_parquet

# Size of a byte order mark (BOM). Spark reads no lines from a file that contains only a BOM.
_EMPTY_FILE_BYTES = 3


def clean_and_route(
    lines: DataFrame,
    store: TableStore,
    place_names: PlaceNames,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean a stream of raw lines and append each to ``clean`` or ``quarantine``."""

    def route_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.route(batch, destination_table(batch, rules), [CLEAN, QUARANTINE])

    return commit_batches(
        stage_lines(lines, place_names, rules), store, route_batch, interval
    )


def ingest_drop_folder(
    spark: SparkSession, settings: Settings, files_per_batch: int | None = None
) -> DataFrame:
    """Stage the files in the drop folder, plus any left by an interrupted run; return their counts.

    Every incoming file is treated as new, regardless of name or content. Its records are committed
    atomically with its row in ``deliveries``. That row is required to archive the file and also
    prevents it from being staged twice, even if the stream's checkpoint is lost. A file with
    only malformed lines is moved to the ``refused`` folder instead of the archive.
    """
    staging = TableStore(spark, settings.folders.staging)
    inbox = Inbox(spark, settings.folders.landing)
    inbox.take_delivery()
    deliveries = inbox.deliveries()
    place_names = settings.place_names(spark)

    def stage_batch(lines: DataFrame, _: int | None = None) -> None:
        with staging.transaction() as transaction:
            _stage_files(transaction, lines, deliveries, place_names, settings)

    stream = inbox.stream_lines(files_per_batch)
    with optimise_for_small_files(spark), session_defaults(spark, WIDE_ROW_CONFIG):
        run_batches(stream, staging, stage_batch).awaitTermination()
    if DELIVERIES not in staging.snapshot():
        # No lines have arrived yet. Create empty tables so that readers can still query them.
        stage_batch(spark.createDataFrame([], stream.schema))

    counts = _count_inbox_files(inbox, staging, deliveries)
    if deliveries:
        export_staged_quarantine(staging, counts, settings.folders.quarantine)
        record_files(settings.folders.run_log, counts)
        _clear_inbox(inbox, counts, settings.folders)
    return counts


def _stage_files(
    transaction: Transaction,
    lines: DataFrame,
    deliveries: list[str],
    place_names: PlaceNames,
    settings: Settings,
) -> None:
    path_parts = F.split("file_name", "/")
    records = read_records(lines, settings.source, with_other_lines=True)
    tagged = records.select(
        path_parts[1].alias(SOURCE_FILE), path_parts[0].alias(DELIVERY), "*"
    )
    cleaned = stage_lines(tagged.drop("file_name"), place_names, settings.cleaning)
    with scratch_folder(lines.sparkSession) as folder:
        df = materialise_to_parquet(cleaned, folder)
        staged = transaction.read_or_empty(DELIVERIES, df).filter(
            F.col(DELIVERY).isin(deliveries)
        )
        if not staged.isEmpty():
            df = df.join(staged, [SOURCE_FILE, DELIVERY], "left_anti")
        parsed = df.dropna(subset="record_no").drop("malformed")
        transaction.route(
            parsed, destination_table(parsed, settings.cleaning), [CLEAN, QUARANTINE]
        )
        transaction.append(
            {DELIVERIES: count_lines_per_file(df, DELIVERY, SOURCE_FILE)}
        )


def _count_inbox_files(
    inbox: Inbox, staging: TableStore, deliveries: list[str]
) -> DataFrame:
    """Return counts for every inbox file, first recording the empty files that the stream skips."""

    def read_counts() -> DataFrame:
        return staging.read(DELIVERIES).filter(F.col(DELIVERY).isin(deliveries))

    staged, sizes = read_counts().select(DELIVERY, SOURCE_FILE).collect(), {}
    for delivery in deliveries:
        seen = {name for file_delivery, name in staged if file_delivery == delivery}
        sizes |= {
            (delivery, name): size for name, size in inbox.sizes(delivery, seen).items()
        }
    unstaged = sorted(sizes)
    if unread := [file for file in unstaged if sizes[file] > _EMPTY_FILE_BYTES]:
        raise RuntimeError(
            f"{len(unread)} files weren't read, such as {'/'.join(unread[0])}"
        )
    if unstaged:
        file_keys = labels(
            staging.spark, **dict(zip((DELIVERY, SOURCE_FILE), zip(*unstaged)))
        )
        empty_df = staging.read(CLEAN).limit(0).withColumn("malformed", F.lit(False))
        zero_counts = count_lines_per_file(
            union_all([file_keys, empty_df]), DELIVERY, SOURCE_FILE
        )
        with staging.transaction() as transaction:
            transaction.append({DELIVERIES: zero_counts})
    return read_counts()


def _clear_inbox(inbox: Inbox, counts: DataFrame, folders: Folders) -> None:
    refused = (
        counts.filter(F.col("status") == REFUSED)
        .select(DELIVERY, SOURCE_FILE)
        .collect()
    )
    for delivery in inbox.deliveries():
        refused_names = {
            name for file_delivery, name in refused if file_delivery == delivery
        }
        inbox.set_aside(delivery, refused_names, folders.refused)
        inbox.archive(delivery, folders.archive)
