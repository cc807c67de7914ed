"""The main job: load a drop folder of CSV exports into a validated warehouse."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from lading.concurrency import run_concurrently
from lading.jobs.build import publish_star
from lading.operators.frames import labels, sum_columns
from lading.operators.keys import KeyViolationError
from lading.plans.cleaning import UNREADABLE_DATES, stage_lines
from lading.plans.file_counts import REFUSED, count_lines_per_file
from lading.plans.star import StarSchema
from lading.schema import PII_COLUMNS, ROW_SEQ, SOURCE_FILE
from lading.settings import Folders, Settings, load_settings
from lading.sources.landing import DropFolder
from lading.sources.quarantine import QuarantineFolder
from lading.sources.records import add_row_seq, read_records
from lading.sources.run_log import record_files, record_run
from lading.sources.store import TableStore
from lading.workspace import checkpoint, scratch_folder, materialise_to_parquet

log = logging.getLogger(__name__)

IDLE, PUBLISHED = "idle", "published"

# Files pending archival. Committed with the warehouse tables and cleared once they are archived.
_UNARCHIVED = "unarchived_files"


@dataclass(frozen=True)
class LoadReport:
    """Status and metrics of a load. Malformed lines have the wrong field count and are skipped."""

    status: str
    files: int = 0
    malformed_lines: int = 0
    rows_read: int = 0
    rows_quarantined: int = 0
    unreadable_dates: int = 0
    rows_written: Mapping[str, int] = field(default_factory=dict)
    problem: str | None = None


def run_load(spark: SparkSession, settings_path: str) -> LoadReport:
    """Rebuild the warehouse's star schema from all files in the drop folder, then archive them.

    Quarantined lines are always written, so they can be inspected even if the load is rejected for
    a key violation. A load is also rejected if all its lines are malformed. A rejected or empty
    load leaves the existing tables and source files in place. Every run that finds files is
    recorded in the run log with per-file counts.
    """
    settings = load_settings(spark, settings_path)
    warehouse = TableStore(spark, settings.folders.warehouse)
    _archive_loaded_files(warehouse, settings.folders)
    drop_folder = DropFolder(spark, settings.folders.landing)
    if not drop_folder.stored_names:
        log.info("Nothing to load in %s", drop_folder.folder)
        return LoadReport(IDLE)
    report = _load(drop_folder, warehouse, settings)
    record_run(spark, settings.folders.run_log, report)
    _archive_loaded_files(warehouse, settings.folders)
    return report


def _load(
    drop_folder: DropFolder, warehouse: TableStore, settings: Settings
) -> LoadReport:
    spark = warehouse.spark
    rules = settings.cleaning
    place_names = settings.place_names(spark)
    records_df = read_records(drop_folder.lines, settings.source, with_other_lines=True)
    projected_df = records_df.drop(*PII_COLUMNS, *rules.drop_columns)
    with scratch_folder(spark) as temp_dir:
        # Materialise so the CSV is parsed once and each table reads only the columns it needs.
        parsed_df = materialise_to_parquet(
            projected_df.withColumnRenamed("file_name", SOURCE_FILE), temp_dir
        )
        lines_df = parsed_df.dropna(subset="record_no").drop("malformed")
        star = StarSchema(add_row_seq(lines_df), place_names, settings)
        (counts_df, report), tables = run_concurrently(
            spark,
            lambda: _summarise_files(
                parsed_df, len(drop_folder.stored_names), settings
            ),
            lambda: star.tables(keep_null_key=True),
        )
        if not report.rows_read:
            return report

        def write_quarantine() -> None:
            rejected_df = checkpoint(star.quarantine().drop(ROW_SEQ))
            quarantine_folder = QuarantineFolder(spark, settings.folders.quarantine)
            quarantine_folder.write(rejected_df, counts_df, "record_no")

        tables[_UNARCHIVED] = labels(spark, name=drop_folder.stored_names)
        try:
            row_counts = publish_star(
                warehouse, tables, settings, alongside=[write_quarantine]
            )
        except KeyViolationError as error:
            return replace(report, status=REFUSED, problem=str(error))
    return replace(report, status=PUBLISHED, rows_written=row_counts)


def _summarise_files(
    parsed_df: DataFrame, file_count: int, settings: Settings
) -> tuple[DataFrame, LoadReport]:
    """Log per-file counts and return them with the report to use if nothing is published."""
    counts_df = checkpoint(
        count_lines_per_file(stage_lines(parsed_df, {}, settings.cleaning), SOURCE_FILE)
    )
    record_files(settings.folders.run_log, counts_df)
    aggregations = sum_columns(
        "malformed_lines", "staged_rows", "quarantined_rows", UNREADABLE_DATES
    )
    malformed, accepted, quarantined, invalid_dates = (
        counts_df.agg(*aggregations).fillna(0).first()
    )
    report = LoadReport(
        IDLE, file_count, malformed, accepted + quarantined, quarantined, invalid_dates
    )
    if malformed and not report.rows_read:
        error_message = "No line has as many fields as its file's header"
        report = replace(report, status=REFUSED, problem=error_message)
    return counts_df, report


def _archive_loaded_files(warehouse: TableStore, folders: Folders) -> None:
    """Archive the last load's source files, resuming if that run was interrupted.

    Otherwise the next run would rebuild the warehouse from only the leftover files.
    """
    snapshot = warehouse.snapshot()
    if _UNARCHIVED not in snapshot:
        return
    file_names = snapshot.read(_UNARCHIVED).toArrow()["name"].to_pylist()
    drop_folder = DropFolder(warehouse.spark, folders.landing)
    drop_folder.archive(f"{folders.archive}/load-{snapshot.version:08d}", file_names)
    with warehouse.transaction() as transaction:
        transaction.clear(_UNARCHIVED)
