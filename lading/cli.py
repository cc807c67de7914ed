"""Run the warehouse's jobs and queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lading.jobs.build import rebuild_from_staging
from lading.jobs.load import REFUSED, run_load
from lading.jobs.reporting import export_csv, refresh_dashboard
from lading.jobs.review import replay_staged_quarantine
from lading.plans.star import Tables, order_view
from lading.queries.catalog import all_queries
from lading.session import build_session
from lading.settings import Settings, load_settings
from lading.sources.formats import CSV
from lading.sources.landing import DropFolder
from lading.sources.records import find_bad_records, find_header_drift
from lading.sources.store import TableStore
from lading.streaming.ingest import ingest_drop_folder


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is _list:
        return _list()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lading").setLevel(logging.INFO)
    return command(build_session(), **options) or 0


def _inspect(spark: SparkSession, settings_file: str, output: str) -> None:
    """Report the drop folder's files, header drift and bad records as CSV without loading data."""
    settings = load_settings(spark, settings_file)
    drop_folder = DropFolder(spark, settings.folders.landing)
    findings = {
        "files": drop_folder.inventory(),
        "header_drift": find_header_drift(drop_folder.lines, settings.source),
        "bad_records": find_bad_records(drop_folder.lines, settings.source),
    }
    CSV.write(findings, output)


def _load(spark: SparkSession, settings_file: str) -> int:
    """Fully reload the warehouse from the drop folder. Exits with 1 if the load is rejected."""
    return int(run_load(spark, settings_file).status == REFUSED)


def _ingest(spark: SparkSession, settings_file: str) -> int:
    """Ingest the drop folder into the staging tables. Exits with 1 if any file is rejected."""
    counts_df = ingest_drop_folder(spark, load_settings(spark, settings_file))
    return int(not counts_df.filter(counts_df["status"] == REFUSED).isEmpty())


def _replay(spark: SparkSession, settings_file: str, reviews: str) -> None:
    """Release lines corrected by address reviews from the staging quarantine."""
    settings = load_settings(spark, settings_file)
    replay_staged_quarantine(spark, settings, spark.read.parquet(reviews))


def _build(spark: SparkSession, settings_file: str) -> None:
    """Rebuild the warehouse from staging, quarantining lines that violate key constraints."""
    rebuild_from_staging(spark, load_settings(spark, settings_file))


def _export(spark: SparkSession, settings_file: str) -> None:
    """Export the warehouse as CSV."""
    settings = load_settings(spark, settings_file)
    export_csv(
        spark, _read_published_tables(spark, settings), settings.folders.export
    ).show(100)


def _dashboard(spark: SparkSession, settings_file: str) -> None:
    """Refresh the delivery dashboard's tables from the warehouse."""
    settings = load_settings(spark, settings_file)
    dashboard = TableStore(spark, settings.folders.dashboard)
    refresh_dashboard(dashboard, order_view(_read_published_tables(spark, settings)))


def _query(spark: SparkSession, name: str, folder: str, output: str | None) -> None:
    """Run a query over a folder of Parquet tables."""
    result_df = all_queries()[name](spark, folder)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _list() -> int:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")
    return 0


def _read_published_tables(spark: SparkSession, settings: Settings) -> Tables:
    snapshot = TableStore(spark, settings.folders.warehouse).snapshot()
    return {table: snapshot.read(table) for table in settings.tables}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lading", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    jobs = (_inspect, _load, _ingest, _replay, _build, _export, _dashboard)
    parsers = {}
    for command in (*jobs, _query, _list):
        parsers[command] = subparsers.add_parser(
            command.__name__.strip("_"), help=command.__doc__
        )
        parsers[command].set_defaults(command=command)
    for job in jobs:
        parsers[job].add_argument(
            "settings_file", help="JSON file with folders and rules"
        )
    parsers[_inspect].add_argument("output", help="new folder for the findings")
    parsers[_replay].add_argument("reviews", help="Parquet table of address reviews")
    parsers[_query].add_argument(
        "name", choices=all_queries(), metavar="name", help="see 'list'"
    )
    parsers[_query].add_argument(
        "folder", help="folder with order_lines.parquet and the others"
    )
    parsers[_query].add_argument(
        "--output", help="new Parquet folder; else the top rows are shown"
    )
    return parser
