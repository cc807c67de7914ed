"""Outputs for reporting tools: the warehouse CSV export and the delivery dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from lading.operators.profiling import fingerprint_tables
from lading.plans import delivery
from lading.plans.star import Tables
from lading.sources.files import Files, timestamp_file_name
from lading.sources.formats import CSV
from lading.sources.store import TableStore
from lading.workspace import checkpoint

DELIVERY_CUBE = "delivery"


def export_csv(spark: SparkSession, tables: Tables, folder: str) -> DataFrame:
    """Export each table to its own CSV folder under ``<folder>/current``.

    Reporting tools need a stable path, so the export is written to a temporary path, read back,
    and only then swapped in; the previous export moves to ``<folder>/earlier``. Returns per-column
    fingerprints of the written files, which equal ``fingerprint_tables(tables)`` if the export is
    lossless.
    """
    fs = Files(spark)
    finish_export(spark, folder)
    with fs.own_path(f"{folder}/pending-") as pending_path:
        CSV.write(tables, pending_path)
        written_tables = {
            name: CSV.read(spark, [f"{pending_path}/{name}"], df.schema)
            for name, df in tables.items()
        }
        fingerprints_df = checkpoint(fingerprint_tables(written_tables))
        fs.move(pending_path, f"{folder}/next")
    finish_export(spark, folder)
    return fingerprints_df


def finish_export(spark: SparkSession, folder: str) -> None:
    """Promote a completed export to ``current``, resuming an interrupted swap if needed."""
    fs = Files(spark)
    if fs.exists(f"{folder}/next"):
        if fs.exists(f"{folder}/current"):
            fs.move_all(
                folder,
                f"{folder}/earlier",
                {"current": f"until-{timestamp_file_name()}"},
            )
        fs.move(f"{folder}/next", f"{folder}/current")


def refresh_dashboard(store: TableStore, orders_df: DataFrame) -> None:
    """Rebuild the delivery cube and the four metric tables in a single pass over the orders."""
    cube_df = checkpoint(delivery.delivery_cube(orders_df))
    monthly_df = cube_df.withColumnRenamed("order_month", "order_date")
    store.publish(
        {
            DELIVERY_CUBE: cube_df.drop(*delivery.TREND_MEASURES),
            "on_time_rate": delivery.on_time_rate(cube_df),
            "late_risk_distribution": delivery.late_risk_distribution(cube_df),
            "lead_time_trend": delivery.lead_time_trend(monthly_df),
            "order_volume_by_market": delivery.order_volume(cube_df),
        }
    )
