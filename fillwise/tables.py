"""Reading the stored tables of one data folder.

Every table is a Parquet dataset named ``<name>.parquet`` inside the folder the
caller passes; nothing here knows where that folder lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUEL_TABLES = (
    "fuel_events", "turpak_sales", "petrol_responses", "vehicle_limits",
    "limit_changes", "alert_log", "alert_state", "roster_cells",
    "report_tables", "report_rows", "units", "comment_edits",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one stored table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))
