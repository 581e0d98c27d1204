"""The report job and the end-to-end pipeline."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.reports import all_pm_report, write_report
from aerolake.plans import catalog, ingest
from aerolake.schema import DEFAULT_END, DEFAULT_START, PM25
from aerolake.sources.measurements import read_measurements


def build_reports(
    spark: SparkSession,
    raw_path: str,
    pm25_path: str,
    all_pm_path: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    mode: str = "errorifexists",
    num_files: int | None = 1,
) -> tuple[DataFrame, DataFrame]:
    """Read the raw zone once and write the all-PM and PM2.5 reports.

    The all-PM report is computed from one scan of the raw JSON and kept
    (memory, spilling to disk); the PM2.5 report is its ``pm25`` subset, so
    the raw zone is parsed once, not twice.  Each report is one Parquet file
    by default; an existing output path is an error unless ``mode`` says
    otherwise.  The two writes are not atomic together.  Returns the two
    reports read back from their folders.
    """
    all_pm = all_pm_report(read_measurements(spark, raw_path), start, end).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_report(all_pm, all_pm_path, num_files=num_files, mode=mode)
        write_report(all_pm.where(F.col("parameter") == PM25), pm25_path, num_files=num_files, mode=mode)
    finally:
        all_pm.unpersist()
    return spark.read.parquet(pm25_path), spark.read.parquet(all_pm_path)


def run_pipeline(
    spark: SparkSession,
    source_root: str,
    lake_root: str,
    database: str,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    mode: str = "errorifexists",
    num_files: int | None = 1,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Land the window's day folders, publish the raw table, build both
    reports and publish them; returns the ``global_all_pm`` table.

    Steps run in order and the first failure stops the run.  Layout under
    ``lake_root``: ``raw/`` (fetch_date partitions), ``report/pm25`` and
    ``report/all_pm``.  ``num_files`` is the number of files per report
    (None: one per task), ``sampling_ratio`` the share of raw lines from which the raw table's schema is inferred.
    """
    raw, pm25_path, all_pm_path = lake_folders(lake_root)
    ingest.backfill(spark, source_root, raw, start, end)
    catalog.register_json_table(spark, database, catalog.RAW_TABLE, raw, sampling_ratio=sampling_ratio)
    build_reports(spark, raw, pm25_path, all_pm_path, start, end, mode, num_files)
    return register_reports(spark, lake_root, database)


def lake_folders(lake_root: str) -> tuple[str, str, str]:
    """The folders of the raw zone, the PM2.5 report and the all-PM report."""
    lake = lake_root.rstrip("/")
    return f"{lake}/raw", f"{lake}/report/pm25", f"{lake}/report/all_pm"


def register_reports(spark: SparkSession, lake_root: str, database: str) -> DataFrame:
    """Publish both reports as tables; returns the ``global_all_pm`` table."""
    _, pm25_path, all_pm_path = lake_folders(lake_root)
    catalog.register_parquet_table(spark, database, catalog.PM25_TABLE, pm25_path)
    return catalog.register_parquet_table(spark, database, catalog.ALL_PM_TABLE, all_pm_path)


def register_lake(spark: SparkSession, lake_root: str, database: str, sampling_ratio: float = 1.0) -> None:
    """Publish the raw zone and the reports that a lake already has, without rebuilding anything."""
    raw, _, _ = lake_folders(lake_root)
    catalog.register_json_table(spark, database, catalog.RAW_TABLE, raw, sampling_ratio=sampling_ratio)
    register_reports(spark, lake_root, database)


def publish_lake(
    spark: SparkSession, raw_path: str, pm25_path: str, all_pm_path: str, catalog_path: str, database: str, sampling_ratio: float = 1.0
) -> None:
    """Publish a raw zone and its two reports in the catalog folder ``catalog_path``, for later applications.

    Nothing is landed, rebuilt or copied.  :func:`aerolake.plans.catalog.open_tables` opens the tables.
    """
    definitions = {
        catalog.RAW_TABLE: catalog.json_definition(spark, raw_path, sampling_ratio=sampling_ratio),
        catalog.PM25_TABLE: catalog.parquet_definition(pm25_path),
        catalog.ALL_PM_TABLE: catalog.parquet_definition(all_pm_path),
    }
    catalog.publish_tables(spark, catalog_path, database, definitions)
