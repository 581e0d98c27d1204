"""A keyed measurement table kept current by merging one folder day at a time.

The table holds one row per identity (location, parameter, utc_ts), the copy
fetched last, plus that copy's fetch order (file ``last_modified``, object
key, line number).  It is Parquet partitioned by the UTC date of the
measurement.  Merging a day:

1. takes the day's keyed rows;
2. lists and reads only the table partitions whose UTC dates occur in the day;
3. keeps, per identity, the latest copy of old and new;
4. overwrites just those partitions.  Spark exchanges them once all new files
   are written, so the table can be read until then.

Keeping the later copy is commutative and idempotent, so merging a day
again, or the days in another order, leaves the same table; each day is one
commit, so a stop leaves whole days merged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.dates import fetch_date_of_key, utc_date
from aerolake.operators.dedupe import keyed_rows
from aerolake.operators.joins import broadcast_if_small
from aerolake.plans.replace import folder_names
from aerolake.schema import DEDUPED_COLUMNS, MEASUREMENT_KEY
from aerolake.session import scratch_path
from aerolake.sources.files import path_exists

_ORDER = ("_last_modified", "_object_key", "_line_no")
PARTITION = "_utc_date"
# Tasks, and so files, that the rows of one UTC date are spread over.
_PARTS = 8


def _best(rows: DataFrame) -> DataFrame:
    """The latest copy per identity; rows are dealt out by UTC date, so that few tasks write to the same partition."""
    payload = [c for c in rows.columns if c not in (*MEASUREMENT_KEY, PARTITION)]
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*MEASUREMENT_KEY), F.lit(_PARTS))).repartition(PARTITION, "_part")
    best = dealt.groupBy(PARTITION, "_part", *MEASUREMENT_KEY).agg(F.max_by(F.struct(*payload), F.struct(*_ORDER)).alias("_b"))
    return best.select(*MEASUREMENT_KEY, "_b.*", PARTITION)


def folder_rows(lines: DataFrame, objects: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The keyed rows filed under the folders of ``days``, with their place in the fetch order."""
    files = broadcast_if_small(objects.select("object_key", F.col("last_modified").alias("_last_modified")))
    rows = keyed_rows(lines.where(fetch_date_of_key("object_key").isin(list(days)))).join(files, "object_key", "left")
    return rows.select(
        *DEDUPED_COLUMNS,
        "_last_modified",
        F.col("object_key").alias("_object_key"),
        F.col("line_no").alias("_line_no"),
        utc_date("utc_ts").alias(PARTITION),
    )


def merge_rows(spark: SparkSession, rows: DataFrame, table_path: str) -> None:
    """Merge the rows of one folder day (:func:`folder_rows`) into the table at ``table_path``."""
    if path_exists(spark, table_path):
        rows = read_dates(spark, table_path, rows).unionByName(rows)
    _best(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(table_path)


def read_dates(spark: SparkSession, table_path: str, new: DataFrame) -> DataFrame:
    """The table's rows of the UTC dates that occur in ``new``, which has the table's columns.

    The dates, at most one per calendar day, enter the plan as literals, so no other partition is listed or read.
    """
    found = new.select(F.unix_date(PARTITION).alias("day"), F.concat(F.lit(f"{PARTITION}="), PARTITION).alias("folder")).distinct().collect()
    days, folders = [r.day for r in found], {r.folder for r in found}
    stored = [f"{table_path}/{name}" for name in folder_names(spark, table_path) if name in folders]
    if not stored:
        return new.limit(0)
    table = spark.read.schema(new.schema).option("basePath", table_path).parquet(*stored)
    return table.where(F.col(PARTITION).isin(*[F.date_from_unix_date(F.lit(d)) for d in days]))


def upsert_days(
    spark: SparkSession, lines: DataFrame, objects: DataFrame, table_path: str, days: list[dt.date]
) -> DataFrame:
    """Merge the given folder days in order; returns the table's rows.

    The lines are parsed once and stored by folder day, so each merge reads only its own day.
    """
    stored = scratch_path(spark, "folder-days")
    rows = folder_rows(lines, objects, days).withColumn("_folder", F.col("fetch_date"))
    rows.write.partitionBy("_folder").parquet(stored)
    by_day = spark.read.schema(rows.schema).parquet(stored)
    for day in days:
        merge_rows(spark, by_day.where(F.col("_folder") == F.lit(day)).drop("_folder"), table_path)
    return read_table(spark, table_path)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The measurement table, in the deduplicated column order."""
    return spark.read.parquet(table_path).select(*DEDUPED_COLUMNS)


def _sql() -> str:
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL

    cols = ", ".join(DEDUPED_COLUMNS)
    return f"SELECT {cols} FROM ({DEDUPED_MEASUREMENTS_SQL})"


# Reference SQL (DuckDB): after all days the table equals the deduplicated
# measurements without the copy count.
UPSERT_MEASUREMENT_TABLE_SQL = _sql()
