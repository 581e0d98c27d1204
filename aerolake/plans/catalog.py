"""Publishing the raw zone and the reports as Spark SQL tables.

Tables registered in a session end with it, unless the cluster has a
persistent catalog.  :func:`publish_tables` keeps their definitions in a folder
instead, from which any later application opens them (:func:`open_tables`).

Tables are external: they read the files in place, and dropping or
replacing a table keeps its files.  Registering again replaces an external
table; a managed table of the same name is never replaced, since dropping it
would delete its data.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLE = "air_quality"
PM25_TABLE = "global_pm25"
ALL_PM_TABLE = "global_all_pm"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if missing, optionally at a given folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def _replaceable(spark: SparkSession, database: str, table: str) -> None:
    create_database(spark, database)
    name = f"{database}.{table}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        kind = spark.catalog.getTable(name).tableType
        if kind not in ("EXTERNAL", "VIEW", "TEMPORARY"):
            raise ValueError(f"{name} is a {kind} table; refusing to replace it")
        spark.sql(f"DROP TABLE `{database}`.`{table}`")


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_json_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    partition_by: tuple[str, ...] = ("fetch_date",),
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """External JSON table over a raw zone, with the schema inferred from its files.

    Partition folders (``fetch_date=``) become a partition column and are
    recovered, so the table sees every landed day and prunes on it.  The
    inference reads every record unless ``sampling_ratio`` says otherwise.
    """
    _replaceable(spark, database, table)
    return _create(spark, database, table, json_definition(spark, path, partition_by, sampling_ratio))


def register_parquet_table(spark: SparkSession, database: str, table: str, path: str) -> DataFrame:
    """External table over the ``*.parquet`` files of a folder.

    Files added later become visible after ``REFRESH TABLE``.
    """
    _replaceable(spark, database, table)
    return _create(spark, database, table, parquet_definition(path))


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def json_definition(
    spark: SparkSession, path: str, partition_by: tuple[str, ...] = ("fetch_date",), sampling_ratio: float = 1.0
) -> str:
    """What follows ``CREATE TABLE <name>`` for a raw zone, with the schema inferred from its files."""
    from aerolake.sources.measurements import infer_raw_schema

    schema = infer_raw_schema(spark, path, sampling_ratio=sampling_ratio)
    parts = [c for c in partition_by if c in schema.fieldNames()]
    partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
    return f"({_ddl_columns(schema)}) USING json{partitioned} OPTIONS (lineSep '\\n') LOCATION {_quoted(path)}"


def parquet_definition(path: str) -> str:
    """What follows ``CREATE TABLE <name>`` for the ``*.parquet`` files of a folder."""
    return f"USING parquet OPTIONS (pathGlobFilter '*.parquet') LOCATION {_quoted(path)}"


def _create(spark: SparkSession, database: str, table: str, definition: str) -> DataFrame:
    spark.sql(f"CREATE TABLE `{database}`.`{table}` {definition}")
    if " PARTITIONED BY (" in definition:
        spark.catalog.recoverPartitions(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def publish_tables(spark: SparkSession, catalog: str, database: str, definitions: dict[str, str]) -> None:
    """Keep table definitions in the folder ``catalog``, where they outlive this application.

    All tables given are published together.  Publishing again replaces a table's definition; its files are only ever
    read in place.
    """
    rows = [(database, table, definition, time.time_ns()) for table, definition in definitions.items()]
    fields = "database string, table string, definition string, published_ns long"
    spark.createDataFrame(rows, fields).coalesce(1).write.mode("append").json(catalog)


def open_tables(spark: SparkSession, catalog: str, database: str) -> list[str]:
    """Make the tables published under ``database`` queryable in this session, and return their names.

    The database is created if missing.  Partitions landed since publishing are found too.
    """
    fields = "database string, table string, definition string, published_ns long"
    known = spark.read.schema(fields).json(catalog).where(F.col("database") == database)
    latest = known.groupBy("table").agg(F.max_by("definition", "published_ns").alias("definition")).orderBy("table").collect()
    if not latest:
        raise ValueError(f"{catalog} has no database {database}")
    for r in latest:
        _replaceable(spark, database, r.table)
        _create(spark, database, r.table, r.definition)
    return [r.table for r in latest]


def refresh(spark: SparkSession, database: str, table: str) -> None:
    spark.catalog.refreshTable(f"{database}.{table}")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name a DataFrame for SQL in this session (its nested fields stay queryable)."""
    df.createOrReplaceTempView(name)
    return df


def raw_table_fields(spark: SparkSession, database: str, table: str, fields=("location", "parameter", "country", "city")) -> DataFrame:
    """String fields of the raw table, null on lines the JSON reader flagged as malformed
    (the reader keeps fields read before a syntax error)."""
    t = spark.table(f"{database}.{table}")
    ok = F.col("_corrupt_record").isNull() if "_corrupt_record" in t.columns else F.lit(True)
    return t.select(*[F.when(ok, F.col(f).cast("string")).alias(f) if f in t.columns else F.lit(None).cast("string").alias(f) for f in fields])


# Spark SQL of a report over a view of typed measurements; the pollutant list
# and window are bound as named parameters.
REPORT_VIEW_SQL = """
SELECT country, city, coordinates,
       coordinates.latitude AS latitude, coordinates.longitude AS longitude,
       date.local AS date, location, parameter, sourceName, sourceType, unit, value
FROM IDENTIFIER(:view)
WHERE array_contains(:parameters, parameter)
  AND date.local BETWEEN :start AND :end
"""


def report_from_view(spark: SparkSession, view: str, parameters=("pm25", "pm10"), start=None, end=None) -> DataFrame:
    """A report written as SQL over a named view of measurements
    (see :func:`register_view`), with parameters bound, not spliced."""
    from aerolake.schema import DEFAULT_END, DEFAULT_START

    args = {
        "view": view,
        "parameters": F.array(*[F.lit(p) for p in parameters]),
        "start": start or DEFAULT_START,
        "end": end or DEFAULT_END,
    }
    return spark.sql(REPORT_VIEW_SQL, args=args)
