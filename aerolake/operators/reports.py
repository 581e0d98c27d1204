"""The PM2.5 and all-PM reports: filters, flattening and the Parquet sink."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.schema import DEFAULT_END, DEFAULT_START, PM25, PM_PARAMETERS, REPORT_COLUMNS, UGM3, UGM3_ASCII


def filter_parameters(df: DataFrame, *parameters: str) -> DataFrame:
    """Keep rows whose ``parameter`` equals one of ``parameters`` exactly.

    Matching is case- and space-sensitive: ``PM25`` or `` pm25`` are other
    codes.  A null parameter never matches.
    """
    if not parameters:
        raise ValueError("at least one pollutant code is required")
    p = F.col("parameter")
    return df.where(p == parameters[0] if len(parameters) == 1 else p.isin(*parameters))


def local_date_between(start: dt.date, end: dt.date, date_col: Column | None = None) -> Column:
    """Predicate: the local calendar date lies in [start, end]; null is outside."""
    d = F.col("date.local") if date_col is None else date_col
    return d.between(F.lit(start), F.lit(end))


def filter_local_dates(df: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Keep rows whose local date, as written, lies in the inclusive window."""
    return df.where(local_date_between(start, end))


def flatten(df: DataFrame) -> DataFrame:
    """Lift latitude and longitude out of ``coordinates`` (which stays) and
    replace the ``date`` struct by its local date."""
    return df.withColumns(
        {
            "latitude": F.col("coordinates.latitude"),
            "longitude": F.col("coordinates.longitude"),
            "date": F.col("date.local"),
        }
    )


def report_columns(df: DataFrame) -> DataFrame:
    """The twelve report columns, in order."""
    return df.select(*REPORT_COLUMNS)


def pm_report(
    measurements: DataFrame,
    parameters: tuple[str, ...] = PM_PARAMETERS,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Rows of the given pollutants with local date in the window, flattened.

    Nothing is cleaned: duplicates, negative or null values, any unit and
    missing coordinates all stay.  The UTC date plays no role.
    """
    filtered = filter_local_dates(filter_parameters(measurements, *parameters), start, end)
    return report_columns(flatten(filtered))


def pm25_report(measurements: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """The PM2.5 report."""
    return pm_report(measurements, (PM25,), start, end)


def all_pm_report(
    measurements: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    parameters: tuple[str, ...] = PM_PARAMETERS,
) -> DataFrame:
    """The all-PM report: PM2.5 and PM10 rows of the window."""
    return pm_report(measurements, parameters, start, end)


def write_report(
    df: DataFrame,
    path: str,
    num_files: int | None = 1,
    mode: str = "errorifexists",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write a report as Parquet.

    ``num_files=1`` gives one data file, as report consumers expect; it is a
    round-robin ``repartition``, so the scan and filter upstream stay
    parallel.  ``num_files=None`` writes one file per task, which is what a
    large report should use, optionally in ``partition_by`` folders (e.g.
    ``("date",)``) so readers prune by day.  By default an existing path is an
    error.
    """
    out = df if num_files is None else df.repartition(num_files)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def normalized_pm_report(report: DataFrame) -> DataFrame:
    """Report rows with one spelling per mass unit and a comparable value.

    ``unit_normalized`` is ``µg/m³`` for both ``µg/m³`` and ``ug/m3``, the
    unit as written otherwise; ``value_ugm3`` is the value when the unit is a
    mass concentration and null otherwise (particulate matter has no molar
    mass, so a ppm reading of it cannot be converted).
    """
    mass = F.col("unit").isin(UGM3, UGM3_ASCII)
    return report.withColumns(
        {
            "unit_normalized": F.when(mass, F.lit(UGM3)).otherwise(F.col("unit")),
            "value_ugm3": F.when(mass, F.col("value")),
        }
    )


def _report_sql(parameters: tuple[str, ...]) -> str:
    from aerolake.sources.measurements import MEASUREMENT_LINES_SQL

    codes = ", ".join(f"'{p}'" for p in parameters)
    return f"""
WITH m AS ({MEASUREMENT_LINES_SQL})
SELECT country, city,
       CASE WHEN has_coordinates THEN struct_pack(latitude := latitude, longitude := longitude) END
         AS coordinates,
       latitude, longitude, local_date AS date, location, parameter, sourceName, sourceType,
       unit, value
FROM m
WHERE parameter IN ({codes}) AND local_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'
"""


# Reference SQL (DuckDB) of the two reports over aq_lines, default window.
PM25_REPORT_SQL = _report_sql((PM25,))
ALL_PM_REPORT_SQL = _report_sql(PM_PARAMETERS)

NORMALIZED_PM_REPORT_SQL = f"""
SELECT *, CASE WHEN unit IN ('µg/m³', 'ug/m3') THEN 'µg/m³' ELSE unit END AS unit_normalized,
       CASE WHEN unit IN ('µg/m³', 'ug/m3') THEN value END AS value_ugm3
FROM ({ALL_PM_REPORT_SQL})
"""
