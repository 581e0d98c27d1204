"""Aggregates over deduplicated measurements (see :mod:`aerolake.operators.dedupe`).

Every function takes the deduplicated table ``D`` (one row per station,
pollutant and UTC instant) and groups it; all are hash aggregations that
combine map-side before the shuffle, so a station or country holding a large
share of the rows does not make one task large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.dates import utc_date, utc_hour_start
from aerolake.functions.geo import valid_coordinates
from aerolake.functions.stats import mean_of_parts, mean_parts, mean_value
from aerolake.operators.joins import broadcast_if_small
from aerolake.schema import DEFAULT_END, DEFAULT_START, PM25, PPM, UGM3, UGM3_ASCII

# Pollutants given their own column in the daily pivot, in column order.
PIVOT_PARAMETERS = ("pm25", "pm10", "no2", "o3", "so2", "co")
# Molar volume of an ideal gas at 25 °C and 1 atm, in litres.
MOLAR_VOLUME_L = 24.45


def with_values(d: DataFrame) -> DataFrame:
    return d.where(F.col("value").isNotNull())


def pm25_values(d: DataFrame) -> DataFrame:
    """PM2.5 rows (exact code) with a value."""
    return d.where((F.col("parameter") == PM25) & F.col("value").isNotNull())


def in_window(d: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    return d.where(F.col("local_date").between(F.lit(start), F.lit(end)))


def _stats(*extra):
    return [mean_value("value").alias("avg_value"), F.count("value").alias("n_values"), *extra]


def daily_station_average(d: DataFrame) -> DataFrame:
    """Mean, min and max per station, pollutant and local day; all-null days keep a row."""
    return (
        d.where(F.col("local_date").isNotNull())
        .groupBy("location", "parameter", "local_date")
        .agg(
            mean_value("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count("value").alias("n_values"),
        )
    )


def daily_country_average(d: DataFrame) -> DataFrame:
    """Mean per country, pollutant and local day, with stations counted."""
    return (
        with_values(d)
        .where(F.col("local_date").isNotNull())
        .groupBy("country", "parameter", "local_date")
        .agg(*_stats(F.count_distinct("location").alias("n_stations")))
    )


def hourly_city_average(d: DataFrame) -> DataFrame:
    """Mean per city and pollutant on UTC hour buckets."""
    return (
        with_values(d)
        .groupBy("country", "city", "parameter", utc_hour_start("utc_ts").alias("hour_start"))
        .agg(*_stats(F.count_distinct("location").alias("n_stations")))
    )


def diurnal_profile_by_country(d: DataFrame) -> DataFrame:
    """Mean PM2.5 per country by the hour written in the local time."""
    return (
        pm25_values(d)
        .where(F.col("local_hour").between(0, 23))
        .groupBy("country", "local_hour")
        .agg(*_stats())
    )


def weekday_profile_by_country(d: DataFrame) -> DataFrame:
    """Mean PM2.5 per country by ISO day of week (1 = Monday) of the local date."""
    return (
        pm25_values(d)
        .where(F.col("local_date").isNotNull())
        .groupBy("country", (F.weekday("local_date") + 1).alias("weekday"))
        .agg(*_stats())
    )


def mobile_vs_fixed_summary(d: DataFrame) -> DataFrame:
    """PM2.5 from mobile, fixed and unflagged stations."""
    return pm25_values(d).groupBy("mobile").agg(
        F.count_distinct("location").alias("n_stations"), F.count("value").alias("n_values"),
        mean_value("value").alias("avg_value"),
    )


def grid_cell_average(d: DataFrame) -> DataFrame:
    """Mean PM2.5 per one-degree cell of each reading's own coordinates."""
    rows = pm25_values(d).where(valid_coordinates("latitude", "longitude"))
    return rows.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(
        F.count("value").alias("n_values"),
        mean_value("value").alias("avg_value"),
        F.count_distinct("location").alias("n_stations"),
    )


def pollutant_daily_pivot(d: DataFrame, parameters=PIVOT_PARAMETERS) -> DataFrame:
    """One row per station and local day, the daily mean of each pollutant in its own column.

    The pivot is a single conditional aggregation over the listed codes.
    """
    rows = with_values(d).where(F.col("local_date").isNotNull() & F.col("parameter").isin(*parameters))
    return rows.groupBy("location", "local_date").agg(
        *[mean_value(F.when(F.col("parameter") == p, F.col("value"))).alias(p) for p in parameters]
    )


def normalize_gas_units(d: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Gas readings with ``value_ugm3``: ppm converted with the molar mass at 25 °C, 1 atm."""
    gases = broadcast_if_small(
        pollutants.where(F.col("molar_mass").isNotNull()).select(
            F.col("parameter").alias("_code"), "molar_mass"
        )
    )
    rows = d.join(gases, d["parameter"] == gases["_code"], "inner")
    unit, v = F.col("unit"), F.col("value")
    ugm3 = (
        F.when(unit == PPM, v * F.col("molar_mass") * 1000.0 / MOLAR_VOLUME_L)
        .when(unit.isin(UGM3, UGM3_ASCII), v)
    )
    return rows.select("location", "parameter", "utc_ts", "value", "unit", ugm3.alias("value_ugm3"))


def pollutant_catalog_coverage(d: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Stations, countries, readings and units per catalogued pollutant, unreported ones included."""
    per_code = d.groupBy("parameter").agg(
        F.count_distinct("location").alias("_stations"),
        F.count_distinct("country").alias("_countries"),
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_set("unit")).alias("_units"),
    )
    cat = pollutants.select("parameter", "preferred_unit")
    return cat.join(per_code, "parameter", "left").select(
        "parameter",
        "preferred_unit",
        F.coalesce("_stations", F.lit(0)).alias("n_stations"),
        F.coalesce("_countries", F.lit(0)).alias("n_countries"),
        F.coalesce("_n", F.lit(0)).alias("n_measurements"),
        F.coalesce("_units", F.array().cast("array<string>")).alias("units"),
    )


def latest_reading_per_station(d: DataFrame) -> DataFrame:
    """The most recent reading of every station and pollutant."""
    latest = d.groupBy("location", "parameter").agg(
        F.max_by(F.struct("utc_ts", "value", "unit", "country", "city"), "utc_ts").alias("_r")
    )
    return latest.select("location", "parameter", "_r.*")


def station_hourly_completeness(d: DataFrame) -> DataFrame:
    """Share of the 24 UTC hours of each day with a value, per station and pollutant."""
    hours = (
        with_values(d)
        .groupBy("location", "parameter", utc_date("utc_ts").alias("utc_date"))
        .agg(F.count_distinct(utc_hour_start("utc_ts")).cast("int").alias("hours_with_data"))
    )
    return hours.withColumn("completeness", F.col("hours_with_data") / 24.0)


def city_daily_pm25(d: DataFrame, unit: str | None = None) -> DataFrame:
    """Daily mean PM2.5 per (country, city, local_date); null keys are their own groups."""
    rows = pm25_values(d).where(F.col("local_date").isNotNull())
    if unit is not None:
        rows = rows.where(F.col("unit") == unit)
    return rows.groupBy("country", "city", "local_date").agg(mean_value("value").alias("avg_value"))


def city_day_over_day_change(d: DataFrame) -> DataFrame:
    """Daily city PM2.5 with the previous calendar day's mean and the change.

    The previous day is found by an equi-join on (country, city, day - 1) with
    null-safe keys, so no city's history is ever gathered in one task.
    """
    daily = city_daily_pm25(d)
    prev = daily.select(
        F.col("country").alias("_c"),
        F.col("city").alias("_t"),
        F.date_add("local_date", 1).alias("_d"),
        F.col("avg_value").alias("prev_avg"),
    )
    j = daily.join(
        prev,
        daily["country"].eqNullSafe(prev["_c"]) & daily["city"].eqNullSafe(prev["_t"]) & (daily["local_date"] == prev["_d"]),
        "left",
    )
    return j.select(
        "country", "city", "local_date", "avg_value", "prev_avg", (F.col("avg_value") - F.col("prev_avg")).alias("change")
    )


# PM2.5 index breakpoints: (c_lo, c_hi, i_lo, i_hi), concentration in µg/m³.
AQI_BREAKPOINTS = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 350.4, 301, 400),
    (350.5, 500.4, 401, 500),
)
# Index categories: upper index bound and name; above the last bound is 'hazardous'.
AQI_CATEGORIES = (
    (50, "good"),
    (100, "moderate"),
    (150, "unhealthy_sensitive"),
    (200, "unhealthy"),
    (300, "very_unhealthy"),
)


def pm25_daily_aqi(d: DataFrame) -> DataFrame:
    """Daily PM2.5 index per station from the daily mean truncated to one decimal."""
    daily = (
        pm25_values(d)
        .where((F.col("unit") == UGM3) & F.col("local_date").isNotNull())
        .groupBy("location", "local_date")
        .agg(mean_value("value").alias("_mean"))
    )
    tenths = F.col("_mean") * 10
    c = F.when(tenths < 0, F.ceil(tenths)).otherwise(F.floor(tenths)) / 10
    aqi = None
    for c_lo, c_hi, i_lo, i_hi in AQI_BREAKPOINTS:
        expr = F.round((i_hi - i_lo) / (c_hi - c_lo) * (F.col("concentration") - c_lo) + i_lo)
        aqi = F.when(F.col("concentration") <= c_hi, expr) if aqi is None else aqi.when(
            F.col("concentration") <= c_hi, expr
        )
    aqi = aqi.otherwise(F.lit(500)).cast("int")
    cat = None
    for bound, name in AQI_CATEGORIES:
        cat = F.when(F.col("aqi") <= bound, name) if cat is None else cat.when(F.col("aqi") <= bound, name)
    cat = cat.otherwise("hazardous")
    return (
        daily.select("location", "local_date", c.alias("concentration"))
        .where(F.col("concentration") >= 0)
        .withColumn("aqi", aqi)
        .withColumn("category", cat)
    )


def pm25_exceedance_days(d: DataFrame, threshold: float = 35.0, min_hours: int = 18) -> DataFrame:
    """Station-days with enough hourly coverage whose mean PM2.5 exceeds ``threshold``."""
    daily = (
        pm25_values(d)
        .where((F.col("unit") == UGM3) & F.col("local_date").isNotNull())
        .groupBy("location", "local_date")
        .agg(
            mean_value("value").alias("avg_value"),
            F.count_distinct(utc_hour_start("utc_ts")).cast("int").alias("hours"),
        )
    )
    return daily.where((F.col("hours") >= min_hours) & (F.col("avg_value") > threshold))


def rollup_city_country_world(d: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Window PM2.5 means at city, country and world level, as one rollup."""
    rows = in_window(pm25_values(d), start, end)
    g = rows.rollup("country", "city").agg(*_stats(), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country").otherwise("world")
    return g.select(level.alias("level"), "country", "city", "avg_value", "n_values")


def cube_country_parameter_day(d: DataFrame) -> DataFrame:
    """Counts and means for every subset of (country, parameter, local_date).

    Readings are summed at the finest level first, so the cube copies sums, not readings.
    """
    keys = ("country", "parameter", "local_date")
    finest = with_values(d).where(F.col("local_date").isNotNull()).groupBy(*keys).agg(*mean_parts("value"))
    g = finest.cube(*keys).agg(
        F.sum("n_values").alias("n_values"),
        mean_of_parts().alias("avg_value"),
        F.grouping("country").cast("boolean").alias("all_country"),
        F.grouping("parameter").cast("boolean").alias("all_parameter"),
        F.grouping("local_date").cast("boolean").alias("all_dates"),
    )
    return g.select(
        "country", "parameter", "local_date", "all_country", "all_parameter", "all_dates", "n_values", "avg_value"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over aq_lines, source_objects and pollutants.


def _sql():
    from aerolake.operators.averages import _mean_sql
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL

    D = f"WITH d AS ({DEDUPED_MEASUREMENTS_SQL})"
    mean = _mean_sql()
    pm = "parameter = 'pm25' AND value IS NOT NULL"
    win = "local_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'"
    hour = "time_bucket(INTERVAL 1 HOUR, utc_ts)"
    aqi = " ".join(
        f"WHEN c <= {c_hi} THEN CAST(round(({i_hi} - {i_lo}) / ({c_hi} - {c_lo}) * (c - {c_lo}) + {i_lo}) AS INTEGER)"
        for c_lo, c_hi, i_lo, i_hi in AQI_BREAKPOINTS
    )
    cat = " ".join(f"WHEN aqi <= {b} THEN '{n}'" for b, n in AQI_CATEGORIES)
    return {
        "daily_station_average": f"""{D}
SELECT location, parameter, local_date, {mean} AS avg_value, min(value) AS min_value, max(value) AS max_value,
       count(value) AS n_values
FROM d WHERE local_date IS NOT NULL GROUP BY 1, 2, 3""",
        "daily_country_average": f"""{D}
SELECT country, parameter, local_date, {mean} AS avg_value, count(value) AS n_values,
       count(DISTINCT location) AS n_stations
FROM d WHERE value IS NOT NULL AND local_date IS NOT NULL GROUP BY 1, 2, 3""",
        "hourly_city_average": f"""{D}
SELECT country, city, parameter, {hour} AS hour_start, {mean} AS avg_value, count(value) AS n_values,
       count(DISTINCT location) AS n_stations
FROM d WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4""",
        "diurnal_profile_by_country": f"""{D}
SELECT country, local_hour, {mean} AS avg_value, count(value) AS n_values
FROM d WHERE {pm} AND local_hour BETWEEN 0 AND 23 GROUP BY 1, 2""",
        "weekday_profile_by_country": f"""{D}
SELECT country, CAST(isodow(local_date) AS INTEGER) AS weekday, {mean} AS avg_value, count(value) AS n_values
FROM d WHERE {pm} AND local_date IS NOT NULL GROUP BY 1, 2""",
        "mobile_vs_fixed_summary": f"""{D}
SELECT mobile, count(DISTINCT location) AS n_stations, count(value) AS n_values, {mean} AS avg_value
FROM d WHERE {pm} GROUP BY 1""",
        "grid_cell_average": f"""{D}
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(value) AS n_values, {mean} AS avg_value, count(DISTINCT location) AS n_stations
FROM d WHERE {pm} AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2""",
        "pollutant_daily_pivot": f"""{D}
SELECT location, local_date, """
        + ", ".join(
            _mean_sql(f"CASE WHEN parameter = '{p}' THEN value END") + f" AS {p}" for p in PIVOT_PARAMETERS
        )
        + f"""
FROM d WHERE value IS NOT NULL AND local_date IS NOT NULL
  AND parameter IN ({", ".join(f"'{p}'" for p in PIVOT_PARAMETERS)})
GROUP BY 1, 2""",
        "normalize_gas_units": f"""{D}
SELECT location, d.parameter, utc_ts, value, unit,
       CASE WHEN unit = 'ppm' THEN value * molar_mass * 1000.0 / 24.45
            WHEN unit IN ('µg/m³', 'ug/m3') THEN value END AS value_ugm3
FROM d JOIN pollutants p ON d.parameter = p.parameter WHERE p.molar_mass IS NOT NULL""",
        "pollutant_catalog_coverage": f"""{D},
c AS (SELECT parameter, count(DISTINCT location) AS s, count(DISTINCT country) AS k, count(*) AS n,
             list_sort(list_distinct(list(unit) FILTER (WHERE unit IS NOT NULL))) AS u FROM d GROUP BY 1)
SELECT p.parameter, p.preferred_unit, coalesce(s, 0) AS n_stations, coalesce(k, 0) AS n_countries,
       coalesce(n, 0) AS n_measurements, coalesce(u, []) AS units
FROM pollutants p LEFT JOIN c USING (parameter)""",
        "latest_reading_per_station": f"""{D},
r AS (SELECT *, row_number() OVER (PARTITION BY location, parameter ORDER BY utc_ts DESC) AS rn FROM d)
SELECT location, parameter, utc_ts, value, unit, country, city FROM r WHERE rn = 1""",
        "station_hourly_completeness": f"""{D}
SELECT location, parameter, CAST(utc_ts AS DATE) AS utc_date, CAST(count(DISTINCT {hour}) AS INTEGER) AS hours_with_data,
       count(DISTINCT {hour}) / 24.0 AS completeness
FROM d WHERE value IS NOT NULL GROUP BY 1, 2, 3""",
        "city_day_over_day_change": f"""{D},
c AS (SELECT country, city, local_date, {mean} AS avg_value FROM d WHERE {pm} AND local_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.country, a.city, a.local_date, a.avg_value, b.avg_value AS prev_avg, a.avg_value - b.avg_value AS change
FROM c a LEFT JOIN c b ON a.country IS NOT DISTINCT FROM b.country AND a.city IS NOT DISTINCT FROM b.city
  AND b.local_date = a.local_date - 1""",
        "pm25_daily_aqi": f"""{D},
c AS (SELECT location, local_date, trunc({mean} * 10) / 10 + 0.0 AS c FROM d
      WHERE {pm} AND unit = 'µg/m³' AND local_date IS NOT NULL GROUP BY 1, 2),
a AS (SELECT location, local_date, c, CASE {aqi} ELSE 500 END AS aqi FROM c WHERE c >= 0)
SELECT location, local_date, c AS concentration, aqi, CASE {cat} ELSE 'hazardous' END AS category FROM a""",
        "pm25_exceedance_days": f"""{D},
s AS (SELECT location, local_date, {mean} AS avg_value, CAST(count(DISTINCT {hour}) AS INTEGER) AS hours FROM d
      WHERE {pm} AND unit = 'µg/m³' AND local_date IS NOT NULL GROUP BY 1, 2)
SELECT * FROM s WHERE hours >= 18 AND avg_value > 35.0""",
        "rollup_city_country_world": f"""{D}
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END AS level,
       country, city, {mean} AS avg_value, count(value) AS n_values
FROM d WHERE {pm} AND {win} GROUP BY ROLLUP (country, city)""",
        "cube_country_parameter_day": f"""{D}
SELECT country, parameter, local_date, grouping(country) = 1 AS all_country, grouping(parameter) = 1 AS all_parameter,
       grouping(local_date) = 1 AS all_dates, count(value) AS n_values, {mean} AS avg_value
FROM d WHERE value IS NOT NULL AND local_date IS NOT NULL GROUP BY CUBE (country, parameter, local_date)""",
    }


# Reference SQL of the aggregates above, by job name.
DAILY_SQL = _sql()
