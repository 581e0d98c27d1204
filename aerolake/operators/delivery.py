"""How the feed delivers: latency from measurement to file, and how widely
a country's stations exceed the PM2.5 threshold day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.stats import mean_value
from aerolake.operators.dedupe import keyed_rows
from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.ranking import nearest_rank_quantiles
from aerolake.schema import PM25, UGM3

LATENCY_QUANTILES = (("p50_hours", "0.5"), ("p90_hours", "0.9"))


def delivery_latency_by_source(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Per ``sourceName``: lines with a UTC instant, exact median and 90th
    percentile (nearest rank) of the hours from the instant to the file's
    ``last_modified``, and the share delivered more than 24 hours late.

    Latencies are whole seconds, so the per-value counts behind the exact
    quantiles stay small however many lines a source sends.  The two columns needed are
    stored once, as they are read several times.
    """
    files = broadcast_if_small(objects.select("object_key", "last_modified"))
    rows = keyed_rows(lines).join(files, "object_key").select(
        "sourceName",
        ((F.unix_seconds("last_modified") - F.unix_seconds("utc_ts")) / 3600.0).alias("value"),
    ).checkpoint()
    q = nearest_rank_quantiles(rows, "sourceName", LATENCY_QUANTILES)
    late = rows.groupBy("sourceName").agg((F.count_if(F.col("value") > 24) / F.count(F.lit(1))).alias("share_over_24h"))
    return q.join(late, q["sourceName"].eqNullSafe(late["sourceName"])).select(
        q["sourceName"], F.col("n_values").alias("n_lines"), "p50_hours", "p90_hours", "share_over_24h"
    )


def country_daily_exceedance_share(d: DataFrame, threshold: float = 35.0) -> DataFrame:
    """Per country and local day: stations with a daily mean PM2.5 (µg/m³),
    how many exceed ``threshold``, and their share."""
    station_days = (
        d.where((F.col("parameter") == PM25) & F.col("value").isNotNull() & (F.col("unit") == UGM3))
        .where(F.col("local_date").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", "location", "local_date")
        .agg(mean_value("value").alias("_mean"))
    )
    return (
        station_days.groupBy("country", "local_date")
        .agg(F.count(F.lit(1)).alias("n_stations"), F.count_if(F.col("_mean") > threshold).alias("n_exceeding"))
        .withColumn("share", F.col("n_exceeding") / F.col("n_stations"))
    )


def _sql():
    from aerolake.operators.averages import _mean_sql
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL
    from aerolake.sources.measurements import MEASUREMENT_LINES_SQL

    qsel = ", ".join(
        f"min(value) FILTER (WHERE cum >= ceil(CAST({q} AS DECIMAL(10,4)) * n)) AS {name}" for name, q in LATENCY_QUANTILES
    )
    return {
        "delivery_latency_by_source": f"""
WITH m AS ({MEASUREMENT_LINES_SQL}),
r AS (SELECT sourceName, (epoch(o.last_modified) - epoch(utc_ts)) / 3600.0 AS value
      FROM m JOIN source_objects o USING (object_key)
      WHERE location IS NOT NULL AND parameter IS NOT NULL AND utc_ts IS NOT NULL),
c AS (SELECT sourceName, value, count(*) AS k FROM r GROUP BY 1, 2),
w AS (SELECT sourceName, value, sum(k) OVER (PARTITION BY sourceName ORDER BY value) AS cum,
             sum(k) OVER (PARTITION BY sourceName) AS n FROM c),
q AS (SELECT sourceName, CAST(max(n) AS BIGINT) AS n_lines, {qsel} FROM w GROUP BY 1),
l AS (SELECT sourceName, count(*) FILTER (WHERE value > 24) / count(*) AS share_over_24h FROM r GROUP BY 1)
SELECT q.sourceName, n_lines, p50_hours, p90_hours, share_over_24h
FROM q JOIN l ON q.sourceName IS NOT DISTINCT FROM l.sourceName""",
        "country_daily_exceedance_share": f"""
WITH d AS ({DEDUPED_MEASUREMENTS_SQL}),
s AS (SELECT country, location, local_date, {_mean_sql()} AS m FROM d
      WHERE parameter = 'pm25' AND value IS NOT NULL AND unit = 'µg/m³' AND local_date IS NOT NULL
        AND country IS NOT NULL GROUP BY 1, 2, 3)
SELECT country, local_date, count(*) AS n_stations, count(*) FILTER (WHERE m > 35.0) AS n_exceeding,
       count(*) FILTER (WHERE m > 35.0) / count(*) AS share
FROM s GROUP BY 1, 2""",
    }


# Reference SQL of the delivery jobs, by job name.
DELIVERY_SQL = _sql()
