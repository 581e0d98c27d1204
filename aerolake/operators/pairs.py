"""Simultaneous PM2.5 and PM10 readings: ratios, correlation and a linear model.

A pair is a ``pm25`` and a ``pm10`` row of the same station at the same UTC
instant.  Pairing is an equi-join on (location, utc_ts): the key is as fine
as the measurements themselves, so a busy station spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.stats import correlation
from aerolake.schema import PM10, PM25


def pm_pairs(d: DataFrame) -> DataFrame:
    """(location, utc_ts, country, pm25, pm10) for every simultaneous pair with both values."""
    fine = d.where((F.col("parameter") == PM25) & F.col("value").isNotNull()).select(
        "location", "utc_ts", "country", F.col("value").alias("pm25")
    )
    coarse = d.where((F.col("parameter") == PM10) & F.col("value").isNotNull()).select(
        "location", "utc_ts", F.col("value").alias("pm10")
    )
    return fine.join(coarse, ["location", "utc_ts"], "inner")


def pm25_pm10_ratio_by_station(d: DataFrame) -> DataFrame:
    """Per station: pairs with PM10 > 0, their mean PM2.5/PM10 ratio, and ratios above one."""
    ratio = F.col("pm25") / F.col("pm10")
    return (
        pm_pairs(d)
        .where(F.col("pm10") > 0)
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.avg(ratio).alias("avg_ratio"), F.count_if(ratio > 1).alias("n_over_one"))
    )


def _varies(c: str):
    return F.min(c) < F.max(c)


def pm_correlation_by_country(d: DataFrame) -> DataFrame:
    """Pearson correlation of PM2.5 with PM10 per country (of the PM2.5 row).

    Null with fewer than three pairs or when either series is constant.
    """
    return (
        pm_pairs(d)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            correlation("pm25", "pm10").alias("correlation"),
        )
    )


def pm25_from_pm10_model(d: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Per country, the least-squares line pm25 = intercept + slope * pm10, with r².

    The fit is closed-form from grouped moments (covariance over variance),
    so every country is fitted in one distributed aggregation.  Countries
    need ``min_pairs`` pairs and a non-constant PM10.
    """
    x, y = "pm10", "pm25"
    m = (
        pm_pairs(d)
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.covar_pop(x, y).alias("_cxy"),
            F.var_pop(x).alias("_vx"),
            F.var_pop(y).alias("_vy"),
            F.avg(x).alias("_mx"),
            F.avg(y).alias("_my"),
            _varies(x).alias("_x_varies"),
            _varies(y).alias("_y_varies"),
        )
        .where((F.col("n_pairs") >= min_pairs) & F.col("_x_varies"))
    )
    slope = F.col("_cxy") / F.col("_vx")
    return m.select(
        "country",
        "n_pairs",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(F.col("_y_varies"), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


def save_model(coefficients: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store fitted coefficients as a Parquet table."""
    coefficients.write.mode(mode).parquet(path)


def _sql():
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL

    P = f"""WITH d AS ({DEDUPED_MEASUREMENTS_SQL}),
p AS (SELECT a.location, a.utc_ts, a.country, a.value AS pm25, b.value AS pm10
      FROM d a JOIN d b ON a.location = b.location AND a.utc_ts = b.utc_ts
      WHERE a.parameter = 'pm25' AND b.parameter = 'pm10' AND a.value IS NOT NULL AND b.value IS NOT NULL)"""
    return {
        "pm25_pm10_ratio_by_station": f"""{P}
SELECT location, count(*) AS n_pairs, avg(pm25 / pm10) AS avg_ratio, count(*) FILTER (WHERE pm25 / pm10 > 1) AS n_over_one
FROM p WHERE pm10 > 0 GROUP BY 1""",
        "pm_correlation_by_country": f"""{P}
SELECT country, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND min(pm25) < max(pm25) AND min(pm10) < max(pm10) THEN corr(pm25, pm10) END AS correlation
FROM p WHERE country IS NOT NULL GROUP BY 1""",
        "pm25_from_pm10_model": f"""{P},
m AS (SELECT country, count(*) AS n_pairs, covar_pop(pm10, pm25) AS cxy, var_pop(pm10) AS vx, var_pop(pm25) AS vy,
             avg(pm10) AS mx, avg(pm25) AS my, min(pm25) < max(pm25) AS yv
      FROM p WHERE country IS NOT NULL GROUP BY 1 HAVING count(*) >= 10 AND min(pm10) < max(pm10))
SELECT country, n_pairs, cxy / vx AS slope, my - cxy / vx * mx AS intercept,
       CASE WHEN yv THEN cxy * cxy / (vx * vy) END AS r2 FROM m""",
    }


# Reference SQL of the pair statistics, by job name.
PAIRS_SQL = _sql()
