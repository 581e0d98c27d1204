"""Rankings and quantiles of PM2.5 over deduplicated measurements."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.stats import mean_value
from aerolake.operators.daily import in_window, pm25_values
from aerolake.schema import DEFAULT_END, DEFAULT_START, PM25

QUANTILES = (("p50", "0.5"), ("p90", "0.9"), ("p98", "0.98"))


def top_polluted_cities(
    d: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    k: int = 10,
    min_values: int = 24,
) -> DataFrame:
    """The ``k`` cities with the highest window mean PM2.5 and at least ``min_values`` readings.

    Ties are broken by country, then city.  The top-k is a ``limit`` over an
    ordered result, which Spark runs as per-partition top-k and one merge.
    """
    rows = in_window(pm25_values(d), start, end).where(F.col("country").isNotNull() & F.col("city").isNotNull())
    cities = (
        rows.groupBy("country", "city")
        .agg(mean_value("value").alias("avg_value"), F.count("value").alias("n_values"))
        .where(F.col("n_values") >= min_values)
    )
    top = cities.orderBy(F.desc("avg_value"), "country", "city").limit(k)
    w = Window.orderBy(F.desc("avg_value"), "country", "city")
    return top.select(F.row_number().over(w).alias("rank"), "country", "city", "avg_value", "n_values")


def country_pm25_rank(d: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Countries ranked by window mean PM2.5; equal means share a rank.

    The ranking window runs over one row per country, a set bounded by the
    number of countries.
    """
    rows = in_window(pm25_values(d), start, end).where(F.col("country").isNotNull())
    per = rows.groupBy("country").agg(
        mean_value("value").alias("avg_value"),
        F.count("value").alias("n_values"),
        F.count_distinct("location").alias("n_stations"),
    )
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("avg_value"))))


def station_rank_within_country(d: DataFrame) -> DataFrame:
    """Stations ranked inside their country by mean PM2.5, with percent rank.

    A station's country is that of its latest reading of any pollutant.
    """
    pm25 = F.when(F.col("parameter") == PM25, F.col("value"))
    per = d.groupBy("location").agg(
        F.max_by("country", F.struct("utc_ts", "parameter")).alias("country"),
        mean_value(pm25).alias("avg_value"),
        F.count(pm25).alias("n_values"),
    ).where(F.col("n_values") > 0)
    w = Window.partitionBy("country").orderBy(F.desc("avg_value"))
    return per.where(F.col("country").isNotNull()).select(
        "country",
        "location",
        "avg_value",
        "n_values",
        F.rank().over(w).alias("rank"),
        F.percent_rank().over(w).alias("pct_rank"),
    )


def _on_key(left: DataFrame, right: DataFrame, key: str, *others: str):
    cond = left[key].eqNullSafe(right[key])
    for c in others:
        cond = cond & (left[c] == right[c])
    return cond


def nearest_rank_quantiles(rows: DataFrame, key: str, quantiles=QUANTILES, bins: int = 4096) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per ``key`` (null key its own group).

    The q-quantile is the smallest value with at least ceil(q * n) values at
    or below it; the rank target is computed in decimal arithmetic, so
    0.98 * 50 is 49.
    """
    return values_at_ranks(rows, key, {name: F.ceil(F.lit(Decimal(q)) * F.col("_n")) for name, q in quantiles}, bins)


def medians(rows: DataFrame, keys: Sequence[str], bins: int = 4096) -> DataFrame:
    """The exact ``median`` of ``value`` per ``keys``: the middle value, or the mean of the two middle ones."""
    half = F.floor(F.col("_n") / 2)
    middle = {"low": F.col("_n") - half, "high": half + 1}
    found = values_at_ranks(rows.select(F.struct(*keys).alias("keys"), "value"), "keys", middle, bins)
    return found.select("keys.*", ((F.col("low") + F.col("high")) / 2).alias("median"))


def values_at_ranks(rows: DataFrame, key: str, ranks: dict[str, Column], bins: int = 4096) -> DataFrame:
    """Per ``key``, the number of values and, for each of ``ranks``, the value at that rank in ascending order.

    A rank is an expression of ``_n``, the key's number of values, and starts
    at 1.  The search has two levels, so no key's values are
    ever ordered in one task: values are counted per (key, value), spread
    over ``bins`` equal-width bins between the key's minimum and maximum,
    a running count over the bins finds the bin holding each target rank,
    and only that bin's distinct values are then ordered.
    """
    counts = rows.groupBy(key, "value").agg(F.count(F.lit(1)).alias("_c"))
    rng = counts.groupBy(key).agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi"), F.sum("_c").alias("_n")
    )
    joined = counts.join(rng.withColumnRenamed(key, "_key"), counts[key].eqNullSafe(F.col("_key"))).drop("_key")
    span = F.col("_hi") - F.col("_lo")
    binned = joined.withColumn(
        "_bin",
        F.when(span > 0, F.least(F.lit(bins - 1), F.floor((F.col("value") - F.col("_lo")) / span * bins))).otherwise(
            F.lit(0)
        ).cast("int"),
    )
    per_bin = binned.groupBy(key, "_bin").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    run = Window.partitionBy(key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hi_rank = F.sum("_bc").over(run)
    cum_bins = per_bin.select(
        key, "_bin", "_n", hi_rank.alias("_hi_rank"), (hi_rank - F.col("_bc")).alias("_lo_rank")
    )
    wanted = F.array(
        *[F.struct(F.lit(name).alias("q"), rank.cast("long").alias("t")) for name, rank in ranks.items()]
    )
    targets = (
        cum_bins.select(key, "_bin", "_n", "_lo_rank", "_hi_rank", F.explode(wanted).alias("_w"))
        .where((F.col("_lo_rank") < F.col("_w.t")) & (F.col("_w.t") <= F.col("_hi_rank")))
        .select(
            F.col(key).alias("_key"), F.col("_bin").alias("_tbin"), F.col("_n").alias("_tn"), "_lo_rank",
            F.col("_w.q").alias("_q"), F.col("_w.t").alias("_t"),
        )
    )
    cand = binned.join(targets, binned[key].eqNullSafe(F.col("_key")) & (binned["_bin"] == F.col("_tbin")))
    within = Window.partitionBy(key, "_q").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        cand.select(key, "_q", F.col("_tn").alias("_n"), "value", (F.col("_lo_rank") + F.sum("_c").over(within)).alias("_cum"), "_t")
        .where(F.col("_cum") >= F.col("_t"))
        .groupBy(key, "_q")
        .agg(F.min("value").alias("_v"), F.first("_n").alias("_n"))
    )
    return picked.groupBy(key).agg(
        F.first("_n").cast("long").alias("n_values"),
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in ranks],
    )


def pm25_quantiles_by_country(d: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Exact median, 90th and 98th percentile PM2.5 per country in the window."""
    rows = in_window(pm25_values(d), start, end).where(F.col("country").isNotNull())
    return nearest_rank_quantiles(rows, "country")


def approx_pm25_percentiles_by_country(
    d: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, accuracy: int = 10_000
) -> DataFrame:
    """Approximate PM2.5 percentiles per country (rank error at most n / ``accuracy``)."""
    rows = in_window(pm25_values(d), start, end).where(F.col("country").isNotNull())
    qs = [float(q) for _, q in QUANTILES]
    agg = rows.groupBy("country").agg(
        F.count("value").alias("n_values"), F.percentile_approx("value", qs, accuracy).alias("_p")
    )
    return agg.select(
        "country", "n_values", *[F.col("_p")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)]
    )


def _sql():
    from aerolake.operators.averages import _mean_sql
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL

    D = f"WITH d AS ({DEDUPED_MEASUREMENTS_SQL})"
    mean = _mean_sql()
    pm = "parameter = 'pm25' AND value IS NOT NULL"
    win = "local_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'"
    qsel = ", ".join(
        f"min(value) FILTER (WHERE cum >= ceil(CAST({q} AS DECIMAL(10,4)) * n)) AS {name}" for name, q in QUANTILES
    )
    return {
        "top_polluted_cities": f"""{D},
c AS (SELECT country, city, {mean} AS avg_value, count(value) AS n_values FROM d
      WHERE {pm} AND {win} AND country IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2 HAVING count(value) >= 24)
SELECT CAST(row_number() OVER (ORDER BY avg_value DESC, country, city) AS INTEGER) AS rank, country, city,
       avg_value, n_values
FROM c QUALIFY rank <= 10""",
        "country_pm25_rank": f"""{D},
c AS (SELECT country, {mean} AS avg_value, count(value) AS n_values, count(DISTINCT location) AS n_stations
      FROM d WHERE {pm} AND {win} AND country IS NOT NULL GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY avg_value DESC) AS INTEGER) AS rank FROM c""",
        "station_rank_within_country": f"""{D},
l AS (SELECT location, list(country ORDER BY utc_ts DESC, parameter DESC)[1] AS country FROM d GROUP BY 1),
s AS (SELECT location, any_value(l.country) AS country, {mean} AS avg_value, count(value) AS n_values
      FROM d JOIN l USING (location) WHERE {pm} GROUP BY 1)
SELECT country, location, avg_value, n_values,
       CAST(rank() OVER (PARTITION BY country ORDER BY avg_value DESC) AS INTEGER) AS rank,
       percent_rank() OVER (PARTITION BY country ORDER BY avg_value DESC) AS pct_rank
FROM s WHERE country IS NOT NULL""",
        "pm25_quantiles_by_country": f"""{D},
c AS (SELECT country, value, count(*) AS k FROM d WHERE {pm} AND {win} AND country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT country, value, sum(k) OVER (PARTITION BY country ORDER BY value) AS cum,
             sum(k) OVER (PARTITION BY country) AS n FROM c)
SELECT country, CAST(max(n) AS BIGINT) AS n_values, {qsel} FROM r GROUP BY 1""",
    }


# Reference SQL of the exact rankings and quantiles, by job name.
RANKING_SQL = _sql()
