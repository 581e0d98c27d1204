"""Per-station time series: rolling means, gaps, spikes, uptime, gap filling,
exceedance streaks, trends, outliers and attribute history.

Ordering a station's readings is the expensive part at scale: one mobile
station can hold a tenth of the feed, and a window partitioned by station
alone would put all of it in one task.  Per-reading operations therefore
partition by station *and* time bucket:

* :func:`time_buckets` gives a station narrower buckets the more readings it has;
* :func:`previous_row` orders readings inside a bucket and takes the last reading
  of the preceding non-empty bucket from a per-bucket summary;
* :func:`trailing_window_stats` takes running sums inside a bucket and adds the
  totals of the buckets before it.

Operations over hourly or daily aggregates (uptime runs, gap filling,
streaks) order at most one row per station-hour, which stays small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.dates import utc_hour_start
from aerolake.functions.stats import mean_value
from aerolake.operators.daily import city_daily_pm25, daily_station_average, pm25_values, with_values
from aerolake.operators.ranking import medians
from aerolake.schema import PM10, PM25, UGM3

# The columns that identify a reading, and its value.
READING = ("location", "parameter", "utc_ts", "value")
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _bucket(ts: str, bucket_us: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / bucket_us)


# Rows aimed at per time bucket of one key, and the bounds of a bucket's width.
BUCKET_ROWS = 200_000
MIN_BUCKET_US = 1_000
MAX_BUCKET_US = DAY_US


def time_buckets(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    target_rows: int = BUCKET_ROWS,
    max_us: int = MAX_BUCKET_US,
) -> DataFrame:
    """Add ``_b``, a time bucket index whose width is chosen per key.

    A key's width is its time span times ``target_rows`` over its row count,
    between 1 ms and ``max_us``: a quiet station gets day-wide buckets, a
    station sending a third of the feed gets buckets narrow enough to hold
    about ``target_rows`` rows each.  Widths come from one hash aggregation
    per key.  They are joined back without a pre-count (which would run the
    aggregation twice): adaptive execution broadcasts them when the
    aggregated size is small and otherwise splits a skewed key's partition.
    """
    micros = F.unix_micros(F.col(ts))
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), (F.max(micros) - F.min(micros) + 1).alias("_span")
    )
    width = F.least(
        F.lit(max_us),
        F.greatest(F.lit(MIN_BUCKET_US), F.floor(F.col("_span") * target_rows / F.col("_n"))),
    ).cast("long")
    widths = stats.select(*keys, width.alias("_w"))
    bucketed = df.join(widths, list(keys)).withColumn("_b", F.floor(micros / F.col("_w"))).drop("_w")
    # The join leaves all rows of a key in one partition, and a window over (key, bucket) would stay there.
    return bucketed.repartition(*keys, "_b")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    target_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``prev_<c>`` for each column of ``order`` and ``carry``: the values of
    the preceding row of the same ``keys`` in ``order``; null on the first row.

    ``order[0]`` must be a timestamp.  Rows are ordered inside (keys, time
    bucket) partitions, buckets sized per key by :func:`time_buckets`.  The first row of a bucket takes the
    last row of the nearest earlier non-empty bucket, from a window over the
    buckets' last rows (one row per key and bucket).  Every branch reads the
    same bucketed shuffle, which Spark computes once and reuses.  Keys must be
    non-null.
    """
    fields = list(dict.fromkeys([*order, *carry]))
    row = F.struct(*fields)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(*order)
    whole_bucket = Window.partitionBy(*keys, "_b")
    ranked = time_buckets(df, keys, order[0], target_rows).select(
        *df.columns,
        "_b",
        row.alias("_row"),
        F.lag(row).over(in_bucket).alias("_lag"),
        F.row_number().over(in_bucket).alias("_rn"),
        F.count(F.lit(1)).over(whole_bucket).alias("_n"),
    )
    lasts = ranked.where(F.col("_rn") == F.col("_n")).select(*keys, "_b", F.col("_row").alias("_last"))
    carry_in = lasts.select(
        *keys, "_b", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")).alias("_prev")
    )
    # A row struct is never null, so a null lag marks a bucket's first row.
    firsts = ranked.where(F.col("_lag").isNull()).join(carry_in, [*keys, "_b"], "left")
    others = ranked.where(F.col("_lag").isNotNull()).withColumn("_prev", F.col("_lag"))
    out = firsts.select(*df.columns, "_prev").unionByName(others.select(*df.columns, "_prev"))
    return out.select(*df.columns, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in fields])


def trailing_window_stats(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value: str,
    width_us: int,
    target_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Each row (keys, ts, value) with the sum and count of ``value`` over
    (ts - width, ts]; (keys, ts) must identify a row and ``value`` must be
    non-null.

    Computed from prefix sums, with no row copied: each row also emits a
    probe at ts - width; prefix sums over (keys) in time order are taken
    inside per-key time buckets and completed with the totals of earlier
    buckets (a window over one row per key and bucket).  The window is the
    row's prefix minus its probe's.  Sums are exact for values with up to six
    decimals; what a value has beyond DECIMAL(38, 6) is summed apart, as a double.
    """
    micros = F.unix_micros(F.col(ts))
    v = F.coalesce(F.col(value).try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    rest = F.col(value) - v.cast("double")
    rows = df.select(*keys, F.col(ts).alias("_at"), micros.alias("_t"), F.lit(0).alias("_kind"), v.alias("_v"),
                     rest.alias("_r"), F.lit(1).cast("long").alias("_c"), F.col(value).alias("_value"))
    probes = df.select(*keys, F.col(ts).alias("_at"), (micros - width_us).alias("_t"), F.lit(1).alias("_kind"),
                       F.lit(0).cast("decimal(28,6)").alias("_v"), F.lit(0.0).alias("_r"), F.lit(0).cast("long").alias("_c"),
                       F.lit(None).cast(df.schema[value].dataType).alias("_value"))
    events = time_buckets(
        rows.unionByName(probes).withColumn("_ts", F.timestamp_micros("_t")), keys, "_ts", target_rows
    )
    totals = events.groupBy(*keys, "_b").agg(
        F.sum("_v").alias("_bv"), F.sum("_r").alias("_br"), F.sum("_c").alias("_bc")
    )
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, "_b",
        F.coalesce(F.sum("_bv").over(before), F.lit(0).cast("decimal(38,6)")).alias("_cv"),
        F.coalesce(F.sum("_br").over(before), F.lit(0.0)).alias("_cr"),
        F.coalesce(F.sum("_bc").over(before), F.lit(0).cast("long")).alias("_cc"),
    )
    upto = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    prefix = events.join(carry, [*keys, "_b"]).select(
        *keys, "_at", "_kind", "_value",
        (F.col("_cv") + F.sum("_v").over(upto)).alias("_sv"),
        (F.col("_cr") + F.sum("_r").over(upto)).alias("_sr"),
        (F.col("_cc") + F.sum("_c").over(upto)).alias("_sc"),
    )
    at_row = prefix.where(F.col("_kind") == 0).drop("_kind")
    at_probe = prefix.where(F.col("_kind") == 1).select(
        *keys, "_at", F.col("_sv").alias("_pv"), F.col("_sr").alias("_pr"), F.col("_sc").alias("_pc")
    )
    out = at_row.join(at_probe, [*keys, "_at"])
    return out.select(
        *keys,
        F.col("_at").alias(ts),
        F.col("_value").alias(value),
        ((F.col("_sv") - F.col("_pv")).cast("double") + (F.col("_sr") - F.col("_pr"))).alias("window_sum"),
        (F.col("_sc") - F.col("_pc")).alias("window_count"),
    )


def station_rolling_24h_average(d: DataFrame, parameters: Sequence[str] = (PM25, PM10)) -> DataFrame:
    """Trailing 24-hour mean and count at each PM reading of each station.

    The window is (utc_ts - 24 h, utc_ts].  It is computed from exact prefix
    sums (:func:`trailing_window_stats`), so the work per task is bounded by
    the per-key time buckets, not by a station's whole history or a day of it.
    """
    keys = ["location", "parameter"]
    rows = with_values(d).where(F.col("parameter").isin(*parameters)).select(*keys, "utc_ts", "value")
    return trailing_window_stats(rows, keys, "utc_ts", "value", DAY_US).select(
        *keys,
        "utc_ts",
        "value",
        (F.col("window_sum") / F.col("window_count")).alias("avg_24h"),
        F.col("window_count").alias("n_24h"),
    )


def station_data_gaps(d: DataFrame, max_gap_hours: float = 6.0) -> DataFrame:
    """Silences longer than ``max_gap_hours`` between consecutive readings."""
    rows = with_values(d).select("location", "parameter", "utc_ts")
    p = previous_row(rows, ["location", "parameter"], ["utc_ts"], [])
    hours = (F.unix_micros("utc_ts") - F.unix_micros("prev_utc_ts")) / HOUR_US
    return p.where(F.col("prev_utc_ts").isNotNull()).select(
        "location",
        "parameter",
        F.col("prev_utc_ts").alias("gap_start"),
        F.col("utc_ts").alias("gap_end"),
        hours.alias("gap_hours"),
    ).where(F.col("gap_hours") > max_gap_hours)


def pm25_spikes(d: DataFrame, jump: float = 100.0, max_gap_hours: float = 2.0) -> DataFrame:
    """PM2.5 readings that exceed the station's previous reading by more than ``jump``,
    the previous reading being at most ``max_gap_hours`` earlier."""
    rows = pm25_values(d).select("location", "utc_ts", "value")
    p = previous_row(rows, ["location"], ["utc_ts"], ["value"])
    gap = (F.unix_micros("utc_ts") - F.unix_micros("prev_utc_ts")) / HOUR_US
    return p.where(
        F.col("prev_utc_ts").isNotNull() & (gap <= max_gap_hours) & (F.col("value") - F.col("prev_value") > jump)
    ).select("location", "utc_ts", "value", F.col("prev_utc_ts").alias("prev_ts"), "prev_value")


def _hours_with_data(d: DataFrame) -> DataFrame:
    return with_values(d).select("location", "parameter", utc_hour_start("utc_ts").alias("hour_start"))


def station_uptime_runs(d: DataFrame) -> DataFrame:
    """Maximal runs of consecutive UTC hours in which a station reported a pollutant."""
    hours = _hours_with_data(d).distinct()
    idx = F.floor(F.unix_micros("hour_start") / HOUR_US)
    w = Window.partitionBy("location", "parameter").orderBy("hour_start")
    islands = hours.withColumn("_grp", idx - F.row_number().over(w))
    return islands.groupBy("location", "parameter", "_grp").agg(
        F.min("hour_start").alias("run_start"),
        F.max("hour_start").alias("run_end"),
        F.count(F.lit(1)).alias("n_hours"),
    ).drop("_grp")


def hourly_gap_fill(d: DataFrame, max_fill_hours: int = 6) -> DataFrame:
    """Hourly means per station and pollutant, short gaps filled by linear interpolation."""
    hourly = (
        with_values(d)
        .groupBy("location", "parameter", utc_hour_start("utc_ts").alias("hour_start"))
        .agg(mean_value("value").alias("value"))
    )
    w = Window.partitionBy("location", "parameter").orderBy("hour_start")
    nxt = hourly.select(
        "*", F.lead("hour_start").over(w).alias("_next_h"), F.lead("value").over(w).alias("_next_v")
    )
    missing = ((F.unix_micros("_next_h") - F.unix_micros("hour_start")) / HOUR_US - 1).cast("int")
    gaps = nxt.where(missing.between(1, max_fill_hours)).select(
        "location", "parameter", "hour_start", "value", "_next_v", missing.alias("_m"),
        F.explode(F.sequence(F.lit(1), missing)).alias("_i"),
    )
    filled = gaps.select(
        "location",
        "parameter",
        F.timestamp_micros(F.unix_micros("hour_start") + F.col("_i") * HOUR_US).alias("hour_start"),
        (F.col("value") + (F.col("_next_v") - F.col("value")) * F.col("_i") / (F.col("_m") + 1)).alias("value"),
        F.lit(True).alias("filled"),
    )
    return hourly.withColumn("filled", F.lit(False)).unionByName(filled)


def pm25_exceedance_streaks(d: DataFrame, threshold: float = 35.0) -> DataFrame:
    """Runs of consecutive local days on which a city's mean PM2.5 exceeded ``threshold``."""
    days = city_daily_pm25(d, unit=UGM3).where(
        F.col("country").isNotNull() & F.col("city").isNotNull() & (F.col("avg_value") > threshold)
    )
    w = Window.partitionBy("country", "city").orderBy("local_date")
    islands = days.withColumn("_grp", F.date_sub("local_date", F.row_number().over(w).cast("int")))
    return islands.groupBy("country", "city", "_grp").agg(
        F.min("local_date").alias("start_date"),
        F.max("local_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("avg_value").alias("peak_avg"),
    ).drop("_grp")


TREND_ORIGIN = dt.date(2020, 1, 1)


def station_trend_slope(d: DataFrame, min_days: int = 3, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Least-squares trend of each station's daily mean PM2.5, per day since ``origin``."""
    daily = daily_station_average(d).where((F.col("parameter") == PM25) & F.col("avg_value").isNotNull())
    pts = daily.select("location", F.datediff("local_date", F.lit(origin)).cast("double").alias("x"),
                       F.col("avg_value").alias("y"))
    m = pts.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        (F.min("y") < F.max("y")).alias("_y_varies"),
    ).where(F.col("n_days") >= min_days)
    slope = F.col("_cxy") / F.col("_vx")
    return m.select(
        "location",
        "n_days",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(F.col("_y_varies"), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


def outlier_flags_mad(d: DataFrame, k: float = 5.0) -> DataFrame:
    """Readings more than ``k`` median absolute deviations from their station's median.

    Medians come from value counts (:func:`aerolake.operators.ranking.medians`), so
    no task holds all values of a station.  They are joined back without a
    pre-count; adaptive execution broadcasts them when small and splits the
    partition of a skewed station otherwise.
    """
    rows = with_values(d).select("location", "parameter", "utc_ts", "value")
    keys = ["location", "parameter"]
    dev = rows.join(medians(rows, keys), keys).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    # The join leaves all rows of a station in one partition, and counting its values would stay there.
    dev = dev.repartition(*keys, "_dev")
    mad = medians(dev.select(*keys, F.col("_dev").alias("value")), keys).withColumnRenamed("median", "mad")
    flagged = dev.join(mad, keys).where((F.col("mad") > 0) & (F.col("_dev") > k * F.col("mad")))
    return flagged.select("location", "parameter", "utc_ts", "value", "median", "mad")


ATTRIBUTES = ("country", "city", "sourceName", "sourceType")


def station_attribute_history(d: DataFrame) -> DataFrame:
    """Slowly changing history of each station's country, city and source.

    A run is a maximal stretch of the station's readings (by UTC instant,
    then pollutant) with equal attributes, nulls equal to nulls.  Run starts
    are found with :func:`previous_row`; the next run's start, which closes a
    run, is a window over run starts only (one row per attribute change).
    """
    rows = d.select("location", "utc_ts", "parameter", *ATTRIBUTES)
    p = previous_row(rows, ["location"], ["utc_ts", "parameter"], list(ATTRIBUTES))
    same = F.lit(True)
    for a in ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = p.where(F.col("prev_utc_ts").isNull() | ~same)
    w = Window.partitionBy("location").orderBy("utc_ts", "parameter")
    return starts.select(
        "location",
        F.col("utc_ts").alias("valid_from"),
        F.lead("utc_ts").over(w).alias("valid_to"),
        *ATTRIBUTES,
    ).withColumn("is_current", F.col("valid_to").isNull())


def write_history(history: DataFrame, path: str) -> None:
    """Rewrite the history table, so a rerun leaves the same rows."""
    history.write.mode("overwrite").parquet(path)


def _sql():
    from aerolake.operators.averages import _mean_sql
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL

    D = f"WITH d AS ({DEDUPED_MEASUREMENTS_SQL})"
    mean = _mean_sql()
    hour = "time_bucket(INTERVAL 1 HOUR, utc_ts)"
    attrs = ", ".join(ATTRIBUTES)
    changed = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in ATTRIBUTES)
    return {
        "station_rolling_24h_average": f"""{D}
SELECT location, parameter, utc_ts, value,
       CAST(sum(CAST(value AS DECIMAL(38,6))) OVER w AS DOUBLE) / count(value) OVER w AS avg_24h,
       count(value) OVER w AS n_24h
FROM d WHERE value IS NOT NULL AND parameter IN ('pm25', 'pm10')
WINDOW w AS (PARTITION BY location, parameter ORDER BY epoch_us(utc_ts)
             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)""",
        "station_data_gaps": f"""{D},
g AS (SELECT location, parameter, lag(utc_ts) OVER (PARTITION BY location, parameter ORDER BY utc_ts) AS gap_start,
             utc_ts AS gap_end FROM d WHERE value IS NOT NULL)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours FROM g
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 > 6""",
        "pm25_spikes": f"""{D},
s AS (SELECT location, utc_ts, value, lag(utc_ts) OVER w AS prev_ts, lag(value) OVER w AS prev_value
      FROM d WHERE parameter = 'pm25' AND value IS NOT NULL WINDOW w AS (PARTITION BY location ORDER BY utc_ts))
SELECT * FROM s WHERE prev_ts IS NOT NULL AND (epoch_us(utc_ts) - epoch_us(prev_ts)) / 3600000000.0 <= 2
  AND value - prev_value > 100""",
        "station_uptime_runs": f"""{D},
h AS (SELECT DISTINCT location, parameter, {hour} AS hour_start FROM d WHERE value IS NOT NULL),
g AS (SELECT *, epoch_us(hour_start) // 3600000000
             - row_number() OVER (PARTITION BY location, parameter ORDER BY hour_start) AS grp FROM h)
SELECT location, parameter, min(hour_start) AS run_start, max(hour_start) AS run_end, count(*) AS n_hours
FROM g GROUP BY location, parameter, grp""",
        "hourly_gap_fill": f"""{D},
h AS (SELECT location, parameter, {hour} AS hour_start, {mean} AS value FROM d WHERE value IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT *, lead(hour_start) OVER w AS nh, lead(value) OVER w AS nv FROM h
      WINDOW w AS (PARTITION BY location, parameter ORDER BY hour_start)),
m AS (SELECT *, CAST((epoch_us(nh) - epoch_us(hour_start)) / 3600000000 - 1 AS INTEGER) AS miss FROM n)
SELECT location, parameter, hour_start, value, false AS filled FROM h
UNION ALL
SELECT location, parameter, hour_start + i * INTERVAL 1 HOUR, value + (nv - value) * i / (miss + 1), true
FROM m, generate_series(1, miss) t(i) WHERE miss BETWEEN 1 AND 6""",
        "pm25_exceedance_streaks": f"""{D},
c AS (SELECT country, city, local_date, {mean} AS avg_value FROM d
      WHERE parameter = 'pm25' AND value IS NOT NULL AND unit = 'µg/m³' AND local_date IS NOT NULL
        AND country IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2, 3 HAVING {mean} > 35.0),
g AS (SELECT *, local_date - CAST(row_number() OVER (PARTITION BY country, city ORDER BY local_date) AS INTEGER) AS grp FROM c)
SELECT country, city, min(local_date) AS start_date, max(local_date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(avg_value) AS peak_avg FROM g GROUP BY country, city, grp""",
        "station_trend_slope": f"""{D},
s AS (SELECT location, local_date, {mean} AS y FROM d WHERE parameter = 'pm25' AND local_date IS NOT NULL
      GROUP BY 1, 2 HAVING count(value) > 0),
p AS (SELECT location, CAST(local_date - DATE '2020-01-01' AS DOUBLE) AS x, y FROM s)
SELECT location, count(*) AS n_days, covar_pop(x, y) / var_pop(x) AS slope,
       avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) AS intercept,
       CASE WHEN min(y) < max(y) THEN covar_pop(x, y) * covar_pop(x, y) / (var_pop(x) * var_pop(y)) END AS r2
FROM p GROUP BY 1 HAVING count(*) >= 3""",
        "outlier_flags_mad": f"""{D},
v AS (SELECT location, parameter, utc_ts, value FROM d WHERE value IS NOT NULL),
m AS (SELECT location, parameter, median(value) AS median FROM v GROUP BY 1, 2),
e AS (SELECT v.*, m.median, abs(v.value - m.median) AS dev FROM v JOIN m USING (location, parameter)),
a AS (SELECT location, parameter, median(dev) AS mad FROM e GROUP BY 1, 2)
SELECT e.location, e.parameter, utc_ts, value, median, mad FROM e JOIN a USING (location, parameter)
WHERE mad > 0 AND dev > 5 * mad""",
        "station_attribute_history": f"""{D},
c AS (SELECT location, utc_ts, parameter, {attrs},
             lag(utc_ts) OVER w IS NULL OR {changed} AS starts
      FROM d WINDOW w AS (PARTITION BY location ORDER BY utc_ts, parameter)),
s AS (SELECT location, utc_ts AS valid_from,
             lead(utc_ts) OVER (PARTITION BY location ORDER BY utc_ts, parameter) AS valid_to, {attrs}
      FROM c WHERE starts)
SELECT location, valid_from, valid_to, {attrs}, valid_to IS NULL AS is_current FROM s""",
    }


# Reference SQL of the series operators, by job name.
SERIES_SQL = _sql()
