"""Current air quality, frozen sensors, and revisions of published readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.stats import mean_value
from aerolake.operators.daily import pm25_values
from aerolake.operators.dedupe import keyed_rows
from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.series import BUCKET_ROWS, HOUR_US, time_buckets
from aerolake.schema import DEFAULT_END, DEFAULT_START, MEASUREMENT_KEY, PM_PARAMETERS, UGM3


def pm25_nowcast(d: DataFrame) -> DataFrame:
    """Hourly PM2.5 NowCast per station: a mean of the last 12 hours that weighs recent ones more when values change.

    Hours without readings are left out; two of the last three must have some.  The weight of an hour is a power of the smallest
    hourly mean over the largest, at least 0.5.  A station is ordered by its hours, not by its readings.
    """
    usable = pm25_values(d).where((F.col("unit") == UGM3) & (F.col("value") >= 0))
    hours = usable.groupBy("location", F.floor(F.unix_micros("utc_ts") / HOUR_US).alias("h")).agg(mean_value("value").alias("c"))
    # An hour without readings has a value if the two before it have.
    slots = hours.unionByName(hours.select("location", (F.col("h") + 1).alias("h"), F.lit(None).cast("double").alias("c")))
    slots = slots.groupBy("location", "h").agg(F.max("c").alias("c"))
    by_hour = Window.partitionBy("location").orderBy("h")
    known = F.when(F.col("c").isNotNull(), F.struct("h", "c"))
    seen = slots.select(
        "location", "h", F.count("c").over(by_hour.rangeBetween(-2, 0)).alias("recent"), F.collect_list(known).over(by_hour.rangeBetween(-11, 0)).alias("seen")
    ).where(F.col("recent") >= 2)
    values = F.transform("seen", lambda x: x["c"])
    ratio = F.when(F.array_max(values) > 0, F.greatest(F.array_min(values) / F.array_max(values), F.lit(0.5))).otherwise(1.0)
    weighed = seen.withColumn("w", ratio)

    def total(value) -> F.Column:
        return F.aggregate("seen", F.lit(0.0), lambda sum_, x: sum_ + F.pow("w", F.col("h") - x["h"]) * value(x))

    return weighed.select(
        "location", F.timestamp_micros(F.col("h") * HOUR_US).alias("hour_start"), (total(lambda x: x["c"]) / total(lambda x: F.lit(1.0))).alias("nowcast"),
        F.size("seen").alias("n_hours"),
    )


def stuck_sensor_runs(d: DataFrame, min_readings: int = 5, target_rows: int = BUCKET_ROWS) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive readings of a station and pollutant with exactly the same value.

    Runs are first found inside time buckets, so a busy station is spread over tasks.  Only the first and the last run of a
    bucket can go on in another; these few are then put together.
    """
    keys = ["location", "parameter"]
    rows = time_buckets(d.where(F.col("value").isNotNull()).select(*keys, "utc_ts", "value"), keys, "utc_ts", target_rows)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("utc_ts")
    starts = F.when(F.col("value") == F.lag("value").over(in_bucket), 0).otherwise(1)
    numbered = rows.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_bucket))
    runs = numbered.groupBy(*keys, "_b", "_run").agg(
        F.min("utc_ts").alias("run_start"), F.max("utc_ts").alias("run_end"), F.first("value").alias("value"), F.count("*").alias("n_readings")
    ).withColumn("_last", F.max("_run").over(Window.partitionBy(*keys, "_b")))
    outer = (F.col("_run") == 1) | (F.col("_run") == F.col("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b", "_run")
    goes_on = (F.col("value") == F.lag("value").over(by_bucket)) & (F.col("_b") != F.lag("_b").over(by_bucket))
    joined = runs.where(outer).withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_whole", F.sum("_starts").over(by_bucket))
    across = joined.groupBy(*keys, "_whole").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.first("value").alias("value"), F.sum("n_readings").alias("n_readings")
    )
    columns = [*keys, "run_start", "run_end", "value", "n_readings"]
    return runs.where(~outer).select(*columns).unionByName(across.select(*columns)).where(F.col("n_readings") >= min_readings)


def report_revisions(
    lines: DataFrame, objects: DataFrame, published_at: dt.datetime = dt.datetime(2020, 1, 26, tzinfo=dt.timezone.utc), start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """What later files changed in a window's PM readings since ``published_at``: readings added, revised or removed.

    One aggregation picks each reading's latest copy twice: among all files, and among those that existed then.
    """
    files = broadcast_if_small(objects.select("object_key", "last_modified"))
    rows = keyed_rows(lines).where(F.col("parameter").isin(*PM_PARAMETERS)).join(files, "object_key", "left")
    copy, order = F.struct("local_date", "value", "unit"), F.struct("last_modified", "object_key", "line_no")
    then = F.col("last_modified") < F.lit(published_at)
    best = rows.groupBy(*MEASUREMENT_KEY).agg(F.max_by(copy, F.when(then, order)).alias("old"), F.max_by(copy, order).alias("new"))
    old, new = (F.coalesce(F.col(f"{side}.local_date").between(F.lit(start), F.lit(end)), F.lit(False)) for side in ("old", "new"))
    differs = ~(F.col("old.value").eqNullSafe(F.col("new.value")) & F.col("old.unit").eqNullSafe(F.col("new.unit")))
    change = F.when(new & ~old, "added").when(old & ~new, "removed").when(old & new & differs, "revised")
    return best.select(
        *MEASUREMENT_KEY, change.alias("change"), F.when(old, F.col("old.value")).alias("old_value"), F.when(new, F.col("new.value")).alias("new_value"),
        F.when(old, F.col("old.unit")).alias("old_unit"), F.when(new, F.col("new.unit")).alias("new_unit"),
    ).where(F.col("change").isNotNull())


def _sql() -> dict[str, str]:
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL

    then = DEDUPED_MEASUREMENTS_SQL.replace(
        "FROM aq_lines", "FROM (SELECT l.* FROM aq_lines l JOIN source_objects o USING (object_key) WHERE o.last_modified < TIMESTAMP '2020-01-26')"
    )
    chosen = "parameter IN ('pm25', 'pm10') AND local_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'"
    return {
        "pm25_nowcast": f"""WITH d AS ({DEDUPED_MEASUREMENTS_SQL}),
c AS MATERIALIZED (SELECT location, epoch_us(utc_ts) // 3600000000 AS h, CAST(sum(CAST(value AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS c FROM d
      WHERE parameter = 'pm25' AND unit = 'µg/m³' AND value >= 0 GROUP BY 1, 2),
n AS (SELECT location, h + i AS h, i, c FROM c, (SELECT unnest(range(12)) AS i)),
w AS (SELECT location, h, CASE WHEN max(c) = 0 THEN 1 ELSE greatest(min(c) / max(c), 0.5) END AS w FROM n GROUP BY 1, 2
      HAVING count(*) FILTER (WHERE i <= 2) >= 2)
SELECT location, make_timestamp(h * 3600000000) AS hour_start, sum(pow(w, i) * c) / sum(pow(w, i)) AS nowcast, CAST(count(*) AS INTEGER) AS n_hours
FROM n JOIN w USING (location, h) GROUP BY 1, 2""",
        "stuck_sensor_runs": f"""WITH d AS ({DEDUPED_MEASUREMENTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY location, parameter ORDER BY utc_ts)
                - row_number() OVER (PARTITION BY location, parameter, value ORDER BY utc_ts) AS run FROM d WHERE value IS NOT NULL)
SELECT location, parameter, min(utc_ts) AS run_start, max(utc_ts) AS run_end, value, count(*) AS n_readings
FROM r GROUP BY location, parameter, value, run HAVING count(*) >= 5""",
        "report_revisions": f"""WITH old AS (SELECT * FROM ({then}) WHERE {chosen}), new AS (SELECT * FROM ({DEDUPED_MEASUREMENTS_SQL}) WHERE {chosen}),
c AS (SELECT location, parameter, utc_ts, CASE WHEN old.n_copies IS NULL THEN 'added' WHEN new.n_copies IS NULL THEN 'removed'
             WHEN old.value IS DISTINCT FROM new.value OR old.unit IS DISTINCT FROM new.unit THEN 'revised' END AS change,
             old.value AS old_value, new.value AS new_value, old.unit AS old_unit, new.unit AS new_unit
      FROM old FULL JOIN new USING (location, parameter, utc_ts))
SELECT * FROM c WHERE change IS NOT NULL""",
    }


# Reference SQL (DuckDB) of the jobs above, by job name.
MONITORING_SQL = _sql()
