"""Measurement identity and deduplication.

The feed re-delivers measurements: the same station, pollutant and UTC
instant re-fetched in a later file, mostly identical, sometimes corrected.
The identity of a measurement is (location, parameter, utc_ts); the copy that
counts is the one fetched last, by the file's ``last_modified``, then the
greater object key, then the greater line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.dates import fetch_date_of_key, local_hour, utc_instant
from aerolake.operators.joins import broadcast_if_small
from aerolake.schema import DEDUPED_COLUMNS, MEASUREMENT_KEY
from aerolake.sources.measurements import MEASUREMENT_LINES_SQL, parse_lines


def identified_rows(lines: DataFrame) -> DataFrame:
    """Parse the lines table (object_key, line_no, line) into measurement rows
    with ``utc_ts``, ``local_date``, ``local_hour``, ``fetch_date`` (the
    folder day of the file), ``latitude`` and ``longitude`` added."""
    rows = parse_lines(lines, keep=("object_key", "line_no", "line"), wire_dates=True)
    return rows.withColumns(
        {
            "utc_ts": utc_instant("utc_text"),
            "local_date": F.col("date.local"),
            "local_hour": local_hour("local_text"),
            "fetch_date": fetch_date_of_key("object_key"),
            "latitude": F.col("coordinates.latitude"),
            "longitude": F.col("coordinates.longitude"),
        }
    )


def keyed_rows(lines: DataFrame) -> DataFrame:
    """Identified rows that have a full identity (all three parts non-null)."""
    rows = identified_rows(lines)
    return rows.where(
        F.col("location").isNotNull() & F.col("parameter").isNotNull() & F.col("utc_ts").isNotNull()
    )


def dedupe_measurements(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per measurement identity, from its last-fetched copy.

    ``objects`` is the source listing (object_key, last_modified, ...).  The
    pick is one aggregation keyed by the identity: ``max_by`` over the fetch
    order, with a partial step before the shuffle, so repeated deliveries of
    one identity leave each task as one row.  Spark runs it sort-based (the
    kept row is a struct), which spills rather than failing; no station's
    history is ever gathered in one place.  ``n_copies`` counts every line
    with the identity.
    """
    files = broadcast_if_small(objects.select("object_key", "last_modified"))
    rows = keyed_rows(lines).join(files, "object_key", "left")
    payload = [c for c in DEDUPED_COLUMNS if c not in MEASUREMENT_KEY]
    best = rows.groupBy(*MEASUREMENT_KEY).agg(
        F.max_by(F.struct(*payload), F.struct("last_modified", "object_key", "line_no")).alias("_best"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return best.select(
        *[F.col(c) if c in MEASUREMENT_KEY else F.col(f"_best.{c}").alias(c) for c in DEDUPED_COLUMNS],
        "n_copies",
    )


def duplicate_measurement_audit(lines: DataFrame) -> DataFrame:
    """Identities delivered more than once, and how their copies disagree.

    ``n_identical`` is the number of copies that repeat an earlier copy's
    exact text; ``n_values`` the distinct non-null values among the copies.
    """
    rows = keyed_rows(lines)
    audit = rows.groupBy(*MEASUREMENT_KEY).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct(F.sha2("line", 256)).alias("_texts"),
        F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("fetch_date").alias("first_fetch"),
        F.max("fetch_date").alias("last_fetch"),
    )
    return audit.where(F.col("n_copies") >= 2).select(
        *MEASUREMENT_KEY,
        "n_copies",
        (F.col("n_copies") - F.col("_texts")).alias("n_identical"),
        "n_values",
        "min_value",
        "max_value",
        "first_fetch",
        "last_fetch",
    )


# Reference SQL (DuckDB) for the deduplicated measurements over aq_lines and
# source_objects.
DEDUPED_MEASUREMENTS_SQL = f"""
WITH m AS ({MEASUREMENT_LINES_SQL}),
ranked AS (
  SELECT m.*, o.last_modified,
         count(*) OVER (PARTITION BY location, parameter, utc_ts) AS n_copies,
         row_number() OVER (PARTITION BY location, parameter, utc_ts
                            ORDER BY o.last_modified DESC, m.object_key DESC, m.line_no DESC) AS rn
  FROM m LEFT JOIN source_objects o USING (object_key)
  WHERE location IS NOT NULL AND parameter IS NOT NULL AND utc_ts IS NOT NULL
)
SELECT location, parameter, utc_ts, local_date, local_hour, value, unit, country, city,
       latitude, longitude, sourceName, sourceType, mobile, fetch_date, n_copies
FROM ranked WHERE rn = 1
"""

DUPLICATE_MEASUREMENT_AUDIT_SQL = f"""
WITH m AS ({MEASUREMENT_LINES_SQL})
SELECT location, parameter, utc_ts, count(*) AS n_copies,
       count(*) - count(DISTINCT line) AS n_identical,
       count(DISTINCT value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       min(fetch_date) AS first_fetch, max(fetch_date) AS last_fetch
FROM m
WHERE location IS NOT NULL AND parameter IS NOT NULL AND utc_ts IS NOT NULL
GROUP BY location, parameter, utc_ts
HAVING count(*) >= 2
"""
