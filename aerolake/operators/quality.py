"""Data-quality audits over raw lines and parsed measurements.

They answer the questions a team asks before writing cleaning rules: which
sources send null or sentinel values, which units and code spellings occur,
which country codes or coordinates are wrong, which lines are broken, and
which fields drift into the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.dates import fetch_date_of_key, utc_date, utc_instant
from aerolake.operators.joins import broadcast_if_small
from aerolake.operators.reports import local_date_between
from aerolake.schema import DEFAULT_END, DEFAULT_START, MEASUREMENT_FIELDS, PM_PARAMETERS
from aerolake.sources.measurements import MEASUREMENT_LINES_SQL, is_blank, is_json_object, parse_lines

SENTINEL = -999.0


def value_quality_by_source(measurements: DataFrame) -> DataFrame:
    """Null, negative and sentinel (-999) values per ``sourceName``."""
    v = F.col("value")
    return (
        measurements.groupBy("sourceName")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(v.isNull()).alias("n_null_value"),
            F.count_if(v < 0).alias("n_negative"),
            F.count_if(v == SENTINEL).alias("n_sentinel"),
        )
        .withColumn("null_share", F.col("n_null_value") / F.col("n_rows"))
    )


def unit_mix_by_parameter(measurements: DataFrame) -> DataFrame:
    """Rows and stations per (parameter, unit) as decoded from JSON."""
    return (
        measurements.where(F.col("parameter").isNotNull())
        .groupBy("parameter", "unit")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("location").alias("n_stations"))
    )


def canonical_code(raw):
    """A pollutant code with surrounding white space and dots removed, lower-cased."""
    return F.regexp_replace(F.lower(F.regexp_replace(raw, r"^\s+|\s+$", "")), r"\.", "")


def parameter_code_variants(measurements: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Every raw pollutant spelling, its canonical code and whether either matches the lookup."""
    codes = broadcast_if_small(pollutants.select(F.col("parameter").alias("_code")).distinct())
    raw = (
        measurements.where(F.col("parameter").isNotNull())
        .groupBy(F.col("parameter").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("canonical", canonical_code(F.col("raw")))
    )
    exact = codes.select(F.col("_code").alias("raw"), F.lit(True).alias("exact_match"))
    canon = codes.select(F.col("_code").alias("canonical"), F.lit(True).alias("canonical_match"))
    return (
        raw.join(exact, "raw", "left")
        .join(canon, "canonical", "left")
        .select(
            "raw",
            "canonical",
            F.coalesce("exact_match", F.lit(False)).alias("exact_match"),
            F.coalesce("canonical_match", F.lit(False)).alias("canonical_match"),
            "n_rows",
        )
    )


def country_code_audit(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Country values (null included) that are not exactly a lookup code.

    ``parsed`` carries the ``is_object`` flag of :func:`parse_lines`; rows of
    broken lines are left out.  ``fixable`` tells whether trimming and
    upper-casing the value gives a code.
    """
    codes = broadcast_if_small(countries.select(F.col("code")).distinct())
    rows = parsed.where(F.col("is_object"))
    unknown = rows.join(codes, rows["country"] == codes["code"], "left_anti")
    audit = unknown.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("location").alias("n_stations")
    )
    fix = codes.select(F.col("code").alias("_fixed"))
    return (
        audit.join(fix, F.upper(F.trim(audit["country"])) == fix["_fixed"], "left")
        .select(
            "country",
            "n_rows",
            "n_stations",
            F.when(F.col("country").isNull(), F.lit(False))
            .otherwise(F.col("_fixed").isNotNull())
            .alias("fixable"),
        )
    )


def coordinate_quality_audit(measurements: DataFrame) -> DataFrame:
    """Per station: readings with missing, (0, 0) or out-of-range coordinates.

    A reading counts in one class only: missing, else zero, else out of range.
    """
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    missing = F.col("coordinates").isNull() | lat.isNull() | lon.isNull()
    zero = ~missing & (lat == 0.0) & (lon == 0.0)
    out = ~missing & ~zero & (~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0))
    return (
        measurements.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(missing).alias("n_missing"),
            F.count_if(zero).alias("n_zero"),
            F.count_if(out).alias("n_out_of_range"),
        )
    )


@F.pandas_udf(T.StringType())
def city_key(city):
    """NFKD-decomposed, accent-free, lower-cased, space-normalised city name."""
    import unicodedata

    def one(s):
        if s is None:
            return None
        d = unicodedata.normalize("NFKD", s)
        d = "".join(ch for ch in d if not unicodedata.combining(ch))
        return " ".join(d.lower().split())

    return city.map(one)


def city_name_variants(measurements: DataFrame) -> DataFrame:
    """City spellings that differ only in case, spacing or accents.

    Spellings are counted first (one row per country and raw city), so the
    Python key function runs once per distinct spelling, not per reading.
    """
    spellings = (
        measurements.where(F.col("city").isNotNull())
        .groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("city_key", city_key(F.col("city")))
    )
    groups = spellings.groupBy("country", "city_key").agg(
        F.array_sort(F.collect_list("city")).alias("variants"), F.sum("_n").alias("n_rows")
    )
    return groups.where(F.size("variants") >= 2)


def attribution_sources(measurements: DataFrame) -> DataFrame:
    """Readings, stations and URLs per attribution name (null name its own group).

    Names are made distinct inside each reading before exploding, so a reading
    listing a name twice counts once without keying any shuffle by reading;
    URLs are counted from a second explode.  Both sides are hash aggregations
    by name, merged by a union and a final grouping.
    """
    names = measurements.select(
        "location", F.explode(F.array_distinct(F.col("attribution.name"))).alias("name")
    )
    readings = names.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("location").alias("n_stations"),
        F.lit(0).cast("long").alias("n_urls"),
    )
    credits = measurements.select(F.explode("attribution").alias("_a")).select(
        F.col("_a.name").alias("name"), F.col("_a.url").alias("url")
    )
    urls = credits.groupBy("name").agg(
        F.lit(0).cast("long").alias("n_lines"),
        F.lit(0).cast("long").alias("n_stations"),
        F.count_distinct("url").alias("n_urls"),
    )
    return (
        readings.unionByName(urls)
        .groupBy("name")
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_stations").alias("n_stations"), F.sum("n_urls").alias("n_urls"))
        .where(F.col("n_lines") > 0)
    )


def averaging_period_mix(measurements: DataFrame) -> DataFrame:
    """Readings and stations per pollutant and averaging period."""
    return (
        measurements.where(F.col("parameter").isNotNull())
        .groupBy(
            "parameter",
            F.col("averagingPeriod.unit").alias("period_unit"),
            F.col("averagingPeriod.value").alias("period_value"),
        )
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("location").alias("n_stations"))
    )


def _starts_with_date(s):
    return s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}") & F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd").isNotNull()


def classify_lines(lines: DataFrame, keep=("object_key", "line_no")) -> DataFrame:
    """Every line with its measurement fields and ``reason``: why it cannot
    serve as a measurement, or null for a good line.

    Reasons, first that applies: ``empty`` (blank), ``not_json`` (not one
    complete JSON object), ``no_parameter``, ``no_local_date`` (absent, null
    or not starting with a valid yyyy-MM-dd), ``bad_value`` (present but
    neither a number nor null).  Keys are case-sensitive, and unknown keys
    are no reason.  ``keep`` columns of ``lines`` are carried through.
    """
    keep = tuple(keep)
    parsed = parse_lines(lines, keep=(*keep, "line"), wire_dates=True, flag_valid=True, keep_blank=True)
    raw_value = F.get_json_object("line", "$.value")
    reason = (
        F.when(is_blank("line"), F.lit("empty"))
        .when(~F.col("is_object"), F.lit("not_json"))
        .when(F.col("parameter").isNull(), F.lit("no_parameter"))
        .when(F.col("local_text").isNull() | ~_starts_with_date(F.col("local_text")), F.lit("no_local_date"))
        .when(F.col("value").isNull() & raw_value.isNotNull(), F.lit("bad_value"))
    )
    return parsed.select(*keep, "line", *MEASUREMENT_FIELDS, reason.alias("reason"))


def line_verdicts(lines: DataFrame) -> DataFrame:
    """:func:`classify_lines` over the lines table (object_key, line_no, line)."""
    return classify_lines(lines, ("object_key", "line_no"))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """The quarantined lines: object_key, line_no and reason."""
    return line_verdicts(lines).where(F.col("reason").isNotNull()).select("object_key", "line_no", "reason")


def split_bad_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good measurement rows with their line identity, quarantine rows)."""
    v = line_verdicts(lines)
    good = v.where(F.col("reason").isNull()).select("object_key", "line_no", *MEASUREMENT_FIELDS)
    bad = v.where(F.col("reason").isNotNull()).select("object_key", "line_no", "line", "reason")
    return good, bad


def parse_error_rate_by_object(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Lines and broken lines per listed file, files without lines included."""
    broken = ~is_json_object("line")
    per_file = lines.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(broken).alias("_b"),
        F.max_by(broken, "line_no").alias("last_line_broken"),
    )
    return objects.select("object_key").join(per_file, "object_key", "left").select(
        "object_key",
        F.coalesce("_n", F.lit(0)).alias("n_lines"),
        F.coalesce("_b", F.lit(0)).alias("n_broken"),
        (F.col("_b") / F.nullif(F.col("_n"), F.lit(0))).alias("broken_share"),
        "last_line_broken",
    )


KNOWN_FIELDS = tuple(sorted(MEASUREMENT_FIELDS))


def unknown_fields_by_day(lines: DataFrame) -> DataFrame:
    """Top-level keys outside the 13 known fields, per folder day."""
    keys = F.array_distinct(F.json_object_keys("line"))
    return (
        lines.where(is_json_object("line"))
        .select(fetch_date_of_key("object_key").alias("fetch_date"), F.explode(keys).alias("field"))
        .where(~F.col("field").isin(*KNOWN_FIELDS))
        .groupBy("fetch_date", "field")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def late_rows_by_fetch_day(lines: DataFrame) -> DataFrame:
    """Lines filed one or more days after their UTC day, per folder day and delay."""
    rows = parse_lines(lines, keep=("object_key",), wire_dates=True)
    delay = F.datediff(fetch_date_of_key("object_key"), utc_date(utc_instant("utc_text")))
    return (
        rows.select(fetch_date_of_key("object_key").alias("fetch_date"), delay.alias("delay_days"), "location")
        .where(F.col("delay_days") >= 1)
        .groupBy("fetch_date", "delay_days")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("location").alias("n_stations"))
    )


def utc_local_window_shift(
    lines: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """PM lines whose window membership changes if the UTC date replaces the local date."""
    rows = parse_lines(lines, keep=("object_key", "line_no")).where(F.col("parameter").isin(*PM_PARAMETERS))
    local_in = F.coalesce(local_date_between(start, end, F.col("date.local")), F.lit(False))
    utc_in = F.coalesce(local_date_between(start, end, F.col("date.utc")), F.lit(False))
    return rows.where(local_in != utc_in).select(
        "object_key",
        "line_no",
        "parameter",
        F.col("date.local").alias("local_date"),
        F.col("date.utc").alias("utc_date"),
        F.when(local_in, F.lit("leaves")).otherwise(F.lit("enters")).alias("direction"),
    )


def folder_window_mismatch(
    lines: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """All-PM report rows counted by whether their file's folder day is in the window."""
    rows = parse_lines(lines, keep=("object_key",))
    tagged = (
        rows.where(F.col("parameter").isin(*PM_PARAMETERS))
        .where(local_date_between(start, end))
        .select(
            "parameter",
            F.coalesce(fetch_date_of_key("object_key").between(F.lit(start), F.lit(end)), F.lit(False)).alias(
                "folder_in_window"
            ),
        )
    )
    return tagged.groupBy("parameter", "folder_in_window").agg(F.count(F.lit(1)).alias("n_rows"))


def report_with_country_names(report: DataFrame, countries: DataFrame) -> DataFrame:
    """Report rows with the English country name (null when the code is not exact)."""
    names = broadcast_if_small(countries.select(F.col("code"), F.col("name").alias("country_name")))
    return report.join(names, report["country"] == names["code"], "left").select(
        "country", "country_name", "parameter", "location", "date", "value"
    )


def approx_distinct_stations_by_country(measurements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per country (relative SD ``rsd``)."""
    return (
        measurements.where(F.col("location").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("location", rsd).cast("double").alias("approx_stations"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over aq_lines, source_objects, countries, pollutants.

_M = f"WITH m AS ({MEASUREMENT_LINES_SQL})"

VALUE_QUALITY_BY_SOURCE_SQL = f"""{_M}
SELECT sourceName, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null_value,
       count(*) FILTER (WHERE value < 0) AS n_negative, count(*) FILTER (WHERE value = -999) AS n_sentinel,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share
FROM m GROUP BY sourceName
"""

UNIT_MIX_BY_PARAMETER_SQL = f"""{_M}
SELECT parameter, unit, count(*) AS n_rows, count(DISTINCT location) AS n_stations
FROM m WHERE parameter IS NOT NULL GROUP BY parameter, unit
"""

PARAMETER_CODE_VARIANTS_SQL = f"""{_M},
r AS (SELECT parameter AS raw, count(*) AS n_rows FROM m WHERE parameter IS NOT NULL GROUP BY parameter),
c AS (SELECT raw, n_rows, replace(lower(trim(raw)), '.', '') AS canonical FROM r)
SELECT raw, canonical,
       raw IN (SELECT parameter FROM pollutants) AS exact_match,
       canonical IN (SELECT parameter FROM pollutants) AS canonical_match, n_rows
FROM c
"""

COUNTRY_CODE_AUDIT_SQL = f"""{_M}
SELECT country, count(*) AS n_rows, count(DISTINCT location) AS n_stations,
       coalesce(upper(trim(country)) IN (SELECT code FROM countries), false) AS fixable
FROM m
WHERE is_object
  AND (country IS NULL OR country NOT IN (SELECT code FROM countries))
GROUP BY country
"""

COORDINATE_QUALITY_AUDIT_SQL = f"""{_M},
c AS (SELECT location, (NOT coalesce(has_coordinates, false) OR latitude IS NULL OR longitude IS NULL) AS missing,
             latitude, longitude FROM m WHERE location IS NOT NULL)
SELECT location, count(*) AS n_rows, count(*) FILTER (WHERE missing) AS n_missing,
       count(*) FILTER (WHERE NOT missing AND latitude = 0 AND longitude = 0) AS n_zero,
       count(*) FILTER (WHERE NOT missing AND NOT (latitude = 0 AND longitude = 0)
                        AND (latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180))
         AS n_out_of_range
FROM c GROUP BY location
"""

PARSE_ERROR_RATE_BY_OBJECT_SQL = """
WITH l AS (SELECT object_key, line_no,
                  NOT (json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END) = 'OBJECT') AS broken FROM aq_lines),
f AS (SELECT object_key, count(*) AS n, count(*) FILTER (WHERE broken) AS b,
             arg_max(broken, line_no) AS last_broken FROM l GROUP BY object_key)
SELECT o.object_key, coalesce(f.n, 0) AS n_lines, coalesce(f.b, 0) AS n_broken,
       f.b / nullif(f.n, 0) AS broken_share, f.last_broken AS last_line_broken
FROM source_objects o LEFT JOIN f USING (object_key)
"""

UNKNOWN_FIELDS_BY_DAY_SQL = f"""{_M},
k AS (SELECT DISTINCT object_key, line_no, fetch_date, unnest(json_keys(line)) AS field
      FROM m WHERE is_object)
SELECT fetch_date, field, count(*) AS n_lines FROM k
WHERE field NOT IN ({", ".join(f"'{k}'" for k in KNOWN_FIELDS)})
GROUP BY fetch_date, field
"""

LATE_ROWS_BY_FETCH_DAY_SQL = f"""{_M},
d AS (SELECT fetch_date, CAST(fetch_date - CAST(utc_ts AS DATE) AS INTEGER) AS delay_days, location
      FROM m WHERE utc_ts IS NOT NULL)
SELECT fetch_date, delay_days, count(*) AS n_lines, count(DISTINCT location) AS n_stations
FROM d WHERE delay_days >= 1 GROUP BY fetch_date, delay_days
"""

UTC_LOCAL_WINDOW_SHIFT_SQL = f"""{_M},
w AS (SELECT object_key, line_no, parameter, local_date, utc_date,
             coalesce(local_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25', false) AS l_in,
             coalesce(utc_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25', false) AS u_in
      FROM m WHERE parameter IN ('pm25', 'pm10'))
SELECT object_key, line_no, parameter, local_date, utc_date,
       CASE WHEN l_in THEN 'leaves' ELSE 'enters' END AS direction
FROM w WHERE l_in <> u_in
"""

FOLDER_WINDOW_MISMATCH_SQL = f"""{_M}
SELECT parameter, coalesce(fetch_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25', false) AS folder_in_window,
       count(*) AS n_rows
FROM m WHERE parameter IN ('pm25', 'pm10') AND local_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'
GROUP BY 1, 2
"""

REPORT_WITH_COUNTRY_NAMES_SQL = f"""{_M}
SELECT m.country, c.name AS country_name, parameter, location, local_date AS date, value
FROM m LEFT JOIN countries c ON m.country = c.code
WHERE parameter IN ('pm25', 'pm10') AND local_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25'
"""

AVERAGING_PERIOD_MIX_SQL = f"""
WITH m AS (
  SELECT json_extract_string(j, '$.parameter') AS parameter,
         json_extract_string(j, '$.location') AS location,
         json_type(j, '$.averagingPeriod') = 'OBJECT' AS has_period,
         json_extract_string(j, '$.averagingPeriod.unit') AS period_unit,
         CASE WHEN json_type(j, '$.averagingPeriod.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              THEN CAST(json_extract(j, '$.averagingPeriod.value') AS DOUBLE) END AS period_value
  FROM (SELECT CASE WHEN json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END) = 'OBJECT' THEN line ELSE '{{}}' END AS j
        FROM aq_lines WHERE NOT regexp_matches(line, '^[ \\t\\r\\n]*$')))
SELECT parameter, period_unit, period_value, count(*) AS n_rows, count(DISTINCT location) AS n_stations
FROM m WHERE parameter IS NOT NULL GROUP BY 1, 2, 3
"""

QUARANTINE_BAD_LINES_SQL = f"""{_M}
SELECT object_key, line_no,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN parameter IS NULL THEN 'no_parameter'
            WHEN local_text IS NULL OR NOT regexp_matches(local_text, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 OR try_strptime(substr(local_text, 1, 10), '%Y-%m-%d') IS NULL THEN 'no_local_date'
            WHEN value_type NOT IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                 THEN 'bad_value' END AS reason
FROM m
WHERE reason IS NOT NULL
UNION ALL
SELECT object_key, line_no, 'empty' FROM aq_lines WHERE regexp_matches(line, '^[ \\t\\r\\n]*$')
"""
