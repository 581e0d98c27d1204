"""Parsing newline-delimited JSON readings into the typed measurement schema.

The feed is dirty: broken lines, mistyped fields, unknown keys and keys in
another case.  Parsing is Spark's ``from_json`` in its default permissive
mode, which gives these rules:

* a blank line gives no row;
* a line that is not a JSON object gives a row with every field null;
* a field whose JSON type does not fit (a quoted number for ``value``, a number
  for a name) is null, nested fields too, while the rest of the row survives; whole numbers become doubles;
* keys match case-sensitively and unknown keys are ignored;
* strings are kept as written, escapes decoded.

Dates are read as text and turned into calendar dates by
:func:`aerolake.functions.calendar_date`, i.e. the date written in the
string, with no time-zone conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.dates import calendar_date
from aerolake.schema import MEASUREMENT_FIELDS, WIRE_SCHEMA

_BLANK = r"^[ \t\r\n]*$"
# A line is parsed as the field ``r`` of a larger object, whose last field is only
# reached if the line is complete.  A line that closes ``r`` early adds keys to that object.
_WRAPPED = T.StructType([T.StructField("r", WIRE_SCHEMA), T.StructField("ok", T.BooleanType())])
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TEXT_FIELDS = tuple(f.name for f in WIRE_SCHEMA.fields if isinstance(f.dataType, T.StringType))
# A key of a text field, at any depth, before a value that is neither text nor null.
_NOT_TEXT = r'"(' + "|".join((*_TEXT_FIELDS, "name", "url")) + r')"\s*:\s*[^\s"n]'


def _wrapped(line: Column) -> Column:
    return F.concat(F.lit('{"r":'), line, F.lit(',"ok":true}'))


def _has_one_value(line: Column) -> Column:
    return F.json_object_keys(_wrapped(line)).eqNullSafe(F.array(F.lit("r"), F.lit("ok")))


def is_json_object(line: Column | str = "line") -> Column:
    """True for a line that is exactly one valid JSON object."""
    c = F.col(line) if isinstance(line, str) else line
    ok = F.from_json(_wrapped(c), "ok boolean", _STRICT)["ok"]
    return F.coalesce(ok & c.rlike(r"^\s*\{") & _has_one_value(c), F.lit(False))


def is_blank(line: Column | str = "line") -> Column:
    """True for a line that is empty or only JSON white space."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(_BLANK)


def parse_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = (),
    wire_dates: bool = False,
    flag_valid: bool = False,
    keep_blank: bool = False,
) -> DataFrame:
    """Parse a DataFrame of JSON lines into measurement rows.

    Returns the 13 measurement fields in schema order, followed by the
    ``keep`` columns of ``lines``.  With ``wire_dates`` the raw date strings
    are added as ``local_text`` and ``utc_text``, for jobs that need the time
    of day or the UTC instant.  With ``flag_valid`` a boolean ``is_object``
    tells whether the line was one well-formed JSON object.  With ``keep_blank``
    a blank line gives a row, with every field null.
    """
    # The parsed record is produced by a generator over a one-element array,
    # so each line is parsed exactly once: later filters on its fields cannot
    # be pushed below the parse and re-evaluate it per field.
    line = F.col(line_col)
    looked_at = F.struct(
        F.from_json(_wrapped(line), _WRAPPED, _STRICT).alias("_p"),
        _has_one_value(line).alias("_single"),
        # The parser turns numbers and objects into text; the few lines that may have one are kept to look up its type.
        F.when(line.rlike(_NOT_TEXT), line).alias("_mistyped"),
    )
    rows = lines if keep_blank else lines.where(~is_blank(line_col))
    parsed = rows.select(*keep, F.inline(F.array(looked_at))).select(
        *keep, "_p.r.*", "_mistyped", (F.coalesce("_p.ok", F.lit(False)) & F.col("_p.r").isNotNull() & F.col("_single")).alias("_whole")
    )
    # The permissive parser keeps the fields read before a syntax error.  A
    # line that is not one JSON object must give an all-null row.
    whole = F.col("_whole")
    record = F.try_parse_json("_mistyped")

    def text(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    def field(name: str) -> Column:
        if name in _TEXT_FIELDS:
            typed = text(F.try_variant_get(record, f"$.{name}", "variant"))
        elif name == "averagingPeriod":
            typed = F.when(F.col(name).isNotNull(), F.col(name).withField("unit", text(F.try_variant_get(record, "$.averagingPeriod.unit", "variant"))))
        elif name == "attribution":
            items = F.try_variant_get(record, "$.attribution", "array<struct<name:variant,url:variant>>")
            named = F.transform(items, lambda x: F.when(x.isNotNull(), F.struct(text(x["name"]).alias("name"), text(x["url"]).alias("url"))))
            typed = F.when(F.col(name).isNotNull(), named)
        else:
            return F.col(name)
        return F.when(F.col("_mistyped").isNull(), F.col(name)).otherwise(typed)

    d = F.col("date")
    cols = [
        F.when(
            whole & d.isNotNull(),
            F.struct(
                calendar_date(d["local"]).alias("local"),
                calendar_date(d["utc"]).alias("utc"),
            ),
        ).alias("date")
        if name == "date"
        else F.when(whole, field(name)).alias(name)
        for name in MEASUREMENT_FIELDS
    ]
    extra = [
        F.when(whole, d["local"]).alias("local_text"),
        F.when(whole, d["utc"]).alias("utc_text"),
    ]
    flag = [whole.alias("is_object")] if flag_valid else []
    return parsed.select(*cols, *keep, *(extra if wire_dates else []), *flag)


def read_text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read text files (gzip or plain) as one row per line in column ``line``.

    Only ``\\n`` ends a line, so a stray carriage return stays in its line.
    A partitioned root adds its partition columns (``fetch_date``).
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")


def read_measurements(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read raw JSON-lines files into the fixed 13-field measurement schema.

    This is the report job's reader.  Bad records never fail the read; only a
    corrupt compressed file does.
    """
    return parse_lines(read_text_lines(spark, path))


def _fold_case(dtype: T.DataType) -> T.DataType:
    """Keep one field of each group of names equal but for case, recursively.

    The feed uses camelCase keys; a stray spelling such as ``Location`` or
    ``Value`` is dropped in favour of the name starting in lower case.
    """
    if isinstance(dtype, T.StructType):
        groups: dict[str, list[T.StructField]] = {}
        for f in dtype.fields:
            groups.setdefault(f.name.lower(), []).append(f)
        kept = []
        for f in dtype.fields:
            group = groups[f.name.lower()]
            best = sorted(group, key=lambda g: (not g.name[:1].islower(), g.name))[0]
            if f is best:
                kept.append(T.StructField(f.name, _fold_case(f.dataType), f.nullable))
        return T.StructType(kept)
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_fold_case(dtype.elementType), dtype.containsNull)
    return dtype


def infer_raw_schema(
    spark: SparkSession,
    path: str | Sequence[str],
    infer_timestamps: bool = False,
    sampling_ratio: float = 1.0,
) -> T.StructType:
    """Infer the schema of raw JSON-lines files, as warehouse auto-detection does.

    Inference reads every record.  Keys are told apart by case while
    inferring (so ``Location`` and ``location`` cannot collide), then folded
    to one field per case-insensitive name, which any Spark session can
    resolve.  Timestamp inference stays off by default: an inferred
    timestamp loses the local calendar date the reports filter on.

    By default every record is read, which is a full scan of the files; on a
    large raw zone pass a ``sampling_ratio`` (e.g. 0.01) or the paths of a few
    recent days, at the risk of missing rare keys.
    """
    paths = [path] if isinstance(path, str) else list(path)
    key = "spark.sql.caseSensitive"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        schema = (
            spark.read.option("inferTimestamp", str(bool(infer_timestamps)).lower())
            .option("samplingRatio", str(sampling_ratio))
            .option("lineSep", "\n")
            .json(paths)
            .schema
        )
    finally:
        spark.conf.set(key, before)
    return _fold_case(schema)


def read_raw(spark: SparkSession, path: str | Sequence[str], infer_timestamps: bool = False) -> DataFrame:
    """Read raw JSON-lines files with the schema inferred from them
    (:func:`infer_raw_schema`); this costs an extra pass over the files."""
    paths = [path] if isinstance(path, str) else list(path)
    schema = infer_raw_schema(spark, paths, infer_timestamps)
    return spark.read.schema(schema).option("lineSep", "\n").json(paths)


def schema_fields(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per leaf field of a (nested) schema: dotted path and type."""
    rows = []

    def walk(prefix: str, dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f"{prefix}.{f.name}" if prefix else f.name, f.dataType)
        elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
            walk(f"{prefix}[]", dtype.elementType)
        else:
            rows.append((prefix, dtype.simpleString()))

    walk("", schema)
    return spark.createDataFrame(rows, "field string, data_type string")


def to_calendar_dates(df: DataFrame) -> DataFrame:
    """Turn the ``date.local`` and ``date.utc`` strings of an inferred read into dates."""
    d = F.col("date")
    return df.withColumn(
        "date",
        F.when(
            d.isNotNull(),
            F.struct(
                calendar_date(d["local"].cast("string")).alias("local"),
                calendar_date(d["utc"].cast("string")).alias("utc"),
            ),
        ),
    )


# Reference SQL (DuckDB dialect) over the lines table ``aq_lines``: the
# measurement rows with their line identity and raw date strings.  Tests
# compare the Spark reader with it; report and audit SQL build on it.
MEASUREMENT_LINES_SQL = r"""
SELECT object_key, line_no, line, is_object, json_type(j, '$.value') AS value_type,
  json_extract_string(j, '$.city') AS city,
  json_extract_string(j, '$.country') AS country,
  json_extract_string(j, '$.location') AS location,
  json_extract_string(j, '$.parameter') AS parameter,
  json_extract_string(j, '$.sourceName') AS sourceName,
  json_extract_string(j, '$.sourceType') AS sourceType,
  json_extract_string(j, '$.unit') AS unit,
  CASE WHEN json_type(j, '$.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
       THEN CAST(json_extract(j, '$.value') AS DOUBLE) END AS value,
  CASE WHEN json_type(j, '$.mobile') = 'BOOLEAN'
       THEN CAST(json_extract(j, '$.mobile') AS BOOLEAN) END AS mobile,
  json_type(j, '$.coordinates') = 'OBJECT' AS has_coordinates,
  CASE WHEN json_type(j, '$.coordinates.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
       THEN CAST(json_extract(j, '$.coordinates.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(j, '$.coordinates.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
       THEN CAST(json_extract(j, '$.coordinates.longitude') AS DOUBLE) END AS longitude,
  json_type(j, '$.date') = 'OBJECT' AS has_date,
  json_extract_string(j, '$.date.local') AS local_text,
  json_extract_string(j, '$.date.utc') AS utc_text,
  CASE WHEN regexp_matches(json_extract_string(j, '$.date.local'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|$)')
       THEN CAST(try_strptime(substr(json_extract_string(j, '$.date.local'), 1, 10), '%Y-%m-%d') AS DATE)
       END AS local_date,
  CASE WHEN regexp_matches(json_extract_string(j, '$.date.utc'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T|$)')
       THEN CAST(try_strptime(substr(json_extract_string(j, '$.date.utc'), 1, 10), '%Y-%m-%d') AS DATE)
       END AS utc_date,
  coalesce(try_strptime(json_extract_string(j, '$.date.utc'), '%Y-%m-%dT%H:%M:%S.%gZ'),
           try_strptime(json_extract_string(j, '$.date.utc'), '%Y-%m-%dT%H:%M:%SZ')) AS utc_ts,
  CAST(nullif(regexp_extract(json_extract_string(j, '$.date.local'), 'T([0-9]{2})', 1), '') AS INTEGER)
    AS local_hour,
  CAST(try_strptime(nullif(regexp_extract(object_key, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2), ''),
                    '%Y-%m-%d') AS DATE) AS fetch_date
FROM (
  SELECT object_key, line_no, line, is_object, CASE WHEN is_object THEN line ELSE '{}' END AS j
  FROM (SELECT *, coalesce(json_type(CASE WHEN json_valid(line) THEN line ELSE 'null' END) = 'OBJECT', false) AS is_object FROM aq_lines)
  WHERE NOT regexp_matches(line, '^[ \t\r\n]*$')
)
"""
