"""Schemas, column lists and defaults shared by every job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The report window used by the reports and averages when none is given.
DEFAULT_START = dt.date(2020, 1, 19)
DEFAULT_END = dt.date(2020, 1, 25)

# Pollutant codes of the two reports.
PM25 = "pm25"
PM10 = "pm10"
PM_PARAMETERS = (PM25, PM10)

# The preferred mass-concentration unit, and the ASCII spelling treated as equal to it.
UGM3 = "µg/m³"
UGM3_ASCII = "ug/m3"
PPM = "ppm"

_STRUCT_PERIOD = T.StructType(
    [T.StructField("unit", T.StringType()), T.StructField("value", T.DoubleType())]
)
_ARRAY_ATTRIBUTION = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("url", T.StringType())])
)
_STRUCT_COORDINATES = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)


def _measurement_schema(date_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("averagingPeriod", _STRUCT_PERIOD),
            T.StructField("attribution", _ARRAY_ATTRIBUTION),
            T.StructField("city", T.StringType()),
            T.StructField("coordinates", _STRUCT_COORDINATES),
            T.StructField("country", T.StringType()),
            T.StructField(
                "date",
                T.StructType(
                    [T.StructField("local", date_type), T.StructField("utc", date_type)]
                ),
            ),
            T.StructField("location", T.StringType()),
            T.StructField("mobile", T.BooleanType()),
            T.StructField("parameter", T.StringType()),
            T.StructField("sourceName", T.StringType()),
            T.StructField("sourceType", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("value", T.DoubleType()),
        ]
    )


# The typed measurement: 13 nullable fields, both dates as calendar dates.
MEASUREMENT_SCHEMA = _measurement_schema(T.DateType())

# What the JSON parser reads: the same fields with the date strings kept as
# text, so that the calendar date can be taken exactly as written.
WIRE_SCHEMA = _measurement_schema(T.StringType())

MEASUREMENT_FIELDS = tuple(f.name for f in MEASUREMENT_SCHEMA.fields)

# Columns of the PM2.5 and all-PM reports, in order.
REPORT_COLUMNS = (
    "country",
    "city",
    "coordinates",
    "latitude",
    "longitude",
    "date",
    "location",
    "parameter",
    "sourceName",
    "sourceType",
    "unit",
    "value",
)

# Columns of the deduplicated measurement table, in order.
DEDUPED_COLUMNS = (
    "location",
    "parameter",
    "utc_ts",
    "local_date",
    "local_hour",
    "value",
    "unit",
    "country",
    "city",
    "latitude",
    "longitude",
    "sourceName",
    "sourceType",
    "mobile",
    "fetch_date",
)

# Identity of one measurement: station, pollutant and UTC instant.
MEASUREMENT_KEY = ("location", "parameter", "utc_ts")
