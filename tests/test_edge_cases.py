"""Hand-written readings with known results (made up for the tests; the last
line is cut short on purpose)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.operators.averages import average_value
from aerolake.operators.reports import all_pm_report, pm25_report
from aerolake.schema import MEASUREMENT_SCHEMA, REPORT_COLUMNS
from aerolake.sources.measurements import parse_lines

LINES = [
    '{"location":"e01","parameter":"pm25","country":"TH","city":"Bangkok","value":40,"unit":"µg/m³","date":{"local":"2020-01-19T00:30:00+07:00","utc":"2020-01-18T17:30:00.000Z"},"coordinates":{"latitude":13.75,"longitude":100.5},"averagingPeriod":{"unit":"hours","value":1},"attribution":[{"name":"agency-TH","url":"https://example.org"},{"name":"no url"}],"sourceName":"agency-TH","sourceType":"government","mobile":false}',
    '{"location":"e02","parameter":"pm25","country":"US","value":10,"date":{"local":"2020-01-25T23:30:00-08:00","utc":"2020-01-26T07:30:00.000Z"}}',
    '{"location":"e03","parameter":"pm25","country":"US","value":1,"date":{"local":"2020-01-18T23:00:00-08:00","utc":"2020-01-19T07:00:00.000Z"}}',
    '{"location":"e04","parameter":"pm10","country":"TH","value":1,"date":{"local":"2020-01-26T01:00:00+07:00","utc":"2020-01-25T18:00:00.000Z"}}',
    '{"location":"e05","parameter":"pm10","country":"TH","city":"Bangkok","value":60,"date":{"local":"2020-01-20T12:00:00+07:00"}}',
    '{"location":"e05","parameter":"pm10","country":"TH","city":"Bangkok","value":60,"date":{"local":"2020-01-20T12:00:00+07:00"}}',
    '{"location":"e06","parameter":"pm10","country":"TH","city":"Bangkok","value":-30,"date":{"local":"2020-01-21"}}',
    '{"location":"e07","parameter":"pm10","country":"TH","value":20,"date":{"local":"2020-01-21"}}',
    '{"location":"e08","parameter":"pm10","country":"TH","city":"Chiang Mai","value":null,"date":{"local":"2020-01-21"}}',
    '{"location":"e09","parameter":"no2","country":"TH","value":1,"date":{"local":"2020-01-21"}}',
    '{"location":"e10","parameter":"PM25","country":"TH","value":1,"date":{"local":"2020-01-21"}}',
    '{"location":"e11","parameter":"pm25","country":"US","value":"12.5","date":{"local":"2020-01-21"}}',
    '{"location":"e12","parameter":"pm25","country":"US","value":1,"date":{"local":"not a date","utc":"2020-01-21T00:00:00.000Z"}}',
    '{"location":"e13","parameter":"pm25","country":"US","value":1}',
    '{"location":"e14","country":"US","value":1,"date":{"local":"2020-01-21"}}',
    '{"location":"e15","parameter":"pm25","country":"IN","value":100,"unit":"ppm","mobile":true,"extra":1,"date":{"local":"2020-01-22T08:00:00+05:30"}}',
    '{"location":"e16","parameter":"pm25","value":',
]


@pytest.fixture(scope="module")
def m(spark):
    lines = spark.createDataFrame([(l,) for l in LINES + ["", "  "]], "line string")
    return parse_lines(lines).cache()


def _locations(df):
    return sorted(r.location for r in df.select("location").collect())


def test_scan_keeps_every_non_blank_line(m):
    assert m.count() == 17
    assert m.schema == MEASUREMENT_SCHEMA


def test_broken_line_is_all_null(m):
    broken = m.where(F.col("location").isNull()).collect()
    assert len(broken) == 1 and all(v is None for v in broken[0])


def test_mistyped_value_is_null_rest_survives(m):
    r = m.where(F.col("location") == "e11").first()
    assert r.value is None and r.parameter == "pm25" and r.date.local == dt.date(2020, 1, 21)


def test_reports(m):
    r1 = pm25_report(m)
    r2 = all_pm_report(m)
    assert list(r1.columns) == list(REPORT_COLUMNS)
    assert _locations(r1) == ["e01", "e02", "e11", "e15"]
    assert _locations(r2) == ["e01", "e02", "e05", "e05", "e06", "e07", "e08", "e11", "e15"]
    full = r1.where(F.col("location") == "e01").first()
    assert full.coordinates.latitude == 13.75 and full.latitude == 13.75 and full.longitude == 100.5
    assert r1.where(F.col("location") == "e02").first().date == dt.date(2020, 1, 25)


def test_window_on_local_date_in_any_session_time_zone(spark, m):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert _locations(pm25_report(m)) == ["e01", "e02", "e11", "e15"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pm25_averages(m):
    by_country = {r.country: r.avg_value for r in average_value(pm25_report(m), "pm25").collect()}
    assert by_country == {"IN": 100.0, "TH": 40.0, "US": 10.0}
    world = average_value(pm25_report(m), "pm25", by=()).first()
    assert world.avg_value == 50.0 and world.n_values == 3


def test_pm10_averages(m):
    r2 = all_pm_report(m)
    assert {r.country: r.avg_value for r in average_value(r2, "pm10").collect()} == {"TH": 27.5}
    cities = {r.city: (r.avg_value, r.n_values) for r in average_value(r2, "pm10", ("city",), country="TH").collect()}
    assert cities == {"Bangkok": (30.0, 3), "Chiang Mai": (None, 0), None: (20.0, 1)}


def test_empty_input_gives_one_world_row(spark, m):
    r = average_value(pm25_report(m.limit(0)), "pm25", by=()).collect()
    assert len(r) == 1 and r[0].avg_value is None and r[0].n_values == 0


@pytest.mark.parametrize("line", ['{"location":"a"},"x":1', '{"location":"a"},"x":{"b":2}', '{"location":"a"}],"y":[{"b":2}', '{"location":"a"} x', "[1]"])
def test_more_than_one_value_is_no_measurement(spark, line):
    (row,) = parse_lines(spark.createDataFrame([(line,)], "line string"), flag_valid=True).collect()
    assert not row.is_object and row.location is None


def test_nested_fields_of_another_type_are_null(spark):
    line = (
        '{"location":"a","city":{"b":1},"unit":7,"averagingPeriod":{"unit":5,"value":1},'
        '"attribution":[{"name":5,"url":"u"},{"name":"n","url":{"a":1}}],"sourceName":"says \\"unit\\":5"}'
    )
    (row,) = parse_lines(spark.createDataFrame([(line,)], "line string")).collect()
    assert (row.location, row.city, row.unit, row.sourceName) == ("a", None, None, 'says "unit":5')
    assert tuple(row.averagingPeriod) == (None, 1.0)
    assert [tuple(a) for a in row.attribution] == [(None, "u"), ("n", None)]


def test_blank_lines_are_kept_on_request(spark):
    lines = spark.createDataFrame([("",), (" \t",), ("{}",)], "line string")
    assert (parse_lines(lines).count(), parse_lines(lines, keep_blank=True).count()) == (1, 3)
