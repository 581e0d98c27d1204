"""Hand-made rows with known answers: numbers, invalid JSON, long chains and busy stations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake.functions.stats import mean_value
from aerolake.operators.series import time_buckets
from aerolake.operators.stations import connected_components
from aerolake.sources.measurements import is_json_object, parse_lines


@pytest.mark.parametrize("values, mean", [([4e-7, 2e-7], 3e-7), ([1.5, None, 2.5], 2.0), ([1e30, 3e30], 2e30), ([None], None)])
def test_mean(spark, values, mean):
    got = spark.createDataFrame([(v,) for v in values], "value double").agg(mean_value().alias("m")).first().m
    assert got == (None if mean is None else pytest.approx(mean))


GOOD = '{"location":"a","value":1.5}'


@pytest.mark.parametrize("line", [GOOD + " x", GOOD + GOOD, GOOD.replace('"', "'"), '{"location":"a","value":NaN}', GOOD[:-1], "[" + GOOD + "]", "null", "5"])
def test_line_that_is_not_one_json_object_is_all_null(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    row = parse_lines(df).first()
    assert all(v is None for v in row)
    assert not df.select(is_json_object()).first()[0]


def test_mistyped_fields_are_null_and_the_others_stay(spark):
    lines = [
        ('{"location":5,"city":{"a":1},"country":"IN","value":"NaN"}',),
        ('{"location":"b","city": null,"unit":true,"value":2}',),
        (r'{"location":"\"city\": 5","city":"x","value":"Infinity"}',),
    ]
    rows = parse_lines(spark.createDataFrame(lines, "line string")).select("location", "city", "country", "unit", "value").collect()
    assert [tuple(r) for r in rows] == [(None, None, "IN", None, None), ("b", None, None, None, 2.0), ('"city": 5', "x", None, None, None)]


def test_chain_of_150_is_one_component(spark):
    ids = spark.range(152).select(F.format_string("s%03d", "id").alias("id"))
    edges = spark.range(149).select(F.format_string("s%03d", "id").alias("src"), F.format_string("s%03d", F.col("id") + 1).alias("dst"))
    got = {r.id: r.label for r in connected_components(spark, ids, edges).collect()}
    assert len(got) == 152
    assert {got[f"s{i:03d}"] for i in range(150)} == {"s000"}
    assert got["s150"] == "s150" and got["s151"] == "s151"


def test_busy_station_is_spread_over_tasks(spark):
    start = dt.datetime(2020, 1, 1)
    rows = spark.range(4000).select(F.lit("busy").alias("location"), (F.lit(start) + F.make_dt_interval(mins=F.col("id"))).alias("utc_ts"))
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = time_buckets(rows, ["location"], "utc_ts", target_rows=100).select(F.spark_partition_id().alias("p"))
        assert spread.distinct().count() > 4
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
