"""Jobs over deduplicated readings, on small made-up readings whose answers are worked out by hand."""

import datetime as dt
import gzip
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from aerolake.operators import daily, models, ranking, series
from aerolake.plans import pipeline, upsert
from aerolake.schema import UGM3

COLUMNS = (
    "location string, parameter string, utc_ts timestamp, value double, country string, city string, "
    "sourceType string, latitude double, longitude double, unit string, local_date date"
)
START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def readings(spark, *rows):
    """Rows of (location, parameter, hours since the start, value) with any other columns as a dict."""
    out = []
    for location, parameter, hour, value, *more in rows:
        at = START + dt.timedelta(hours=hour)
        row = {"country": "IN", "city": "x", "sourceType": "government", "latitude": 1.0, "longitude": 1.0, "unit": UGM3}
        row |= more[0] if more else {}
        out.append((location, parameter, at, value, *row.values(), at.date()))
    return spark.createDataFrame(out, COLUMNS)


def test_rolling_mean_keeps_tiny_and_huge_values(spark):
    d = readings(spark, ("a", "pm25", 0, 4e-7), ("a", "pm25", 1, 2e-7), ("b", "pm25", 0, 1e30), ("b", "pm25", 1, 3e30), ("b", "pm25", 30, 5.0))
    got = {(r.location, r.utc_ts.day, r.n_24h): r.avg_24h for r in series.station_rolling_24h_average(d).collect()}
    assert got == {("a", 1, 1): pytest.approx(4e-7), ("a", 1, 2): pytest.approx(3e-7), ("b", 1, 1): 1e30, ("b", 1, 2): 2e30, ("b", 2, 1): 5.0}


def test_medians_and_outliers(spark):
    values = {"a": [1.0, 2.0, 4.0, 100.0], "b": [3.0, 1.0, 2.0], "c": [7.0], "d": [5.0] * 6 + [9.0]}
    d = readings(spark, *[(k, "pm25", i, v) for k, vs in values.items() for i, v in enumerate(vs)])
    for bins in (1, 3, 4096):
        got = {r.location: r["median"] for r in ranking.medians(d, ["location", "parameter"], bins).collect()}
        assert got == {k: statistics.median(v) for k, v in values.items()}
    # The deviations of station a are 2, 1, 1 and 97, so its limit is 5 * 1.5.
    assert [(r.location, r.value, r["median"], r.mad) for r in series.outlier_flags_mad(d).collect()] == [("a", 100.0, 3.0, 1.5)]


def test_station_is_ranked_in_the_country_of_its_latest_reading(spark):
    d = readings(spark, ("a", "pm25", 0, 5.0), ("a", "no2", 1, None, {"country": "NP"}), ("b", "no2", 0, 1.0))
    assert [(r.country, r.location, r.n_values) for r in ranking.station_rank_within_country(d).collect()] == [("NP", "a", 1)]


def test_index_of_a_mean_just_below_zero_is_zero(spark):
    d = readings(spark, ("a", "pm25", 0, -0.05), ("b", "pm25", 0, -0.1), ("c", "pm25", 0, 12.09))
    assert sorted((r.location, r.concentration, r.aqi) for r in daily.pm25_daily_aqi(d).collect()) == [("a", 0.0, 0), ("c", 12.0, 50)]


def test_cube_means_weigh_readings_equally(spark):
    d = readings(spark, ("a", "pm25", 0, 4e-7), ("a", "pm25", 30, 1.0), ("a", "pm25", 31, 2.0), ("a", "pm10", 0, 3.0))
    got = {(r.parameter, str(r.local_date)): (r.n_values, r.avg_value) for r in daily.cube_country_parameter_day(d).where("all_country").collect()}
    assert got[None, "None"] == (4, pytest.approx(6.0000004 / 4))
    assert got["pm25", "None"] == (3, pytest.approx(3.0000004 / 3))
    assert got["pm25", "2020-01-01"] == (1, 4e-7)


def test_forecast_features_know_only_earlier_days(spark):
    d = readings(spark, *[("a", "pm25", 24 * day, v) for day, v in enumerate([1.0, 3.0, 8.0]) ], ("a", "pm25", 24 * 5, 9.0), ("a", "pm25", 24 * 6, 1.0))
    got = sorted((r.local_date.day, r.prev_avg, r.city_mean) for r in models.forecast_features(d).collect())
    assert got == [(2, 1.0, 1.0), (3, 3.0, 2.0), (7, 9.0, 5.25)]


def test_calibration_finds_the_line_between_sensor_and_monitor(spark):
    rows = []
    for h in range(48):
        rows.append(("sensor", "pm25", h, float(h % 11), {"sourceType": "community"}))
        rows.append(("monitor", "pm25", h, 3.0 + 2.0 * (h % 11) + (10.0 if h % 4 == 3 else 0.0)))
    (r,) = models.colocated_sensor_calibration(readings(spark, *rows)).collect()
    assert (r.location, r.reference, r.n_pairs) == ("sensor", "monitor", 36)
    assert (r.slope, r.intercept) == (pytest.approx(2.0), pytest.approx(3.0))
    # Errors are measured on the hours that were kept out, where the monitor reads 10 more.
    assert r.rmse_calibrated == pytest.approx(10.0)


def _deliver(tree, name, value, time="00:00"):
    os.makedirs(f"{tree}/2020-01-19", exist_ok=True)
    line = '{"date":{"utc":"2020-01-19T%s:00.000Z","local":"2020-01-19T00:00:00+00:00"},"parameter":"pm25","location":"a","value":%s}\n' % (time, value)
    with open(f"{tree}/2020-01-19/{name}.gz", "wb") as f:
        f.write(gzip.compress(line.encode()))


def test_merging_a_day_reads_only_its_dates(spark):
    path = tempfile.mkdtemp(prefix="table-") + "/table"
    days = spark.range(5).select("id", F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias(upsert.PARTITION))
    days.write.partitionBy(upsert.PARTITION).parquet(path)
    old = upsert.read_dates(spark, path, days.where("id in (1, 3)"))
    assert sorted(r.id for r in old.collect()) == [1, 3]
    scan = old._jdf.queryExecution().toString().split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "2020-01-02" in scan and "2020-01-04" in scan


def test_tables_of_a_finished_lake_are_published_again(spark):
    lake = tempfile.mkdtemp(prefix="lake-")
    raw, pm25, all_pm = pipeline.lake_folders(lake)
    spark.createDataFrame([('{"parameter":"pm25"}', "2020-01-19")], "line string, fetch_date string").write.partitionBy("fetch_date").text(raw)
    for path, n in ((pm25, 2), (all_pm, 3)):
        spark.range(n).write.parquet(path)
    pipeline.register_lake(spark, lake, "published_again")
    assert [spark.table(f"published_again.{t}").count() for t in ("air_quality", "global_pm25", "global_all_pm")] == [1, 2, 3]
