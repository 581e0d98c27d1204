"""Jobs without an exact SQL statement, checked against brute force or their laws."""

import math
import os

import pytest
from pyspark.sql import functions as F

from aerolake.operators import models, quality, ranking, stations
from aerolake.plans import jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def d(spark, sf):
    return jobs.deduped(spark, sf).cache()


def test_approx_distinct_stations_within_five_percent(spark, sf):
    m = jobs.measurements(spark, sf).where(F.col("location").isNotNull())
    exact = {r.country: r.n for r in m.groupBy("country").agg(F.count_distinct("location").alias("n")).collect()}
    approx = {r.country: r.approx_stations for r in jobs.approx_distinct_stations_by_country(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_percentiles_rank_error(spark, d):
    rows = ranking.in_window(ranking.pm25_values(d)).where(F.col("country").isNotNull())
    values = {}
    for r in rows.select("country", "value").collect():
        values.setdefault(r.country, []).append(r.value)
    for r in ranking.approx_pm25_percentiles_by_country(d).collect():
        vs = sorted(values[r.country])
        n = len(vs)
        assert r.n_values == n
        for name, q in ranking.QUANTILES:
            target = math.ceil(float(q) * n - 1e-9)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_city_name_variants_group_spellings(spark):
    # Made-up city spellings.
    rows = [("TH", "Chiang Mai"), ("TH", " chiang  mai "), ("TH", "Chiáng Mai"), ("TH", "Bangkok"), ("TH", "Bangkok")]
    m = spark.createDataFrame(rows, "country string, city string")
    got = quality.city_name_variants(m).collect()
    assert len(got) == 1
    assert got[0].city_key == "chiang mai" and got[0].n_rows == 3
    assert got[0].variants == sorted(["Chiang Mai", " chiang  mai ", "Chiáng Mai"])


def test_attribution_counts_a_reading_once_per_name(spark):
    # Made-up attribution lists.
    rows = [
        ("s1", [("a", "u1"), ("a", "u2")]),
        ("s2", [("a", "u1"), ("b", None)]),
        ("s2", None),
        ("s3", []),
        (None, [(None, "u3"), ("b", "u4")]),
    ]
    df = spark.createDataFrame(rows, "location string, attribution array<struct<name:string,url:string>>")
    got = {r.name: (r.n_lines, r.n_stations, r.n_urls) for r in quality.attribution_sources(df).collect()}
    assert got == {"a": (2, 2, 2), "b": (2, 1, 1), None: (1, 0, 1)}


def test_networks_are_the_connected_components(spark, sf):
    reg = jobs.station_registry(spark, sf)
    pairs = stations.nearby_station_pairs(reg, 300.0).collect()
    nets = {r.location: r.network for r in stations.station_networks(spark, reg, 300.0).collect()}
    parent = {s: s for s in nets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        a, b = find(p.location_a), find(p.location_b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for s in nets:
        groups.setdefault(find(s), []).append(s)
    for members in groups.values():
        assert {nets[s] for s in members} == {min(members)}


def test_nearby_pairs_match_brute_force(spark, sf):
    reg = jobs.station_registry(spark, sf)
    got = {(r.location_a, r.location_b) for r in stations.nearby_station_pairs(reg, 500.0).collect()}
    pts = [r for r in reg.collect() if r.latitude is not None and r.longitude is not None
           and -90 <= r.latitude <= 90 and -180 <= r.longitude <= 180 and not (r.latitude == 0 and r.longitude == 0)]

    def hav(a, b):
        p1, p2 = math.radians(a.latitude), math.radians(b.latitude)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))

    want = {(a.location, b.location) for a in pts for b in pts if a.location < b.location and hav(a, b) <= 500.0}
    assert got == want


def test_profile_clusters_are_a_kmeans_fixed_point(spark, d):
    got = stations.station_profile_clusters(spark, d, k=4)
    prof = {r.location: [r[f"h{h}"] for h in range(24)] for r in stations.diurnal_profiles(d).collect()}
    assign = {r.location: r.cluster for r in got.collect()}
    assert assign.keys() == prof.keys()
    k = len(set(assign.values()))
    means = {}
    for c in set(assign.values()):
        members = [prof[s] for s in assign if assign[s] == c]
        means[c] = [sum(col) / len(members) for col in zip(*members)]
    assert k == min(4, len(prof))
    for s, c in assign.items():
        own = sum((x - y) ** 2 for x, y in zip(prof[s], means[c]))
        for c2, mu in means.items():
            assert own <= sum((x - y) ** 2 for x, y in zip(prof[s], mu)) * (1 + 1e-9) + 1e-9


def test_forecast_beats_persistence(spark, d):
    pred = models.city_pm25_next_day_forecast(d).collect()
    feats = {
        (r.country, r.city, r.local_date): r.prev_avg
        for r in models.forecast_features(d).collect()
    }
    assert pred
    mae = sum(abs(r.prediction - r.actual) for r in pred) / len(pred)
    persistence = sum(abs(feats[(r.country, r.city, r.local_date)] - r.actual) for r in pred) / len(pred)
    assert all(r.prediction >= 0 and math.isfinite(r.prediction) for r in pred)
    assert mae <= persistence


def test_calibration_pairs_different_stations(spark, data_dir):
    d = jobs.deduped(spark, os.path.join(data_dir, "sf0.1")) if os.path.isdir(os.path.join(data_dir, "sf0.1")) else None
    if d is None:
        pytest.skip("sf0.1 not present")
    got = models.colocated_sensor_calibration(d, max_km=50.0, min_pairs=5).collect()
    assert got
    for r in got:
        assert r.n_pairs >= 5 and r.reference != r.location


def test_tiny_buckets_give_the_same_series(spark, d):
    from aerolake.operators import series

    rows = d.where(F.col("value").isNotNull() & (F.col("parameter") == "pm25")).select(
        "location", "parameter", "utc_ts", "value"
    )
    keys = ["location", "parameter"]
    small = series.trailing_window_stats(rows, keys, "utc_ts", "value", series.DAY_US, target_rows=3)
    large = series.trailing_window_stats(rows, keys, "utc_ts", "value", series.DAY_US)
    assert sorted(small.collect()) == sorted(large.collect())
    prev_small = series.previous_row(rows, keys, ["utc_ts"], ["value"], target_rows=2)
    prev_large = series.previous_row(rows, keys, ["utc_ts"], ["value"])
    assert sorted(prev_small.collect()) == sorted(prev_large.collect())
    by_key = {}
    for r in rows.collect():
        by_key.setdefault((r.location, r.parameter), []).append((r.utc_ts, r.value))
    for r in prev_small.collect():
        earlier = [t for t, _ in by_key[(r.location, r.parameter)] if t < r.utc_ts]
        assert r.prev_utc_ts == (max(earlier) if earlier else None)


def test_quantiles_do_not_depend_on_binning(spark, d):
    rows = ranking.pm25_values(d).select("country", "value")
    base = sorted(ranking.nearest_rank_quantiles(rows, "country").collect())
    for bins in (1, 3, 17):
        assert sorted(ranking.nearest_rank_quantiles(rows, "country", bins=bins).collect()) == base
    values = {}
    for r in rows.collect():
        values.setdefault(r.country, []).append(r.value)
    for r in base:
        vs = sorted(values[r.country])
        assert r.n_values == len(vs)
        assert r.p50 == vs[math.ceil(len(vs) * 0.5) - 1]
