"""Regional jobs on made-up stations, against plain versions that compare all of them."""

import datetime as dt
import math
import random
from collections import defaultdict
from statistics import median

import pytest

from aerolake.operators import monitoring, regional
from aerolake.schema import UGM3

COLUMNS = (
    "location string, parameter string, utc_ts timestamp, value double, latitude double, longitude double, unit string, "
    "local_date date, country string, city string, sourceName string, mobile boolean"
)
START = dt.datetime(2020, 1, 19, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    """Rows of (location, latitude, longitude, hours since the start, value), with any other columns as a dict."""
    out = []
    for location, latitude, longitude, hour, value, *more in rows:
        at = START + dt.timedelta(hours=hour)
        row = {"parameter": "pm25", "unit": UGM3, "mobile": False} | (more[0] if more else {})
        out.append((location, row["parameter"], at, value, latitude, longitude, row["unit"], at.date(), "x", "y", "z", row["mobile"]))
    return spark.createDataFrame(out, COLUMNS)


def km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1, h)))


def scattered(seed, n=120):
    """Stations in a dense city, across the 180th meridian and around the South Pole."""
    chance = random.Random(seed)
    places = [(10 + chance.uniform(-1, 1), 20 + chance.uniform(-1, 1)) for _ in range(n // 2)]
    places += [(-17 + chance.uniform(-1, 1), chance.choice([179.9, -179.9]) + chance.uniform(-0.1, 0.1)) for _ in range(n // 4)]
    places += [(-89.5 - chance.uniform(0, 0.5), chance.uniform(-180, 180)) for _ in range(n // 4)]
    return {f"s{i:03}": p for i, p in enumerate(places)}, chance


@pytest.mark.parametrize("seed", range(3))
def test_episodes_are_everything_joined_by_links(spark, seed):
    stations, chance = scattered(seed)
    days = {(s, d): chance.choice([10.0, 40.0, 50.0 + d]) for s in stations for d in range(8) if chance.random() < 0.5}
    got = regional.pollution_episodes(readings(spark, [(s, *stations[s], 24 * d, v) for (s, d), v in days.items()]), max_km=20)
    left, want = {k for k, v in days.items() if v > 35}, set()
    while left:
        episode, new = set(), [left.pop()]
        while new:
            s, d = new.pop()
            episode.add((s, d))
            near = {(t, e) for t, e in left if abs(d - e) <= 1 and km(stations[s], stations[t]) <= 20}
            left -= near
            new += near
        first, lead = min((d, s) for s, d in episode)
        want.add((first, lead, max(d for _, d in episode), len({s for s, _ in episode}), len(episode), max(days[k] for k in episode)))
    days_since = lambda date: (date - START.date()).days
    assert {(days_since(r.start_date), r.lead_location, days_since(r.end_date), r.n_stations, r.n_station_days, r.peak_avg) for r in got.collect()} == want


def test_map_covers_the_points_around_each_station(spark):
    stations, chance = scattered(7, 24)
    stations |= {"pole": (-90.0, 12.3), "edge": (-17.0, 180.0), "also": (-17.0, -180.0)}
    values = {s: chance.uniform(1, 9) for s in stations}
    rows = [(s, *stations[s], 0, values[s]) for s in stations] + [("rover", 10.0, 20.0, 0, 999.0, {"mobile": True}), ("late", 10.0, 20.0, 24 * 9, 5.0)]
    got = {(r.latitude, r.longitude): (r.n_stations, r.pm25) for r in regional.pm25_interpolated_map(readings(spark, rows)).collect()}
    want = {}
    for y in [*range(-360, -340), *range(-80, -50), *range(30, 50)]:
        for x in range(-720, 720):
            near = [(km(stations[s], (y / 4, x / 4)), values[s]) for s in stations if abs(stations[s][0] - y / 4) < 0.5]
            near = [(d, v) for d, v in near if d <= 50]
            here = [v for d, v in near if d < 1e-9]
            if near:
                mean = sum(here) / len(here) if here else sum(v / d**2 for d, v in near) / sum(1 / d**2 for d, _ in near)
                want[y / 4, x / 4] = (len(near), pytest.approx(mean))
    assert got == want
    assert got[-17.0, -180.0][1] == pytest.approx((values["edge"] + values["also"]) / 2)


def test_station_beside_its_neighbours(spark):
    stations, chance = scattered(9)
    values = {s: float(chance.randrange(4)) for s in stations}
    got = regional.station_neighbour_check(readings(spark, [(s, *stations[s], 0, v) for s, v in values.items()]))
    want = {}
    for s in stations:
        others = [values[t] for t in stations if t != s and km(stations[s], stations[t]) <= 50]
        if len(others) >= 3:
            m = median(others)
            want[s] = (values[s], len(others), m, values[s] / m if m else None)
    assert {r.location: (r.avg_value, r.n_neighbours, r.neighbour_median, r.ratio) for r in got.collect()} == want


def test_agreement_of_two_monitors(spark):
    a = [("a", 10.0, 20.0, h, float(h)) for h in range(5)] + [("a", 10.0, 20.0, 0, 1.0, {"parameter": "no2", "unit": None})]
    b = [("b", 10.1, 20.0, h, float(h if h < 2 else 10 - h)) for h in range(1, 6)] + [("b", 10.1, 20.0, 0, 1.0, {"parameter": "no2", "unit": None})]
    c = [("c", 10.0, 20.1, h, 3.0) for h in range(4)]
    got = {(r.location_a, r.location_b): r for r in regional.nearby_station_agreement(readings(spark, a + b + c)).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    r = got["a", "b"]
    assert (r.parameter, r.n_common, r.avg_a, r.avg_b, r.equal_share) == ("pm25", 4, 2.5, 5.5, 0.25)
    assert r.correlation == pytest.approx(1.75 / math.sqrt(1.25 * 7.25))
    assert got["a", "c"].correlation is None


def test_agreement_sends_readings_to_places_not_to_neighbours(spark, monkeypatch):
    monkeypatch.setattr(regional, "_HOSTS_OF_A_PART", 4)
    chance = random.Random(3)
    places = {f"s{i:02}": (chance.uniform(9.5, 10.5), 180 - chance.uniform(0, 1) if i % 2 else chance.uniform(0, 1) - 180) for i in range(30)}
    values = {(s, h): float(chance.randrange(3)) for s in places for h in range(4) if chance.random() < 0.8}
    d = readings(spark, [(s, *places[s], h, v) for (s, h), v in values.items()])
    near = [(a, b) for a in places for b in places if a < b and km(places[a], places[b]) <= 50]
    want = {(a, b): sum((a, h) in values and (b, h) in values for h in range(4)) for a, b in near}
    got = regional.nearby_station_agreement(d).collect()
    assert {(r.location_a, r.location_b): r.n_common for r in got} == {pair: n for pair, n in want.items() if n}
    assert len(got) == len({(r.location_a, r.location_b) for r in got})

    # A city of 40 stations has 780 pairs, but each station goes to one place, as host and as guest.
    monkeypatch.setattr(regional, "_HOSTS_OF_A_PART", 500)
    city = spark.range(40).selectExpr("concat('s', id) AS location", "10.0D + id / 10000 AS latitude", "20.0D AS longitude")
    pairs = regional.nearby_station_pairs(city, 50.0)
    assert pairs.count() == 780
    assert regional._meeting_points(pairs, city, 50.0).count() <= 80


def test_nowcast_weighs_recent_hours_more(spark):
    rows = [("a", 1.0, 1.0, h, v) for h, v in ((0, 10.0), (0.5, 30.0), (1, 40.0), (5, 8.0), (6, 0.0), (40, 0.0), (41, 0.0))]
    got = {(r.hour_start - START.replace(tzinfo=None)).total_seconds() / 3600: (r.nowcast, r.n_hours) for r in monitoring.pm25_nowcast(readings(spark, rows)).collect()}
    half = lambda *terms: pytest.approx(sum(c * 0.5**i for i, c in terms) / sum(0.5**i for i, _ in terms))
    # Hourly means are 20, 40, 8 and 0.  Hours 2, 7 and 42 have no reading, but the two before them do.
    assert got == {
        1: (half((0, 40), (1, 20)), 2), 2: (half((1, 40), (2, 20)), 2), 6: (half((0, 0), (1, 8), (5, 40), (6, 20)), 4),
        7: (half((1, 0), (2, 8), (6, 40), (7, 20)), 4), 41: (0.0, 2), 42: (0.0, 2),
    }


@pytest.mark.parametrize("target_rows", [1, 3, 7, 1000])
def test_runs_go_on_across_time_buckets(spark, target_rows):
    chance = random.Random(target_rows)
    series = {s: [v for _ in range(12) for v in [float(chance.randrange(3))] * chance.choice([1, 2, 5, 9])] for s in "abc"}
    d = readings(spark, [(s, 1.0, 1.0, h, v) for s, values in series.items() for h, v in enumerate(values)])
    want = defaultdict(int)
    for s, values in series.items():
        first = 0
        for h, v in enumerate(values):
            first = first if v == values[h - 1] and h else h
            want[s, first] += 1
    hours = lambda at: (at - START.replace(tzinfo=None)).total_seconds() / 3600
    got = {(r.location, hours(r.run_start)): r.n_readings for r in monitoring.stuck_sensor_runs(d, target_rows=target_rows).collect()}
    assert got == {k: n for k, n in want.items() if n >= 5}
