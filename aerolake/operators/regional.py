"""PM2.5 over whole regions: smog episodes, interpolated maps, and stations compared with their surroundings."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_coordinates
from aerolake.functions.stats import correlation, mean_value
from aerolake.operators.daily import pm25_values
from aerolake.operators.graph import component_labels
from aerolake.operators.stations import KM_PER_DEGREE, nearby_station_pairs, station_registry
from aerolake.schema import DEFAULT_END, DEFAULT_START, UGM3

# Distances below a micrometre are none: rounding alone gives as much across the 180th meridian and at the poles.
_SAME_PLACE_KM = 1e-9

# Stations of a grid cell whose pairs one task works on, about.
_HOSTS_OF_A_PART = 500


def fixed_stations(d: DataFrame) -> DataFrame:
    """Stations (location, latitude, longitude) with valid latest coordinates that never reported as mobile."""
    mobile = d.where("mobile").select("location").distinct()
    known = station_registry(d).where(valid_coordinates("latitude", "longitude"))
    return known.join(mobile, "location", "left_anti").select("location", "latitude", "longitude")


def station_day_means(d: DataFrame) -> DataFrame:
    """Daily mean PM2.5 (location, local_date, avg_value) over readings in µg/m³ that aren't negative."""
    usable = pm25_values(d).where((F.col("unit") == UGM3) & (F.col("value") >= 0) & F.col("local_date").isNotNull())
    return usable.groupBy("location", "local_date").agg(mean_value("value").alias("avg_value"))


def _in_cells(stations: DataFrame, max_km: float) -> DataFrame:
    """Add the grid cell of each station: ``_band`` by latitude and ``_cell`` within it.

    Any two stations of a cell are at most ``max_km`` apart, so a cell's diagonal is a little shorter.
    """
    side = 0.99 * max_km / math.sqrt(2)
    band = F.floor((F.col("latitude") + 90) * KM_PER_DEGREE / side)
    return stations.withColumn("_band", band).withColumn("_cell", F.floor((F.col("longitude") + 180) / 360 * _cells_around(F.col("_band"), side)))


def _cells_around(band, side: float):
    """How many cells go around the Earth in a latitude band, whose widest circle is the one nearest the equator."""
    low, high = band * side / KM_PER_DEGREE - 90, (band + 1) * side / KM_PER_DEGREE - 90
    nearest = F.when((low < 0) & (high > 0), 0.0).otherwise(F.least(F.abs(low), F.abs(high), F.lit(90.0)))
    return F.greatest(F.ceil(F.cos(F.radians(nearest)) * 360 * KM_PER_DEGREE / side), F.lit(1))


def pollution_episodes(d: DataFrame, threshold: float = 35.0, max_km: float = 50.0) -> DataFrame:
    """Regional smog episodes: station-days above ``threshold``, connected in space and time.

    Two such station-days are linked if their dates are at most a day apart and their stations at most ``max_km``.  An
    episode is everything joined by links, with its extent, length and peak; ``lead_location`` is its first station on its first day.

    Stations of one small grid cell are all linked, so a cell's day is one node of the graph, however many stations a
    city has.  Two cells are linked as soon as one pair of their stations is close enough; the others aren't looked at.
    """
    high = _in_cells(fixed_stations(d), max_km).join(station_day_means(d).where(F.col("avg_value") > threshold), "location")
    high = high.withColumn("node", F.struct("local_date", "_band", "_cell")).checkpoint()
    nodes = high.groupBy("node").agg(F.collect_set(F.struct("latitude", "longitude")).alias("places"))

    side = 0.99 * max_km / math.sqrt(2)
    band, day = F.col("node._band"), F.col("node.local_date")
    # Cells in reach: those of the bands up to max_km away, around the longitudes that max_km spans there.
    bands = math.ceil(max_km / side)
    probes = nodes.select(
        "node", "places", F.explode(F.sequence(F.lit(0), F.lit(1))).alias("later"), F.explode(F.sequence(band - bands, band + bands)).alias("_band")
    ).select("node", "places", F.date_add(day, F.col("later")).alias("local_date"), "_band", _cells_around(F.col("_band"), side).alias("around"))
    edge = F.least(F.abs(F.array_max(F.transform("places", lambda p: F.abs(p["latitude"])))) + max_km / KM_PER_DEGREE, F.lit(90.0))
    ratio = F.sin(F.lit(max_km / (2 * EARTH_RADIUS_KM))) / F.cos(F.radians(edge))
    reach = F.when(ratio < 1, F.degrees(2 * F.asin(ratio))).otherwise(180.0)
    west, east = (F.array_min if low else F.array_max for low in (True, False))
    longitudes = F.transform("places", lambda p: p["longitude"])
    first = F.floor((west(longitudes) - reach + 180) / 360 * F.col("around"))
    last = F.least(F.floor((east(longitudes) + reach + 180) / 360 * F.col("around")), first + F.col("around") - 1)
    probes = probes.select(
        F.col("node").alias("src"), F.col("places").alias("from"), "local_date", "_band", F.explode(F.sequence(first, last)).alias("at"), "around"
    ).select("src", "from", F.struct("local_date", "_band", F.pmod("at", "around").alias("_cell")).alias("node"))
    close = F.exists("from", lambda a: F.exists("places", lambda b: haversine_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"]) <= max_km))
    links = probes.join(nodes, "node").where((F.col("src") != F.col("node")) & close).select("src", F.col("node").alias("dst"))

    labels = component_labels(links).withColumnRenamed("id", "node")
    member = high.join(labels, "node", "left").withColumn("episode", F.coalesce("label", "node"))
    return member.groupBy("episode").agg(
        F.min(F.struct("local_date", "location")).alias("first"), F.max("local_date").alias("end_date"),
        F.count_distinct("location").alias("n_stations"), F.count("*").alias("n_station_days"), F.max("avg_value").alias("peak_avg"),
    ).select(F.col("first.local_date").alias("start_date"), F.col("first.location").alias("lead_location"), "end_date", "n_stations", "n_station_days", "peak_avg")


def grid_points_in_reach(stations: DataFrame, max_km: float, step: float) -> DataFrame:
    """For each station (location, latitude, longitude), the grid points at most ``max_km`` away, with ``km``.

    Grid points are the multiples of ``step`` degrees, which must divide 90; longitudes go from -180 to just below 180.
    """
    rows, around = round(90 / step), round(360 / step)
    lat, lon = F.col("latitude"), F.col("longitude")
    reach = max_km / KM_PER_DEGREE
    edge = F.least(F.abs(lat) + reach, F.lit(90.0))
    ratio = F.sin(F.lit(min(max_km / (2 * EARTH_RADIUS_KM), math.pi / 2))) / F.cos(F.radians(edge))
    wide = F.when(ratio < 1, F.degrees(2 * F.asin(ratio))).otherwise(180.0)
    # One step more on each side, for rounding; the exact distance decides.
    south, north = F.greatest(F.floor((lat - reach) / step), F.lit(-rows)), F.least(F.ceil((lat + reach) / step), F.lit(rows))
    west = F.floor((lon - wide) / step)
    east = F.least(F.ceil((lon + wide) / step), west + around - 1)
    points = stations.withColumn("_y", F.explode(F.sequence(south, north))).withColumn("_x", F.explode(F.sequence(west, east)))
    points = points.select(
        "location", (F.col("_y") * step).alias("grid_latitude"), ((F.pmod(F.col("_x") + around // 2, F.lit(around)) - around // 2) * step).alias("grid_longitude"),
        lat, lon,
    )
    km = haversine_km("latitude", "longitude", "grid_latitude", "grid_longitude")
    return points.select("location", "grid_latitude", "grid_longitude", km.alias("km")).where(F.col("km") <= max_km)


def pm25_interpolated_map(d: DataFrame, max_km: float = 50.0, step: float = 0.25, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """Daily PM2.5 at every grid point within ``max_km`` of a station, weighted by 1 / distance squared.

    Where stations stand exactly on a grid point, their plain mean counts alone.  A station is spread over its grid points
    once; its days are joined to them afterwards, and partial sums meet at each point.
    """
    days = station_day_means(d).where(F.col("local_date").between(F.lit(start), F.lit(end)))
    spread = grid_points_in_reach(fixed_stations(d), max_km, step).join(days, "location")
    here, value = F.col("km") < _SAME_PLACE_KM, F.col("avg_value")
    weight = F.when(~here, 1 / (F.col("km") * F.col("km")))
    points = spread.groupBy("local_date", F.col("grid_latitude").alias("latitude"), F.col("grid_longitude").alias("longitude")).agg(
        F.avg(F.when(here, value)).alias("_here"), F.sum(weight * value).alias("_sum"), F.sum(weight).alias("_weight"), F.count("*").alias("n_stations")
    )
    return points.select("local_date", "latitude", "longitude", F.coalesce("_here", F.col("_sum") / F.col("_weight")).alias("pm25"), "n_stations")


def station_neighbour_check(d: DataFrame, max_km: float = 50.0, min_neighbours: int = 3) -> DataFrame:
    """Each station's daily PM2.5 beside the median of the other stations within ``max_km`` on that day."""
    pairs = nearby_station_pairs(fixed_stations(d), max_km)
    both = pairs.select(F.col("location_a").alias("location"), F.col("location_b").alias("other")).unionByName(
        pairs.select(F.col("location_b").alias("location"), F.col("location_a").alias("other"))
    )
    days = station_day_means(d)
    others = both.join(days.withColumnRenamed("location", "other"), "other")
    medians = others.groupBy("location", "local_date").agg(F.count("*").alias("n_neighbours"), F.median("avg_value").alias("neighbour_median"))
    return days.join(medians.where(F.col("n_neighbours") >= min_neighbours), ["location", "local_date"]).withColumn(
        "ratio", F.col("avg_value") / F.nullif("neighbour_median", F.lit(0.0))
    ).select("location", "local_date", "avg_value", "n_neighbours", "neighbour_median", "ratio")


def _meeting_points(pairs: DataFrame, stations: DataFrame, max_km: float) -> DataFrame:
    """Where the readings of each station meet those of its neighbours: (location, host, _band, _cell, _part), no row twice.

    A pair meets in the grid cell of its ``location_b``, which is there as ``host``.  A cell with many of them has several
    parts.  A station goes once to each part where it has a neighbour, however many it has there.
    """
    hosts = _in_cells(pairs.select(F.col("location_b").alias("location")).distinct().join(stations, "location"), max_km).select("location", "_band", "_cell")
    parts = hosts.groupBy("_band", "_cell").agg(F.ceil(F.count("*") / _HOSTS_OF_A_PART).alias("_parts"))
    hosts = hosts.join(parts, ["_band", "_cell"]).select("location", "_band", "_cell", F.pmod(F.xxhash64("location"), "_parts").alias("_part"))
    guests = pairs.join(hosts.withColumnRenamed("location", "location_b"), "location_b").select(F.col("location_a").alias("location"), "_band", "_cell", "_part")
    return hosts.withColumn("host", F.lit(True)).unionByName(guests.distinct().withColumn("host", F.lit(False)))


def nearby_station_agreement(d: DataFrame, max_km: float = 50.0) -> DataFrame:
    """How well the simultaneous readings of nearby stations agree, per pair and pollutant.

    Readings are common if pollutant, instant and unit are equal.  A reading is sent to the few grid cells where its station has
    neighbours, not to each neighbour.  All common readings of a pair meet in one cell and are summed up there.
    """
    stations = station_registry(d).where(valid_coordinates("latitude", "longitude")).select("location", "latitude", "longitude").checkpoint()
    points = _meeting_points(nearby_station_pairs(stations, max_km).select("location_a", "location_b"), stations, max_km).join(stations, "location")
    readings = d.where(F.col("value").isNotNull() & F.col("unit").isNotNull()).select("location", "parameter", "utc_ts", "unit", "value")
    meeting = ["_band", "_cell", "_part", "parameter"]
    sent = readings.join(points, "location").repartition(*meeting)
    reading = F.struct("location", "latitude", "longitude", "value")
    # The stations of one part of a cell, and of its surroundings, at one instant.
    instants = sent.groupBy(*meeting, "utc_ts", "unit").agg(
        F.collect_list(F.when(~F.col("host"), reading)).alias("guests"), F.collect_list(F.when(F.col("host"), reading)).alias("hosts")
    )
    both = instants.select(*meeting, "guests", F.explode("hosts").alias("y")).select(*meeting, F.explode("guests").alias("x"), "y")
    near = haversine_km("x.latitude", "x.longitude", "y.latitude", "y.longitude") <= max_km
    common = both.where((F.col("x.location") < F.col("y.location")) & near).select(
        *meeting, F.col("x.location").alias("location_a"), F.col("y.location").alias("location_b"), F.col("x.value").alias("a"), F.col("y.value").alias("b")
    )
    return common.groupBy(*meeting, "location_a", "location_b").agg(
        F.count("*").alias("n_common"), mean_value("a").alias("avg_a"), mean_value("b").alias("avg_b"),
        (F.count_if(F.col("a") == F.col("b")) / F.count("*")).alias("equal_share"), correlation("a", "b").alias("correlation"),
    ).select("location_a", "location_b", "parameter", "n_common", "avg_a", "avg_b", "equal_share", "correlation")


def _sql() -> dict[str, str]:
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL
    from aerolake.operators.stations import STATION_REGISTRY_SQL

    def km(a: str, b: str) -> str:
        return (
            f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude))"
            f" * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"
        )

    with_d = f"""WITH RECURSIVE d AS MATERIALIZED ({DEDUPED_MEASUREMENTS_SQL}),
r AS (SELECT location, latitude, longitude FROM ({STATION_REGISTRY_SQL}) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)),
s AS MATERIALIZED (SELECT * FROM r WHERE location NOT IN (SELECT location FROM d WHERE mobile)),
v AS MATERIALIZED (SELECT location, local_date, CAST(sum(CAST(value AS DECIMAL(18, 6))) AS DOUBLE) / count(*) AS avg_value FROM d
      WHERE parameter = 'pm25' AND unit = 'µg/m³' AND value >= 0 AND local_date IS NOT NULL GROUP BY 1, 2),
p AS MATERIALIZED (SELECT a.location AS a, b.location AS b FROM s a JOIN s b ON {km('a', 'b')} <= 50)"""
    return {
        "pollution_episodes": f"""{with_d},
h AS MATERIALIZED (SELECT v.*, row_number() OVER (ORDER BY local_date, location) AS id FROM v JOIN s USING (location) WHERE avg_value > 35),
e AS MATERIALIZED (SELECT x.id AS a, y.id AS b FROM p JOIN h x ON x.location = p.a JOIN h y ON y.location = p.b AND abs(x.local_date - y.local_date) <= 1),
reached AS (SELECT id, id AS root FROM h UNION SELECT e.b, root FROM reached JOIN e ON e.a = reached.id WHERE e.b > root),
part AS (SELECT id, min(root) AS root FROM reached GROUP BY 1)
SELECT min(local_date) AS start_date, arg_min(location, id) AS lead_location, max(local_date) AS end_date,
       count(DISTINCT location) AS n_stations, count(*) AS n_station_days, max(avg_value) AS peak_avg
FROM h JOIN part USING (id) GROUP BY root""",
        "pm25_interpolated_map": f"""{with_d},
y AS (SELECT unnest(range(-360, 361)) * 0.25 AS latitude), x AS (SELECT unnest(range(-720, 720)) * 0.25 AS longitude),
band AS MATERIALIZED (SELECT location, s.latitude, s.longitude, y.latitude AS lat FROM s JOIN y ON abs(s.latitude - y.latitude) < 0.46),
near AS (SELECT b.*, x.longitude AS lon FROM band b, x),
g AS (SELECT location, lat, lon, {km('b', 'q')} AS km FROM (SELECT location, lat, lon, struct_pack(latitude := latitude, longitude := longitude) AS b, struct_pack(latitude := lat, longitude := lon) AS q FROM near)),
w AS (SELECT local_date, lat, lon, avg_value AS v, km FROM g JOIN v USING (location) WHERE km <= 50 AND local_date BETWEEN DATE '2020-01-19' AND DATE '2020-01-25')
SELECT local_date, CAST(lat AS DOUBLE) AS latitude, CAST(lon AS DOUBLE) AS longitude,
       coalesce(avg(v) FILTER (WHERE km < 1e-9), sum(v / (km * km)) FILTER (WHERE km >= 1e-9) / sum(1 / (km * km)) FILTER (WHERE km >= 1e-9)) AS pm25,
       count(*) AS n_stations FROM w GROUP BY 1, 2, 3""",
        "station_neighbour_check": f"""{with_d},
n AS (SELECT p.a AS location, local_date, count(*) AS n_neighbours, median(avg_value) AS m FROM p JOIN v ON v.location = p.b WHERE p.a <> p.b GROUP BY 1, 2)
SELECT location, local_date, avg_value, n_neighbours, m AS neighbour_median, CASE WHEN m <> 0 THEN avg_value / m END AS ratio
FROM v JOIN n USING (location, local_date) WHERE n_neighbours >= 3""",
        "nearby_station_agreement": f"""{with_d},
q AS (SELECT a.location AS location_a, b.location AS location_b FROM r a JOIN r b ON a.location < b.location AND {km('a', 'b')} <= 50),
c AS (SELECT location_a, location_b, parameter, a.value AS a, b.value AS b FROM q JOIN d a ON a.location = location_a
      JOIN d b USING (parameter, utc_ts, unit) WHERE b.location = location_b AND a.value IS NOT NULL AND b.value IS NOT NULL)
SELECT location_a, location_b, parameter, count(*) AS n_common, avg(a) AS avg_a, avg(b) AS avg_b, count(*) FILTER (WHERE a = b) / count(*) AS equal_share,
       CASE WHEN count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM c GROUP BY 1, 2, 3""",
    }


# Reference SQL (DuckDB) of the regional jobs, by job name.
REGIONAL_SQL = _sql()
