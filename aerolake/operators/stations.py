"""Station dimension, spatial pairs, networks and profile clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_coordinates
from aerolake.functions.stats import mean_value
from aerolake.operators.daily import pm25_values
from aerolake.operators.graph import component_labels
from aerolake.session import work_dir

KM_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_KM / 360.0


def station_registry(d: DataFrame) -> DataFrame:
    """One row per station: first and last seen, readings, pollutants, latest attributes.

    The latest row is the greatest UTC instant, ties broken by the smallest
    pollutant code; both are one ``min_by`` in the same aggregation.
    """
    latest = F.min_by(
        F.struct(
            "country",
            "city",
            F.col("sourceName").alias("source_name"),
            "latitude",
            "longitude",
        ),
        F.struct(-F.unix_micros("utc_ts"), F.col("parameter")),
    )
    reg = d.groupBy("location").agg(
        F.min("utc_ts").alias("first_seen"),
        F.max("utc_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_measurements"),
        F.array_sort(F.collect_set("parameter")).alias("parameters"),
        latest.alias("_l"),
    )
    return reg.select("location", "first_seen", "last_seen", "n_measurements", "parameters", "_l.*")


def _cells(df: DataFrame, cell_deg: float, n_lon: int) -> DataFrame:
    return df.withColumns(
        {
            "_lat_i": F.floor((F.col("latitude") + 90.0) / cell_deg),
            "_lon_i": F.pmod(F.floor((F.col("longitude") + 180.0) / cell_deg), F.lit(n_lon)),
        }
    )


def nearby_station_pairs(registry: DataFrame, max_km: float = 10.0) -> DataFrame:
    """Unordered station pairs within ``max_km`` great-circle distance.

    A grid join: each station sits in one cell of ``max_km`` of latitude; it
    probes the cells of its own and the two neighbouring latitude bands, as
    many longitude cells either side as ``max_km`` spans at the band's
    highest latitude (wrapping at the date line).  Candidate pairs are then
    an equi-join on the cell, and the exact haversine distance decides.
    """
    st = registry.where(valid_coordinates("latitude", "longitude")).select("location", "latitude", "longitude")
    cell = max_km / KM_PER_DEGREE
    n_lon = max(1, math.ceil(360.0 / cell))
    home = _cells(st, cell, n_lon)
    phi = F.radians(F.least(F.abs(F.col("latitude")) + cell, F.lit(90.0)))
    ratio = F.sin(F.lit(max_km / (2 * EARTH_RADIUS_KM))) / F.cos(phi)
    reach_deg = F.when(ratio < 1, F.degrees(2 * F.asin(ratio))).otherwise(F.lit(360.0))
    k = F.least(F.ceil(reach_deg / cell) + 1, F.lit(n_lon)).cast("int")
    probe = home.select(
        F.col("location").alias("location_a"),
        F.col("latitude").alias("_lat_a"),
        F.col("longitude").alias("_lon_a"),
        F.explode(F.sequence(F.col("_lat_i") - 1, F.col("_lat_i") + 1)).alias("_lat_i"),
        F.explode(
            F.array_distinct(
                F.transform(F.sequence(-k, k), lambda dk: F.pmod(F.col("_lon_i") + dk, F.lit(n_lon)))
            )
        ).alias("_lon_i"),
    )
    cand = probe.join(home, ["_lat_i", "_lon_i"]).where(F.col("location_a") < F.col("location"))
    dist = haversine_km("_lat_a", "_lon_a", "latitude", "longitude")
    return (
        cand.select("location_a", F.col("location").alias("location_b"), dist.alias("distance_km"))
        .where(F.col("distance_km") <= max_km)
    )


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id reachable from it.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    A vertex without edges is its own label.
    """
    work_dir(spark)
    labels = component_labels(edges)
    return vertices.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def station_networks(spark: SparkSession, registry: DataFrame, max_km: float = 10.0) -> DataFrame:
    """Stations grouped into networks: connected components of 'within ``max_km``'."""
    st = registry.where(valid_coordinates("latitude", "longitude"))
    edges = nearby_station_pairs(registry, max_km).select(
        F.col("location_a").alias("src"), F.col("location_b").alias("dst")
    )
    labels = connected_components(spark, st.select(F.col("location").alias("id")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("network_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("location"), F.col("label").alias("network"), "network_size"
    )


HOURS = tuple(range(24))


def diurnal_profiles(d: DataFrame) -> DataFrame:
    """Per station, mean PM2.5 at each local hour 0-23 (columns h0..h23); complete profiles only."""
    rows = pm25_values(d).where(F.col("local_hour").between(0, 23))
    prof = rows.groupBy("location").agg(
        *[mean_value(F.when(F.col("local_hour") == h, F.col("value"))).alias(f"h{h}") for h in HOURS]
    )
    complete = F.lit(True)
    for h in HOURS:
        complete = complete & F.col(f"h{h}").isNotNull()
    return prof.where(complete)


def _assign(df: DataFrame, centers: list[list[float]], with_distance: bool = False) -> DataFrame:
    dists = []
    for j, c in enumerate(centers):
        sq = None
        for h in HOURS:
            term = F.pow(F.col(f"h{h}") - F.lit(float(c[h])), 2)
            sq = term if sq is None else sq + term
        dists.append(F.struct(sq.alias("d"), F.lit(j).alias("j")))
    best = F.array_min(F.array(*dists))
    out = df.withColumn("cluster", best["j"])
    return out.withColumn("_distance", best["d"]) if with_distance else out


def station_profile_clusters(
    spark: SparkSession, d: DataFrame, k: int = 6, seed: int = 7, model_path: str | None = None
) -> DataFrame:
    """Cluster complete 24-hour PM2.5 profiles into ``k`` groups (fewer if fewer stations).

    Spark ML's k-means gives the starting centres; exact Lloyd rounds then
    run until no station changes cluster, so every station is nearest to the
    mean of its own cluster.  Only the k centres (k x 24 numbers) reach the
    driver.  With ``model_path`` the ML model and the final centres are saved.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = diurnal_profiles(d).persist()
    n = profiles.count()
    if n == 0:
        profiles.unpersist()
        return spark.createDataFrame([], "location string, cluster int")
    k_eff = min(k, n)
    feats = VectorAssembler(inputCols=[f"h{h}" for h in HOURS], outputCol="features").transform(profiles)
    model = KMeans(k=k_eff, seed=seed, maxIter=50, featuresCol="features").fit(feats)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(profiles, centers).select("location", "cluster", *[f"h{h}" for h in HOURS]).persist()
    while True:
        means = assigned.groupBy("cluster").agg(*[F.avg(f"h{h}").alias(f"h{h}") for h in HOURS]).collect()
        for r in means:
            centers[r["cluster"]] = [r[f"h{h}"] for h in HOURS]
        empty = sorted(set(range(k_eff)) - {r["cluster"] for r in means})
        if empty:
            # A cluster that lost all its stations starts again at those farthest from their centres.
            far = _assign(assigned.drop("cluster"), centers, with_distance=True).orderBy(F.desc("_distance"), "location")
            for j, r in zip(empty, far.limit(len(empty)).collect()):
                if r["_distance"] > 0:
                    centers[j] = [r[f"h{h}"] for h in HOURS]
        nxt = _assign(assigned.drop("cluster"), centers).persist()
        moved = nxt.join(assigned.select("location", F.col("cluster").alias("_old")), "location").where(
            F.col("cluster") != F.col("_old")
        ).limit(1).count()
        assigned.unpersist()
        assigned = nxt
        if moved == 0:
            break
    if model_path is not None:
        model.write().overwrite().save(f"{model_path}/kmeans")
        spark.createDataFrame(
            [(j, c) for j, c in enumerate(centers)], "cluster int, center array<double>"
        ).write.mode("overwrite").parquet(f"{model_path}/centers")
    profiles.unpersist()
    return assigned.select("location", F.col("cluster").cast("int").alias("cluster"))


def _sql():
    from aerolake.operators.dedupe import DEDUPED_MEASUREMENTS_SQL

    D = f"WITH d AS ({DEDUPED_MEASUREMENTS_SQL})"
    return {
        "station_registry": f"""{D}
SELECT location, min(utc_ts) AS first_seen, max(utc_ts) AS last_seen, count(*) AS n_measurements,
       list_sort(list_distinct(list(parameter))) AS parameters,
       arg_min(struct_pack(country := country, city := city, source_name := sourceName, latitude := latitude,
                           longitude := longitude), (-epoch_us(utc_ts), parameter)) AS l
FROM d GROUP BY location""",
    }


# Reference SQL (DuckDB) for the station registry.
STATION_REGISTRY_SQL = (
    "SELECT location, first_seen, last_seen, n_measurements, parameters, l.country, l.city, l.source_name, "
    "l.latitude, l.longitude FROM (" + _sql()["station_registry"] + ")"
)
NEARBY_STATION_PAIRS_SQL = f"""
WITH r AS ({STATION_REGISTRY_SQL}),
s AS (SELECT location, latitude, longitude FROM r WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
p AS (SELECT a.location AS location_a, b.location AS location_b,
             2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))
               AS distance_km
      FROM s a JOIN s b ON a.location < b.location)
SELECT * FROM p WHERE distance_km <= 10.0
"""
