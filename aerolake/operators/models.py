"""Learned models: next-day city PM2.5 forecasts and co-located sensor calibration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.dates import utc_hour_start
from aerolake.functions.stats import mean_value
from aerolake.operators.daily import city_daily_pm25, pm25_values
from aerolake.operators.stations import nearby_station_pairs

TRAIN_END = dt.date(2020, 1, 25)
EVAL_START = dt.date(2020, 1, 26)
EVAL_END = dt.date(2020, 1, 31)


def forecast_features(d: DataFrame) -> DataFrame:
    """City days whose previous day has a mean (``prev_avg``), with the mean of all the
    city's earlier days (``city_mean``); neither uses the day itself or a later one.

    The window orders one row per city and day.
    """
    days = Window.partitionBy("country", "city").orderBy("local_date")
    follows = F.lag("local_date").over(days) == F.date_sub("local_date", 1)
    return (
        city_daily_pm25(d)
        .withColumn("prev_avg", F.when(follows, F.lag("avg_value").over(days)))
        .withColumn("city_mean", F.avg("avg_value").over(days.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("prev_avg").isNotNull())
    )


def city_pm25_next_day_forecast(
    d: DataFrame,
    train_end: dt.date = TRAIN_END,
    eval_start: dt.date = EVAL_START,
    eval_end: dt.date = EVAL_END,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast each evaluated city day's mean PM2.5 from the day before.

    A Spark ML linear regression on (previous day's mean, mean of the city's
    earlier days) is trained on days up to ``train_end``; it blends persistence with
    the city's usual level.  Predictions are clipped at zero.  With
    ``model_path`` the fitted model is saved.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    feats = forecast_features(d)
    vec = VectorAssembler(inputCols=["prev_avg", "city_mean"], outputCol="features")
    train = vec.transform(feats.where(F.col("local_date") <= F.lit(train_end)))
    model = LinearRegression(featuresCol="features", labelCol="avg_value", regParam=0.0).fit(train)
    if model_path is not None:
        model.write().overwrite().save(model_path)
    test = vec.transform(feats.where(F.col("local_date").between(F.lit(eval_start), F.lit(eval_end))))
    pred = model.transform(test)
    return pred.select(
        "country",
        "city",
        "local_date",
        F.greatest(F.lit(0.0), F.col("prediction")).alias("prediction"),
        F.col("avg_value").alias("actual"),
    )


def _latest_source_type(d: DataFrame) -> DataFrame:
    return d.groupBy("location").agg(
        F.max_by(F.struct("sourceType", "latitude", "longitude"), F.struct("utc_ts", "parameter")).alias("_s")
    ).select("location", "_s.*")


def colocated_sensor_calibration(
    d: DataFrame, max_km: float = 10.0, min_pairs: int = 24, parameter: str = "pm25"
) -> DataFrame:
    """Linear corrections for community sensors from their nearest government monitor.

    Each community station is paired with the nearest government station
    within ``max_km`` (by latest coordinates).  Their hourly means of
    ``parameter`` at the same UTC hour form pairs.  Three hours out of four
    are for training: the per-station least-squares fit ``reference = intercept +
    slope * sensor`` is closed-form from grouped moments.  Returned per
    calibrated station: the reference, training pairs, slope, intercept, r²,
    and the mean absolute and root-mean-square error against the reference
    before and after correction, on the hours that weren't used for training (null without any).
    """
    st = _latest_source_type(d)
    pairs = nearby_station_pairs(st, max_km)
    typed = st.select("location", "sourceType")
    both = pairs.select("location_a", "location_b", "distance_km").unionByName(
        pairs.select(
            F.col("location_b").alias("location_a"), F.col("location_a").alias("location_b"), "distance_km"
        )
    )
    links = (
        both.join(typed.withColumnRenamed("location", "location_a").withColumnRenamed("sourceType", "_ta"), "location_a")
        .join(typed.withColumnRenamed("location", "location_b").withColumnRenamed("sourceType", "_tb"), "location_b")
        .where((F.col("_ta") == "community") & (F.col("_tb") == "government"))
        .groupBy("location_a")
        .agg(F.min_by("location_b", F.struct("distance_km", "location_b")).alias("reference"))
        .withColumnRenamed("location_a", "location")
    )
    hourly = (
        pm25_values(d).where(F.col("parameter") == parameter)
        if parameter == "pm25"
        else d.where((F.col("parameter") == parameter) & F.col("value").isNotNull())
    )
    hourly = hourly.groupBy("location", utc_hour_start("utc_ts").alias("hour")).agg(mean_value("value").alias("v"))
    x = hourly.join(links, "location")
    y = hourly.select(F.col("location").alias("reference"), "hour", F.col("v").alias("ref_v"))
    obs = x.join(y, ["reference", "hour"]).withColumn("held_out", F.hour("hour") % 4 == 3)
    fit = (
        obs.where(~F.col("held_out")).groupBy("location", "reference")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.covar_pop("v", "ref_v").alias("_cxy"),
            F.var_pop("v").alias("_vx"),
            F.var_pop("ref_v").alias("_vy"),
            F.avg("v").alias("_mx"),
            F.avg("ref_v").alias("_my"),
        )
        .where((F.col("n_pairs") >= min_pairs) & (F.col("_vx") > 0))
    )
    slope = F.col("_cxy") / F.col("_vx")
    coef = fit.select(
        "location", "reference", "n_pairs", slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )
    raw = F.col("ref_v") - F.col("v")
    resid = F.col("ref_v") - (F.col("intercept") + F.col("slope") * F.col("v"))
    tested = obs.where("held_out").join(coef.select("location", "slope", "intercept"), "location")
    errors = tested.groupBy("location").agg(
        F.avg(F.abs(raw)).alias("mae_raw"),
        F.sqrt(F.avg(F.pow(raw, 2))).alias("rmse_raw"),
        F.avg(F.abs(resid)).alias("mae_calibrated"),
        F.sqrt(F.avg(F.pow(resid, 2))).alias("rmse_calibrated"),
    )
    return coef.join(errors, "location", "left")
