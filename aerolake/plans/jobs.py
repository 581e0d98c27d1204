"""Jobs over a lake folder holding the feed's tables.

A lake folder holds ``aq_lines`` (one row per line of a source file:
object_key, line_no, line), ``source_objects`` (the bucket listing:
object_key, size_bytes, last_modified) and the lookups ``countries`` and
``pollutants``, each as ``<name>.parquet``.  Every function here takes the
session and the folder, reads the whole tables and returns the job's result
as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import averages as avg_ops
from aerolake.operators import dedupe as dedupe_ops
from aerolake.operators import daily, delivery, listing, models, monitoring, pairs, quality, ranking, regional, series, stations
from aerolake.operators import reports as report_ops
from aerolake.plans import catalog
from aerolake.schema import PM10, PM25
from aerolake.session import scratch_path, work_dir
from aerolake.sources.measurements import parse_lines
from aerolake.sources.tables import load_table, spread_small_scan


def lines(spark: SparkSession, root: str) -> DataFrame:
    return spread_small_scan(load_table(spark, root, "aq_lines"))


def objects(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "source_objects")


def measurements(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank line parsed into the 13-field measurement schema."""
    return parse_lines(lines(spark, root))


def deduped(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_ops.dedupe_measurements(lines(spark, root), objects(spark, root))


def deduped_stored(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The deduplicated measurements written once to the session's checkpoint
    folder, for jobs whose plans read them more than once (self-joins,
    boundary stitching, repeated statistics): the lines are parsed and
    deduplicated once, and a lost executor recomputes nothing upstream.  Only
    ``columns`` are stored, if any are named."""
    work_dir(spark)
    return deduped(spark, root).select(*columns or "*").checkpoint()


# --- reader and reports -----------------------------------------------------


def read_measurements(spark: SparkSession, root: str) -> DataFrame:
    return measurements(spark, root)


def pm25_report(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.pm25_report(measurements(spark, root))


def all_pm_report(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.all_pm_report(measurements(spark, root))


def normalized_pm_report(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.normalized_pm_report(all_pm_report(spark, root))


# --- the three charts -------------------------------------------------------


def world_pm25_average_by_country(spark: SparkSession, root: str) -> DataFrame:
    return avg_ops.average_value(pm25_report(spark, root), PM25, by=("country",))


def world_pm25_average(spark: SparkSession, root: str) -> DataFrame:
    return avg_ops.average_value(pm25_report(spark, root), PM25, by=())


def world_pm10_average_by_country(spark: SparkSession, root: str) -> DataFrame:
    return avg_ops.average_value(all_pm_report(spark, root), PM10, by=("country",))


def world_pm10_average(spark: SparkSession, root: str) -> DataFrame:
    return avg_ops.average_value(all_pm_report(spark, root), PM10, by=())


def pm10_average_by_city_in_country(spark: SparkSession, root: str, country: str = "TH") -> DataFrame:
    return avg_ops.average_value(all_pm_report(spark, root), PM10, by=("city",), country=country)


# --- deduplication ----------------------------------------------------------


def dedupe_measurements(spark: SparkSession, root: str) -> DataFrame:
    return deduped(spark, root)


def duplicate_measurement_audit(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_ops.duplicate_measurement_audit(lines(spark, root))


# --- audits of lines, measurements and the listing -------------------------


def countries(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "countries")


def pollutants(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "pollutants")


def value_quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_quality_by_source(measurements(spark, root))


def unit_mix_by_parameter(spark: SparkSession, root: str) -> DataFrame:
    return quality.unit_mix_by_parameter(measurements(spark, root))


def parameter_code_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.parameter_code_variants(measurements(spark, root), pollutants(spark, root))


def country_code_audit(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_lines(lines(spark, root), flag_valid=True)
    return quality.country_code_audit(parsed, countries(spark, root))


def coordinate_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.coordinate_quality_audit(measurements(spark, root))


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.city_name_variants(measurements(spark, root))


def attribution_sources(spark: SparkSession, root: str) -> DataFrame:
    work_dir(spark)
    # Names and addresses are counted apart, so the two columns are parsed once and stored.
    return quality.attribution_sources(measurements(spark, root).select("location", "attribution").checkpoint())


def averaging_period_mix(spark: SparkSession, root: str) -> DataFrame:
    return quality.averaging_period_mix(measurements(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.quarantine_bad_lines(lines(spark, root))


def parse_error_rate_by_object(spark: SparkSession, root: str) -> DataFrame:
    return quality.parse_error_rate_by_object(lines(spark, root), objects(spark, root))


def unknown_fields_by_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_fields_by_day(lines(spark, root))


def late_rows_by_fetch_day(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_rows_by_fetch_day(lines(spark, root))


def utc_local_window_shift(spark: SparkSession, root: str) -> DataFrame:
    return quality.utc_local_window_shift(lines(spark, root))


def folder_window_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.folder_window_mismatch(lines(spark, root))


def report_with_country_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.report_with_country_names(all_pm_report(spark, root), countries(spark, root))


def approx_distinct_stations_by_country(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_distinct_stations_by_country(measurements(spark, root))


def late_uploaded_objects(spark: SparkSession, root: str) -> DataFrame:
    return listing.late_uploaded_objects(objects(spark, root))


def source_day_inventory(spark: SparkSession, root: str) -> DataFrame:
    return listing.source_day_inventory(objects(spark, root))


# --- aggregates over deduplicated measurements -----------------------------


def daily_station_average(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_station_average(deduped(spark, root))


def daily_country_average(spark: SparkSession, root: str) -> DataFrame:
    return daily.daily_country_average(deduped(spark, root))


def hourly_city_average(spark: SparkSession, root: str) -> DataFrame:
    return daily.hourly_city_average(deduped(spark, root))


def diurnal_profile_by_country(spark: SparkSession, root: str) -> DataFrame:
    return daily.diurnal_profile_by_country(deduped(spark, root))


def weekday_profile_by_country(spark: SparkSession, root: str) -> DataFrame:
    return daily.weekday_profile_by_country(deduped(spark, root))


def mobile_vs_fixed_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily.mobile_vs_fixed_summary(deduped(spark, root))


def grid_cell_average(spark: SparkSession, root: str) -> DataFrame:
    return daily.grid_cell_average(deduped(spark, root))


def pollutant_daily_pivot(spark: SparkSession, root: str) -> DataFrame:
    return daily.pollutant_daily_pivot(deduped(spark, root))


def normalize_gas_units(spark: SparkSession, root: str) -> DataFrame:
    return daily.normalize_gas_units(deduped(spark, root), pollutants(spark, root))


def pollutant_catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    return daily.pollutant_catalog_coverage(deduped(spark, root), pollutants(spark, root))


def latest_reading_per_station(spark: SparkSession, root: str) -> DataFrame:
    return daily.latest_reading_per_station(deduped(spark, root))


def station_hourly_completeness(spark: SparkSession, root: str) -> DataFrame:
    return daily.station_hourly_completeness(deduped(spark, root))


def city_day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    return daily.city_day_over_day_change(deduped_stored(spark, root))


def pm25_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    return daily.pm25_daily_aqi(deduped(spark, root))


def pm25_exceedance_days(spark: SparkSession, root: str) -> DataFrame:
    return daily.pm25_exceedance_days(deduped(spark, root))


def rollup_city_country_world(spark: SparkSession, root: str) -> DataFrame:
    return daily.rollup_city_country_world(deduped(spark, root))


def cube_country_parameter_day(spark: SparkSession, root: str) -> DataFrame:
    return daily.cube_country_parameter_day(deduped(spark, root))


# --- rankings, quantiles and PM pairs ---------------------------------------


def top_polluted_cities(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_polluted_cities(deduped(spark, root))


def country_pm25_rank(spark: SparkSession, root: str) -> DataFrame:
    return ranking.country_pm25_rank(deduped(spark, root))


def station_rank_within_country(spark: SparkSession, root: str) -> DataFrame:
    return ranking.station_rank_within_country(deduped(spark, root))


def pm25_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ranking.pm25_quantiles_by_country(deduped(spark, root))


def approx_pm25_percentiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    return ranking.approx_pm25_percentiles_by_country(deduped(spark, root))


def pm25_pm10_ratio_by_station(spark: SparkSession, root: str) -> DataFrame:
    return pairs.pm25_pm10_ratio_by_station(deduped_stored(spark, root))


def pm_correlation_by_country(spark: SparkSession, root: str) -> DataFrame:
    return pairs.pm_correlation_by_country(deduped_stored(spark, root))


def pm25_from_pm10_model(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the per-country model and save its coefficients under ``model_path``
    (a new folder under the session's work folder when not given)."""
    path = model_path or scratch_path(spark, "pm25-from-pm10")
    pairs.save_model(pairs.pm25_from_pm10_model(deduped_stored(spark, root)), path)
    return spark.read.parquet(path)


def station_rolling_24h_average(spark: SparkSession, root: str) -> DataFrame:
    return series.station_rolling_24h_average(deduped_stored(spark, root, *series.READING))


def station_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    return series.station_data_gaps(deduped_stored(spark, root, *series.READING))


def pm25_spikes(spark: SparkSession, root: str) -> DataFrame:
    return series.pm25_spikes(deduped_stored(spark, root, *series.READING))


def station_uptime_runs(spark: SparkSession, root: str) -> DataFrame:
    return series.station_uptime_runs(deduped(spark, root))


def hourly_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return series.hourly_gap_fill(deduped(spark, root))


def pm25_exceedance_streaks(spark: SparkSession, root: str) -> DataFrame:
    return series.pm25_exceedance_streaks(deduped(spark, root))


def station_trend_slope(spark: SparkSession, root: str) -> DataFrame:
    return series.station_trend_slope(deduped(spark, root))


def outlier_flags_mad(spark: SparkSession, root: str) -> DataFrame:
    return series.outlier_flags_mad(deduped_stored(spark, root, *series.READING))


def station_attribute_history(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """The attribute history; with ``history_path`` it is also (re)written there."""
    history = series.station_attribute_history(deduped_stored(spark, root, *series.READING[:3], *series.ATTRIBUTES))
    if history_path is not None:
        series.write_history(history, history_path)
        return spark.read.parquet(history_path)
    return history


# --- stations, networks and models ------------------------------------------


def station_registry(spark: SparkSession, root: str) -> DataFrame:
    return stations.station_registry(deduped(spark, root))


def nearby_station_pairs(spark: SparkSession, root: str, max_km: float = 10.0) -> DataFrame:
    return stations.nearby_station_pairs(stations.station_registry(deduped_stored(spark, root)), max_km)


def station_networks(spark: SparkSession, root: str, max_km: float = 10.0) -> DataFrame:
    return stations.station_networks(spark, stations.station_registry(deduped_stored(spark, root)), max_km)


def station_profile_clusters(
    spark: SparkSession, root: str, k: int = 6, model_path: str | None = None
) -> DataFrame:
    """Profile clusters; the model and centres are saved under ``model_path``
    (a new folder under the session's work folder when not given)."""
    path = model_path or scratch_path(spark, "profile-clusters")
    return stations.station_profile_clusters(spark, deduped_stored(spark, root), k, model_path=path)


def city_pm25_next_day_forecast(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    path = model_path or scratch_path(spark, "next-day-forecast")
    return models.city_pm25_next_day_forecast(deduped_stored(spark, root), model_path=path)


def colocated_sensor_calibration(spark: SparkSession, root: str) -> DataFrame:
    return models.colocated_sensor_calibration(deduped_stored(spark, root))


def upsert_measurement_table(
    spark: SparkSession,
    root: str,
    table_path: str | None = None,
    start: dt.date = dt.date(2020, 1, 12),
    end: dt.date = dt.date(2020, 2, 1),
) -> DataFrame:
    """Merge the folder days ``start``..``end`` one by one into a keyed table
    (a new folder under the session's work folder when not given)."""
    from aerolake.plans import upsert
    from aerolake.sources.files import day_range

    path = table_path or scratch_path(spark, "measurement-table")
    return upsert.upsert_days(spark, lines(spark, root), objects(spark, root), path, day_range(start, end))


# --- regions, neighbours and current values ---------------------------------

_REGIONAL = (*series.READING, "unit", "local_date", "country", "city", "sourceName", "latitude", "longitude", "mobile")


def pollution_episodes(spark: SparkSession, root: str) -> DataFrame:
    return regional.pollution_episodes(deduped_stored(spark, root, *_REGIONAL))


def pm25_interpolated_map(spark: SparkSession, root: str) -> DataFrame:
    return regional.pm25_interpolated_map(deduped_stored(spark, root, *_REGIONAL))


def station_neighbour_check(spark: SparkSession, root: str) -> DataFrame:
    return regional.station_neighbour_check(deduped_stored(spark, root, *_REGIONAL))


def nearby_station_agreement(spark: SparkSession, root: str) -> DataFrame:
    return regional.nearby_station_agreement(deduped_stored(spark, root, *_REGIONAL))


def pm25_nowcast(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.pm25_nowcast(deduped(spark, root))


def stuck_sensor_runs(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.stuck_sensor_runs(deduped_stored(spark, root, *series.READING))


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.report_revisions(lines(spark, root), objects(spark, root))


# --- feed delivery ------------------------------------------------------------


def delivery_latency_by_source(spark: SparkSession, root: str) -> DataFrame:
    work_dir(spark)
    return delivery.delivery_latency_by_source(lines(spark, root), objects(spark, root))


def country_daily_exceedance_share(spark: SparkSession, root: str) -> DataFrame:
    return delivery.country_daily_exceedance_share(deduped(spark, root))


def sql_over_typed_view(
    spark: SparkSession, lake: str, view: str = "measurements", statement: str | None = None
) -> DataFrame:
    """Run a SQL statement over all typed measurements, named ``view`` in this session.

    Nested fields are reachable by path, such as ``date.local``.  Without a
    statement, the PM2.5 report of the default window is selected.
    """
    catalog.register_view(read_measurements(spark, lake), view)
    return spark.sql(statement) if statement else catalog.report_from_view(spark, view, parameters=("pm25",))
