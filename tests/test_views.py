"""SQL over the typed view agrees with the DataFrame reports; dates of an
inferred read agree with the fixed-schema reader."""

import os
import tempfile

from pyspark.sql import functions as F

from aerolake.operators.reports import all_pm_report, pm25_report
from aerolake.plans import catalog, jobs
from aerolake.sources.measurements import read_measurements, read_raw, to_calendar_dates
from tests.compare import rows


def test_view_sql_equals_reports(spark, data_dir):
    m = jobs.measurements(spark, os.path.join(data_dir, "sf0.001"))
    catalog.register_view(m, "measurements_view")
    via_sql = catalog.report_from_view(spark, "measurements_view", ("pm25",))
    assert rows(via_sql.collect()) == rows(pm25_report(m).collect())
    via_sql_all = catalog.report_from_view(spark, "measurements_view")
    assert rows(via_sql_all.collect()) == rows(all_pm_report(m).collect())


def test_inferred_read_gives_the_same_calendar_dates(spark, data_dir):
    lines = jobs.lines(spark, os.path.join(data_dir, "sf0.001"))
    path = tempfile.mkdtemp(prefix="lines-") + "/raw"
    lines.select("line").write.text(path)
    fixed = read_measurements(spark, path).where(F.col("location").isNotNull())
    inferred = to_calendar_dates(read_raw(spark, path)).where(F.col("location").isNotNull())
    pick = ["location", F.col("date.local").alias("local"), F.col("date.utc").alias("utc")]
    good = F.col("local").isNotNull()
    assert rows(fixed.select(*pick).where(good).collect()) == rows(inferred.select(*pick).where(good).collect())


def test_report_tables_are_external_and_refreshable(spark):
    out = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([("pm25", 1.0)], "parameter string, value double").write.parquet(f"{out}/r")
    t = catalog.register_parquet_table(spark, "aq_test", "global_pm25", f"{out}/r")
    assert t.count() == 1
    catalog.register_parquet_table(spark, "aq_test", "global_pm25", f"{out}/r")
    spark.createDataFrame([("pm25", 2.0)], "parameter string, value double").write.mode("append").parquet(f"{out}/r")
    catalog.refresh(spark, "aq_test", "global_pm25")
    assert spark.table("aq_test.global_pm25").count() == 2
    spark.sql("DROP TABLE aq_test.global_pm25")
    assert any(f.endswith(".parquet") for f in os.listdir(f"{out}/r"))
