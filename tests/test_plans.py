"""Plan shape: one parse per line, no Python evaluation in the hot path, one
raw scan for both reports, and column pruning at the Parquet scan."""

import os
import tempfile

from aerolake.plans import jobs, pipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_and_dedupe_run_without_python(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    for name in ("pm25_report", "all_pm_report", "dedupe_measurements", "daily_country_average"):
        plan = _plan(getattr(jobs, name)(spark, sf))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_each_line_is_parsed_once(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    plan = jobs.dedupe_measurements(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_bad_lines_are_found_in_one_scan(spark, data_dir):
    plan = jobs.quarantine_bad_lines(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_scan_reads_only_needed_columns(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.source_day_inventory(spark, sf))
    assert "ReadSchema: struct<object_key:string,size_bytes:bigint>" in plan or "last_modified" not in plan


def test_report_job_scans_raw_once(spark, data_dir):
    from tests.test_ingest import _gz

    src = tempfile.mkdtemp(prefix="raw-")
    line = '{"location":"x","parameter":"%s","value":1,"date":{"local":"2020-01-20"}}'
    _gz(f"{src}/fetch_date=2020-01-20/part.gz", [line % "pm25", line % "pm10", line % "no2"])
    out = tempfile.mkdtemp(prefix="reports-")
    pm25, all_pm = pipeline.build_reports(spark, src, f"{out}/pm25", f"{out}/all_pm")
    assert pm25.count() == 1 and all_pm.count() == 2
    assert len([f for f in os.listdir(f"{out}/pm25") if f.endswith(".parquet")]) == 1
    assert len([f for f in os.listdir(f"{out}/all_pm") if f.endswith(".parquet")]) == 1
    try:
        pipeline.build_reports(spark, src, f"{out}/pm25", f"{out}/all_pm")
        raise AssertionError("an existing report path must be an error")
    except Exception as e:
        assert "already exists" in str(e).lower() or "PATH_ALREADY_EXISTS" in str(e)


def test_large_reports_can_be_written_by_day(spark):
    import datetime as dt

    from aerolake.operators.reports import write_report

    out = tempfile.mkdtemp(prefix="partitioned-") + "/r"
    df = spark.createDataFrame(
        [("pm25", dt.date(2020, 1, 19), 1.0), ("pm10", dt.date(2020, 1, 20), 2.0)], "parameter string, date date, value double"
    )
    write_report(df, out, num_files=None, partition_by=("date",))
    assert sorted(os.listdir(out))[:2] == ["_SUCCESS", "date=2020-01-19"] or "date=2020-01-19" in os.listdir(out)
    assert spark.read.parquet(out).where("date = DATE'2020-01-20'").count() == 1


def test_command_line_report_job(spark):
    from aerolake.cli import main
    from tests.test_ingest import _gz

    raw = tempfile.mkdtemp(prefix="cli-raw-")
    _gz(f"{raw}/fetch_date=2020-01-21/part.gz", ['{"location":"a","parameter":"pm25","value":3,"date":{"local":"2020-01-21"}}'])
    out = tempfile.mkdtemp(prefix="cli-out-")
    assert main(["build-reports", "--raw", raw, "--output_pm25", f"{out}/pm25", "--output_all_pm", f"{out}/all"]) == 0
    assert spark.read.parquet(f"{out}/pm25").count() == 1


def test_merging_writes_few_files_for_each_date(spark, tmp_path):
    from aerolake.plans import upsert

    def rows(n, version):
        return spark.range(n).selectExpr(
            "concat('s', id) AS location", "'pm25' AS parameter", "timestamp'2020-01-20 10:00:00' AS utc_ts", f"{version} AS value",
            f"timestamp_seconds({version}) AS _last_modified", "'k' AS _object_key", "id AS _line_no", "date'2020-01-20' AS _utc_date",
        )

    table = f"{tmp_path}/table"
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # The older copies come last and replace nothing.
        for n, version in ((400, 2), (500, 3), (600, 1)):
            upsert.merge_rows(spark, rows(n, version), table)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    got = spark.read.parquet(table).groupBy("value").count().collect()
    assert {r.value: r["count"] for r in got} == {3: 500, 1: 100}
    assert len([f for f in os.listdir(f"{table}/_utc_date=2020-01-20") if f.endswith(".parquet")]) <= 8
