"""Keeping a landed raw zone true to its source, and taking a provider's data out of a lake."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.reports import write_report
from aerolake.plans import ingest
from aerolake.plans.replace import finish_replacing, folder_names, replace_folders
from aerolake.session import work_dir
from aerolake.sources.files import path_exists, read_day_lines
from aerolake.sources.measurements import parse_lines

# Copies of one line that a row of a repair writes at most.
_COPIES = 100_000


def source_days(spark: SparkSession, source_root: str) -> list[dt.date]:
    """The days that have a folder in the source."""
    found = [n for n in folder_names(spark, source_root) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", n)]
    return [dt.date.fromisoformat(n) for n in found]


def _summary(lines: DataFrame, side: str) -> DataFrame:
    """Per day, the number of lines and two sums of their hashes: equal for equal lines in any order."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(38,0)")).alias(f"{side}_{seed}") for seed in (1, 2)]
    return lines.groupBy("fetch_date").agg(F.count("*").alias(side), *hashes)


def missing_lines(source: DataFrame, landed: DataFrame) -> DataFrame:
    """How many copies of each line (fetch_date, line) the landed lines lack; below 0 where they have too many."""
    both = source.select("fetch_date", "line", F.lit(1).alias("n")).unionByName(landed.select("fetch_date", "line", F.lit(-1).alias("n")))
    return both.groupBy("fetch_date", "line").agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def repair_raw_zone(spark: SparkSession, source_root: str, raw_root: str) -> DataFrame:
    """Land what the raw zone lacks of any source day; returns per day the lines of the source and those that were missing.

    Days are first compared by a summary, which needs no exchange of lines.  Those without any landed line are landed whole.  Only
    the others that differ are compared line by line, and get just their missing lines.  A day that also holds lines which its
    source folder no longer has is landed anew.
    Complete days are left untouched, so a second run changes nothing.
    """
    finish_replacing(spark, raw_root.rstrip("/"))
    days = source_days(spark, source_root)
    source = read_day_lines(spark, source_root, days)
    landed = ingest.read_raw_zone(spark, raw_root) if path_exists(spark, raw_root) else source.limit(0)
    compared = _summary(source, "source").join(_summary(landed, "landed"), "fetch_date", "full")
    sums = [F.col(f"source_{seed}").eqNullSafe(F.col(f"landed_{seed}")) for seed in (1, 2)]
    # One small row for each day.
    counts = {r.fetch_date: r for r in compared.withColumn("same", sums[0] & sums[1]).collect()}
    absent = [d for d in days if d in counts and not counts[d].landed]
    open_days = [d for d in days if d in counts and counts[d].landed and not counts[d].same]
    missing = dict.fromkeys(counts, 0) | {d: counts[d].source for d in absent}
    if absent:
        ingest.write_raw(read_day_lines(spark, source_root, absent), raw_root)
    if open_days:
        work_dir(spark)
        some = F.col("fetch_date").isin(open_days)
        lacking = missing_lines(read_day_lines(spark, source_root, open_days), landed.where(some)).checkpoint()
        per_day = lacking.groupBy("fetch_date").agg(F.sum(F.greatest("n", F.lit(0))).alias("missing"), F.min("n").alias("least")).collect()
        missing |= {r.fetch_date: r.missing for r in per_day}
        anew = [r.fetch_date for r in per_day if r.least < 0]
        rows = lacking.where(~F.col("fetch_date").isin(anew)) if anew else lacking
        # A line with very many copies is written by several rows.
        parts = rows.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(_COPIES).cast("long"))))
        copies = F.least(F.col("n") - F.col("from"), F.lit(_COPIES)).cast("int")
        if len(anew) < len(per_day):
            ingest.write_raw(parts.select("fetch_date", "line", F.explode(F.array_repeat(F.lit(1), copies))), raw_root)
        for day in anew:
            ingest.land_day(spark, source_root, raw_root, day)
    rows = [(d, r.source, missing[d]) for d, r in counts.items() if r.source]
    return spark.createDataFrame(rows, "fetch_date date, n_source_lines long, n_missing_lines long")


def may_name(source: str) -> Column:
    """False for a line whose text alone shows that no field of it can be ``source``, so that it needn't be parsed.

    In JSON, printable ASCII is written as it is or by an escape of its own; any other text may hide behind any escape.
    """
    plain = source.isascii() and source.isprintable() and not set(source) & {'"', "\\"}
    line = F.col("line")
    return line.contains(source) | (line.rlike(r"\\(?:u00[0-7]|/)") if plain else line.contains("\\"))


def withdraw_source(spark: SparkSession, raw_root: str, reports: Sequence[str], source: str) -> DataFrame:
    """Take every measurement of one provider out of the raw zone and the reports.

    A line belongs to the provider if its ``sourceName`` is exactly ``source``; all others stay as they are, broken and empty ones too.
    Returns, per landed day, its lines before and how many were removed.  Days and reports without the provider are left
    untouched.  The folders that held its lines are moved out of the lake, to ``<raw_root>.replaced`` and its like beside the
    reports, and **still hold them** until the lake's owner deletes them.  A stopped run can be started again.
    """
    work_dir(spark)
    for root in {raw_root.rstrip("/"), *(path.rstrip("/").rsplit("/", 1)[0] for path in reports)}:
        finish_replacing(spark, root)
    raw = ingest.read_raw_zone(spark, raw_root).select("fetch_date", F.col("line").alias("text"), F.when(may_name(source), F.col("line")).alias("line"))
    landed = parse_lines(raw, keep=("fetch_date", "text"), keep_blank=True)
    lines = landed.select("fetch_date", F.col("text").alias("line"), F.col("sourceName").eqNullSafe(F.lit(source)).alias("gone"))
    # One small row for each day.
    days = lines.groupBy("fetch_date").agg(F.count("*").alias("n_lines"), F.count_if("gone").alias("n_removed")).collect()
    found = [d.fetch_date for d in days if d.n_removed]
    if found:
        ingest.replace_days(spark, lines.where(F.col("fetch_date").isin(found) & ~F.col("gone")), raw_root, found)
    for path in reports:
        report = spark.read.parquet(path)
        if report.where(F.col("sourceName") == source).limit(1).count():
            root, name = path.rstrip("/").rsplit("/", 1)
            rest = report.where(~F.col("sourceName").eqNullSafe(F.lit(source)))
            replace_folders(spark, root, [name], lambda new: write_report(rest, f"{new}/{name}", num_files=len(report.inputFiles())))
    return spark.createDataFrame([(d.fetch_date, d.n_lines, d.n_removed) for d in days], "fetch_date date, n_lines long, n_removed long")
