"""Day folders of a source or raw zone: globs, listings and path columns.

Source data sits at ``<root>/<yyyy-MM-dd>/<file>``.  Only files directly
under a day folder count; sub-folders (retries) are skipped.  Spark's file
sources already skip names starting with ``_`` or ``.`` and read a zero-byte
file as no lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end`` inclusive."""
    if end < start:
        return []
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def day_glob(root: str, days: Sequence[dt.date], leaf: str = "*") -> str:
    """``<root>/{d1,d2,...}/<leaf>``: one glob over the given day folders."""
    names = ",".join(d.isoformat() for d in days)
    return f"{root.rstrip('/')}/{{{names}}}/{leaf}"


def normalized_root(root: str) -> str:
    """A root path without scheme, authority or trailing slash."""
    import re

    return re.sub(_SCHEME, "", root).rstrip("/") or "/"


def direct_child_day(path: Column, root: str) -> Column:
    """The folder day of a file path when the file sits directly in
    ``<root>/<yyyy-MM-dd>/``; null for anything deeper or elsewhere."""
    # Streams ask this for every line, so only the few characters before the root go through a pattern.
    base = normalized_root(root)
    child = F.substring_index(path, "/", -2)
    day = F.substring_index(child, "/", 1)
    parent = F.rtrim(F.substring(path, F.lit(1), F.length(path) - F.length(child)), F.lit("/"))
    before = F.substring(parent, F.lit(1), F.length(parent) - len(base))
    # A host can only stand before an absolute path.
    scheme = _SCHEME if base.startswith("/") else _SCHEME.removesuffix("(//[^/]*)?")
    return F.when(
        parent.endswith(base) & before.rlike(f"^({scheme[1:]})?$") & (F.length(day) == 10) & ~path.endswith("/"),
        F.try_to_date(day, "yyyy-MM-dd"),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the session's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether a path lies on a local or mounted disk, by the session's Hadoop settings."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def _missing_days(e: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)


def list_day_files(spark: SparkSession, root: str, days: Sequence[dt.date]) -> DataFrame:
    """The non-empty files directly under the given day folders of ``root``.

    Columns: ``fetch_date``, ``path`` (as stored, not URL-encoded),
    ``file_name``, ``size_bytes``, ``modified``.  File contents are never
    read.  Day folders that do not exist add nothing; a missing ``root`` is
    an error.
    """
    schema = "fetch_date date, path string, file_name string, size_bytes bigint, modified timestamp"
    if not days:
        return spark.createDataFrame([], schema)
    try:
        files = spark.read.format("binaryFile").load(day_glob(root, days))
        files.schema  # resolve the listing now, so missing days surface here
    except AnalysisException as e:
        if _missing_days(e) and path_exists(spark, root):
            return spark.createDataFrame([], schema)
        raise
    return (
        files.select(
            direct_child_day(F.col("path"), root).alias("fetch_date"),
            "path",
            F.substring_index("path", "/", -1).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified"),
        )
        .where(F.col("fetch_date").isNotNull() & (F.col("size_bytes") > 0))
    )


def read_day_lines(spark: SparkSession, root: str, days: Sequence[dt.date]) -> DataFrame:
    """Every line of every file directly under the given day folders, unparsed.

    Columns: ``fetch_date`` (the folder day) and ``line`` (exact text; empty
    and broken lines included).  A corrupt compressed file fails the job.
    """
    schema = "fetch_date date, line string"
    if not days:
        return spark.createDataFrame([], schema)
    try:
        raw = spark.read.option("lineSep", "\n").text(day_glob(root, days))
        raw.schema
    except AnalysisException as e:
        if _missing_days(e) and path_exists(spark, root):
            return spark.createDataFrame([], schema)
        raise
    day = direct_child_day(F.col("_metadata.file_path"), root)
    return raw.select(day.alias("fetch_date"), F.col("value").alias("line")).where(F.col("fetch_date").isNotNull())
