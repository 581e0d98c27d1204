"""Replacing folders of a lake without deleting anything.

New folders are first written beside the old ones' root, in ``<root>.staged``.  Each old folder is then moved to
``<root>.replaced/<run>``, and the new one takes its place.  A job that stops midway leaves every folder either old
or new; one that was just being exchanged is put in place by :func:`finish_replacing`.  What was replaced stays until the
lake's owner deletes it.  Only one job at a time may replace folders of a root.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession


class _Files:
    """The few operations needed of the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.fs = self.new_path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.new_path(path))

    def names(self, path: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self.new_path(path))) if self.exists(path) else []

    def move(self, source: str, target: str) -> None:
        self.fs.mkdirs(self.new_path(target).getParent())
        if self.exists(target) or not self.fs.rename(self.new_path(source), self.new_path(target)):
            raise OSError(f"can't move {source} to {target}")

    def delete_own(self, path: str) -> None:
        """Delete a folder that this run has made."""
        self.fs.delete(self.new_path(path), True)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder, none if it doesn't exist."""
    return _Files(spark, path).names(path)


def finish_replacing(spark: SparkSession, root: str) -> None:
    """Put folders in place that a stopped job had ready, where the old one was already moved away."""
    files = _Files(spark, root)
    for run in files.names(f"{root}.staged"):
        if run.endswith(".part"):
            continue
        for name in files.names(f"{root}.staged/{run}"):
            if not name.startswith("_") and not files.exists(f"{root}/{name}") and files.exists(f"{root}.replaced/{run}/{name}"):
                files.move(f"{root}.staged/{run}/{name}", f"{root}/{name}")
        files.move(f"{root}.staged/{run}", f"{root}.replaced/{run}.unused")


def replace_folders(spark: SparkSession, root: str, names: Sequence[str], write: Callable[[str], None]) -> str:
    """Replace the named folders of ``root`` by those that ``write`` makes in the folder it is given.

    A named folder that ``write`` doesn't make is only moved away.  Returns the folder that holds the replaced ones.
    """
    root = root.rstrip("/")
    files = _Files(spark, root)
    if files.exists(f"{root}/_spark_metadata"):
        raise ValueError(f"{root} is written by a stream, whose log names its files; they can't be replaced")
    finish_replacing(spark, root)
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staged, replaced = f"{root}.staged/{run}", f"{root}.replaced/{run}"
    write(f"{staged}.part")
    files.move(f"{staged}.part", staged)
    ready = set(files.names(staged))
    for name in names:
        if files.exists(f"{root}/{name}"):
            files.move(f"{root}/{name}", f"{replaced}/{name}")
        if name in ready:
            files.move(f"{staged}/{name}", f"{root}/{name}")
    files.delete_own(staged)
    return replaced
