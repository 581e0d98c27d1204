"""Knowing the rows of a stored table again in a second scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_place(table: DataFrame) -> Column:
    """The place of each row of a stored table: its file, as a hash of the path, and its position in that file.

    Every scan gives a row the same place.  An id that counts rows by partition doesn't, as Spark cuts
    files into other partitions when the number of executors changes.
    """
    at = table.metadataColumn("_metadata")
    return F.struct(F.xxhash64(at["file_path"]).alias("file"), at["row_index"].alias("row"))
