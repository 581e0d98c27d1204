"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup or listing side is broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check is a bounded scan (``limit(max_rows + 1)``), meant for tables
    read from storage (lookups, listings); for a computed side, join plainly
    and let adaptive execution judge its runtime size.  Beyond the bound the
    plain DataFrame is returned and Spark plans a shuffle join, which
    adaptive execution may still turn into a broadcast at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
