"""A full random shuffle of records into shards, in two passes that never hold more than a bucket in memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.places import row_place
from aerolake.session import scratch_path

BUCKET_BYTES = 24 << 20


def shuffle_into_shards(records: DataFrame, path: str, shards: int = 8, seed: int = 1, text: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows in random order to ``path``, and return them as a table with ``shard`` and ``slot``.

    The first pass scatters rows over buckets by a seeded hash of the row and its place in the table, so copies of one row
    don't meet in one bucket.  The second pass shuffles each bucket in memory (Fisher-Yates, seeded by the bucket)
    and deals its rows to the shards in turn, going on where the bucket before it ended.  So shards differ by one row at
    most, and slots count from 0 without gaps.  ``records`` must be a stored table; then a repeated run gives the same order.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    records = records.drop("shard", "slot")
    names = [f"c{i}" for i in range(len(records.columns))]
    size = F.coalesce(F.octet_length(records[text]), F.lit(0)) + 64
    total = records.agg(F.sum(size)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    fields = [F.col(f"`{c}`").alias(n) for c, n in zip(records.columns, names)]
    place = row_place(records)
    bucket = F.pmod(F.xxhash64(F.lit(seed), place), F.lit(buckets)).alias("bucket")
    scattered = records.select(*fields, place["file"].alias("file"), place["row"].alias("row"), bucket)
    counts = records.select(bucket).groupBy("bucket").count()
    # One small row for each bucket.
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("bucket", F.coalesce(before, F.lit(0)).alias("start"))

    def deal(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("file", "ascending"), ("row", "ascending")])
        order = np.arange(len(bucket))
        np.random.default_rng([seed, bucket.column("bucket")[0].as_py()]).shuffle(order)
        at = bucket.column("start")[0].as_py() + np.arange(len(bucket))
        out = bucket.select(names).take(pa.array(order))
        return out.append_column("shard", pa.array(at % shards, pa.int32())).append_column("slot", pa.array(at // shards, pa.int64()))

    deal.__annotations__ = {"bucket": pa.Table, "return": pa.Table}
    kinds = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, records.schema.fields))
    dealt = scattered.join(starts, "bucket").groupBy("bucket").applyInArrow(deal, f"{kinds}, shard int, slot long")
    dealt.select(*[F.col(n).alias(c) for c, n in zip(records.columns, names)], "shard", "slot").write.parquet(path)
    return records.sparkSession.read.parquet(path)


def shuffled(records: DataFrame, **options) -> DataFrame:
    """:func:`shuffle_into_shards` into a new folder beside the session's checkpoints."""
    return shuffle_into_shards(records, scratch_path(records.sparkSession, "shards"), **options)
