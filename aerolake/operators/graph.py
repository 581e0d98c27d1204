"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``src``, ``dst``; undirected) with the smallest node of its component.

    Returns ``id`` and ``label``.  Each pass links the larger neighbours of every
    node to its smallest neighbour, then does the same for the smaller ones, so
    long chains shrink by a factor in each pass rather than by one hop.  Passes go on until no
    edge changes.  The edges are checkpointed after every pass.  Rows with a null end are ignored.
    """
    e = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(e)
    while before[0]:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        far = both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
        e = near.unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    return e.select(F.col("u").alias("id"), F.col("v").alias("label")).unionByName(e.select(F.col("v").alias("id"), F.col("v").alias("label"))).distinct()


def _fingerprint(e: DataFrame) -> tuple:
    return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
