"""Removing passages that are repeated across documents.

Texts are cut into lines, and long lines into sentences.  Rolling hashes over neighbouring lines show
which passages occur elsewhere, and choose the boundaries at which those passages are cut into chunks, so
equal passages are cut alike wherever they begin.  Chunks with equal bytes stay once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.places import row_place
from aerolake.operators.joins import broadcast_if_small
from aerolake.session import scratch_path

# A chunk ends where the rolling hash is a multiple of this: after so many lines on average.
CHUNK_LINES = 4
# Neighbouring repeated chunks of a passage that are shorter together stay: a few common words aren't a passage.
LEAST_CHARS = 40
# Up to so many repeated hashes are sent to all tasks; more are joined by a shuffle.
SENT_HASHES = 2_000_000

_WHITE = " \t\r\n"


def text_lines(text: Column) -> Column:
    """The lines of a text with their line ends, long ones cut after sentences; :func:`joined` undoes it."""
    return F.split(F.replace(text, F.lit("\n"), F.lit("\n ")), r" (?<=[.!?\n] )")


def joined(lines: Column) -> Column:
    """The text that lines make."""
    return F.replace(F.array_join(lines, " "), F.lit("\n "), F.lit("\n"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_chunks(docs: DataFrame, text: str = "text") -> DataFrame:
    """The chunks to remove from each row of ``docs``.

    Returns ``place``, the row's :func:`row_place`, and ``chunks``, an array of structs of the first and
    last line (counted from 0) and the number of the passage.  The first of equal chunks isn't listed.
    """
    rows = docs.select(row_place(docs).alias("place"), docs[text].alias("text"))
    hashes = F.transform(text_lines(F.col("text")), lambda x: F.xxhash64(F.trim(x, F.lit(_WHITE))))
    after = F.slice("h", 2, F.greatest(F.size("h") - 1, F.lit(0)))
    # The last line has no neighbour and so no hash.
    rolling = F.zip_with("h", after, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    pairs = _stored(rows.select("place", hashes.alias("h")).select("place", rolling.alias("rolling")), "line-hashes")
    pairs = pairs.select("place", F.posexplode("rolling").alias("line", "hash")).where(F.col("hash").isNotNull())
    again = _stored(pairs.groupBy("hash").count().where(F.col("count") > 1), "repeated-hashes")
    found = _stored(pairs.join(broadcast_if_small(again, SENT_HASHES), "hash"), "repeated-lines")

    # Runs of repeated pairs are passages; a pair's hash decides whether a chunk ends between its lines.  A chunk also ends
    # at a pair that is rarer than the one beside it: there the passage ends in some other text.
    run = Window.partitionBy("place").orderBy("line")
    before = F.when(F.lag("line").over(run) == F.col("line") - 1, F.lag("count").over(run))
    after = F.when(F.lead("line").over(run) == F.col("line") + 1, F.lead("count").over(run))
    ends = (F.pmod("hash", F.lit(CHUNK_LINES)) == 0) | (F.col("count") < F.greatest("before", "after", F.lit(0)))
    spans = (
        found.select("place", "line", "hash", "count", before.alias("before"), after.alias("after"))
        .select("place", "line", F.sum(F.col("before").isNull().cast("int")).over(run).alias("passage"), ends.alias("ends"))
        .groupBy("place", "passage")
        .agg(F.min("line").alias("first"), (F.max("line") + 1).alias("last"), F.sort_array(F.collect_list(F.when(F.col("ends"), F.col("line")))).alias("ends"))
    )
    # Chunks are the lines from one end to the next.
    starts = F.concat(F.array("first"), F.transform("ends", lambda x: x + 1))
    ends = F.concat("ends", F.array("last"))
    chunks = F.transform(F.arrays_zip(starts.alias("first"), ends.alias("last")), lambda c: F.struct(c["first"].alias("first"), c["last"].alias("last"), F.col("passage").alias("passage")))
    spans = spans.select("place", chunks.alias("chunks"))
    by_row = _stored(spans.groupBy("place").agg(F.flatten(F.collect_list("chunks")).alias("chunks")), "passages")

    bodies = rows.join(broadcast_if_small(by_row), "place").select("place", "chunks", text_lines(F.col("text")).alias("lines"))
    body = lambda c: F.trim(joined(F.slice("lines", c["first"] + 1, c["last"] - c["first"] + 1)), F.lit(_WHITE))
    bodies = bodies.select("place", F.inline(F.transform("chunks", lambda c: F.struct(c.alias("chunk"), body(c).alias("body")))))
    chunks = _stored(bodies.withColumn("hash", F.xxhash64("body")), "chunks")
    first = chunks.groupBy("hash").agg(F.min(F.struct("place", "chunk")).alias("kept"), F.count("*").alias("n")).where(F.col("n") > 1)
    kept = first.select("hash", "kept.place", "kept.chunk")
    originals = chunks.join(kept, ["hash", "place", "chunk"]).select("hash", F.col("body").alias("kept_body"), F.struct("place", "chunk").alias("kept"))
    copies = chunks.join(originals, "hash").where((F.col("body") == F.col("kept_body")) & (F.struct("place", "chunk") != F.col("kept")))
    # Short chunks go with the copies beside them in the same passage.
    order = Window.partitionBy("place").orderBy("chunk.first")
    follows = (F.lag("chunk.last").over(order) + 1 == F.col("chunk.first")) & (F.lag("chunk.passage").over(order) == F.col("chunk.passage"))
    copies = copies.select("place", "chunk", F.length("body").alias("chars"), F.coalesce(~follows, F.lit(True)).cast("int").alias("new"))
    runs = copies.withColumn("run", F.sum("new").over(order)).groupBy("place", "run").agg(F.collect_list("chunk").alias("chunks"), F.sum("chars").alias("chars"))
    runs = runs.where(F.col("chars") >= LEAST_CHARS)
    return _stored(runs.groupBy("place").agg(F.sort_array(F.flatten(F.collect_list("chunks"))).alias("chunks")), "copies")


def remove_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every passage of two or more lines left only where it stands first; all rows and columns stay.

    ``docs`` must be a stored table, as its rows are known by their place.  The first row is the one with the lowest place.
    Null and empty texts stay as they are; a text made of repeated passages alone becomes empty.
    """
    copies = repeated_chunks(docs, text)
    name = "_place"
    while name in docs.columns:
        name += "_"
    lines = text_lines(docs[text])
    chunks = F.col("_removed.chunks")
    kept = F.filter(lines, lambda line, i: ~F.exists(chunks, lambda c: (i >= c["first"]) & (i <= c["last"])))
    removed = broadcast_if_small(copies).select(F.struct("place", "chunks").alias("_removed"))
    marked = docs.withColumn(name, row_place(docs)).join(removed, F.col(name) == F.col("_removed.place"), "left")
    new_text = F.when(F.col("_removed").isNull(), docs[text]).otherwise(joined(kept))
    return marked.select(*[new_text.alias(c) if c == text else docs[c] for c in docs.columns])
