"""Near-duplicate documents by Order MinHash.

A text is seen as its runs of five words, each labelled with how often it has
occurred before.  A sketch is the hash of the three runs with the smallest random
values, in the order in which they stand in the text, so equal sketches point to
texts that share runs in the same order.  Of the texts that share a sketch, each is compared with
the most central one by aligning their runs within a band around the diagonal.  Similar texts
that this leaves in different classes are found by an exact join on their rarest runs.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.udf import text_function
from aerolake.llm.words import Slice, grams, mix, slices, words
from aerolake.operators.graph import component_labels
from aerolake.operators.joins import broadcast_if_small
from aerolake.session import scratch_path

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
# Runs in a sketch.
PICKED = 3
# Common runs are known from one in so many texts.  They come last in the order of runs, which changes the work but not the result.
SAMPLED = 16
MOST_COMMON_RUNS = 1 << 20
# Rounds of comparing texts with a central one of their group; the exact join finds the links that they leave out.
ROUNDS = 2
# Texts that meet in one run or one central text are dealt out in parts of this size.
PART_TEXTS = 1000
# Up to so many hashes of runs (about 50 MB) are sent to every executor; more are joined by a shuffle.
SENT_RUNS = 1 << 20
# Ranges of run hashes whose runs are counted in each text.
RANGES = 64

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def labelled_runs(s: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of a slice, each with its number of earlier occurrences in the row; and their rows.

    A text of one to four words is one run.
    """
    w = words(s)
    g, at = grams(w.hash, w.row, RUN_WORDS)
    row = w.row[at]
    count = np.bincount(w.row, minlength=s.rows)
    if short := np.flatnonzero((count > 0) & (count < RUN_WORDS)).tolist():
        first = np.searchsorted(w.row, short)
        whole = np.array([mix(np.cumsum(mix(w.hash[a : a + count[r]]), dtype=np.uint64))[-1] for r, a in zip(short, first)], np.uint64)
        row = np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        g, row = np.concatenate([g, whole])[order], row[order]
    with np.errstate(over="ignore"):
        own = g ^ mix(row.astype(np.uint64) + np.uint64(1))
        order = np.argsort(own, kind="stable")
        ordered = own[order]
        again = np.flatnonzero(ordered[1:] == ordered[:-1]) + 1
        if len(again):
            new = np.ones(len(g), bool)
            new[again] = False
            begin = np.flatnonzero(new)
            seen = np.arange(len(g)) - np.repeat(begin, np.diff(np.append(begin, len(g))))
            g = g.copy()
            g[order[again]] = mix(g[order[again]] + seen[again].astype(np.uint64) * _ODD[0])
    return g, row


def _lists(values: np.ndarray, size: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(values.view(np.int64)))


def _sketch(g: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    n = np.bincount(row, minlength=rows)
    full = np.flatnonzero(n)
    size = np.zeros(rows, np.int64)
    size[full] = SKETCHES
    out = np.zeros((len(full), SKETCHES), np.uint64)
    if len(full):
        n = n[full]
        begin = np.cumsum(n) - n
        where = np.arange(len(g))
        for k in range(SKETCHES):
            with np.errstate(over="ignore"):
                v = (g ^ _ODD[k + 1]) * _ODD[k + 20]
                v ^= v >> np.uint64(32)
                v *= _ODD[k + 40]
                picked = []
                for _ in range(PICKED):
                    is_low = v == np.repeat(np.minimum.reduceat(v, begin), n)
                    picked.append(np.minimum.reduceat(np.where(is_low, where, len(g)), begin))
                    v[is_low] = _LAST
                key = np.full(len(full), k, np.uint64)
                for at in np.sort(picked, axis=0):
                    key = mix(key * _ODD[0] + g[at])
                out[:, k] = key
    return _lists(out.ravel(), size)


def _rarest(g: np.ndarray, row: np.ndarray, rows: int, common: np.ndarray, similarity: float) -> pa.Array:
    """The first runs of each row, common ones last: so many that two similar texts share one of them at least."""
    is_common = np.isin(g, common)
    run = (g >> np.uint64(1)) | (is_common.astype(np.uint64) << np.uint64(63))
    order = np.lexsort((run, row))
    n = np.bincount(row, minlength=rows)
    size = np.where(n > 0, n - np.ceil(similarity * n - 1e-9).astype(np.int64) + 1, 0)
    size = np.minimum(size, n)
    rank = np.arange(len(g)) - np.repeat(np.cumsum(n) - n, n)
    return _lists(run[order][rank < np.repeat(size, n)], size)


def _spread(g: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """How many runs of each row lie in each range of hashes.  Two texts can't share more of a range than either has."""
    counts = np.bincount(row * RANGES + (g >> np.uint64(58)).astype(np.int64), minlength=rows * RANGES)
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * RANGES, pa.int32()), pa.array(counts, pa.int32()))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared runs over all runs of two texts, where shared runs must stand in the same order.

    Only runs whose positions differ by no more than texts of similarity ``least`` allow are aligned.
    """
    n = len(a) + len(b)
    if not n or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = n * (1 - least) / (1 + least) + 1
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    if len(j) > 1 and (j[1:] < j[:-1]).any():
        chain: list[int] = []
        for x in j.tolist():
            at = bisect_left(chain, x)
            chain[at : at + 1] = [x]
        shared = len(chain)
    else:
        shared = len(j)
    return shared / (n - shared)


def _rows(texts: pa.Array) -> list[np.ndarray]:
    out = []
    for s in slices(texts):
        g, row = labelled_runs(s)
        out += np.split(g, np.searchsorted(row, np.arange(1, s.rows)))
    return out


def _compare(a: pa.Array, b: pa.Array) -> pa.Array:
    found = []
    for at in range(0, len(a), 64):
        found += [aligned_similarity(x, y) for x, y in zip(_rows(a.slice(at, 64)), _rows(b.slice(at, 64)))]
    return pa.array(found, pa.float64())


_compare.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _common_runs(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the runs that occur most often in a sample of the texts."""
    runs = text_function(lambda s: {"runs": _lists((x := labelled_runs(s))[0], np.bincount(x[1], minlength=s.rows))}, "runs array<bigint>")
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0).select("text").distinct()
    counts = sample.select(F.explode(runs(F.col("text")).getField("runs")).alias("run")).groupBy("run").count().where(F.col("count") > 1)
    counts = _stored(counts, "common-runs")
    least, total = 2, 0
    for r in counts.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).toLocalIterator():
        total += r.n
        if total > MOST_COMMON_RUNS:
            least = r["count"] + 1
            break
    return np.sort(counts.where(F.col("count") >= least).select("run").toArrow().column("run").to_numpy().view(np.uint64))


def _digest() -> Column:
    return F.md5(F.coalesce(F.col("text"), F.lit("")))


def _bodies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``no`` and ``text`` of the texts in ``wanted`` (``digest``, ``no``)."""
    found = docs.select(_digest().alias("digest"), "text").join(broadcast_if_small(_stored(wanted, "wanted-texts")), "digest")
    return _stored(found.groupBy("no").agg(F.first("text").alias("text")), "texts")


def _parts(size: Column) -> Column:
    return F.ceil(size / PART_TEXTS).cast("int")


def _part_of(no: str, parts: str) -> Column:
    return F.pmod(F.xxhash64(no), F.col(parts)).cast("int").alias("part")


def _all_parts(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1)).alias("part")


def _compared(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """``pairs`` (``no``, ``other``) with their ``similarity``.

    Many pairs may have one ``other``, so its text is sent to each part of them.
    """
    compare = F.arrow_udf(_compare, returnType="double").asNondeterministic()
    sizes = pairs.groupBy("other").agg(_parts(F.count("*")).alias("parts"))
    others = bodies.select(F.col("no").alias("other"), F.col("text").alias("other_text")).join(sizes, "other")
    pairs = pairs.join(sizes, "other").select("no", "other", _part_of("no", "parts"))
    pairs = pairs.join(others.select("other", "other_text", _all_parts("parts")), ["other", "part"]).join(bodies, "no")
    return _stored(pairs.select("no", "other", compare("text", "other_text").alias("similarity")), "pairs")


def _pairs_between_classes(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs of ``texts`` (``no``, ``class``, ``n`` runs, the ``rare`` ones in order) of different classes that may be similar.

    The first run that two similar texts share, in the one order of all runs, stands so early in both that enough runs follow.
    In the shorter text it is therefore among fewer first runs than in the longer one.
    """
    runs = texts.select("no", "class", "n", F.posexplode("rare").alias("at", "run"))
    left = F.col("n") - F.col("at")
    early = left >= 2 * similarity / (1 + similarity) * F.col("n") - 1e-9
    shared = runs.groupBy("run").agg(F.min("class").alias("a"), F.max("class").alias("b"), F.max(early).alias("early")).where("a != b and early").select("run")
    runs = _stored(runs.join(broadcast_if_small(_stored(shared, "shared-runs"), SENT_RUNS), "run"), "runs-between-classes")
    # Of two texts of different classes, one at least is outside the class that has most texts with the run.
    main = runs.groupBy("run", "class").count().groupBy("run").agg(F.max(F.struct("count", "class"))["class"].alias("main"), _parts(F.sum("count")).alias("parts"))
    runs = runs.join(main, "run").withColumn("outside", F.col("class") != F.col("main"))
    text = F.struct("no", "class", "n", left.alias("left"))
    found = None
    for few, many, short, long in (
        (runs.where(early & F.col("outside")), runs, "few", "many"),
        (runs.where("outside"), runs.where(early & ~F.col("outside")), "many", "few"),
    ):
        few = few.select("run", text.alias("few"), _all_parts("parts"))
        many = many.select("run", text.alias("many"), _part_of("no", "parts"))
        a, b = F.col(short), F.col(long)
        enough = F.least(a["left"], b["left"]) >= similarity / (1 + similarity) * (a["n"] + b["n"]) - 1e-9
        fits = (a["class"] != b["class"]) & (a["n"] <= b["n"]) & (a["n"] >= similarity * b["n"] - 1e-9) & enough
        pairs = few.join(many, ["run", "part"]).where(fits)
        pairs = pairs.select(F.least(a["no"], b["no"]).alias("no"), F.greatest(a["no"], b["no"]).alias("other"))
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()


def _likely(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` that can be similar by the ``spread`` of their runs."""
    one = texts.select("no", "n", "spread")
    other = texts.select(F.col("no").alias("other"), F.col("n").alias("other_n"), F.col("spread").alias("other_spread"))
    shared = F.aggregate(F.zip_with("spread", "other_spread", lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
    enough = shared >= similarity / (1 + similarity) * (F.col("n") + F.col("other_n")) - 1e-9
    return pairs.join(one, "no").join(other, "other").where(enough).select("no", "other")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select("no").unionByName(pairs.select(F.col("other").alias("no"))).distinct()


def text_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each document of ``docs`` (``doc_id``, ``text``) with the ``digest`` of its text and its ``class``, the number of its group of near duplicates.

    In each group of texts with one sketch, all are compared with its hub only, so a group of any size costs
    a number of comparisons in proportion.  The hub is the text that shares most sketches with others: where copies
    were made of one text and then changed, it is the one that is closest to all.  Texts that are similar to no hub
    choose hubs among themselves in the next round.
    Links that this leaves out between the classes found are added by an exact join, so no similar texts are in different classes.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_runs(docs))

    def sign(s: Slice) -> dict:
        g, row = labelled_runs(s)
        rare = _rarest(g, row, s.rows, common.value, similarity)
        return {"keys": _sketch(g, row, s.rows), "rare": rare, "spread": _spread(g, row, s.rows), "n": np.bincount(row, minlength=s.rows)}

    sign = text_function(sign, "keys array<bigint>, rare array<bigint>, spread array<int>, n int")
    signed = docs.select(_digest().alias("digest"), sign(F.col("text")).alias("s"))
    texts = signed.groupBy("digest").agg(F.first("s").alias("s"))
    # Numbers are shorter than digests; they hold because the table is stored.
    texts = _stored(texts.select(F.monotonically_increasing_id().alias("no"), "digest", "s.*"), "distinct-texts")
    common.unpersist()
    names = texts.select("digest", "no")
    groups = texts.select("no", F.explode("keys").alias("key"))
    shared = groups.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    groups = _stored(groups.join(shared, "key"), "shared-sketches")
    ties = groups.groupBy("no").agg(F.sum("size").alias("ties"))
    bodies = _bodies(docs, names.join(ties, "no", "left_semi"))
    groups = groups.join(ties, "no").drop("size")
    links = None
    for _ in range(ROUNDS):
        hubs = groups.groupBy("key").agg(F.max(F.struct("ties", "no"))["no"].alias("other"))
        groups = _stored(groups.join(hubs, "key").where(F.col("no") != F.col("other")), "groups")
        new = _compared(_stored(groups.select("no", "other").distinct(), "pairs-with-hubs"), bodies).where(F.col("similarity") >= similarity).select("no", "other")
        links = new if links is None else links.unionByName(new)
        groups = groups.join(_ends(new), "no", "left_anti").drop("other")
    labels = component_labels(links.toDF("src", "dst")).select(F.col("id").alias("no"), F.col("label").alias("class"))
    classed = texts.join(broadcast_if_small(_stored(labels, "classes")), "no", "left").withColumn("class", F.coalesce("class", "no"))
    classes = classed.select("no", "digest", "class")
    pairs = _stored(_likely(_pairs_between_classes(classed, similarity), texts, similarity), "pairs-between-classes")
    links = _compared(pairs, _bodies(docs, names.join(_ends(pairs), "no", "left_semi"))).where(F.col("similarity") >= similarity)
    # Classes with a link become one, single texts included.
    src, dst = classes.select("no", F.col("class").alias("src")), classes.select(F.col("no").alias("other"), F.col("class").alias("dst"))
    merged = component_labels(links.join(src, "no").join(dst, "other").select("src", "dst")).select(F.col("id").alias("class"), F.col("label").alias("whole"))
    classes = classes.join(merged, "class", "left").select("digest", F.coalesce("whole", "class").alias("class"))
    return docs.select("doc_id", _digest().alias("digest")).join(classes, "digest")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document with ``class_id``, the smallest ``doc_id`` of its group of near duplicates, and ``class_size``.

    Equal texts are one group, texts without words included.  A null text counts as empty.
    """
    rows = text_classes(docs, similarity)
    sizes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(sizes, "class").select("doc_id", "class_id", "class_size")


def keep_one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates, with its columns as they were.

    Of repeated rows with that id, one stays.  Rows with a null id come last.
    """
    columns = docs.columns
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "digest")
    kept = text_classes(docs, similarity).groupBy("class").agg(F.min(order).alias("best"))
    kept = kept.select(F.col("best.doc_id").alias("kept_id"), F.col("best.digest").alias("kept_digest"))
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), docs["doc_id"].alias("id"), F.md5(F.coalesce(docs["text"], F.lit(""))).alias("digest"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
    return rows.dropDuplicates(["id", "digest"]).select("row.*")
