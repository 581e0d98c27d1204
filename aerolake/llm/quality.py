"""Document quality: logistic regression on hashed word n-grams, trained with FTRL."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.udf import text_function
from aerolake.llm.words import WORDS_AND_SYMBOLS, Slice, grams, slices, words

BITS = 18
# Labelled rows that a model is fitted to, at most: those with the smallest hash of their id.
TRAIN_ROWS = 20_000
# Models fitted side by side and then averaged.
TRAINERS = 4
EPOCHS = 3
# Sum of the feature values of one text, whatever its length.
TEXT_WEIGHT = 8.0

_REPEAT = np.uint64(0x5851F42D4C957F2D)


class Model(NamedTuple):
    """Weights by hashed feature, and the log-odds of a text without words."""

    weights: np.ndarray
    bias: float


def features(s: Slice, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word and word-pair features of a slice, with the row of each.

    Words keep their case, and runs of symbols count as words.  The second of two
    equal neighbours is replaced by a common mark, so repetition is one feature
    whatever word repeats.
    """
    w = words(s, WORDS_AND_SYMBOLS, lower=False)
    h = w.hash.copy()
    h[1:][(w.hash[1:] == w.hash[:-1]) & (w.row[1:] == w.row[:-1])] = _REPEAT
    g, at = grams(h, w.row, 2)
    shift = np.uint64(64 - bits)
    return (np.concatenate([h, g]) >> shift).astype(np.int64), np.concatenate([w.row, w.row[at]])


def _fit(examples: list[tuple[np.ndarray, np.ndarray, int]], bias: float, bits: int, alpha=0.5, beta=1.0, l1=0.02, l2=0.5) -> np.ndarray:
    """Follow the regularised leader: one coordinate-wise update for each example."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(EPOCHS):
        for index, value, label in examples:
            w = weights(index)
            p = 1 / (1 + np.exp(-np.clip(bias + w @ value, -30, 30)))
            g = (p - label) * value
            before = n[index]
            n[index] = before + g * g
            z[index] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / alpha * w
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", max_rows: int = TRAIN_ROWS, bits: int = BITS) -> Model:
    """Fit a model to the labelled documents.

    ``labels`` has ``key`` and ``label`` (1: good, 0: bad; rows with another value are
    left out).  At most ``max_rows`` of them are used, chosen by a hash of the key.
    :data:`TRAINERS` tasks each fit a part and their weights are averaged.  Without
    labels every text scores 1.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("k"), F.col(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("k"), "k", "y")
        .limit(max_rows)
    )
    total = chosen.agg(F.count("*").alias("n"), F.sum("y").alias("good")).first()
    if not total.n:
        return Model(np.zeros(1 << bits, np.float32), 30.0)
    bias = float(np.log((total.good + 1) / (total.n - total.good + 1)))
    # The labelled rows are few by the parameter above, so they travel to the texts.
    rows = docs.select(F.col(key).alias("k"), "text").join(F.broadcast(chosen), "k")
    rows = rows.repartition(TRAINERS, F.pmod(F.xxhash64("k", F.lit(1)), F.lit(TRAINERS))).sortWithinPartitions(F.xxhash64("k", F.lit(2)), "k")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for b in batches:
            y = b.column("y").to_pylist()
            for s in slices(b.column("text")):
                f, row = features(s, bits)
                order = np.argsort(row, kind="stable")
                f, ends = f[order], np.searchsorted(row[order], np.arange(s.rows + 1))
                for r in range(s.rows):
                    i, count = np.unique(f[ends[r] : ends[r + 1]], return_counts=True)
                    examples.append((i.astype(np.int32), (count * (TEXT_WEIGHT / max(1, count.sum()))).astype(np.float32), y[s.first + r]))
        if examples:
            w = _fit(examples, bias, bits).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes()]), pa.array([len(examples)])], ["w", "n"])

    parts = rows.select("text", "y").mapInArrow(fit, "w binary, n long").collect()
    if not parts:
        return Model(np.zeros(1 << bits, np.float32), bias)
    w = np.average([np.frombuffer(p.w, np.float32) for p in parts], axis=0, weights=[p.n for p in parts])
    return Model(w.astype(np.float32), bias)


def quality_score(docs: DataFrame, model: Model, text: str | Column = "text") -> Column:
    """The probability that a text is good, from its whole text alone; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(s: Slice) -> dict:
        m = shared.value
        f, row = features(s, int(np.log2(len(m.weights))))
        total = np.bincount(row, weights=m.weights[f], minlength=s.rows)
        count = np.bincount(row, minlength=s.rows)
        return {"score": 1 / (1 + np.exp(-np.clip(m.bias + TEXT_WEIGHT * total / np.maximum(count, 1), -30, 30)))}

    return text_function(score, "score double")(F.col(text) if isinstance(text, str) else text).getField("score")


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Documents that score at least ``threshold``, with their columns as they were."""
    name = "_quality"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, quality_score(docs, train(docs, labels))).where(F.col(name) >= threshold).drop(name)
