"""Finding benchmark items in training documents with a BM25 index and block-max pruning.

The index is built over the test items, and every passage of every document is a query.
An item's score is the share of its BM25 weight that the passage contains.  Items are kept in
blocks with the largest weight of each term; blocks that can't reach the threshold are never opened.
Items found are verified by the word pairs of their question and answer.  Short items are found by their exact
sequence of words instead.  In scripts without spaces, each character counts as a word.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.byte_bpe import spread
from aerolake.llm.udf import text_function
from aerolake.llm.words import Slice, Words, grams, slices, words

SCORE = 0.6
# Share of the word pairs of the question, and of the answer, that a passage must have.
OVERLAP = 0.6
# Items of fewer words must stand in a text word for word: most of their words stand together in clean texts too.
LEAST_WORDS = 8
BLOCK_ITEMS = 8
# Items are indexed in parts of this many bytes, each of which fits in a task.
INDEX_BYTES = 8 << 20
K1, B = 1.2, 0.75


class Item(NamedTuple):
    key: object
    terms: np.ndarray
    weights: np.ndarray
    question: np.ndarray
    answer: np.ndarray


class Index(NamedTuple):
    """Blocks of items, for passages of two ``stride`` words."""

    stride: int
    items: list[Item]
    terms: np.ndarray  # sorted terms that aren't common
    top: np.ndarray  # largest weight of each term
    begin: np.ndarray  # of each term's blocks in the two next
    block: np.ndarray
    block_top: np.ndarray
    common: np.ndarray  # most that common terms add to an item, for each block


class ShortItems(NamedTuple):
    """Items of one number of words, by the hash of their word sequence."""

    size: int
    hashes: np.ndarray  # sorted
    keys: list[list[object]]  # of the items with each hash


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence is both."""
    parts = re.split(r"(?<=[.!?])\s+|(?<=[。！？])\s*(?=\w)", text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def _hashes(text: str) -> np.ndarray:
    return next((words(s, by_script=True).hash for s in slices(pa.array([text]))), np.zeros(0, np.uint64))


def _pairs(h: np.ndarray) -> np.ndarray:
    return np.unique(grams(h, np.zeros(len(h), np.int64), 2)[0] if len(h) > 1 else h)


def build_indexes(items: list[tuple[object, str]]) -> tuple[list[Index], list[ShortItems]]:
    """One index for the items of each length class, so that short items meet short passages; and the items that are too short for passages."""
    classes: dict[int, list[tuple[object, str, np.ndarray]]] = {}
    short: dict[int, dict[int, list[object]]] = {}
    for key, text in items:
        h = _hashes(text or "")
        if len(h) >= LEAST_WORDS:
            classes.setdefault(max(64, 1 << (len(h) - 1).bit_length()), []).append((key, text, h))
        elif len(h):
            short.setdefault(len(h), {}).setdefault(int(grams(h, np.zeros(len(h), np.int64), len(h))[0][0]), []).append(key)
    exact = [ShortItems(size, np.array(sorted(keys), np.uint64), [keys[x] for x in sorted(keys)]) for size, keys in sorted(short.items())]
    return [_build(stride, rows) for stride, rows in sorted(classes.items())], exact


def _build(stride: int, rows: list[tuple[object, str, np.ndarray]]) -> Index:
    counted = [np.unique(h, return_counts=True) for _, _, h in rows]
    terms, df = np.unique(np.concatenate([t for t, _ in counted]), return_counts=True)
    idf = np.log(1 + (len(rows) - df + 0.5) / (df + 0.5))
    mean = np.mean([len(h) for _, _, h in rows])
    items = []
    for (key, text, h), (t, n) in zip(rows, counted):
        w = idf[np.searchsorted(terms, t)] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(h) / mean))
        question, answer = map(_hashes, question_and_answer(text))
        items.append(Item(key, t, w / w.sum(), _pairs(question), _pairs(answer if len(answer) else h)))
    # Common terms together never make half the score, so an item in reach always has one of the others.
    where = np.repeat(np.arange(len(items)), [len(i.terms) for i in items])
    term = np.searchsorted(terms, np.concatenate([i.terms for i in items]))
    weight = np.concatenate([i.weights for i in items])
    order = np.argsort(term, kind="stable")
    bounds = np.searchsorted(term[order], np.arange(len(terms) + 1))
    add, is_common = np.zeros(len(items)), np.zeros(len(terms), bool)
    for t in np.argsort(-df, kind="stable"):
        own = order[bounds[t] : bounds[t + 1]]
        if (add[where[own]] + weight[own]).max() > SCORE / 2:
            break
        add[where[own]] += weight[own]
        is_common[t] = True
    n_blocks = -(-len(items) // BLOCK_ITEMS)
    common = np.zeros(n_blocks)
    np.maximum.at(common, np.arange(len(items)) // BLOCK_ITEMS, add)
    rare = ~is_common[term]
    cell, which = np.unique(term[rare] * n_blocks + where[rare] // BLOCK_ITEMS, return_inverse=True)
    top = np.zeros(len(cell))
    np.maximum.at(top, which, weight[rare])
    kept = np.flatnonzero(~is_common)
    begin = np.searchsorted(cell // n_blocks, kept)
    best = np.maximum.reduceat(top, begin) if len(begin) else top
    return Index(stride, items, terms[kept], best, np.append(begin, len(cell)), cell % n_blocks, top, common)


def _search(w: Words, first_word: np.ndarray, index: Index) -> list[tuple[int, int, float, float, float]]:
    """Row, item, score, and question and answer overlap of every verified match in a slice."""
    at = np.searchsorted(index.terms, w.hash)
    at[at == len(index.terms)] = 0
    hit = np.flatnonzero(index.terms[at] == w.hash)
    if not len(hit):
        return []
    # Passages begin at every stride-th word and are two strides long, so each word is in two of them.
    n_windows = np.diff(np.append(first_word, len(w.hash))) // index.stride + 1
    base = np.cumsum(n_windows) - n_windows
    row = w.row[hit]
    window = base[row] + (hit - first_word[row]) // index.stride
    second = window > base[row]
    key = np.unique(np.concatenate([window, window[second] - 1]) * len(index.terms) + np.concatenate([at[hit], at[hit][second]]))
    window, term = key // len(index.terms), key % len(index.terms)
    least = SCORE - index.common.max() - 1e-9
    reach = np.bincount(window, weights=index.top[term]) >= least
    window, term = window[reach[window]], term[reach[window]]
    size = index.begin[term + 1] - index.begin[term]
    cells = spread(index.begin[term], size)
    n_blocks = len(index.common)
    cell, which = np.unique(np.repeat(window, size) * n_blocks + index.block[cells], return_inverse=True)
    bound = np.bincount(which, weights=index.block_top[cells], minlength=len(cell)) + index.common[cell % n_blocks]
    out = []
    for c in cell[bound >= SCORE - 1e-9].tolist():
        window, block = divmod(c, n_blocks)
        r = int(np.searchsorted(base, window, side="right")) - 1
        a = int(first_word[r] + (window - base[r]) * index.stride)
        end = int(first_word[r + 1]) if r + 1 < len(first_word) else len(w.hash)
        passage = w.hash[a : min(end, a + 2 * index.stride)]
        found = np.unique(passage)
        pairs = None
        for i in range(block * BLOCK_ITEMS, min(len(index.items), (block + 1) * BLOCK_ITEMS)):
            item = index.items[i]
            score = float(item.weights[np.isin(item.terms, found)].sum())
            if score < SCORE:
                continue
            pairs = np.union1d(_pairs(passage), found) if pairs is None else pairs
            question, answer = (float(np.isin(x, pairs).mean()) for x in (item.question, item.answer))
            if min(question, answer) >= OVERLAP:
                out.append((r, i, min(score, 1.0), question, answer))
    return out


def _search_short(w: Words, items: ShortItems) -> list[tuple[int, int]]:
    """Row and place in ``items.hashes`` of every word sequence found in a slice."""
    g, first = grams(w.hash, w.row, items.size)
    at = np.searchsorted(items.hashes, g)
    at[at == len(items.hashes)] = 0
    hit = np.flatnonzero(items.hashes[at] == g)
    return [divmod(x, len(items.hashes)) for x in np.unique(w.row[first[hit]] * len(items.hashes) + at[hit]).tolist()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "item_id") -> Column:
    """For each whole text, the items of ``benchmark`` (``key``, ``text``) that it contains.

    A list of structs with ``item``, ``score``, ``question`` and ``answer``; empty for clean, empty and null texts.
    Items of fewer than :data:`LEAST_WORDS` words must stand there word for word; items without any word are never found.
    Items without a key count too.  A benchmark of any size is searched part by part.
    """
    items = benchmark.where(F.col("text").isNotNull()).select(F.col(key).alias("k"), F.col("text").alias("t"))
    parts = int((items.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // INDEX_BYTES) + 1
    kind = benchmark.schema[key].dataType.simpleString()
    fields = f"m array<struct<item {kind}, score double, question double, answer double>>"
    found = []
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("t"), F.lit(parts)) == part)
        shared = docs.sparkSession.sparkContext.broadcast(build_indexes([(r.k, r.t) for r in own.toLocalIterator()]))

        def search(s: Slice, shared=shared) -> dict:
            w = words(s, by_script=True)
            first = np.searchsorted(w.row, np.arange(s.rows))
            rows: list[dict] = [{} for _ in range(s.rows)]
            indexes, short = shared.value
            for n, index in enumerate(indexes):
                for r, i, *values in _search(w, first, index):
                    if (n, i) not in rows[r] or rows[r][n, i]["score"] < values[0]:
                        rows[r][n, i] = {"item": index.items[i].key} | dict(zip(("score", "question", "answer"), values))
            found = [list(x.values()) for x in rows]
            for items in short:
                for r, i in _search_short(w, items):
                    found[r] += [{"item": key, "score": 1.0, "question": 1.0, "answer": 1.0} for key in items.keys[i]]
            return {"m": found}

        found.append(text_function(search, fields)(F.col(text)).getField("m"))
    return F.concat(*found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain no item of the benchmark, with their columns as they were."""
    name = "_matches"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, benchmark_matches(docs, benchmark)).where(F.size(name) == 0).drop(name)
