"""URL filtering: host and path rules, and a character language model for URLs that no rule covers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.udf import text_function
from aerolake.llm.words import Slice, mix, slices

ALLOW, BLOCK = "allow", "block"
# Longest context, in bytes.
ORDER = 5
# Weight of the next shorter context, in occurrences.
SMOOTHING = 4.0
# Share of the URLs of either kind that is left aside as outliers when the threshold is set.
OUTLIERS = 0.01
# Scores are counted in steps of this size to find the threshold.
STEP = 0.01


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both empty if it is null or has no ``://``."""
    found = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, found, 1), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.coalesce(F.regexp_extract(url, found, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = [
        (r, ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path))
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return tuple(F.coalesce(*[F.when(c, F.lit(value(r))) for r, c in fits], F.lit(None).cast("string")) for value in (lambda r: r.name, lambda r: r.verdict))


class UrlModel(NamedTuple):
    """Counts of every character run in accepted and rejected URLs, and the lowest score that is accepted.

    The last entry stands for all runs that were never seen.
    """

    runs: np.ndarray  # sorted 64-bit hashes
    accepted: np.ndarray
    rejected: np.ndarray
    threshold: float


def _runs(s: Slice) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each run length from 0 to ORDER + 1: 64-bit hashes of the runs that end at each byte, and whether they lie in one row."""
    n = len(s.data)
    depth = np.arange(n) - np.repeat(s.offsets[:-1], np.diff(s.offsets))
    h = np.zeros(n, np.uint64)
    data = s.data.astype(np.uint64) + np.uint64(1)
    out = [(np.zeros(n, np.uint64), np.ones(n, bool))]
    with np.errstate(over="ignore"):
        for k in range(1, ORDER + 2):
            # A run of k ends at i: its first byte is at i - k + 1.
            h = h.copy()
            h[k - 1 :] += mix(data[: max(n - k + 1, 0)] + np.uint64(k << 9))
            out.append((mix(h + np.uint64(k)), depth >= k - 1))
    return out


def _count_runs(urls: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            good = b.column("good").to_numpy(zero_copy_only=False).astype(bool)
            for s in slices(b.column("url")):
                of = np.repeat(good[s.first : s.first + s.rows], np.diff(s.offsets))
                for run, whole in _runs(s):
                    found, which = np.unique(run[whole], return_inverse=True)
                    total = [np.bincount(which[x], minlength=len(found)) for x in (of[whole], ~of[whole])]
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, total)], ["run", "accepted", "rejected"])

    counts = urls.select("url", "good").mapInArrow(count, "run long, accepted long, rejected long")
    return counts.groupBy("run").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def _known(run: np.ndarray, model: UrlModel) -> np.ndarray:
    """The place of each run in the model's counts."""
    at = np.searchsorted(model.runs, run)
    return np.where(model.runs[at] == run, at, len(model.runs) - 1)


def _log_likelihood(runs: list[tuple[np.ndarray, np.ndarray]], counts: np.ndarray) -> np.ndarray:
    p = np.full(len(runs[0][0]), 1 / 256)
    for k in range(1, len(runs)):
        run, whole = runs[k]
        # The context of a run is the run that ends one byte earlier.
        before = np.append(0, runs[k - 1][0][:-1]) if k > 1 else runs[0][0]
        p = np.where(whole, (counts[run] + SMOOTHING * p) / (np.maximum(counts[before], counts[run]) + SMOOTHING), p)
    return np.log(p)


def url_score(urls: DataFrame, model: UrlModel, url: Column) -> Column:
    """Log-likelihood under the accepted URLs less that under the rejected ones, for each character of the whole URL.

    A null or empty URL scores 0.
    """
    shared = urls.sparkSession.sparkContext.broadcast(model)

    def score(s: Slice) -> dict:
        runs = [(_known(run, shared.value), whole) for run, whole in _runs(s)]
        d = _log_likelihood(runs, shared.value.accepted) - _log_likelihood(runs, shared.value.rejected)
        size = np.diff(s.offsets)
        return {"score": np.bincount(np.repeat(np.arange(s.rows), size), weights=d, minlength=s.rows) / np.maximum(size, 1)}

    return text_function(score, "score double")(url).getField("score")


def learn_urls(urls: DataFrame) -> UrlModel:
    """Fit the model to all rows of ``urls`` (``url``, ``good``), and set the threshold.

    The threshold is halfway between the lowest scores of the accepted URLs and the highest of the rejected ones,
    outliers aside; it is 0 where one kind is missing.
    The driver and each Python worker hold 16 bytes for every distinct run of up to six bytes.
    """
    urls = urls.where(F.col("url").isNotNull() & F.col("good").isNotNull())
    rows = _count_runs(urls).toArrow()
    runs = rows.column("run").to_numpy().view(np.uint64)
    order = np.argsort(runs)
    accepted, rejected = (np.append(rows.column(c).to_numpy()[order], 0).astype(np.float32) for c in ("accepted", "rejected"))
    model = UrlModel(np.append(runs[order], np.uint64(0xFFFFFFFFFFFFFFFF)), accepted, rejected, 0.0)
    step = F.floor(url_score(urls, model, F.col("url")) / STEP)
    steps = urls.select("good", step.alias("step")).groupBy("good", "step").count().orderBy("step").collect()
    low = _edge([(r.step, r["count"]) for r in steps if r.good])
    high = _edge([(r.step, r["count"]) for r in reversed(steps) if not r.good])
    return model._replace(threshold=(low + high) / 2 * STEP if low is not None and high is not None else 0.0)


def _edge(steps: list[tuple[int, int]]) -> int | None:
    """The first step that more than the outliers reach."""
    allowed, seen = OUTLIERS * sum(n for _, n in steps), 0
    for step, n in steps:
        seen += n
        if seen > allowed:
            return step
    return None


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that fits, the model's ``score`` and the ``verdict`` to every row.

    The rule's verdict stands; without a rule, a URL is allowed if it scores at least the threshold of a model
    learnt from the URLs that the rules judge.  Columns that already have these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", rule).withColumn("verdict", verdict)
    model = learn_urls(judged.select(F.col(url).alias("url"), (F.col("verdict") == ALLOW).alias("good")))
    scored = judged.withColumn("score", url_score(pages, model, F.col(url)))
    return scored.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") >= model.threshold, ALLOW).otherwise(BLOCK)))
