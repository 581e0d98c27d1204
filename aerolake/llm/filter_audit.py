"""How filters interact: what each removes, depending on which others ran before it.

Filters commute, so a run that has applied some of them is in one state, whatever their order.  The states
form a lattice: the subsets of the filters, with an edge for each filter that may come next.  What an edge
removes follows from counts of documents by the filters that they fail, and every order is a path over such edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paths(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """For each subset of the filters (as bits): how many orders lead from no filter to it, and from it to all filters."""
    states = 1 << filters
    reaching, leaving = np.zeros(states, object), np.zeros(states, object)
    reaching[0] = leaving[-1] = 1
    for state in range(states):
        for f in range(filters):
            if not state >> f & 1:
                reaching[state | 1 << f] += reaching[state]
    for state in reversed(range(states)):
        for f in range(filters):
            if not state >> f & 1:
                leaving[state] += leaving[state | 1 << f]
    return reaching, leaving


def kept_in_states(failing: np.ndarray) -> np.ndarray:
    """Documents left in each state, from the number of documents by the set of filters that they fail."""
    kept = failing.copy()
    filters = len(kept).bit_length() - 1
    # Sum over all subsets; those that fail none of the filters of a state fail a subset of the others.
    for f in range(filters):
        pairs = kept.reshape(-1, 2, 1 << f)
        pairs[:, 1] += pairs[:, 0]
    return kept[::-1]


def audit_counts(failing: Mapping[str, np.ndarray], names: str) -> list[dict]:
    """One row for each order of the filters and each step.

    ``failing`` has, under ``n`` and other names, numbers of documents by the set of filters that they fail.
    """
    filters = len(names)
    reaching, leaving = paths(filters)
    kept = {name: kept_in_states(counts) for name, counts in failing.items()}
    total, states = failing["n"], np.arange(1 << filters)
    edges = {}
    for f in range(filters):
        fails = int(total[states >> f & 1 == 1].sum())
        before = states[states >> f & 1 == 0]
        removed = {name: k[before] - k[before | 1 << f] for name, k in kept.items()}
        shapley = int((removed["n"] * reaching[before] * leaving[before | 1 << f]).sum())
        for i, state in enumerate(before.tolist()):
            here = int(removed["n"][i])
            edges[state, f] = {
                "kept": int(kept["n"][state | 1 << f]), "removed": here, "redundant": fails - here, "unique_fails": int(total[1 << f]),
                **{f"{name}_lost": int(r[i]) for name, r in removed.items() if name != "n"}, "shapley": shapley,
            }
    rows = []
    for order in permutations(range(filters)):
        state = 0
        for step, f in enumerate(order, 1):
            rows.append({"filter_order": "".join(names[g] for g in order), "step": step, **edges[state, f]})
            state |= 1 << f
    return rows


def audit_filters(
    docs: DataFrame, fails: Mapping[str, Column], copies: str | None = None, part: str | Column = "lang", marks: DataFrame | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Effects of each filter in every order of them, per part of the documents.

    ``fails`` gives a condition on ``docs`` under each filter's name, a single letter.  ``copies`` names one more filter, which
    fails documents whose text a smaller key has, anywhere in the table.  ``marks`` has ``key`` and boolean columns; losses of marked documents are
    counted under ``<mark>_lost``.  ``shapley`` is what a filter removes, summed over all orders.

    A null part counts as the empty string, a null text as an empty one, and a null condition as not failed.  Rows that repeat a key are copies of each other if
    their texts are equal.  No documents give no rows.
    """
    names = "".join(fails) + (copies or "")
    mask = F.lit(0)
    for i, condition in enumerate(fails.values()):
        mask = mask + F.when(condition, 1 << i).otherwise(0)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part) if isinstance(part, str) else part, F.lit("")).alias("part"),
        mask.alias("mask"), *([F.sha2(whole, 256).alias("digest")] if copies else []),
    )
    flags = [c for c in marks.columns if c != key] if marks is not None else []
    if flags:
        marked = marks.groupBy(F.col(key).alias("key")).agg(*[F.bool_or(c).alias(f"is_{c}") for c in flags])
        rows = rows.join(marked, "key", "left").select(*rows.columns, *[F.coalesce(f"is_{c}", F.lit(False)).alias(f"is_{c}") for c in flags])
    kinds = ["part", "mask", *[f"is_{c}" for c in flags]]
    if copies:
        # Copies meet as counts, one row for each part and marks, so a text with any number of copies is light.
        alike = rows.groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("key").alias("first"))
        texts = alike.groupBy("digest").agg(F.min_by(F.struct(*kinds), F.struct("first", *kinds)).alias("original"), F.collect_list(F.struct(*kinds, "n")).alias("all"))
        later = F.transform("all", lambda x: x.withField("n", x["n"] - F.when(F.struct(*[x[k] for k in kinds]) == F.col("original"), 1).otherwise(0)).withField("mask", x["mask"] + (1 << len(fails))))
        first = F.array(F.struct(*[F.col("original")[k].alias(k) for k in kinds], F.lit(1).cast("long").alias("n")))
        rows = texts.select(F.inline(F.concat(later, first)))
    else:
        rows = rows.withColumn("n", F.lit(1).cast("long"))
    # At most one row for each part, set of filters failed and marks.
    counts = rows.groupBy(*kinds).agg(F.sum("n").alias("n"))

    def audit(part: pa.Table) -> pa.Table:
        mask, n = part.column("mask").to_numpy(), part.column("n").to_numpy()
        failing = {"n": np.zeros(1 << len(names), np.int64)} | {c: np.zeros(1 << len(names), np.int64) for c in flags}
        np.add.at(failing["n"], mask, n)
        for c in flags:
            np.add.at(failing[c], mask, n * part.column(f"is_{c}").to_numpy())
        found = audit_counts(failing, names)
        return pa.Table.from_pylist([{"part": part.column("part")[0].as_py(), **r} for r in found])

    audit.__annotations__ = {"part": pa.Table, "return": pa.Table}
    numbers = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in flags], "shapley"]
    found = counts.groupBy("part").applyInArrow(audit, "part string, filter_order string, step long, " + ", ".join(f"{c} long" for c in numbers))
    return found.withColumn("step", F.col("step").cast("int"))
