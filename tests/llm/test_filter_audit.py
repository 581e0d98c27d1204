import re
from collections import Counter
from itertools import permutations
from math import factorial

from pyspark.sql import functions as F

from aerolake.llm import queries
from aerolake.llm.filter_audit import audit_filters, paths


def plain_audit(docs, fails, marks):
    """Apply every order to every document, one filter after another."""
    rows = {}
    for part in {d["part"] for d in docs}:
        own = [d for d in docs if d["part"] == part]
        removed = Counter()
        for order in permutations("".join(fails)):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d["fails"]]
                left = [d for d in left if f not in d["fails"]]
                removed[f] += len(gone)
                failing = sum(f in d["fails"] for d in own)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(d["fails"] == {f} for d in own), *[sum(m in d["marks"] for d in gone) for m in marks]
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed[order[step - 1]])
    return rows


def as_rows(df, marks=("good", "toxic")):
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, *[r[f"{m}_lost"] for m in marks], r.shapley] for r in df.collect()}


def text_fails(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"E"} if copy else set()
    found |= {"A"} if len(words) < 200 else set()
    found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
    return found | ({"D"} if re.search(r"[#$%&*|]", text) else set())


def test_every_order_against_applying_it(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = sorted(spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect(), key=lambda r: r.doc_id)
        labels = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/{folder}/labels.parquet").collect()}
        seen, plain = set(), []
        for r in docs:
            text, label = r.text or "", labels.get(r.doc_id)
            marks = {m for m, on in (("good", label and label.quality == 1), ("toxic", label and label.toxic == 1)) if on}
            plain.append({"part": r.lang or "", "fails": text_fails(text, text in seen), "marks": marks})
            seen.add(text)
        assert as_rows(queries.audit_text_filters(spark, f"{data_dir}/{folder}")) == plain_audit(plain, "ABCDE", ("good", "toxic"))


def test_paths_of_the_lattice():
    reaching, leaving = paths(6)
    for state in range(64):
        size = state.bit_count()
        assert (reaching[state], leaving[state]) == (factorial(size), factorial(6 - size))


def test_odd_rows(spark):
    rows = [(1, "a", None, "u"), (2, None, "x", None), (3, "", "x", "u"), (3, "", "x", "u"), (4, "a", "x", "u"), (5, "b", "x", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string")
    fails = {"S": F.length("text") < 1, "N": F.lit(None).cast("boolean")}
    got = as_rows(audit_filters(docs, fails, copies="C"), ())
    plain = [
        {"part": p, "fails": f, "marks": set()}
        for p, f in (("", set()), ("x", set()), ("x", {"S", "C"}), ("x", {"S", "C"}), ("x", {"C"}), ("x", set()))
    ]
    assert got == plain_audit(plain, "SNC", ())
    assert as_rows(audit_filters(docs, fails), ()) == plain_audit([{**d, "fails": d["fails"] - {"C"}} for d in plain], "SN", ())
    assert audit_filters(docs.limit(0), fails, copies="C").count() == 0
