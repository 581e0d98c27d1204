"""Every corpus operator on small tables with odd rows, and against plain versions of its job."""

import os
import textwrap

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolake.llm import queries
from aerolake.llm.decontaminate import benchmark_matches, drop_contaminated
from aerolake.llm.fertility import keep_in_band
from aerolake.llm.language import UNKNOWN, identify_language, learn_languages
from aerolake.llm.licenses import scan_licenses
from aerolake.llm.line_dedup import joined, remove_repeated_passages, text_lines
from aerolake.llm.near_duplicates import aligned_similarity, keep_one_of_each_class, labelled_runs, near_duplicate_classes
from aerolake.llm.quality import keep_good_documents
from aerolake.llm.shuffle import shuffled
from aerolake.llm.urls import host_and_path, judge_urls, learn_urls, matching_rule
from aerolake.llm.words import ALNUM, slices, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _place long, hash string, row int"


def prose(seed, n=80):
    """Made-up sentences."""
    r = np.random.default_rng(seed)
    w = ["".join(r.choice(list("abcdefghijklmnop"), 5)) for _ in range(n)]
    return "".join(x + (". " if i % 8 == 7 else " ") for i, x in enumerate(w)).strip()


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    """Stored rows with nulls, empty and long texts, copies, repeated rows and clashing column names."""
    texts = [(1, prose(1)), (2, prose(1)), (2, prose(1)), (3, None), (4, ""), (5, " \n\n "), (None, prose(2)), (6, prose(3, 30_000)), (7, "!!!"), (8, "one"), (9, "é 日本 🙂")]
    path = str(tmp_path_factory.mktemp("odd") / "docs")
    spark.createDataFrame([(i, t, None, "s", None, 7, "h", 1) for i, t in texts], SCHEMA).coalesce(2).write.parquet(path)
    return spark.read.parquet(path)


LABELS = "doc_id long, quality int"


def filters(spark):
    labels = spark.createDataFrame([(1, 1), (7, 0), (3, None), (None, 1)], LABELS)
    bench = spark.createDataFrame([(1, prose(99, 40)), (2, None), (None, ""), (3, "too short")], "item_id long, text string")
    return {
        "quality": lambda d: keep_good_documents(d, labels),
        "quality without labels": lambda d: keep_good_documents(d, labels.limit(0)),
        "lines": remove_repeated_passages,
        "near duplicates": keep_one_of_each_class,
        "benchmark": lambda d: drop_contaminated(d, bench),
        "empty benchmark": lambda d: drop_contaminated(d, bench.limit(0)),
        "fertility": lambda d: keep_in_band(d, os.environ["TOKENIZER_DIR"]),
    }


@pytest.mark.parametrize("name", ["quality", "quality without labels", "lines", "near duplicates", "benchmark", "empty benchmark", "fertility"])
def test_filters_keep_columns_and_survive_odd_rows(spark, odd, name):
    keep = filters(spark)[name]
    out = keep(odd)
    assert out.columns == odd.columns
    n = len(out.collect())
    expected = {"quality without labels": 11, "lines": 11, "near duplicates": 8, "benchmark": 11, "empty benchmark": 11}
    assert n == expected.get(name, n)
    assert keep(odd.limit(0)).count() == 0


def test_words_match_a_plain_search():
    import re

    texts = ["Ab cd,ef", None, "", "x" * 50, "É1 é1", "a b a"]
    for s in slices(pa.array(texts), 10):
        w = words(s, ALNUM)
        raw = s.data.tobytes()
        got = [(r + s.first, raw[a:b].decode()) for r, a, b in zip(w.row, w.start, w.end)]
        assert got == [(i, x) for i in range(s.first, s.first + s.rows) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", texts[i] or "")]
        for x, h in zip(got, w.hash):
            assert [y[1].encode().lower() == x[1].encode().lower() for y in got] == (w.hash == h).tolist()


def test_lines_join_to_the_text(spark):
    texts = ["", "a", "a. b! c?  d", "\n\n a.\n\n  b\r\n", " . . ", "x.\n y. \n", "\n"]
    for r in spark.createDataFrame([(t,) for t in texts], "t string").select("t", joined(text_lines(F.col("t"))).alias("back")).collect():
        assert r.back == r.t


def test_shared_passage_stays_in_the_first_text_only(spark, tmp_path):
    shared = prose(5, 64)
    texts = [prose(10) + ". " + shared + " " + prose(11), prose(12) + ".\n" + shared + "\n" + prose(13), prose(14)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/d")
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.read.parquet(f"{tmp_path}/d")).collect()}
    assert got[0] == texts[0] and got[2] == texts[2]
    assert len(got[1]) < len(texts[1]) - len(shared) * 3 // 4
    assert prose(12) in got[1] and prose(13) in got[1]


def test_passage_is_cut_where_it_ends_in_another_text(spark, tmp_path):
    lines = [f"{prose(500 + i, 8)}\n" for i in range(40)]
    texts = ["".join(lines[:k]) + prose(600 + k, 8) + "\n" + "".join(lines[k + 1 :]) for k in range(3, 40, 6)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/d")
    left = "".join(r.text for r in remove_repeated_passages(spark.read.parquet(f"{tmp_path}/d")).collect())
    assert all(left.count(line) == 1 for line in lines)
    assert all(prose(600 + k, 8) in left for k in range(3, 40, 6))


def test_repeated_passage_of_short_lines_goes_whole(spark, tmp_path):
    menu = "".join(prose(700 + i, 1) + "\n" for i in range(60))
    common = "Home\nBack\n"
    texts = [prose(800 + i) + ".\n" + menu + prose(810 + i) + ".\n" + common + prose(820 + i) for i in range(4)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/d")
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.read.parquet(f"{tmp_path}/d")).collect()}
    assert got == {i: t if i == 0 else t.replace(menu, "") for i, t in enumerate(texts)}


@pytest.mark.parametrize("name", ["lines", "licenses"])
def test_rows_are_known_again_when_files_are_split_anew(spark, tmp_path, name):
    texts = [prose(i // 2) + "\n" + ("released under the mit license" if i % 3 else "no notice") for i in range(40)]
    pq.write_table(pa.table({"doc_id": range(40), "text": texts}), f"{tmp_path}/d.parquet", row_group_size=4)
    docs = spark.read.parquet(f"{tmp_path}/d.parquet")
    find = {"lines": remove_repeated_passages, "licenses": scan_licenses}[name]
    expected = sorted(find(docs).collect())
    later = find(docs)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert later.rdd.getNumPartitions() > 1
        assert sorted(later.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = prose(20, 300).split(" ")
    near = [" ".join(base[: 40 + 9 * i] + ["changed"] + base[41 + 9 * i :]) for i in range(12)]
    far = [prose(s, 300) for s in range(30, 36)] + [" ".join(base[:60]) + " " + prose(40, 240)]
    rows = list(enumerate([" ".join(base), *near, *far]))
    got = {r.doc_id: r for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {got[i].class_id for i in range(13)} == {0} and got[0].class_size == 13
    assert all(got[i].class_id == i for i in range(13, len(rows)))


def test_no_link_within_a_family_is_lost(spark):
    r = np.random.default_rng(7)
    base, texts = prose(50, 300).split(" "), []
    for i in range(120):
        copy = list(base)
        for at in r.integers(0, 300, 3 + i % 6):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    runs = [labelled_runs(next(slices(pa.array([t]))))[0] for t in texts]
    got = {x.doc_id: x.class_id for x in near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    lost = [(i, j) for j in range(120) for i in range(j) if aligned_similarity(runs[i], runs[j]) >= 0.8 and got[i] != got[j]]
    assert not lost


def test_classes_do_not_depend_on_the_runs_taken_as_common(spark, monkeypatch):
    """Changed copies of five texts, all made up."""
    r = np.random.default_rng(11)
    texts = []
    for i in range(60):
        copy = prose(60 + i % 5, 200).split(" ")
        for at in r.integers(0, 200, 2 + i % 5):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    runs = np.unique(np.concatenate([labelled_runs(next(slices(pa.array([t]))))[0] for t in texts]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = []
    for common in (runs[:0], runs[::3]):
        monkeypatch.setattr("aerolake.llm.near_duplicates._common_runs", lambda _, common=common: common)
        found.append(sorted(near_duplicate_classes(docs).collect()))
    assert found[0] == found[1]
    assert len({x.class_id for x in found[0]}) < 60


def test_aligned_similarity():
    a = np.arange(100, dtype=np.uint64)
    assert aligned_similarity(a, a) == 1
    assert aligned_similarity(a, a[:10]) == 0
    assert aligned_similarity(a, np.append(a[5:], a[:5])) == pytest.approx(95 / 105)


def test_leaks_are_found_wherever_they_stand(spark):
    items = [(i, prose(100 + i, 20 + i)) for i in range(40)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = [(i, prose(200 + i, 37 * i) + " " + t.upper() + " " + prose(300 + i, 50)) for i, t in items] + [(99, prose(400, 3000)), (100, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = df.select("doc_id", benchmark_matches(df, bench).alias("m")).collect()
    assert {r.doc_id: [m.item for m in r.m] for r in got} == {i: [i] for i, _ in items} | {99: [], 100: []}


def test_short_items_are_found_word_for_word(spark):
    """All questions are made up."""
    items = {1: "Who wrote Blorp? Ann Zed.", 2: "法国的首都是哪里？巴黎。", 3: "日本一高い山は？", 4: "เมืองหลวงของไทยคืออะไร", 5: "Zed?", 6: "Who wrote Blorp? Ann Zed."}
    texts = {
        "Quiz: “who wrote Blorp?” – Ann Zed! Next one": [1, 5, 6],
        "Who wrote it? Blorp, Ann": [],
        "问答集，法国的首都是哪里？巴黎。下一题": [2],
        "法国的天气很好，首都很大。": [],
        "問題、日本一高い山は？富士山": [3],
        "คำถาม เมืองหลวงของไทยคืออะไร คำตอบ": [4],
        "": [],
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = df.select("text", benchmark_matches(df, bench).alias("m")).collect()
    assert {r.text: sorted(m.item for m in r.m) for r in got} == texts


def test_url_rules(spark):
    cases = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/2#y": ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        "http://x.net/es": ("x.net", "/es", None, None),
        "http://notexample.com": ("notexample.com", "", None, None),
        "http://b.com/": ("b.com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = host_and_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"))
    rows = df.select("url", host.alias("host"), path.alias("path")).select("*", rule, verdict).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == cases
    assert all(r.verdict in ("allow", "block") for r in judge_urls(df).collect())
    assert judge_urls(df.limit(0)).count() == 0


def test_every_character_run_of_urls_has_its_own_count(spark):
    r = np.random.default_rng(3)
    urls = ["http://" + "".join(r.choice(list("abcdefghijklmnopqrstuvwxyz/-"), 60)) for _ in range(2000)]
    model = learn_urls(spark.createDataFrame([(u, True) for u in urls], "url string, good boolean"))
    runs = {u[i : i + k] for u in urls for k in range(7) for i in range(len(u) - k + 1)}
    assert np.count_nonzero(model.accepted) == len(runs)


def test_shards_are_even_and_hold_every_row(spark, odd):
    got = shuffled(odd, shards=3, bucket_bytes=2000).collect()
    assert sorted(str(r[:8]) for r in got) == sorted(str(r[:8]) for r in odd.collect())
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(3)]
    assert slots == [list(range(4)), list(range(4)), list(range(3))]
    assert shuffled(odd.limit(0)).count() == 0


def test_licenses(spark, tmp_path):
    texts = [
        "x y\nReleased under the MIT License.\nz",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its documentation files",
        "a license for mit and apache",
        "General\nPublic  License; apache-license",
        None,
        "",
    ]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, w int").coalesce(1).write.parquet(f"{tmp_path}/d")
    got = {r.doc_id: r.licenses for r in scan_licenses(spark.read.parquet(f"{tmp_path}/d")).collect()}
    assert [(got[i].n_words, got[i].places, got[i].labels) for i in range(6)] == [
        (8, [5], ["mit"]), (20, [], ["mit"]), (6, [], []), (5, [0, 3], ["apache", "gpl"]), (0, [], []), (0, [], []),
    ]


def license_labels(spark, path, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(path)
    got = {r.doc_id: r.licenses.labels for r in scan_licenses(spark.read.parquet(path)).collect()}
    return [got[i] for i in range(len(texts))]


def test_wrapped_license_notices_are_found(spark, tmp_path):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = [prose(1) + "\n" + textwrap.fill(t, width, initial_indent="# ", subsequent_indent="# ") + "\n" + prose(2) for t in (bsd, mit) for width in (20, 45, 70)]
    # The same words far apart are no notice.
    texts.append(f"\n{prose(3, 40)}\n".join(textwrap.wrap(bsd, 45)))
    assert license_labels(spark, f"{tmp_path}/d", texts) == [["bsd"]] * 3 + [["mit"]] * 3 + [[]]


def test_notices_of_other_licenses_do_not_match(spark, tmp_path):
    by = "This work is licensed under a Creative Commons Attribution 4.0 International License."
    nc = by.replace("Attribution", "Attribution-NonCommercial")
    cases = [
        ("Released under the BSD License", []),
        ("Released under the MIT License", ["mit"]),
        (by, ["cc-by"]),
        (nc, ["cc-by-nc"]),
        (nc.replace("NonC", "Non-C"), ["cc-by-nc"]),
        (f"{by} {nc}", ["cc-by", "cc-by-nc"]),
        (f"{nc} {by}", ["cc-by", "cc-by-nc"]),
        ("You may not use this file at the office. Except with a copy of the form, you may obtain it in the hall. " * 5, []),
    ]
    assert license_labels(spark, f"{tmp_path}/d", [t for t, _ in cases]) == [x for _, x in cases]


def test_languages(spark, odd):
    assert learn_languages(odd) == {}
    assert {r[0].lang for r in odd.select(identify_language(odd, {})).collect()} == {UNKNOWN}


def test_language_samples_reach_past_a_shared_header(spark):
    header = prose(900, 100)
    rows = [(i, header + " " + prose(910 + i, 2000), "xx") for i in range(20)] + [(20, "short", "yy")]
    samples = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert samples["yy"] == b"short"
    assert samples["xx"].decode().count(header.lower()[200:300]) < 5


def test_held_out_accuracy(spark, data_dir):
    lake = f"{data_dir}/sf0.01"
    docs, labels = (spark.read.parquet(f"{lake}/{t}.parquet") for t in ("documents", "labels"))
    found = queries.identify_languages(spark, lake).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = queries.score_quality(spark, lake).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
