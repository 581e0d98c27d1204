"""Finding license notices by an exact set-similarity join between stretches of text and notice templates.

Stretches run across line ends, as notices are often wrapped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.places import row_place
from aerolake.operators.joins import broadcast_if_small
from aerolake.session import scratch_path

# Share of a template's words that a stretch of text must have.
CONTAINMENT = 0.8
# Length of a stretch, in lengths of the template: room for words put in between.
STRETCH = 1.5
SCALE = 1 << 16

# Phrases that name a license wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The sentences by which licenses are declared.
TEMPLATES = {
    "mit": (
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ),
    "apache": (
        "licensed under the apache license version 2 0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ),
    "gpl": (
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    ),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",),
    "mpl": ("this source code form is subject to the terms of the mozilla public license",),
    "cc-by": ("this work is licensed under a creative commons attribution international license",),
    "cc-by-nc": ("licensed under cc by nc 4 0", "this work is licensed under a creative commons attribution noncommercial international license", "this work is licensed under a creative commons attribution non commercial international license"),
}

# Words that tell a license from others: a stretch must have all those that its template has.
NAMES = {"mit", "apache", "gnu", "mozilla", "cc", "nc", "attribution", "noncommercial", "non", "commercial", "compliance"}
# A name that one of these words follows is another license's, unless the template has such a word too.
OTHER_IF_FOLLOWED = {"attribution": {"noncommercial", "non", "nc"}}

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in lower case; one empty word may stand at either end."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.split(F.translate(text, upper, upper.lower()), _BREAK)


def _phrase_starts(w: Column, phrase: str) -> Column:
    parts = phrase.split()
    whole = lambda i: F.reduce(F.array(*[F.get(w, i + k) == p for k, p in enumerate(parts)]), F.lit(True), lambda a, b: a & F.coalesce(b, F.lit(False)))
    return F.filter(F.sequence(F.lit(0), F.size(w) - 1), whole)


def scan_licenses(docs: DataFrame, text: str = "text", templates: dict[str, tuple[str, ...]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """License notices in every whole text of ``docs``; adds one struct column, ``licenses``
    (a column of that name is replaced).

    Its fields: ``n_words``; ``places``, the word positions of the :data:`PHRASES`; ``phrase_labels`` and ``labels``, both sorted;
    ``score``, the largest share of a template that one stretch of text contains, 1 where a phrase stands.  Null texts count as empty.
    ``docs`` must be a stored table, as its rows are known by their place.
    """
    texts = [(label, t.split()) for label, ts in templates.items() for t in ts]
    vocabulary = sorted({w for _, t in texts for w in t})
    spark = docs.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))

    # A text that lacks too many of a template's words as a whole has no such stretch.
    seen = scratch_path(spark, "license-words")
    docs.select(row_place(docs).alias("place"), F.array_intersect(F.array(*map(F.lit, vocabulary)), words(whole)).alias("has")).write.parquet(seen)
    own = [(n, sorted(set(t)), math.ceil(containment * len(set(t)) - 1e-9)) for n, (_, t) in enumerate(texts)]
    own = spark.createDataFrame(own, "template int, own array<string>, need int")
    likely = spark.read.parquet(seen).join(F.broadcast(own), F.size(F.array_intersect("own", "has")) >= F.col("need"))
    likely = likely.groupBy("place").agg(F.collect_list("template").alias("likely"))

    # The templates are few by definition, so they travel to the words.
    barred = lambda w, t: sorted(x) if not (x := OTHER_IF_FOLLOWED.get(w, set())) & set(t) else []
    lookup = [(w, n, label, len(set(t)), math.ceil(STRETCH * len(t)), sorted(NAMES & set(t)), barred(w, t)) for n, (label, t) in enumerate(texts) for w in sorted(set(t))]
    lookup = F.broadcast(spark.createDataFrame(lookup, "word string, template int, label string, size int, length int, names array<string>, barred array<string>"))
    rows = docs.select(row_place(docs).alias("place"), whole.alias("t")).join(broadcast_if_small(likely), "place")
    rows = rows.select("place", "likely", words(F.col("t")).alias("w"))
    pairs = F.arrays_zip(F.col("w").alias("word"), F.slice("w", 2, F.size("w")).alias("next"))
    tokens = rows.select("place", "likely", F.posexplode(pairs).alias("at", "pair")).select("place", "likely", "at", "pair.*")
    tokens = tokens.join(lookup, "word").where(F.array_contains("likely", F.col("template")))
    tokens = tokens.where(~F.array_contains("barred", F.coalesce("next", F.lit(""))))
    # Places are scaled so that every template's stretch has the same length.
    scaled = F.expr(f"at * {SCALE}L div length")
    stretch = Window.partitionBy("place", "template").orderBy("scaled").rangeBetween(1 - SCALE, 0)
    near = tokens.withColumn("scaled", scaled).select("place", "label", "size", "names", F.collect_set("word").over(stretch).alias("has"))
    near = near.where(F.size(F.array_except("names", "has")) == 0)
    found = near.select("place", "label", (F.size("has") / F.col("size")).alias("share")).where(F.col("share") >= containment - 1e-9)
    found = found.groupBy("place").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))
    path = scratch_path(spark, "licenses")
    found.write.parquet(path)
    found = spark.read.parquet(path)

    # A row's own columns stand aside in a struct, so their names can't clash with these.
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), row_place(docs).alias("place"), words(whole).alias("w"))
    row = row.join(broadcast_if_small(found), "place", "left")
    w, last = F.col("w"), F.size("w") - 1
    lead = F.when(F.get(w, F.lit(0)) == "", 1).otherwise(0)
    n_words = F.size(w) - lead - F.when((last > 0) & (F.get(w, last) == ""), 1).otherwise(0)
    none = F.array().cast("array<int>")
    starts = {p: F.when(F.array_contains(w, p.split()[-1]), _phrase_starts(w, p)).otherwise(none) for p in PHRASES}
    row = row.select("row", "found", "share", n_words.cast("long").alias("n_words"), lead.alias("lead"), F.struct(*[s.alias(PHRASES[p]) for p, s in starts.items()]).alias("at"))
    places = F.transform(F.array_sort(F.concat(*[F.col("at")[x] for x in PHRASES.values()])), lambda x: (x - F.col("lead")).cast("long"))
    named = F.array_sort(F.array_compact(F.array(*[F.when(F.size(F.col("at")[x]) > 0, F.lit(x)) for x in PHRASES.values()])))
    labels = F.array_sort(F.array_union(named, F.coalesce("found", F.array().cast("array<string>"))))
    score = F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    out = F.struct("n_words", places.alias("places"), named.alias("phrase_labels"), labels.alias("labels"), score.alias("score"))
    return row.select(out.alias("licenses"), "row").select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "licenses"], "licenses")
