"""Corpus jobs over a lake folder with the tables documents, labels, pages and benchmark.

Each function takes (spark, lake_folder) and returns a lazy DataFrame with a
digest of what its operator does to every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import language, quality, whitening
from aerolake.llm.byte_bpe import Codec
from aerolake.llm.decontaminate import benchmark_matches
from aerolake.llm.fertility import fertility_rules
from aerolake.llm.filter_audit import audit_filters
from aerolake.llm.licenses import scan_licenses
from aerolake.llm.line_dedup import remove_repeated_passages
from aerolake.llm.near_duplicates import near_duplicate_classes
from aerolake.llm.shuffle import shuffled
from aerolake.llm.token_files import stored_token_ids
from aerolake.llm.urls import judge_urls
from aerolake.sources import load_table


def held_out(key: str = "doc_id") -> Column:
    """The quarter of the rows that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def score_quality(spark: SparkSession, lake: str) -> DataFrame:
    """The quality of every document, learnt from the labels that aren't held out."""
    docs, labels = load_table(spark, lake, "documents"), load_table(spark, lake, "labels")
    model = quality.train(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicates(spark: SparkSession, lake: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicate_classes(load_table(spark, lake, "documents"))


def bpe_round_trip(spark: SparkSession, lake: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document and the bytes they decode to, each as a digest.

    ``vocabulary`` is a .tiktoken file; by default the multilingual one in the folder that TOKENIZER_DIR names.
    """
    codec = Codec(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    both = load_table(spark, lake, "documents").select("doc_id", codec.round_trip(F.col("text")).alias("both"))
    decoded = both.select("doc_id", "both.ids", "both.decoded")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, lake: str) -> DataFrame:
    """The language of every document, learnt from the documents that aren't held out."""
    docs = load_table(spark, lake, "documents")
    found = language.identify_language(docs, language.learn_languages(docs.where(~held_out())))
    rows = docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.sure")


def tokenizer_fertility(spark: SparkSession, lake: str, vocabularies: str | None = None) -> DataFrame:
    """Which documents pass the rules on word counts, repetition and tokenizer fertility.

    ``vocabularies`` is the folder of the public vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    measured = load_table(spark, lake, "documents").select("doc_id", fertility_rules(vocabularies or os.environ["TOKENIZER_DIR"]).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "chars_per_token", "byte_share", "token_entropy", "script")


def filter_urls(spark: SparkSession, lake: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule or score."""
    pages = load_table(spark, lake, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")


def shard_documents(spark: SparkSession, lake: str) -> DataFrame:
    """The shard and slot of every document after a full shuffle into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shuffled(load_table(spark, lake, "documents"), shards=8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, lake: str) -> DataFrame:
    """Every benchmark item that a document contains, with its BM25 score and the overlap of question and answer."""
    docs, benchmark = load_table(spark, lake, "documents"), load_table(spark, lake, "benchmark")
    found = docs.select("doc_id", F.explode(benchmark_matches(docs, benchmark)).alias("m"))
    return found.select("doc_id", F.col("m.item").alias("item_id"), "m.score", F.col("m.question").alias("question_overlap"), F.col("m.answer").alias("answer_overlap"))


def deduplicate_lines(spark: SparkSession, lake: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return remove_repeated_passages(load_table(spark, lake, "documents"))


def find_licenses(spark: SparkSession, lake: str) -> DataFrame:
    """The license notices of every document: where license names stand, and which templates a stretch of text matches."""
    found = scan_licenses(load_table(spark, lake, "documents").select("doc_id", "text"))
    x = F.col("licenses")
    return found.select(
        "doc_id",
        x["n_words"].alias("n_words"),
        F.size(x["places"]).cast("long").alias("n_base"),
        F.array_min(x["places"]).alias("first_word"),
        F.array_max(x["places"]).alias("last_word"),
        F.array_join(x["phrase_labels"], ",").alias("base_labels"),
        F.array_join(x["labels"], ",").alias("labels"),
        x["score"].alias("score"),
    )


def whiten_embeddings(spark: SparkSession, lake: str, components: int = 32) -> DataFrame:
    """The whitened components of every embedding, one row for each, with what they explain.

    ``deviation`` is null where it exceeds a long.
    """
    table = load_table(spark, lake, "embeddings")
    w = whitening.fit_whitening(table, components=components)
    error = whitening.identity_error(table, w)
    shares = F.array(*[F.lit(float(v / w.total)) for v in w.variances]).cast("array<double>")
    rows = table.select("vec_id", whitening.whiten(w).alias("w"))
    values = rows.select("vec_id", F.col("w.deviation").try_cast("long").alias("deviation"), F.posexplode("w.components").alias("i", "whitened"))
    return values.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(w.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def pack_token_ids(spark: SparkSession, lake: str, tokenizer: str | None = None) -> DataFrame:
    """Where every document's token ids stand in files of packed ids, and a checksum of those read back.

    ``tokenizer`` is a file of the tokenizers library; by default the word-based one in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = stored_token_ids(load_table(spark, lake, "documents"), file, end_id=1)
    return stored.select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def audit_text_filters(spark: SparkSession, lake: str) -> DataFrame:
    """What five common filters remove from each language, for every order in which they may run.

    A: under 200 words.  B: under half of the words are distinct.  C: over 3 % capitals.  D: holds one of # $ % & * |.  E: a copy of
    an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    fails = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    labels = load_table(spark, lake, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(load_table(spark, lake, "documents"), fails, copies="E", marks=labels)
