"""The encoder against the tiktoken library, and exact round trips."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerolake.llm.byte_bpe import Codec, Vocabulary, _Encoder, add_tokens
from aerolake.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n", "a", "it's 'tis they'll 'stuff ''s !'s", "x  y\t\n z \n", "日本語 ½ ²³ ١٢ é́ 🙂", "ab" * 3000, "a" * 5000, "  　q", "we're\r\n'd", "The The The", "'", "s'", "\x1c \x85x"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def both(path):
    import tiktoken

    v = Vocabulary(open(path, "rb").read())
    return _Encoder(v), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=v.rank, special_tokens={})


def _encode(encoder, texts):
    out = []
    for s in slices(pa.array(texts, pa.string()), 200):
        flat, count = encoder.encode(s)
        at = 0
        for n in count.tolist():
            out.append(flat[at : at + n].tolist())
            at += n
    return out


def test_odd_texts_match_the_library(both):
    assert _encode(both[0], ODD) == [both[1].encode_ordinary(t or "") for t in ODD]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("ab'stre l\n\t é1"), st.text("theandings", min_size=10, max_size=80)), min_size=1))
def test_any_texts_match_the_library(both, texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    assert _encode(both[0], texts) == [both[1].encode_ordinary(t) for t in texts]


def test_columns_round_trip(spark, path):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string").withColumn("decoded", F.lit(1))
    rows = add_tokens(df, path).collect()
    assert [r.decoded for r in rows] == [t or "" for t in ODD]
    assert add_tokens(df.limit(0), path).count() == 0


def test_ids_of_real_documents(spark, data_dir, path, both):
    codec = Codec(spark, path)
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    for r in docs.select("text", codec.encode(F.col("text")).alias("ids")).collect():
        assert hashlib.sha256(str(r.ids).encode()).digest() == hashlib.sha256(str(both[1].encode_ordinary(r.text or "")).encode()).digest()


def test_every_character_is_cut_as_the_library_does(both):
    own, library = both
    known = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and not 0x30000 <= c < 0xE0000]
    texts = ["".join(f"a{chr(c)}1" for c in known[i : i + 2000]) for i in range(0, len(known), 2000)]
    assert _encode(own, texts) == [library.encode_ordinary(t) for t in texts]
