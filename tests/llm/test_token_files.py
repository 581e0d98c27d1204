import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aerolake.llm import queries
from aerolake.llm.token_files import pack, stored_token_ids, unpack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(texts):
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return [e.ids + [1] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("size", [0, 1, 59, 60, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("bits", [1, 9, 16, 33, 63])
def test_packed_ids_come_back(size, bits):
    random = np.random.default_rng(size + bits)
    for ids in (random.integers(0, 1 << bits, size), 1 << random.integers(0, bits, size), np.zeros(size, int)):
        packed = pack(ids.astype(np.uint64))
        assert (unpack(packed, size) == ids).all()
        assert len(packed.words) <= size


def test_ids_of_three_widths_fill_words():
    assert len(pack(np.full(1024, 49_407)).words) == 342  # three ids of 20 bits
    assert len(pack(np.full(1024, 20_000)).words) == 256  # four of 15
    assert len(pack(np.zeros(1024)).words) == 18  # sixty of 1


def test_files_hold_the_ids_of_every_document(spark, data_dir):
    found = {r.doc_id: r for r in queries.pack_token_ids(spark, f"{data_dir}/sf0.001").collect()}
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect())
    start = 0
    assert len(found) == len(docs)
    for (key, _), ids in zip(docs, plain_ids([text for _, text in docs])):
        assert (found[key].start, found[key].n_tokens) == (start, len(ids))
        assert found[key].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr("aerolake.llm.token_files.FILE_BYTES", 2000)
    odd = [None, "", " \n\t ", "a\x0bb\x0cc\x1cd\x85e\xa0f", "x ́y", "İ ΑΣ, ς", "<|endoftext|> hi", "DON'T 's 's,s'", "中文 text，q", "é,é", "\0a", "word " * 9000, "w" * 9000, "a≮b", "J̌.", "same", "same"]
    keys = ["b", None, *map(str, range(len(odd) - 3)), "9"]
    table = spark.createDataFrame([(k, t, 7) for k, t in zip(keys, odd)], "name string, text string, part int")
    got = stored_token_ids(table, FILE, 1, key="name").orderBy("start").collect()
    assert [r.key for r in got] == sorted(keys, key=lambda k: k or "")
    want = {}
    for k, ids in zip(keys, plain_ids([t or "" for t in odd])):
        want.setdefault(k, []).append(ids)
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        want[r.key].remove(ids)
        assert r.start == start
        start += len(ids)


def test_no_documents(spark):
    assert stored_token_ids(spark.createDataFrame([], "doc_id long, text string"), FILE, 1).count() == 0
