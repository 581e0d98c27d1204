"""Token ids of all documents in packed files, in the order of the documents' keys.

A file is a Parquet table.  Each row holds some consecutive documents, and their ids one after another as
Simple-8b words: 64 bits with a selector in the lowest four, which says how many ids of which width fill the
others.  Every 1024 ids begin a new word, and ``blocks`` says which, so blocks decode apart from each other, or all at once.

| column | meaning |
| --- | --- |
| part, first | which file of the order the row is in, and how many ids stand before it in that file |
| keys, sizes | the documents, and how many ids each has |
| words | the packed ids, little-endian |
| blocks | the first word of each 1024 ids |
| escaped | ids of more than 60 bits, to which words with selector 0 point |
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.byte_bpe import spread
from aerolake.llm.words import slices
from aerolake.operators.joins import broadcast_if_small
from aerolake.session import scratch_path

BLOCK = 1024
# Bits of an id by selector, widest last; selector 0 is the escape, and a word holds 60 // width ids.
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = np.concatenate([[1], 60 // WIDTHS[1:]])
# Texts of one row of a file, in bytes; one longer text stands alone.
ROW_BYTES = 2 << 20
FILE_BYTES = 64 << 20
# Distinct words whose ids a task remembers.
REMEMBERED = 500_000
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WORD_END = r"([a-zA-Z])([!-&(-/:-@\[-`{-~])"


class Packed(NamedTuple):
    words: np.ndarray
    blocks: np.ndarray
    escaped: np.ndarray


def pack(ids: np.ndarray) -> Packed:
    """Pack ids (whole numbers from 0) into Simple-8b words, each with as many ids as fit."""
    n_blocks = -(-len(ids) // BLOCK)
    # Zeros behind each block let its last word reach beyond the end.
    width = BLOCK + int(COUNTS.max())
    padded = np.zeros((n_blocks, width), np.uint64)
    padded[:, :BLOCK].flat[: len(ids)] = ids
    flat = padded.reshape(-1)
    # The exponent of a double is the number of bits (for ids near 2^60 perhaps one more, which only makes an escape).
    bits = np.frexp(flat.astype(float))[1].astype(np.uint8)
    selector = np.zeros(len(flat), np.uint8)
    for s in range(len(WIDTHS) - 1, 0, -1):
        before = np.append(0, np.cumsum(bits > WIDTHS[s], dtype=np.int32))
        selector[: len(flat) - COUNTS[s] + 1][before[COUNTS[s] :] == before[: -COUNTS[s]]] = s
    # One word after another, in all blocks at once.
    at = np.arange(n_blocks) * width
    end = at + BLOCK
    if n_blocks:
        end[-1] = at[-1] + len(ids) - (n_blocks - 1) * BLOCK
    starts = []
    while len(at):
        starts.append(at)
        at = at + COUNTS[selector[at]]
        at, end = at[at < end], end[at < end]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    kind = selector[start]
    words = kind.astype(np.uint64)
    for s in np.unique(kind):
        of = np.flatnonzero(kind == s)
        if s:
            lanes = np.arange(COUNTS[s])
            values = flat[start[of, None] + lanes] << (4 + lanes * WIDTHS[s]).astype(np.uint64)
            words[of] |= np.bitwise_or.reduce(values, axis=1)
        else:
            words[of] |= np.arange(len(of), dtype=np.uint64) << np.uint64(4)
    return Packed(words, np.searchsorted(start, np.arange(n_blocks) * width), flat[start[kind == 0]])


def unpack(p: Packed, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    kind = (p.words & np.uint64(15)).astype(np.int64)
    count = COUNTS[kind]
    place = np.cumsum(count) - count
    block = np.repeat(np.arange(len(p.blocks)), np.diff(np.append(p.blocks, len(p.words))))
    place += (block * BLOCK) - place[p.blocks][block]
    # A block's last word may reach into the next one's place, so that is written last: in reverse order of words, nothing is overwritten.
    out = np.zeros(n + int(COUNTS.max()), np.uint64)
    room = np.minimum((block + 1) * BLOCK, n) - place
    for s in np.unique(kind):
        of = np.flatnonzero(kind == s)
        data = p.words[of] >> np.uint64(4)
        if not s:
            out[place[of]] = p.escaped[data.astype(np.int64)]
            continue
        for lane in range(COUNTS[s]):
            held = room[of] > lane
            value = data >> np.uint64(lane * WIDTHS[s]) & np.uint64((1 << int(WIDTHS[s])) - 1)
            out[place[of][held] + lane] = value[held]
    return out[:n]


class _Encoder:
    """Ids of texts under a tokenizer that lowers case and never joins letters with symbols or across white space; remembers words seen."""

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        example = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("Some , über", "Some, über")]
        if example != [list(chain(*self._ids(["Some", ",", "über"])))] * 2:
            raise ValueError(f"{file} holds a tokenizer of another kind")
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _ids(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.  Those of Latin letters alone need no normalising, which takes most of the time."""
        tokenize, in_bytes = self.tokenizer.model.tokenize, self.in_bytes.pre_tokenize_str
        plain = [_LETTERS.fullmatch(w) is not None for w in words]
        others = [w for w, is_plain in zip(words, plain) if not is_plain]
        found = (e.ids for at in range(0, len(others), 1000) for e in self.tokenizer.encode_batch_fast(others[at : at + 1000], add_special_tokens=False))
        return [
            [t.id for t in tokenize(w.lower() if w.isascii() else in_bytes(w.lower())[0][0])] if is_plain else next(found)
            for w, is_plain in zip(words, plain)
        ]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and how many each text has."""
        # Cutting "word," into "word ," gives the same ids, and fewer distinct words.
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _WORD_END, r"\1 \2"))
        words = lists.flatten().dictionary_encode()
        if len(self.known) + len(words.dictionary) > REMEMBERED:
            self._forget()
        place = pc.index_in(words.dictionary, value_set=self.known).to_numpy(zero_copy_only=False)
        unknown = np.isnan(place) if place.dtype.kind == "f" else np.zeros(len(place), bool)
        new = words.dictionary.filter(pa.array(unknown))
        place = np.where(unknown, len(self.known) + np.cumsum(unknown) - 1, place).astype(np.int64)
        found = self._ids(new.to_pylist())
        self.known = pa.concat_arrays([self.known, new])
        self.size = np.concatenate([self.size, np.fromiter(map(len, found), np.int64, len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        # The end id is one more word behind the words of each text.
        size, ids = np.append(self.size, 1), np.append(self.ids, end_id)
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        word = np.insert(place[words.indices.to_numpy(zero_copy_only=False)], ends, len(self.known))
        total = np.append(0, np.cumsum(size[word]))[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return ids[spread((np.cumsum(size) - size)[word], size[word])], np.diff(total)


@lru_cache(1)
def _encoder(file: str) -> _Encoder:
    return _Encoder(file)


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts to ``path``, in ascending order of ``key``, each text followed by ``end_id``.

    ``tokenizer`` is a file of the tokenizers library that every machine can read, for a tokenizer that drops white
    space.  Strings of special tokens are ordinary text, and a null text counts as empty.  Rows with equal keys keep an order set by their texts;
    a null key comes first.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    files = int((rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // FILE_BYTES) + 1
    kind = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for s in slices(batch.column("text"), ROW_BYTES):
                ids, sizes = _encoder(tokenizer).encode(batch.column("text").slice(s.first, s.rows), end_id)
                p = pack(ids)
                row = {
                    "part": part, "first": first, "keys": batch.column("key").slice(s.first, s.rows).to_pylist(), "sizes": sizes,
                    "words": p.words.astype("<u8").tobytes(), "blocks": p.blocks, "escaped": p.escaped.astype(np.int64),
                }
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                    ("part", pa.int32()), ("first", pa.int64()), ("keys", pa.list_(batch.schema.field("key").type)), ("sizes", pa.list_(pa.int64())),
                    ("words", pa.binary()), ("blocks", pa.list_(pa.int64())), ("escaped", pa.list_(pa.int64())),
                ]))
                first += len(ids)
            pa.default_memory_pool().release_unused()

    in_order = rows.repartitionByRange(files, "key").sortWithinPartitions("key", F.xxhash64("text"), "text")
    fields = f"part int, first long, keys array<{kind}>, sizes array<long>, words binary, blocks array<long>, escaped array<long>"
    in_order.mapInArrow(encode, fields).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of such files: ``key``, ``start`` (ids of all documents before), and ``ids``.

    The ids are packed as unsigned 32-bit little-endian numbers.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["keys"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes, blocks, escaped = (row[c].values.to_numpy(zero_copy_only=False) for c in ("sizes", "blocks", "escaped"))
                p = Packed(np.frombuffer(row["words"].as_py(), "<u8"), blocks, escaped.astype(np.uint64))
                ends = np.append(0, np.cumsum(sizes))
                ids = unpack(p, int(ends[-1])).astype("<u4")
                packed = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(4 * ends), pa.py_buffer(ids)]).cast(pa.binary())
                columns = [pa.repeat(row["part"], len(sizes)), row["keys"].values, pa.array(row["first"].as_py() + ends[:-1]), packed]
                yield pa.RecordBatch.from_arrays(columns, ["part", "key", "start", "ids"])

    # One row for each file.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    documents = stored.mapInArrow(decode, f"part int, key {kind}, start long, ids binary")
    return documents.join(broadcast_if_small(starts), "part").select("key", (F.col("before") + F.col("start")).alias("start"), "ids")


def stored_token_ids(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`write_token_ids` into a new folder beside the session's checkpoints, read back."""
    path = scratch_path(docs.sparkSession, "token-ids")
    write_token_ids(docs, path, tokenizer, end_id, key, text)
    return read_token_ids(docs.sparkSession, path)
