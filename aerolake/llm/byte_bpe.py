"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is first cut into pieces by the vocabulary's split pattern.  Each piece is
encoded by a tree reduction: encode its halves, then join the two token
lists.  Joining encodes a window around the boundary anew and widens it until its
outer tokens fit their neighbours; the tokens outside then stay as they are,
because a token list is the encoding of its bytes exactly when each pair of neighbours is the
encoding of its own bytes.  So a piece of any length costs work nearly in proportion.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.udf import text_function
from aerolake.llm.words import Slice, hash_spans

# Halves stop at this many bytes; shorter ones are merged directly.
LEAF_BYTES = 6
# Distinct pieces whose tokens a task remembers.
REMEMBERED = 200_000

# Code points that the split pattern's \s matches.
_SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACE, _LETTER, _NUMBER, _OTHER = 0, 1, 2, 3


@lru_cache(1)
def _kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, number or other.

    Letters and numbers are those of tiktoken's own patterns, as Python may know an older Unicode: what matches none of a pattern isn't encoded.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        probe = tiktoken.Encoding("probe", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(probe.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    kinds[_SPACES] = _SPACE
    return kinds


def pieces(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut a slice as the split pattern does; returns the pieces' rows and their byte spans.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    n_bytes = len(s.data)
    if not n_bytes:
        e = np.zeros(0, np.int64)
        return e, e, e
    points = np.frombuffer(s.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(points)
    byte_at = np.append(np.flatnonzero((s.data & 0xC0) != 0x80), n_bytes)
    row_start = np.unique(np.searchsorted(byte_at, s.offsets))
    kind = _kinds()[points]
    first = np.zeros(n + 3, bool)
    first[1:n] = kind[1:] != kind[:-1]
    first[row_start] = True
    fresh_row = np.zeros(n + 3, bool)
    fresh_row[row_start] = True
    # The last white space before a word stands alone, or goes with the word if it is a space.
    word = np.flatnonzero(first[:n] & (kind != _SPACE) & ~fresh_row[:n])
    word = word[kind[word - 1] == _SPACE]
    first[word - 1] = True
    first[word[points[word - 1] == 32]] = False
    # An apostrophe that begins a piece takes an English ending with it.
    p = np.append(points, [0, 0, 0])
    for a in np.flatnonzero(first[:n] & (points == 39)).tolist():
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            k = len(ending)
            if all(p[a + 1 + i] == ord(c) and not fresh_row[a + 1 + i] for i, c in enumerate(ending)):
                first[a + 1] = False
                first[a + 1 + k] = True
                break
    start = byte_at[np.flatnonzero(first[:n])]
    return np.searchsorted(s.offsets, start, side="right") - 1, start, np.append(start[1:], n_bytes)


class Vocabulary:
    """Tokens with their ranks, as a .tiktoken file lists them: base64 bytes, a space, the rank."""

    def __init__(self, lines: bytes):
        self.rank = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a}
        self.token = {r: t for t, r in self.rank.items()}
        self._pairs: dict[int, tuple[int, ...]] = {}
        self._short: dict[bytes, tuple[int, ...]] = {}
        size = np.zeros(max(self.token) + 1, np.int64)
        for r, t in self.token.items():
            size[r] = len(t)
        self.size, self.begin = size, np.cumsum(size) - size
        self.bytes = np.frombuffer(b"".join(self.token[r] for r in sorted(self.token)), np.uint8)

    def decode(self, ids: np.ndarray, count: np.ndarray) -> pa.Array:
        """The bytes of each row, which has ``count`` of the ids."""
        size = self.size[ids]
        ends = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(count))].astype(np.int32)
        joined = self.bytes[spread(self.begin[ids], size)]
        return pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(joined)])

    def _merge(self, text: bytes) -> tuple[int, ...]:
        """Join the neighbours with the lowest rank, leftmost first, until none can be joined."""
        parts = [text[i : i + 1] for i in range(len(text))]
        get = self.rank.get
        ranks = [get(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best, at = None, -1
            for i, r in enumerate(ranks):
                if r is not None and (best is None or r < best):
                    best, at = r, i
            if best is None:
                return tuple(self.rank[p] for p in parts)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = get(parts[at - 1] + parts[at])
            if at < len(ranks):
                ranks[at] = get(parts[at] + parts[at + 1])

    def _merged(self, text: bytes) -> tuple[int, ...]:
        if len(text) > 4 * LEAF_BYTES:
            return self._merge(text)
        if (out := self._short.get(text)) is None:
            if len(self._short) >= REMEMBERED:
                self._short.clear()
            out = self._short[text] = self._merge(text)
        return out

    def _pair(self, a: int, b: int) -> tuple[int, ...]:
        """The encoding of the bytes of two tokens; the two themselves if they can stand side by side."""
        key = a << 32 | b
        if (out := self._pairs.get(key)) is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            out = self._pairs[key] = self._merge(self.token[a] + self.token[b])
        return out

    def join(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of the bytes of two encodings in a row."""
        if not a or not b:
            return a + b
        left, right, pair = 1, 1, self._pair
        window = pair(a[-1], b[0])
        while True:
            i, j = len(a) - left, right
            low = i > 0 and window[0] != a[i] and pair(a[i - 1], window[0]) != (a[i - 1], window[0])
            high = j < len(b) and window[-1] != b[j - 1] and pair(window[-1], b[j]) != (window[-1], b[j])
            if not low and not high:
                return a[:i] + window + b[j:]
            left, right = min(len(a), left * 2 if low else left), min(len(b), right * 2 if high else right)
            window = self._merged(b"".join(map(self.token.__getitem__, a[-left:] + b[:right])))

    def _tree(self, text: bytes) -> tuple[int, ...]:
        if len(text) <= LEAF_BYTES:
            return self._merged(text)
        half = len(text) // 2
        return self.join(self._tree(text[:half]), self._tree(text[half:]))

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """The tokens of one piece; a piece that is a token itself is that token."""
        rank = self.rank.get(piece)
        return self._tree(piece) if rank is None else (rank,)


class _Encoder:
    """Encodes slices, and remembers the tokens of the pieces that it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.index: dict[int, int] = {}
        self.tokens: list[tuple[int, ...]] = []

    def encode(self, s: Slice) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a slice, and the number of ids in each row."""
        row, start, end = pieces(s)
        h, first, inverse = np.unique(hash_spans(s.data, start, end), return_index=True, return_inverse=True)
        if len(self.tokens) + len(h) > max(REMEMBERED, 2 * len(h)):
            self._forget()
        text, known = s.data.tobytes(), self.index
        found = []
        for key, a, b in zip(h.tolist(), start[first].tolist(), end[first].tolist()):
            if (i := known.get(key)) is None:
                i = known[key] = len(self.tokens)
                self.tokens.append(self.vocabulary.encode(text[a:b]))
            found.append(self.tokens[i])
        size = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((t for f in found for t in f), np.int32, int(size.sum()))
        ids = flat[spread((np.cumsum(size) - size)[inverse], size[inverse])]
        return ids, np.bincount(row, weights=size[inverse], minlength=s.rows).astype(np.int64)


def spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions ``begin[i] .. begin[i] + size[i] - 1`` of every span in turn."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


@lru_cache(2)
def _encoder(lines: bytes) -> _Encoder:
    """One encoder for each vocabulary in a Python worker, kept from task to task."""
    return _Encoder(Vocabulary(lines))


class Codec:
    """Column functions for the vocabulary in a .tiktoken file, which the driver reads and sends to the tasks."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            self._lines = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """The token ids of each whole text; a null text counts as empty."""
        lines = self._lines

        def ids(s: Slice) -> dict:
            flat, count = _encoder(lines.value).encode(s)
            return {"ids": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(flat))}

        return text_function(ids, "ids array<int>")(text).getField("ids")

    def decode(self, ids: Column) -> Column:
        """The bytes that each list of token ids stands for."""
        lines = self._lines

        def texts(column: pa.Array) -> pa.Array:
            v = _encoder(lines.value).vocabulary
            out = [pa.array([], pa.binary())]
            for at in range(0, len(column), 64):
                part = column.slice(at, 64)
                count = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                out.append(v.decode(part.flatten().to_numpy(zero_copy_only=False), count))
            return pa.concat_arrays(out)

        texts.__annotations__ = {"column": pa.Array, "return": pa.Array}
        return F.arrow_udf(texts, returnType="binary").asNondeterministic()(ids)

    def round_trip(self, text: Column) -> Column:
        """``ids`` of each whole text and the bytes they ``decoded`` to, in one pass through Python."""
        lines = self._lines

        def both(s: Slice) -> dict:
            encoder = _encoder(lines.value)
            flat, count = encoder.encode(s)
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(flat))
            return {"ids": ids, "decoded": encoder.vocabulary.decode(flat, count)}

        return text_function(both, "ids array<int>, decoded binary")(text)


def add_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Documents with ``token_ids`` and ``decoded``, the text that those ids give back.

    Columns that already have these names are replaced.
    """
    both = Codec(docs.sparkSession, path).round_trip(F.col("text"))
    return docs.withColumn("token_ids", both).withColumns({"decoded": F.col("token_ids.decoded").cast("string"), "token_ids": F.col("token_ids.ids")})
