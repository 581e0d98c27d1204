"""Quality rules on how public tokenizers see a text."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.byte_bpe import spread
from aerolake.llm.udf import text_function
from aerolake.llm.words import NON_SPACE, Slice, grams, hash_spans, mix, words

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct words whose tokens a task remembers.
REMEMBERED = 300_000

SCRIPTS = ("latin", "greek", "cyrillic", "hebrew", "arabic", "indic", "kana", "han", "hangul", "other")


class Band(NamedTuple):
    """What a text of one script may measure."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float


# Alphabets take 1.4 to 8 characters a token; syllables and ideographs fewer.  Entropy is relative to the
# largest that so many tokens can have.
BANDS = {
    **dict.fromkeys(("latin", "greek", "cyrillic"), Band(1.4, 8.0, 0.1, 0.4)),
    **dict.fromkeys(("hebrew", "arabic"), Band(0.8, 8.0, 0.2, 0.4)),
    **dict.fromkeys(("indic", "kana", "han", "hangul"), Band(0.3, 4.0, 0.5, 0.4)),
    "other": Band(0.2, 8.0, 0.5, 0.4),
}


def _script_of_first_byte() -> np.ndarray:
    """The script that the first UTF-8 byte of a letter points to; -1 for anything else."""
    out = np.full(256, -1, np.int8)
    for first, last, name in (
        (0x41, 0x5A, "latin"), (0x61, 0x7A, "latin"), (0xC3, 0xCA, "latin"), (0xCD, 0xCF, "greek"), (0xD0, 0xD4, "cyrillic"),
        (0xD6, 0xD7, "hebrew"), (0xD8, 0xDD, "arabic"), (0xE0, 0xE0, "indic"), (0xE3, 0xE3, "kana"), (0xE4, 0xE9, "han"),
        (0xEA, 0xED, "hangul"), (0xF0, 0xF4, "other"),
    ):
        out[first : last + 1] = SCRIPTS.index(name)
    return out


_SCRIPT = _script_of_first_byte()
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NOT_LATER_BYTE = (np.arange(256) & 0xC0) != 0x80


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int64))
    return total[offsets[1:]] - total[offsets[:-1]]


def text_counts(s: Slice) -> dict:
    """Counts of a slice's rows: words, their characters, symbols, repeated lines and words in repeated runs of three."""
    w = words(s, NON_SPACE, lower=False)
    solid = NON_SPACE[s.data].astype(bool)
    out = {"n_words": np.bincount(w.row, minlength=s.rows), "word_chars": _sums(solid & _NOT_LATER_BYTE[s.data], s.offsets), "n_symbols": _sums(_SYMBOL[s.data], s.offsets)}
    g, at = grams(w.hash, w.row, 3)
    _, which, count = np.unique(g ^ mix(w.row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    inside = np.zeros(len(w.row), bool)
    for k in range(3):
        inside[at[count[which] > 1] + k] = True
    out["n_repeat_words"] = np.bincount(w.row[inside], minlength=s.rows)
    breaks = np.flatnonzero(s.data == 10)
    start = np.unique(np.concatenate([s.offsets[:-1], breaks + 1]))
    start = start[start < len(s.data)]
    end = np.append(start[1:], len(s.data))
    end = end - (s.data[end - 1] == 10) if len(end) else end
    filled = np.append(0, np.cumsum(solid))
    full = filled[end] > filled[start] if len(start) else np.zeros(0, bool)
    start, end = start[full], end[full]
    row = np.searchsorted(s.offsets, start, side="right") - 1
    _, first = np.unique(hash_spans(s.data, start, end) ^ mix(row.astype(np.uint64)), return_index=True)
    out["n_dup_lines"] = np.bincount(row, minlength=s.rows) - np.bincount(row[first], minlength=s.rows)
    return out


class _Tokens:
    """Tokens of words under a byte-level vocabulary and one that falls back to bytes; remembers words seen."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.levels = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])
        self.seen: dict[int, tuple] = {}

    def of(self, hashes: list[int], texts: list[bytes]) -> list[tuple]:
        """For each word: its byte-level token ids, and how many pieces and byte pieces it has."""
        if len(self.seen) + len(hashes) > max(REMEMBERED, 2 * len(hashes)):
            self.seen.clear()
        new = [i for i, h in enumerate(hashes) if h not in self.seen]
        plain = [texts[i].decode() for i in new]
        for i, t, p in zip(new, plain, self.pieces.encode(plain, num_threads=1)):
            self.seen[hashes[i]] = (self.levels.encode_ordinary(" " + t), len(p), int(self.is_byte[p].sum()) if not t.isascii() else 0)
        return [self.seen[h] for h in hashes]


@lru_cache(1)
def _tokens(folder: str) -> _Tokens:
    return _Tokens(folder)


def token_measures(s: Slice, folder: str) -> dict:
    """Characters per token, share of byte pieces, relative entropy of the tokens, and main script of each row."""
    w = words(s, NON_SPACE, lower=False)
    h, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
    raw = s.data.tobytes()
    found = _tokens(folder).of(h.tolist(), [raw[a:b] for a, b in zip(w.start[first].tolist(), w.end[first].tolist())])
    size = np.fromiter((len(f[0]) for f in found), np.int64, len(found))
    flat = np.fromiter((t for f in found for t in f[0]), np.int64, int(size.sum()))
    ids = flat[spread((np.cumsum(size) - size)[which], size[which])]
    row = np.repeat(w.row, size[which])
    n = np.bincount(row, minlength=s.rows)
    kinds, count = np.unique(row << 20 | ids, return_counts=True)
    p = count / n[kinds >> 20]
    entropy = np.bincount(kinds >> 20, weights=-p * np.log2(p), minlength=s.rows) / np.log2(np.maximum(n, 2))
    pieces, in_bytes = (np.bincount(w.row, weights=np.array([f[k] for f in found], float)[which] if found else None, minlength=s.rows) for k in (1, 2))
    chars = _sums(NON_SPACE[s.data].astype(bool) & _NOT_LATER_BYTE[s.data], s.offsets)
    script = _SCRIPT[s.data]
    letters = np.flatnonzero(script >= 0)
    k = len(SCRIPTS)
    cells = np.bincount((np.searchsorted(s.offsets, letters, side="right") - 1) * k + script[letters], minlength=s.rows * k).reshape(s.rows, k)
    main = np.where(cells.any(axis=1), cells.argmax(axis=1), SCRIPTS.index("other"))
    return {"chars_per_token": chars / np.maximum(n, 1), "byte_share": in_bytes / np.maximum(pieces, 1), "token_entropy": np.minimum(entropy, 1), "script": [SCRIPTS[i] for i in main]}


def fertility_rules(folder: str, text: str = "text") -> Column:
    """Counts and token measures of each whole text, and whether they lie within the band of its script (``in_band``).

    ``folder`` holds the vocabulary files on every machine.  A null text counts as empty, and an empty text is out of any band.
    """

    def measure(s: Slice) -> dict:
        m = text_counts(s) | token_measures(s, folder)
        band = np.array([BANDS[x] for x in m["script"]]).reshape(-1, 4).T
        c = m["chars_per_token"]
        return m | {"in_band": (c >= band[0]) & (c <= band[1]) & (m["byte_share"] <= band[2]) & (m["token_entropy"] >= band[3])}

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, chars_per_token double, byte_share double, token_entropy double, script string, in_band boolean"
    return text_function(measure, fields)(F.col(text))


def keep_in_band(docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose token measures lie within the band of their script, with their columns as they were."""
    name = "_measures"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, fertility_rules(folder)).where(F.col(name).getField("in_band")).drop(name)
