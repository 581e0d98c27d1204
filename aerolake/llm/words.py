"""Vectorised word hashing over Arrow text columns.

Text reaches Python tasks as Arrow columns.  The helpers here cut a column into
slices of half a megabyte, so memory stays bounded whatever the batch size,
and find and hash every word of a slice with a handful of numpy passes.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# Byte classes of words: 0 separates, other values are runs of one kind.
_ascii = np.arange(256)
_alnum = ((_ascii >= 48) & (_ascii <= 57)) | ((_ascii >= 65) & (_ascii <= 90)) | ((_ascii >= 97) & (_ascii <= 122)) | (_ascii >= 128)
_space = (_ascii == 32) | ((_ascii >= 9) & (_ascii <= 13))
ALNUM = _alnum.astype(np.uint8)
NON_SPACE = (~_space).astype(np.uint8)
WORDS_AND_SYMBOLS = np.where(_alnum, 1, np.where(_space, 0, 2)).astype(np.uint8)

_lower = np.where((_ascii >= 65) & (_ascii <= 90), _ascii + 32, _ascii).astype(np.uint8)

# Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, and those of Chinese and Japanese.
_UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x312F), (0x3190, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))
_SEPARATES, _IN_WORD, _ALONE, _NOT_YET_KNOWN = range(4)
_kinds = np.full(1 << 21, _NOT_YET_KNOWN, np.uint8)

_P = 0x9E3779B97F4A7C15 | 1
_P_INV = pow(_P, -1, 1 << 64)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(out)


class _Tables:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = _powers(_P, 2)
    down = _powers(_P_INV, 2)

    @classmethod
    def at_least(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES * 5 // 4)
            cls.up, cls.down = _powers(_P, size), _powers(_P_INV, size)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that nearby inputs give unrelated outputs."""
    h = h ^ (h >> np.uint64(30))
    h *= _MIX_A
    h ^= h >> np.uint64(27)
    h *= _MIX_B
    h ^= h >> np.uint64(31)
    return h


class Words(NamedTuple):
    """Words of a slice: 64-bit hash, row within the slice, and byte span in the slice."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Slice(NamedTuple):
    """Consecutive rows of a text column: first row, row count, bytes, and row offsets into them."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of whole rows of at most ``max_bytes`` (one longer row stands alone).

    Null rows have no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offs, data = texts.buffers()
    offsets = np.frombuffer(offs, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(n, max(end, at + 1))
        yield Slice(at, end - at, raw[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the byte spans ``data[start:end]``; equal bytes have equal hashes wherever they stand."""
    n = len(data)
    up, down = _Tables.at_least(n + 1)
    with np.errstate(over="ignore"):
        values = data.astype(np.uint64)
        values += np.uint64(1)
        values *= up[:n]
        total = np.empty(n + 1, dtype=np.uint64)
        total[0] = 0
        np.cumsum(values, out=total[1:])
        return mix((total[end] - total[start]) * down[start])


def _kind_of(code: int) -> int:
    category = unicodedata.category(chr(code)) if code <= sys.maxunicode else "Cn"
    if category[0] in "PZ" or category in ("Cc", "Cf"):
        return _SEPARATES
    return _ALONE if any(a <= code <= b for a, b in _UNSPACED) else _IN_WORD


def _by_script(data: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Set the class of punctuation beyond ASCII to 0; returns where characters that are words of their own begin and end."""
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for k in range(1, 4):
        code = np.where(size > k, code << 6 | data[np.minimum(at + k, len(data) - 1)] & 0x3F, code)
    for new in np.unique(code[_kinds[code] == _NOT_YET_KNOWN]).tolist():
        _kinds[new] = _kind_of(new)
    found = _kinds[code]
    end = np.minimum(at + size, len(data))
    for k in range(4):
        of = at[(found == _SEPARATES) & (at + k < end)] + k
        kind[of] = 0
    return np.concatenate([at[found == _ALONE], end[found == _ALONE]])


def words(s: Slice, classes: np.ndarray = ALNUM, lower: bool = True, by_script: bool = False) -> Words:
    """Find and hash the words of a slice: runs of bytes of one non-zero class, within one row.

    With ``by_script``, each character of a script without spaces is a word, and all Unicode punctuation separates words.
    """
    n = len(s.data)
    if not n:
        e = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), e, e, e)
    kind = classes[s.data]
    alone = _by_script(s.data, kind) if by_script else []
    change = np.empty(n + 1, dtype=bool)
    change[0] = change[n] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:n])
    change[s.offsets] = True
    change[alone] = True
    cuts = np.flatnonzero(change)
    start, end = cuts[:-1], cuts[1:]
    keep = kind[start] != 0
    start, end = start[keep], end[keep]
    h = hash_spans(_lower[s.data] if lower else s.data, start, end)
    return Words(h, np.searchsorted(s.offsets, start, side="right") - 1, start, end)


def grams(h: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words of one row; returns the hashes and the index of each run's first word."""
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        g = h[:n].copy()
        for k in range(1, size):
            g *= _GRAM
            g += h[k : k + n]
        g = mix(g)
    at = np.flatnonzero(row[:n] == row[size - 1 :])
    return g[at], at
