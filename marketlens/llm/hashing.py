"""Vectorised word and shingle hashes over Arrow string columns.

Texts are hashed straight from the UTF-8 buffer of an Arrow column, without making a
Python string per word. Words are maximal runs of bytes other than space and the control
characters 0x09 to 0x0D. Hashes are 64-bit polynomials over random byte codes, with the
same seed everywhere, so that tasks agree on them. Powers modulo 2^64 cancel out for certain patterns
of many hundred bytes, so long words get a cryptographic hash.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


#: A random odd number for each byte value.
CODES = np.random.default_rng(2011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
CHUNK = 1 << 16
#: Words from so many bytes on get a cryptographic hash.
LONG_WORD = 192


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offset of each text in it; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of many texts in order: byte ranges, hashes, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def hash_words(raw: np.ndarray, at: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of texts given by ``utf8_bytes``. ``lower``: A to Z hash like a to z."""
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~SPACE[raw]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # A text may begin in the middle of a run when the text before it ends without white space.
    cuts = np.unique(at[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    first = np.searchsorted(start, at)
    return Words(start, end, _range_hashes(raw, start, end, lower), first)


def _range_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """Polynomial hash of each byte range: the last byte has power 0. Ranges are ascending and disjoint."""
    out = np.zeros(len(start), np.uint64)
    codes = CODES[LOWER] if lower else CODES
    longest = int((end - start).max(initial=0))
    size = max(CHUNK, longest)
    base, inverse = BASES[0], pow(BASES[0], -1, 2**64)
    up = _powers(base, size + longest + 1)
    down = _powers(inverse, size + longest + 1)
    i = 0
    while i < len(start):
        # Words that begin within the next chunk; the chunk reaches to the end of the last one.
        j = int(np.searchsorted(start, start[i] + size, "left"))
        low, high = start[i], end[j - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[raw[low:high]] * down[: high - low], out=sums[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * up[b]
        i = j
    out = mix(out + (end - start).astype(np.uint64))
    for i in np.flatnonzero(end - start >= LONG_WORD):
        word = raw[start[i] : end[i]]
        out[i] = int.from_bytes(hashlib.blake2b((LOWER[word] if lower else word).tobytes(), digest_size=8).digest(), "little")
    return out


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        _POWERS[base] = np.cumprod(powers)
    return _POWERS[base]


def window_hashes(words: Words, width: int, lane: int = 0) -> np.ndarray:
    """Hash of the ``width`` words from each word on; only meaningful where the text has that many left.

    Two lanes together make a 128-bit hash.
    """
    h, base = words.hashes, np.uint64(BASES[lane])
    out = np.zeros(len(h), np.uint64)
    for k in range(width):
        out *= base
        out[: len(h) - k] += h[k:]
    return mix(out)


def window_starts(words: Words, width: int) -> np.ndarray:
    """True at each word from which its text has ``width`` words left."""
    last = np.repeat(words.first[1:], words.counts())
    return np.arange(len(words.start)) + width <= last


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, end to end, with each text's offset.

    A text with fewer words than ``width`` has its whole word sequence as its one shingle;
    a text without words has none.
    """
    n = words.counts()
    text = np.repeat(np.arange(len(n)), n)
    full = window_starts(words, width)
    hashes, owner = window_hashes(words, width)[full], text[full]
    short = np.flatnonzero((n > 0) & (n < width))
    if len(short):
        base = np.uint64(BASES[0])
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = n[short] > k
            whole[has] = whole[has] * base + words.hashes[words.first[short[has]] + k]
        hashes = np.concatenate([hashes, mix(whole + n[short].astype(np.uint64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[keep], owner[keep]
    return hashes, np.searchsorted(owner, np.arange(len(n) + 1))
