"""The sorted suffixes of many short strings, built column by column from their ends.

In each round every string that is long enough puts one more symbol before its current suffix. The
new suffixes find their places in the sorted list by rank, so the list, the collection's
Burrows-Wheeler transform and the common-prefix lengths are only ever read and rewritten in sequence;
suffixes are never compared symbol by symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Stands for "no symbol before"; never a byte of UTF-8 text.
NONE = 0xFF


@dataclass
class SuffixList:
    """All suffixes in order, after one empty suffix per string.

    bwt: the symbol before each suffix. common: symbols shared with the suffix before. tail: place of the suffix
    without its first symbol. whole: place of each full string.
    """

    bwt: np.ndarray
    common: np.ndarray
    tail: np.ndarray
    whole: np.ndarray


def sort_suffixes(columns: np.ndarray, lengths: np.ndarray) -> SuffixList:
    """Sort the suffixes of strings given as rows of bytes that end in the last column; up to 254 bytes each."""
    m = len(columns)
    bwt, common = np.full(m, NONE, np.uint8), np.zeros(m, np.uint8)
    tail = np.full(m, -1, np.int32)
    place = np.arange(m, dtype=np.int32)
    #: Where the suffixes that begin with each symbol start in the list.
    start = np.full(257, m)
    for done in range(int(lengths.max(initial=0))):
        who = np.flatnonzero(lengths > done)
        symbol = columns[who, columns.shape[1] - 1 - done].astype(np.int64)
        # Order of the new suffixes among themselves: first symbol, then place of the rest.
        order = np.argsort(symbol * len(bwt) + place[who])
        who, symbol = who[order], symbol[order]
        rest = place[who]
        bwt[rest] = symbol
        # Among suffixes with the same first symbol, the tails are ascending.
        cuts = np.flatnonzero(np.diff(symbol, prepend=-1))
        at = np.empty(len(who), np.int64)
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(who)], strict=True):
            low, high = start[symbol[a]], start[symbol[a] + 1]
            at[a:b] = low + np.searchsorted(tail[low:high], rest[a:b])
        new = at + np.arange(len(who))
        size = len(bwt) + len(who)
        old = np.ones(size, bool)
        old[new] = False
        merged = np.empty(size, np.int32)
        merged[old], merged[new] = tail, rest
        start = start + np.concatenate([[0], np.cumsum(np.bincount(symbol, minlength=256))])
        longer = np.empty(size, np.uint8)
        longer[old] = common
        _update_common(longer, common, merged, new, start)
        common = longer
        before = np.empty(size, np.uint8)
        before[old], before[new] = bwt, NONE
        bwt = before
        # Places shift by the suffixes put in before them.
        moved = np.flatnonzero(old).astype(np.int32)
        merged[m:] = moved[merged[m:]]
        tail = merged
        place = moved[place]
        place[who] = new
    return SuffixList(bwt, common, tail, place)


def _update_common(longer: np.ndarray, common: np.ndarray, tail: np.ndarray, new: np.ndarray, start: np.ndarray) -> None:
    """Common prefixes of the new suffixes and of those right after them.

    Two neighbours with the same first symbol share one symbol more than their tails, and
    tails share the least of the common prefixes between them.
    """
    touched = np.concatenate([new, new[new + 1 < len(tail)] + 1])
    first = np.zeros(len(tail) + 1, bool)
    first[start] = True
    longer[touched[first[touched]]] = 0
    touched = touched[~first[touched]]
    low, high = tail[touched - 1] + 1, tail[touched] + 1
    # From the highest range down, so that the gaps between ranges are not scanned.
    order = np.argsort(-low)
    ranges = np.stack([low[order], high[order]], 1).ravel()
    if len(ranges):
        longer[touched[order]] = np.minimum.reduceat(np.append(common, np.uint8(0)), ranges)[::2] + 1
