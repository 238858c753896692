"""Removal of byte strings that an earlier document already has.

Every 50-byte window of a text is assigned to the 16 bytes in it that have the smallest hash. Equal windows
have equal anchors, and neighbouring windows mostly share theirs, so texts fall into short
pieces by anchor. Pieces whose anchor is nowhere else are left out. The others meet by anchor. Of these, only the parts
whose windows have a hash that occurs again are compared: their sorted suffixes, with the common prefixes, show which
windows are equal and which document has each first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blocks import LAST_ID, SLICE_KEYS, block_bytes, block_ids, cut_slices, in_order, is_repeated, repeated_keys, small_keys, spread, text_blocks
from marketlens.llm.hashing import BASES, CODES, mix
from marketlens.llm.suffix_order import sort_suffixes
from marketlens.llm.tables import read

WIDTH = 50
ANCHOR = 16
#: A piece has at most so many windows.
MOST_WINDOWS = WIDTH - ANCHOR + 1
#: Bytes of text for each slice in which pieces meet.
SLICE_TEXT = 4 << 20
CHUNK = 1 << 16
PIECE = [("id", "<i8"), ("anchor", "<u4"), ("at", "<u4"), ("size", "<u4")]
RUN = [("at", "<u4"), ("windows", "<u4")]
MESSAGE_SCHEMA = "slice int, block int, pieces binary, bytes binary, removed binary"
REMOVED_SCHEMA = "block int, removed binary"


def _hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each place on, put together from spans of 1, 2, 4 and so on."""
    h, span, done = CODES[raw], 1, 0
    out = np.zeros(len(raw) - width + 1, np.uint64)
    while True:
        power = np.uint64(pow(BASES[0], span, 2**64))
        if width & span:
            out = out * power + h[done : done + len(out)]
            done += span
        if done == width:
            return mix(out)
        h, span = h[:-span] * power + h[span:], span * 2


def _least_anchors(raw: np.ndarray) -> np.ndarray:
    """For every window of ``raw``, the smallest hash of the 16-byte strings in it."""
    h, span = _hashes(raw, ANCHOR), 1
    while span * 2 <= MOST_WINDOWS:
        h, span = np.minimum(h[:-span], h[span:]), span * 2
    rest = MOST_WINDOWS - span
    return np.minimum(h[: len(h) - rest], h[rest:])


def cut_pieces(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of every piece of the texts that begin at ``at``."""
    n = len(raw) - WIDTH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    anchor = np.concatenate([_least_anchors(raw[i : i + CHUNK + WIDTH - 1]) for i in range(0, n, CHUNK)])
    # No window crosses from one text to the next.
    ends = at[1:-1]
    inside = ~spread(np.maximum(ends - WIDTH + 1, 0), np.minimum(ends, WIDTH - 1), len(raw))[:n]
    new = np.ones(n, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    new &= inside
    start = np.flatnonzero(new)
    stop = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    parts = -(-(stop - start) // MOST_WINDOWS)
    if (parts > 1).any():
        which = np.repeat(np.arange(len(start)), parts)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
        start, stop = start[which] + nth * MOST_WINDOWS, stop[which]
        stop = np.minimum(stop, start + MOST_WINDOWS)
    return anchor[start], start, stop - start


def repeated_parts(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each string, its first window with a hash that occurs again in ``strings``, and the end of its last one; both 0 if it has none."""
    lengths = np.array([len(s) for s in strings])
    start = np.cumsum(lengths) - lengths
    windows = lengths - WIDTH + 1
    owner = np.repeat(np.arange(len(strings)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    hashes = _hashes(np.frombuffer(b"".join(strings), np.uint8), WIDTH)[start[owner] + nth]
    ranked = np.sort(hashes)
    twice = np.append(np.unique(ranked[1:][ranked[1:] == ranked[:-1]]), np.uint64(2**64 - 1))
    again = np.flatnonzero(twice[np.searchsorted(twice[:-1], hashes)] == hashes)
    first, end = np.zeros(len(strings), np.int64), np.zeros(len(strings), np.int64)
    # Of several values for one place, the one assigned last stays.
    first[owner[again[::-1]]] = nth[again[::-1]]
    end[owner[again]] = nth[again] + WIDTH
    return first, end


def first_holders(strings: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each window of each string, the smallest id among all strings with an equal window; rows are as long as the longest needs."""
    lengths = np.array([len(s) for s in strings])
    longest = int(lengths.max())
    columns = np.zeros((len(strings), longest), np.uint8)
    columns[np.arange(longest) >= longest - lengths[:, None]] = np.frombuffer(b"".join(strings), np.uint8)
    suffixes = sort_suffixes(columns, lengths)
    group = np.cumsum(suffixes.common < WIDTH)
    least = np.full(group[-1] + 1, LAST_ID)
    groups = np.zeros((len(strings), longest - WIDTH + 1), np.int64)
    place, windows = suffixes.whole, lengths - WIDTH + 1
    for k in range(groups.shape[1]):
        has = windows > k
        groups[has, k] = group[place[has]]
        np.minimum.at(least, groups[has, k], ids[has])
        place = suffixes.tail[place]
    return least[groups]


def _judge_slice(table: pa.Table) -> pa.Table:
    """Tell each block the runs of windows that a document with a smaller id has."""
    blocks, removed = [], []
    strings: dict[bytes, int] = {}
    sent, owner, which = [], [], []
    for row in table.to_pylist():
        if row["removed"] is not None:
            blocks.append(row["block"])
            removed.append(row["removed"])
            continue
        pieces = np.frombuffer(row["pieces"], PIECE)
        ends = np.cumsum(pieces["size"], dtype=np.int64).tolist()
        which += [strings.setdefault(row["bytes"][a:b], len(strings)) for a, b in zip([0, *ends], ends, strict=False)]
        sent.append(pieces)
        owner += [row["block"]] * len(pieces)
    if sent:
        pieces, owner, which = np.concatenate(sent), np.array(owner), np.array(which)
        ids, anchors = np.full(len(strings), LAST_ID), np.zeros(len(strings), np.int64)
        np.minimum.at(ids, which, pieces["id"])
        anchors[which] = pieces["anchor"]
        # A string that is alone with its anchor shares no window with another string.
        _, group, members = np.unique(anchors, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(members[group] > 1)
        least = np.repeat(ids[:, None], MOST_WINDOWS, axis=1)
        if len(shared):
            texts = list(strings)
            first, end = repeated_parts([texts[i] for i in shared])
            parts: dict[bytes, int] = {}
            some = np.flatnonzero(end)
            part = np.array([parts.setdefault(texts[i][a:b], len(parts)) for i, a, b in zip(shared[some].tolist(), first[some].tolist(), end[some].tolist(), strict=True)], np.int64)
            if len(some):
                holder = np.full(len(parts), LAST_ID)
                np.minimum.at(holder, part, ids[shared[some]])
                found = first_holders(list(parts), holder)
                row, nth = np.nonzero(np.arange(found.shape[1]) <= (end - first)[some, None] - WIDTH)
                least[shared[some[row]], first[some[row]] + nth] = found[part[row], nth]
        windows = np.array([len(s) for s in strings]) - WIDTH + 1
        least[np.arange(MOST_WINDOWS) >= windows[:, None]] = LAST_ID
        for part in range(0, len(pieces), 1 << 16):
            some = slice(part, part + (1 << 16))
            later = np.pad(least[which[some]] < pieces["id"][some, None], ((0, 0), (1, 1))).astype(np.int8)
            edges = np.diff(later, axis=1)
            piece, start = np.nonzero(edges == 1)
            runs = np.zeros(len(piece), RUN)
            runs["at"], runs["windows"] = pieces["at"][some][piece] + start, np.nonzero(edges == -1)[1] - start
            home = owner[some][piece]
            order = np.argsort(home, kind="stable")
            home, runs = home[order], runs[order]
            cuts = np.flatnonzero(np.diff(home)) + 1
            if len(home):
                blocks += home[np.concatenate([[0], cuts])].tolist()
                removed += [r.tobytes() for r in np.split(runs, cuts)]
    return pa.table({"block": pa.array(blocks, pa.int32()), "removed": pa.array(removed, pa.binary())})


def remove_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept binary`` for every row.

    A byte goes if a 50-byte string over it also starts in a document with a smaller id; ``kept`` is the rest,
    which can begin or end within a character. Null and empty texts have no bytes. A
    null id counts as larger than all others. Rows with the same id are one document: they never
    remove bytes from each other. An empty table gives no rows; other columns are ignored.
    """
    blocks, size = text_blocks(docs, id_col, text_col)
    key_slices, piece_slices = size // ANCHOR // SLICE_KEYS + 1, size // SLICE_TEXT + 1

    def send_pieces(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, block = in_order(table), key[0].as_py()
        raw, at = block_bytes(table)
        anchor, start, windows = cut_pieces(raw, at)
        some = np.flatnonzero(is_repeated(anchor, answers, key_slices))
        ids = block_ids(table)[np.searchsorted(at, start[some], "right") - 1] if len(some) else np.zeros(0, np.int64)
        order = np.argsort(ids, kind="stable")
        some, ids = some[order], ids[order]
        data, first = raw.tobytes(), {}
        ends = start + windows + WIDTH - 1
        strings = [data[a:b] for a, b in zip(start[some].tolist(), ends[some].tolist(), strict=True)]
        holder = np.array([first.setdefault(s, i) for s, i in zip(strings, ids.tolist(), strict=True)], np.int64)
        # Within the block, a piece that a smaller id has goes whole.
        here = np.zeros(int((holder < ids).sum()), RUN)
        here["at"], here["windows"] = start[some][holder < ids], windows[some][holder < ids]
        sent = np.flatnonzero(holder == ids)
        keys = small_keys(anchor[some[sent]], piece_slices)
        order = np.argsort(keys, kind="stable")
        sent = sent[order]
        pieces = np.zeros(len(sent), PIECE)
        pieces["id"], pieces["anchor"] = ids[sent], anchor[some[sent]] & np.uint64(0xFFFFFFFF)
        pieces["at"], pieces["size"] = start[some[sent]], windows[some[sent]] + WIDTH - 1
        parts = cut_slices(keys[order])
        n = len(parts)
        return pa.table({
            "slice": pa.array([s for s, _ in parts] + [block % piece_slices], pa.int32()), "block": pa.array([block] * (n + 1), pa.int32()),
            "pieces": pa.array([pieces[r].tobytes() for _, r in parts] + [None], pa.binary()),
            "bytes": pa.array([b"".join([strings[i] for i in sent[r]]) for _, r in parts] + [None], pa.binary()),
            "removed": pa.array([None] * n + [here.tobytes()], pa.binary()),
        })

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        raw, at = block_bytes(table)
        runs = np.frombuffer(b"".join(answers["removed"].to_pylist()), RUN)
        gone = _cover(runs, len(raw))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[at[:-1][at[:-1] < len(raw)]] = gone[at[:-1][at[:-1] < len(raw)]]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[at] for x in (gone, begins))
        kept = [raw[a:b][~gone[a:b]].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        return pa.table({
            "id": table["id"], "n_bytes": pa.array(np.diff(at), pa.int64()), "n_removed": pa.array(np.diff(removed), pa.int64()),
            "n_spans": pa.array(np.diff(spans), pa.int64()), "kept": pa.array(kept, pa.binary()),
        })

    texts = blocks.groupBy("block")
    repeated = repeated_keys(blocks, lambda table: cut_pieces(*block_bytes(table))[0], key_slices)
    pieces = texts.cogroup(repeated.groupBy("block")).applyInArrow(send_pieces, MESSAGE_SCHEMA)
    removed = pieces.groupBy("slice").applyInArrow(_judge_slice, REMOVED_SCHEMA)
    return texts.cogroup(removed.groupBy("block")).applyInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _cover(runs: np.ndarray, size: int) -> np.ndarray:
    start = runs["at"].astype(np.int64)
    return spread(start, runs["windows"].astype(np.int64) + WIDTH - 1, size)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document an earlier one has, and a digest of the rest."""
    cleaned = remove_repeated_substrings(read(spark, data_dir, "documents"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
