"""Documents linked by the Jaccard similarity of their word shingles.

A document can only have a partner if nearly all its shingles occur elsewhere; estimates that are never too low
leave most documents out. The sets of the rest are joined by size. Rare shingles first, two similar sets share

* two shingles at the front, so small sets meet at every pair of their front shingles;
* one shingle near the front, so large sets meet at the inverted list of each.

Pairs are more selective, but their number grows with the square of the front; the size from which lists are used is the one with
the lowest estimated cost. All sets that meet somewhere are compared exactly, in groups of bounded size, and
a group only reports links that connect sets which it has not connected already.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.blocks import SLICE_KEYS, block_bytes, in_order, is_repeated, repeated_keys, text_blocks
from marketlens.llm.components import connected_components
from marketlens.llm.hashing import hash_words, mix, shingle_sets
from marketlens.llm.tables import keep_rows, read
from marketlens.session import stored

SHINGLE = 5
#: Least similarity in percent.
PERCENT = 75
BYTES_PER_WORD = 6
#: Sets up to this size send all shingles to be counted, larger ones every second by hash.
SEND_ALL = 128
#: Shingles are ordered by the frequencies of so many hash buckets.
BUCKETS = 1 << 18
#: Shingles of all sets that one comparison holds at most, for each of its two parts.
GROUP_SHINGLES = 1 << 20
#: Cost of comparing a set with one member of an inverted list, in shuffled rows.
COMPARE_COST = 0.01


def least_overlap(n: np.ndarray | int, percent: int = PERCENT):
    """How many of its ``n`` shingles a set shares with every similar set, at least."""
    return -(-n * percent // 100)


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(hash_words(*block_bytes(table), lower=True), SHINGLE)


def _counted(hashes: np.ndarray, sizes: np.ndarray, limit: int) -> np.ndarray:
    return (np.repeat(sizes, sizes) <= limit) | (hashes & np.uint64(1) == 0)


def candidate_sets(docs: DataFrame, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``id, row_key, n, set_key, shingles`` for every row.

    ``set_key`` is null for sets without a possible partner. Of equal sets in a block, one has its ``shingles``.
    """
    blocks, size = text_blocks(docs, id_col, text_col)
    slices = size // BYTES_PER_WORD // SLICE_KEYS + 1

    def sent(table: pa.Table) -> np.ndarray:
        hashes, at = _sets(table)
        return hashes[_counted(hashes, np.diff(at), SEND_ALL)]

    def choose(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        hashes, at = _sets(table)
        sizes = np.diff(at)
        # Partners of sets up to this size have sent all their shingles.
        tested = _counted(hashes, sizes, SEND_ALL * percent // 100)
        alone = np.zeros(len(hashes), bool)
        alone[tested] = ~is_repeated(hashes[tested], answers, slices)
        total = np.concatenate([[0], np.cumsum(alone)])
        possible = (total[at[1:]] - total[at[:-1]] <= sizes - least_overlap(sizes, percent)) & (sizes > 0)
        possible &= ~table["id"].is_null().to_numpy()
        keys, sets, seen = [None] * len(table), [None] * len(table), set()
        for i in np.flatnonzero(possible).tolist():
            one = hashes[at[i] : at[i + 1]]
            keys[i] = hashlib.md5(one.tobytes()).digest()
            if keys[i] not in seen:
                seen.add(keys[i])
                sets[i] = one.view(np.int64)
        return pa.table({"id": table["id"], "row_key": table["row_key"], "n": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    answers = repeated_keys(blocks, sent, slices)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(choose, "id long, row_key long, n long, set_key binary, shingles array<long>")


def choose_boundary(sizes: dict[int, int], list_length: float, percent: int = PERCENT) -> int:
    """The largest set size for which pairs of front shingles cost less than inverted lists, over all sets."""
    best, boundary, pairs = 0.0, 2, 0.0
    for n in range(3, max(sizes, default=2) + 1):
        front = n - least_overlap(n, percent)
        gain = (front + 1) * (1 + COMPARE_COST * list_length) - (front + 2) * (front + 1) / 2
        pairs += gain * sizes.get(n, 0)
        if pairs > best:
            best, boundary = pairs, n
        if gain < 0 and n > 4 * boundary + 64:
            break
    return boundary


def meeting_keys(shingles: np.ndarray, frequency: np.ndarray, boundary: int, percent: int = PERCENT) -> np.ndarray:
    """Keys at which a set meets all similar sets: pairs of front shingles for small sets, single ones for lists."""
    n = len(shingles)
    often = frequency[(shingles & np.uint64(BUCKETS - 1)).astype(np.int64)]
    front = n - least_overlap(n, percent)
    order = np.lexsort((shingles, often))[: front + 2]
    first = shingles[order][often[order] > 1]
    keys = []
    if n <= boundary:
        a, b = np.triu_indices(len(first), 1)
        keys.append(mix(first[a] * np.uint64(0x9E3779B97F4A7C15) + first[b]))
    if n * 100 >= boundary * percent:
        single = shingles[order[: front + 1]]
        keys.append(single[often[order[: front + 1]] > 1])
    return np.concatenate(keys)


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between similar sets that connect all of them which similarity connects, and no others.

    Overlaps are counted with inverted lists for rare shingles and as a matrix product for frequent ones.
    """
    sizes = np.array([len(s) for s in sets])
    g = len(sets)
    known, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(g), sizes)
    frequent = count > max(16, g // 12)
    column = np.cumsum(frequent) - 1
    dense = np.zeros((g, int(frequent.sum())), np.float32)
    here = frequent[which]
    dense[owner[here], column[which[here]]] = 1
    rare = ~here & (count[which] > 1)
    token, holder = which[rare], owner[rare]
    order = np.argsort(token, kind="stable")
    lists, ends = holder[order], np.searchsorted(token[order], np.arange(len(known) + 1))
    mine = np.searchsorted(holder, np.arange(g + 1))
    label, links = np.arange(g), []
    for low in range(0, g, 256):
        overlaps = dense[low : low + 256] @ dense.T
        for i in range(low, min(g, low + 256)):
            tokens = token[mine[i] : mine[i + 1]]
            n = ends[tokens + 1] - ends[tokens]
            entries = lists[np.repeat(ends[tokens] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            overlap = overlaps[i - low, :i] + np.bincount(entries, minlength=g)[:i]
            near = np.flatnonzero(100 * overlap >= percent * (sizes[i] + sizes[:i] - overlap))
            groups, first = np.unique(label[near], return_index=True)
            for other, j in zip(groups.tolist(), near[first].tolist(), strict=True):
                if label[i] != other:
                    links.append((i, j))
                    label[label == label[i]] = other
    return links


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Compare the sets of each group in a bucket."""
    column = table["shingles"].combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    at, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
    ids, group = table["set_id"].to_numpy(), table["meeting"].to_numpy()
    order = np.lexsort((ids, group))
    found = []
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(part) > 1:
            found += [(ids[part[a]], ids[part[b]]) for a, b in link_sets([values[at[i] : at[i + 1]] for i in part])]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def similar_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links ``a, b`` that connect the similar sets of ``set_id, n, shingles``."""
    spark = sets.sparkSession
    bucket = F.col("shingle").bitwiseAND(BUCKETS - 1)
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy(bucket.alias("bucket")).count().toPandas()
    frequency = np.zeros(BUCKETS, np.int64)
    frequency[counts["bucket"]] = counts["count"]
    sizes = {r["n"]: r["count"] for r in sets.groupBy("n").count().collect()}
    boundary = choose_boundary(sizes, float((frequency**2).sum() / max(1, frequency.sum())), percent)
    shared = spark.sparkContext.broadcast(frequency.astype(np.uint32))

    def meet(batches):
        for batch in batches:
            at, values = batch["shingles"].offsets.to_numpy(), batch["shingles"].values.to_numpy().view(np.uint64)
            keys = [meeting_keys(values[a:b], shared.value, boundary, percent) for a, b in zip(at[:-1], at[1:], strict=True)]
            n = [len(k) for k in keys]
            for part in range(0, len(keys), 64):
                some = slice(part, part + 64)
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(np.concatenate(keys[some]).view(np.int64)), "set_id": pa.array(np.repeat(batch["set_id"].to_numpy()[some], n[some])),
                    "n": pa.array(np.repeat(batch["n"].to_numpy()[some], n[some])),
                })

    keys = stored(sets.select("set_id", "n", "shingles").mapInArrow(meet, "key long, set_id long, n long"), "meeting-keys")
    # Sets that share a key meet at the key's smallest set, so sets that share many keys meet once or a few times.
    hosts = keys.groupBy("key").agg(F.min("set_id").alias("host"), F.max("set_id").alias("last")).where("host < last").select("key", "host")
    guests = stored(keys.join(hosts, "key").select("host", "set_id", "n").distinct(), "meetings")
    # A large meeting is cut into parts, and every two parts are compared.
    parts = guests.groupBy("host").agg((F.sum("n") / GROUP_SHINGLES).cast("int").alias("last_part"))
    part = F.pmod(F.xxhash64("set_id"), F.col("last_part") + 1)
    placed = guests.join(parts, "host").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), "last_part")))
    meeting = F.xxhash64("host", F.least("part", "other"), F.greatest("part", "other"))
    placed = placed.select(meeting.alias("meeting"), "set_id", "n")
    buckets = (placed.agg(F.sum("n")).first()[0] or 0) // GROUP_SHINGLES + 1
    placed = placed.withColumn("bucket", F.pmod("meeting", F.lit(buckets)))
    return placed.join(sets.select("set_id", "shingles"), "set_id").groupBy("bucket").applyInArrow(_compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, row_key`` for every row; the component is the smallest id that links lead to.

    Upper and lower case of A to Z are the same. A text of fewer than five words is one shingle. Null and empty texts
    have none and link with nothing, each its own component. A row without an id links with nothing and
    has no component. Rows that repeat an id share their links. An empty table gives no rows; other columns are ignored.
    """
    found = stored(candidate_sets(docs, percent, id_col, text_col), "shingle-sets")
    named = found.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("set_id"))
    named = stored(named, "set-ids")
    sets = found.where("shingles is not null").select("set_key", "id", "n", "shingles").groupBy("set_key").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    sets = stored(sets.join(named, "set_key").select("set_id", "n", "shingles"), "distinct-sets")
    groups = connected_components(similar_sets(sets, percent))
    labels = named.join(groups, named["set_id"] == groups["node"], "left").select("set_key", F.coalesce("component", "set_id").alias("component"))
    return found.select("id", "row_key", "n", "set_key").join(labels, "set_key", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"), "row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicate_groups(read(spark, data_dir, "documents")).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; rows without an id stay."""
    found = near_duplicate_groups(docs)
    return keep_rows(docs, found.where(F.col("id").eqNullSafe(F.col("component_id"))).select("row_key").distinct())
