"""Exact deduplication against an index of earlier documents.

The digests of earlier documents are kept in shards. Each shard is a minimal perfect hash
over its distinct digests: every digest has a slot of its own, and the slots are as many as
the digests. A slot holds the full digest and the id of the document that stays, so a lookup
is one comparison of 32 bytes. New digests that no slot holds are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.hashing import mix
from marketlens.llm.tables import BLANKS, keep_rows, read, row_key
from marketlens.session import stored

SHARD_DIGESTS = 4096
INDEX_SCHEMA = "shard long, level_sizes array<long>, bits binary, digests binary, winners binary"
#: Slots of a level for each digest that is left.
SPARSENESS = 2


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``row_key`` and the SHA-256 ``digest`` of each text after runs of white space became one space; null is empty."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, " ")
    return docs.select(F.col(id_col).cast("long").alias("id"), row_key(id_col, text_col).alias("row_key"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level puts digests, given as rows of four 64-bit words; each level looks at another word first."""
    seed = np.uint64(level * 0x9E37 + 1)
    h = mix(words[:, level % 4] + seed) ^ words[:, (level + 1) % 4] * np.uint64(0x9E3779B97F4A7C15)
    return (mix(h) % np.uint64(size)).astype(np.int64)


def _words(digests: np.ndarray) -> np.ndarray:
    return digests.view(np.uint64).reshape(-1, 4)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, occupied places and the slot of each digest, for distinct rows of 32 bytes.

    On each level the digests that are alone in their place stay there; the others go to the
    next level. The slot is the number of occupied places before a digest's own.
    """
    words, left = _words(digests), np.arange(len(digests))
    sizes, levels, place, before = [], [], np.zeros(len(digests), np.int64), 0
    while len(left):
        size = SPARSENESS * len(left) + 1
        at = _positions(words[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        place[left[placed]] = before + at[placed]
        sizes.append(size)
        levels.append(alone)
        before += size
        left = left[~placed]
    used = np.concatenate(levels) if levels else np.zeros(0, bool)
    return sizes, used, (np.cumsum(used) - 1)[place] if len(digests) else place


def find_slots(digests: np.ndarray, sizes: list[int], used: np.ndarray) -> np.ndarray:
    """The slot to compare each digest with; -1 where no level has one."""
    words, slot = _words(digests), np.full(len(digests), -1, np.int64)
    rank, left, before = np.cumsum(used) - 1, np.arange(len(digests)), 0
    for level, size in enumerate(sizes):
        at = before + _positions(words[left], level, size)
        hit = used[at]
        slot[left[hit]] = rank[at[hit]]
        left, before = left[~hit], before + size
    return slot


def _digest_rows(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32).copy()


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    digests = _digest_rows(table["digest"])
    winners = table["winner"].to_numpy()
    sizes, used, slot = perfect_hash(digests)
    slots, ids = np.empty_like(digests), np.empty_like(winners)
    slots[slot], ids[slot] = digests, winners
    return pa.table({"shard": [key[0].as_py()], "level_sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": [np.packbits(used).tobytes()], "digests": [slots.tobytes()], "winners": [ids.tobytes()]})


def _look_up(key: tuple, asked: pa.Table, index: pa.Table) -> pa.Table:
    winner = np.zeros(len(asked), np.int64)
    member = np.zeros(len(asked), bool)
    if len(index) and len(asked):
        row = index.to_pylist()[0]
        slots = np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
        used = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["level_sizes"])).astype(bool)
        digests = _digest_rows(asked["digest"])
        slot = find_slots(digests, row["level_sizes"], used)
        member = (slot >= 0) & (slots[slot] == digests).all(axis=1)
        winner[member] = np.frombuffer(row["winners"], np.int64)[slot[member]]
    return pa.table({"digest": asked["digest"].cast(pa.binary()), "known": pa.array(winner, mask=~member), "winner": asked["winner"], "n": asked["n"]})


def _with_shard(df: DataFrame, shards: int) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def build_index(digests: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of the distinct digests; the smallest id of a digest wins."""
    distinct = digests.where("id is not null").groupBy("digest").agg(F.min("id").alias("winner"))
    return _with_shard(distinct, shards).groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA)


def group_new(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``digest, keep_id, n`` for the distinct digests of new documents.

    A digest that the index holds keeps the earlier document; any other keeps its smallest new id.
    """
    distinct = digests.groupBy("digest").agg(F.min("id").alias("winner"), F.count("*").alias("n"))
    answers = (
        _with_shard(distinct, shards).groupBy("shard").cogroup(index.groupBy("shard"))
        .applyInArrow(_look_up, "digest binary, known long, winner long, n long")
    )
    return answers.select("digest", F.coalesce("known", "winner").alias("keep_id"), "n")


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of each group of equal texts: ``id, row_key, digest, keep_id, group_size``,
    a row per document.

    The lower half of the id range counts as earlier documents and is indexed; then all digests are
    looked up. Rows are joined to their group by digest with an ordinary join, whose large
    partitions Spark splits, so a text that a third of all rows share does not land in one task.

    Null texts are empty texts and equal to each other. A null id loses to any other id; if all
    ids of a group are null, ``keep_id`` is null. Rows that repeat id and text get the same answer.
    An empty table gives no rows. Other columns are ignored.
    """
    digests = stored(text_digests(docs, id_col, text_col), "digests")
    low, high, rows = digests.agg(F.min("id"), F.max("id"), F.count("*")).first()
    middle = low + (high - low) // 2 if low is not None else 0
    shards = rows // SHARD_DIGESTS + 1
    index = stored(build_index(digests.where(F.col("id") <= middle), shards), "digest-index")
    # Every digest is looked up, those of earlier documents too: only the index knows which of them stays.
    groups = group_new(digests.withColumn("id", F.when(F.col("id") > middle, F.col("id"))), index, shards).withColumnRenamed("n", "group_size")
    return digests.join(groups, "digest").select("id", "row_key", "digest", "keep_id", "group_size")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    found = deduplicate(read(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    found = deduplicate(docs)
    winners = found.where(F.col("id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.min("row_key").alias("row_key"))
    return keep_rows(docs, winners.select("row_key"))
