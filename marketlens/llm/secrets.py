"""Secrets in texts: known shapes, and values that would be hard to guess.

Known shapes are found by patterns. Beyond them, values that stand where credentials stand are judged by the
number of guesses an attacker needs: the cheapest way to put the value together from the corpus's common
words, dates, repeats, keyboard walks and single characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import read

#: Kinds of known shapes with pattern, the group whose length counts, and the least length. Only A to Z match in either case.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: The whole run counts, and a run is too short or not whatever its start: the same matches, without visiting short runs.
FAST_HEX = re.compile(r"[0-9a-f]{24,}")
GUESS = "guess"
KINDS = [*SHAPES, GUESS]

#: A value after a credential's name: up to its closing quote or, without one, to white space. Or the value between user name and
#: host of an address, which ends at the last @ before the host; a port isn't one.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key|auth(?:orization)?)["']?[\x20\t]*[:=][\x20\t]*"""
    r"""(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|["']?+(\S{8,}))"""
    r"""|://[^\s:/@]{1,64}:(?!\d{1,5}[/?\#])((?:(?!://)\S){8,}?)@(?=[^\s@/]*(?:[\s/]|$))""",
    re.I | re.A,
)
LEAST_LENGTH = 8
#: Marks that may follow an unquoted value without belonging to it.
CLOSING = ".,;:)]}>\"'"
#: Bits of guessing from which a value counts as a secret: about 10^12 guesses.
SECRET_BITS = 40.0

#: What attackers try first, most common first; the commonest words of the corpus follow.
PASSWORDS = (
    "password pass admin welcome login qwerty letmein monkey dragon master hello freedom whatever shadow sunshine princess football baseball secret "
    "summer winter spring autumn love test guest root user default changeme example sample dummy token value key string none null true false your here"
).split()
#: So many words of the corpus are taken to be known to attackers; every task holds them.
KNOWN_WORDS = 20_000
LONGEST_WORD = 24
RANKED_PARTS = 16
#: White space and marks part words, and so does what follows a colon or an equals sign: a secret that is repeated doesn't become a word.
BETWEEN_WORDS = r"""[:=]["'\s]*\S*|[^\p{L}\p{M}:=]+"""
#: Rows of a keyboard; walks go along them in either direction.
ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:(?:19|20)\d\d[-./]?(?:0[1-9]|1[0-2])[-./]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:(?:19|20)\d\d|\d\d)|(?:19|20)\d\d)", re.A)
DATE_BITS = math.log2(365 * 130)
#: Cost of beginning another part, as the attacker doesn't know how a value is divided.
PART_BITS = 1.0
#: First key and direction of a keyboard walk.
WALK_BITS = math.log2(47 * 2)

_PLAIN = str.maketrans("430157$@!", "aeoistsai")
_STEPS = {pair for row in ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:], strict=False)}


def common_words(docs: DataFrame, text_col: str = "text", most: int = KNOWN_WORDS) -> list[str]:
    """The ``most`` words that most documents hold, commonest first, in lower case; ties in order of the words.

    Words are ranked within a few parts first, so that the driver gets the best of each part and not of every task.
    """
    words = F.explode(F.array_distinct(F.split(F.lower(F.col(text_col)), BETWEEN_WORDS))).alias("word")
    counts = docs.select(words).where(F.length("word").between(3, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))
    order = F.col("n").desc(), F.col("word")
    part = Window.partitionBy(F.pmod(F.xxhash64("word"), F.lit(RANKED_PARTS))).orderBy(*order)
    best = counts.withColumn("place", F.row_number().over(part)).where(F.col("place") <= most)
    return [r["word"] for r in best.orderBy(*order).limit(most).collect()]


def rank_words(corpus_words: list[str]) -> dict[str, int]:
    """At which guess an attacker tries each word, from 1."""
    return {word: i for i, word in enumerate(dict.fromkeys([*PASSWORDS, *corpus_words]), 1)}


def _char_bits(c: str) -> float:
    return math.log2(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 100)


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """Bits of the cheapest division of ``value`` into words, dates, repeats, keyboard walks and single characters.

    ``best[i]`` is the cheapest division of the first i characters. Repeats and walks may end early for
    a word that begins in them, so ends up to a word's length before their longest extent are tried.
    """
    n, low = len(value), value.lower()
    plain = low.translate(_PLAIN)
    best = [0.0] + [math.inf] * n
    repeat = walk = 0
    for i in range(n):
        best[i + 1] = min(best[i + 1], best[i] + _char_bits(value[i]))
        here = best[i] + PART_BITS
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            for text, extra in ((low[i:j], 0.0), (plain[i:j], 1.0)):
                if rank := ranks.get(text):
                    best[j] = min(best[j], here + math.log2(rank + 1) + extra + (value[i:j] != low[i:j]))
        if value[i].isdigit():
            for j in range(i + 4, min(n, i + 10) + 1):
                if DATE.fullmatch(value, i, j):
                    best[j] = min(best[j], here + DATE_BITS)
        if repeat <= i:
            repeat = i + 1
            while repeat < n and value[repeat] == value[i]:
                repeat += 1
        for j in range(max(i + 3, repeat - LONGEST_WORD), repeat + 1):
            best[j] = min(best[j], here + _char_bits(value[i]) + math.log2(j - i))
        if walk <= i + 1:
            walk = i + 1
            while walk < n and (low[walk - 1], low[walk]) in _STEPS:
                walk += 1
        for j in range(max(i + 3, walk - LONGEST_WORD), walk + 1):
            best[j] = min(best[j], here + WALK_BITS + math.log2(j - i))
    return best[n]


def find_spans(text: str, ranks: dict[str, int]) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all secrets of a text, by start and then kind. Known shapes always stay."""
    spans = []
    for kind, (pattern, group, least) in SHAPES.items():
        for m in (FAST_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                spans.append((m.start(), m.end(), kind))
    known = {end for _, end, _ in spans}
    for m in CONTEXT.finditer(text):
        (start, end), value = m.span(m.lastindex), m[m.lastindex]
        inner = end if text[start - 1] in "\"'" and text[end : end + 1] == text[start - 1] else start + len(value.rstrip(CLOSING))
        if len(value) >= LEAST_LENGTH and known.isdisjoint(range(inner, end + 1)) and guess_bits(value, ranks) >= SECRET_BITS:
            spans.append((start, end, GUESS))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, kinds, starts, ends`` for every row: the spans of its secrets in code points, ends exclusive.

    How common words are is counted over all texts first. Null and empty texts have no secrets. Repeated rows give repeated
    results, null ids stay null, an empty table gives no rows, other columns are ignored.
    """
    ranks = rank_words(common_words(docs, text_col))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(t or "", ranks) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "kinds": [[s[2] for s in x] for x in found], "starts": [[s[0] for s in x] for x in found], "ends": [[s[1] for s in x] for x in found]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(scan, "id long, kinds array<string>, starts array<long>, ends array<long>")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known shapes in every document, their digest, and all spans."""
    found = find_secrets(read(spark, data_dir, "documents"))
    spans = F.transform(F.arrays_zip("kinds", "starts", "ends"), lambda s: F.struct(s["kinds"].alias("kind"), F.concat_ws(":", s["kinds"], s["starts"], s["ends"]).alias("text")))
    texts = lambda kept: F.array_join(F.transform(kept, lambda s: s["text"]), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(F.filter("kinds", lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in SHAPES),
        F.sha2(texts(F.filter(spans, lambda s: s["kind"] != GUESS)), 256).alias("base_sha256"),
        texts(spans).alias("spans"),
    )
