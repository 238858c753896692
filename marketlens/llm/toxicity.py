"""Severity of toxic language by cumulative-link ordinal regression.

One weight per term is shared by all thresholds between neighbouring grades: the chance that a text is
of grade k or worse is ``sigmoid(score - threshold_k)``. The sum of these chances is the
expected severity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import stored

WORD = re.compile(r"[^\W\d_]+")
#: So many graded texts are used for fitting at most, those whose ids have the smallest hashes.
MAX_GRADED = 12_000
#: A term must be in so many graded texts, however many there are, so that terms of less common languages count too.
LEAST_TEXTS = 5
#: Least gain in log-likelihood from a term; about one of a million unrelated terms reaches it.
LEAST_GAIN = 12.0


@dataclass(frozen=True)
class SeverityModel:
    """Weights of the terms, and the ascending thresholds between the grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def at_least(self, text: str | None) -> np.ndarray:
        """The chance of each grade from 1 on, or worse."""
        terms = self.weights.keys() & set(WORD.findall((text or "").lower()))
        return _sigmoid(sum(self.weights[t] for t in sorted(terms)) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def severity_grade(toxic: Column, quality: Column) -> Column:
    """Grade 0 for harmless texts, 1 for toxic ones, 2 for toxic ones that are also of low quality."""
    return F.when(toxic == 0, 0).when((toxic == 1) & (quality == 0), 2).when(toxic == 1, 1)


def fit_thresholds(text: np.ndarray, term: np.ndarray, terms: int, grade: np.ndarray, penalty: float = 1e-5, steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient ascent (Adam) on the likelihood of the grades.

    ``text`` and ``term`` list which texts have which terms. Thresholds after the first are kept in order by fitting the logarithms of their distances.
    """
    n = len(grade)
    cuts = max(1, int(grade.max(initial=1)))
    prior = np.clip((grade >= 1).mean(), 1e-3, 1 - 1e-3)
    p = np.zeros(terms + cuts)
    p[terms] = np.log((1 - prior) / prior)
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([p[terms : terms + 1], np.exp(p[terms + 1 :])]))
        above = _sigmoid(np.bincount(text, p[term], n)[:, None] - thresholds)
        edges = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        rows = np.arange(n)
        upper, lower = edges[rows, grade], edges[rows, grade + 1]
        chance = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_score = d_upper - d_lower
        by_cut = np.zeros(cuts)
        np.add.at(by_cut, grade[grade > 0] - 1, -d_upper[grade > 0])
        np.add.at(by_cut, grade[grade < cuts], d_lower[grade < cuts])
        tail = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(term, by_score[text], terms) / n - penalty * p[:terms], tail[:1] / n, tail[1:] / n * np.exp(p[terms + 1 :])])
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope**2
        p += 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return p[:terms], np.cumsum(np.concatenate([p[terms : terms + 1], np.exp(p[terms + 1 :])]))


def fit_severity(graded: DataFrame) -> SeverityModel | None:
    """Fit on ``text, grade``; the caller bounds the rows. None if there is only one grade.

    The features are all words whose presence tells enough about toxicity, by the
    likelihood-ratio test of each word against grade 0.
    """
    words = graded.select(
        F.monotonically_increasing_id().alias("row"), F.col("grade").cast("int").alias("grade"),
        F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+")).alias("words"),
    ).where("grade is not null")
    words = stored(words, "graded-words")
    n, toxic = words.agg(F.count("*"), F.coalesce(F.sum((F.col("grade") > 0).cast("long")), F.lit(0))).first()
    if toxic in (0, n):
        return None
    have, bad = F.col("n"), F.col("toxic")

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    gain = part(bad, have * toxic / n) + part(have - bad, have * (n - toxic) / n) + part(toxic - bad, (n - have) * toxic / n) + part(n - toxic - have + bad, (n - have) * (n - toxic) / n)
    counts = words.select("grade", F.explode("words").alias("term")).where("term <> ''").groupBy("term").agg(F.count("*").alias("n"), F.sum((F.col("grade") > 0).cast("long")).alias("toxic"))
    chosen = [r["term"] for r in counts.where((have >= LEAST_TEXTS) & (gain >= LEAST_GAIN)).orderBy(gain.desc(), "term").collect()]
    if not chosen:
        return None
    place = {t: i for i, t in enumerate(chosen)}
    rows = words.select("grade", F.array_intersect("words", F.lit(chosen)).alias("words")).orderBy("row").toPandas()
    text = np.repeat(np.arange(len(rows)), rows["words"].map(len))
    term = np.array([place[t] for found in rows["words"] for t in found], np.int64)
    weights, thresholds = fit_thresholds(text, term, len(chosen), rows["grade"].to_numpy(np.int64))
    return SeverityModel(dict(zip(chosen, weights.tolist(), strict=True)), thresholds)


def score_severity(docs: DataFrame, model: SeverityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, severity, toxic_chance, toxic`` for every row; toxic from a chance of one half on.

    Null and empty texts have no terms. Without a model, every text has severity 0. Repeated rows score
    alike, null ids stay null, other columns are ignored.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chances = [model.at_least(t) if model else np.zeros(1) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "severity": [float(c.sum()) for c in chances], "toxic_chance": [float(c[0]) for c in chances]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = texts.mapInPandas(score, "id long, severity double, toxic_chance double")
    return scored.withColumn("toxic", F.col("toxic_chance") >= 0.5)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_GRADED) -> DataFrame:
    """``text, grade`` of at most ``max_rows`` labelled documents, chosen by the hash of their ids."""
    graded = labels.select(F.col("doc_id").alias("graded_id"), severity_grade(F.col("toxic"), F.col("quality")).alias("grade")).where("grade is not null and graded_id is not null")
    chosen = graded.orderBy(F.xxhash64("graded_id"), "graded_id", "grade").limit(max_rows)
    texts = docs.select(F.col("doc_id"), F.col("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("graded_id")).select("text", "grade")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = read(spark, data_dir, "documents")
    model = fit_severity(labelled_texts(docs, read(spark, data_dir, "labels")))
    return score_severity(docs, model).withColumnRenamed("id", "doc_id")


def drop_toxic(docs: DataFrame, model: SeverityModel | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns; no shuffle."""

    @F.pandas_udf("boolean")
    def harmless(texts: pd.Series) -> pd.Series:
        return pd.Series([not model or bool(model.at_least(t)[0] < 0.5) for t in texts], dtype=bool)

    return docs.where(harmless(F.col(text_col)))
