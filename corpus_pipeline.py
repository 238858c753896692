"""Preparation of a text corpus for training a language model, in stages.

Each stage takes the documents that the stage before kept. All but the last return whole rows of the documents
table; the last one encodes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.byte_bpe import default_rank_file, token_digests
from marketlens.llm.decontaminate import drop_contaminated
from marketlens.llm.exact_dedup import drop_exact_duplicates
from marketlens.llm.jaccard_join import drop_near_duplicates
from marketlens.llm.tables import read
from marketlens.llm.toxicity import drop_toxic, fit_severity, labelled_texts
from marketlens.session import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a model fitted on the labelled ones of the folder."""
    graded = labelled_texts(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return drop_toxic(docs, fit_severity(graded))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left, with a digest of the ids and of the bytes they decode to."""
    return token_digests(docs, default_rank_file())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_duplicates),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each keeps is written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
