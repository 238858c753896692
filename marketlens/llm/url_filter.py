"""URL filter: listed rules first, a classifier for every other URL.

The classifier is a logistic regression on hashed character trigrams of host and path. It is
trained on a bounded table of labelled URLs. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read
from marketlens.session import stored

#: Host suffix with path prefix, and the verdict; the longest rule that fits decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: So many labelled URLs are used for training at most, those with the smallest hashes.
MAX_LABELLED = 20_000
FEATURES = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null. A rule fits its host, all subdomains and every path that starts with its own."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, prefix = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        fits = F.when(here, F.lit(rule)).otherwise(fits)
    return fits


def _with_trigram_sources(urls: DataFrame) -> DataFrame:
    letters = lambda c: F.split(F.concat(F.lit("^"), F.col(c), F.lit("$")), "")
    return urls.withColumns({"host_letters": letters("host"), "path_letters": letters("path")})


def fit_url_classifier(labelled: DataFrame, max_rows: int = MAX_LABELLED):
    """Fit on ``host, path, label`` (1.0 is block) with at most ``max_rows`` distinct rows; None without rows."""
    sample = stored(labelled.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(max_rows), "labelled-urls")
    if sample.isEmpty():
        return None
    stages = []
    for part in ("host", "path"):
        stages += [
            NGram(n=3, inputCol=f"{part}_letters", outputCol=f"{part}_trigrams"),
            HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"{part}_trigrams", outputCol=f"{part}_features"),
        ]
    stages.append(VectorAssembler(inputCols=["host_features", "path_features"], outputCol="features"))
    stages.append(LogisticRegression(regParam=0.001, maxIter=50))
    return Pipeline(stages=stages).fit(_with_trigram_sources(sample))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    URLs that a rule covers are the labelled table of the classifier, which judges the rest. If no
    URL is covered, the rest is allowed. Null and malformed URLs have an empty host and path and are judged
    like any other. Repeated rows get the same verdict; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    listed = F.lit(None).cast("string")
    for rule, said in rules.items():
        listed = F.when(F.col("rule") == rule, F.lit(said)).otherwise(listed)
    labelled = urls.where("rule is not null").select("host", "path", (listed == "block").cast("double").alias("label"))
    model = fit_url_classifier(labelled)
    if model is None:
        return urls.withColumn("verdict", F.lit("allow"))
    scored = model.transform(_with_trigram_sources(urls))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(listed, learned).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read(spark, data_dir, "pages"))
