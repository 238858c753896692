"""One common name for every spelling of a city.

Cities are typed in by hand: with and without accents, capitals and stray spaces. Reports by city
would count such spellings apart.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import read_tables

#: All characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def tidy(spelling: str) -> str:
    """Without white space at the ends, and with single spaces inside."""
    return WHITE_SPACE.sub(" ", spelling).strip(" ")


def plain(spelling: str) -> str:
    """Tidied, without accents and in lower case."""
    letters = (c for c in unicodedata.normalize("NFD", tidy(spelling)) if not unicodedata.category(c).startswith("M"))
    return "".join(letters).lower()


def name_cities(places: DataFrame) -> DataFrame:
    """``state, spelling, city, n_rows`` for ``places`` with columns ``state`` and ``spelling``.

    ``city`` is the tidied spelling that most rows of the city use, ties to the first in code point order. Places are
    counted first, so Python only sees each spelling once. A null spelling has no city.
    """

    @F.pandas_udf("tidied string, plain string")
    def forms(spellings: pd.Series) -> pd.DataFrame:
        apply = lambda f: [None if x is None else f(x) for x in spellings]
        return pd.DataFrame({"tidied": apply(tidy), "plain": apply(plain)})

    counts = places.groupBy("state", "spelling").agg(F.count("*").alias("n_rows")).withColumn("forms", forms("spelling"))
    counts = counts.select("state", "spelling", "n_rows", "forms.*")
    counts = counts.withColumn("used", F.sum("n_rows").over(Window.partitionBy("state", "plain", "tidied")))
    city = F.min_by("tidied", F.struct(-F.col("used"), F.col("tidied"))).over(Window.partitionBy("state", "plain"))
    return counts.select("state", "spelling", city.alias("city"), "n_rows")


def city_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a city among buyers, merchants and map points, with the city's common name."""
    t = read_tables(spark, data_dir)
    places = [(t.buyers, "customer"), (t.merchants, "seller"), (t.zip_points, "geolocation")]
    return name_cities(reduce(DataFrame.unionByName, [
        df.select(F.col(f"{p}_state").alias("state"), F.col(f"{p}_city").alias("spelling")) for df, p in places]))
