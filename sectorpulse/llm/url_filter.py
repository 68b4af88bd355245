"""URL verdicts: explicit rules first, else a logistic regression on character n-grams.

The regression sees hashed n-grams of host and path.  It is trained from a
small table of labelled URLs and applied to every URL without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import without

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SIZES = (3, 4, 5)
FEATURES = 1 << 16


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and the start of a path, such as ``example.org/news/``; it holds for subdomains too."""

    where: str
    verdict: str

    @property
    def condition(self) -> Column:
        host, _, path = self.where.partition("/")
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(value: Column, mark: str) -> Column:
    framed = F.concat(F.lit("^"), value, F.lit("$"))
    pieces = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(framed) - n + 1, F.lit(1))), lambda i, n=n: F.concat(F.lit(mark), F.substr(framed, i, F.lit(n))))
        for n in SIZES
    ]
    return F.concat(*pieces)


def _featured(urls: DataFrame) -> DataFrame:
    """``urls`` with host, path and hashed n-grams of both."""
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    return hashing.transform(parts.withColumn("_grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))).drop("_grams")


def train(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit on rows (url, label), label 1 for URLs to block; other rows are left out.  Without rows of both labels there is no model."""
    known = labelled.select(F.col("url").cast("string").alias("url"), F.col("label").cast("double").alias("label")).where("url is not null and label in (0, 1)")
    if known.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(featuresCol="_features", regParam=0.001, maxIter=60).fit(_featured(known))


def judge(pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel | None, threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, verdict and block_score.

    The longest fitting rule decides, the earlier one among equals; without a
    rule the model blocks from ``threshold`` on.  Without a model, what no rule
    decides is allowed.  Repeated rows are judged alike, and whole URLs however
    long they are.  A URL that is null or has no
    ``://`` has an empty host and path and is allowed.  Input columns with the
    names of results are replaced.
    """
    pages = without(pages, "host", "path", "rule", "verdict", "block_score")
    scored = _featured(pages.withColumn("url", F.col("url").cast("string")))
    if model is None:
        scored = scored.withColumn("_chance", array_to_vector(F.array(F.lit(1.0), F.lit(0.0))))
    else:
        scored = model.setProbabilityCol("_chance").setRawPredictionCol("").setPredictionCol("").transform(scored)
    ordered = sorted(rules, key=lambda r: -len(r.where))
    fitting = F.coalesce(*(F.when(r.condition, F.struct(F.lit(r.where).alias("where"), F.lit(r.verdict).alias("verdict"))) for r in ordered))
    chance = F.when((F.col("host") == "") & (F.col("path") == ""), 0.0).otherwise(vector_to_array("_chance")[1])
    return (
        scored.withColumns({"_rule": fitting, "block_score": chance})
        .withColumns({"rule": F.col("_rule.where"), "verdict": F.coalesce("_rule.verdict", F.when(F.col("block_score") >= threshold, "block").otherwise("allow"))})
        .drop("_rule", "_features", "_chance")
    )
