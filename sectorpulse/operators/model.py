"""Next-day direction model: will a sector's published return be positive tomorrow?

Features per date and sector come from the summaries: the 5/20 and 3/10
turnover ratios, the share of rising stocks and the day's published
return.  The label is whether the sector's next logged return is above 0.
A logistic regression (Spark ML, fitted by distributed aggregation) is
trained on the older dates, its accuracy measured on the newest fifth of
the dates, and every sector of the newest date scored.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .summary import total_rows

FEATURES = ["ratio_5_20", "ratio_3_10", "advance_ratio", "return_pct"]
NEUTRAL = {"ratio_5_20": 1.0, "ratio_3_10": 1.0, "advance_ratio": 0.5, "return_pct": 0.0}
HOLDOUT_SHARE = 0.2


def direction_features(summary: DataFrame, momentum: DataFrame) -> DataFrame:
    """One row per date and sector with features and the next-day label (null on the last date)."""
    totals = total_rows(summary).select(
        "trade_date", "sector", "return_pct",
        F.try_divide(F.col("advancers").cast("double"), (F.col("advancers") + F.col("decliners")).cast("double")).alias(
            "advance_ratio"
        ),
    )
    rows = totals.join(momentum.select("trade_date", "sector", "ratio_5_20", "ratio_3_10"), ["trade_date", "sector"], "left")
    nxt = F.lead("return_pct").over(Window.partitionBy("sector").orderBy("trade_date"))
    rows = rows.withColumn("label", F.when(nxt.isNotNull(), (nxt > 0).cast("double")))
    return rows.fillna(NEUTRAL)


def sector_direction_model(summary: DataFrame, momentum: DataFrame) -> DataFrame:
    """Probability of a positive next-day return for every sector on the newest date."""
    data = direction_features(summary, momentum)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data).cache()
    labeled = assembled.where(F.col("label").isNotNull())
    days = labeled.select(F.unix_date("trade_date").alias("d"))
    cutoff = days.approxQuantile("d", [1 - HOLDOUT_SHARE], 0.0)[0]
    train = labeled.where(F.unix_date("trade_date") <= F.lit(int(cutoff)))
    holdout = labeled.where(F.unix_date("trade_date") > F.lit(int(cutoff)))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(train)
    scored_holdout = model.transform(holdout)
    quality = scored_holdout.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("holdout_accuracy"),
        F.avg("label").alias("holdout_base_rate"),
    )
    accuracy, base_rate = quality.first()
    newest = assembled.agg(F.max("trade_date").alias("trade_date"))
    today = assembled.join(newest, "trade_date", "left_semi")
    return model.transform(today).select(
        "trade_date",
        "sector",
        vector_to_array("probability")[1].alias("p_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        F.lit(accuracy).cast("double").alias("holdout_accuracy"),
        F.lit(base_rate).cast("double").alias("holdout_base_rate"),
    )
