"""Reliability tables, expected calibration error, and isotonic and sigmoid calibrators.

Bins are ten (or ``n_bins``) equal-width, right-closed bins: a score's bin is the number
of interior edges ``k * (1.0 / n_bins)`` strictly below it, so 0 and 0.1 fall in bin 0
and 0.5 in bin 4.  The isotonic calibrator is MLlib's pool-adjacent-violators fit (ties
pooled, linear interpolation, clipped outside the fitted range); the sigmoid calibrator
is an unregularised one-feature logistic regression on the probability itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.binning import right_closed_bin


def reliability_table(
    pairs: DataFrame, group: Sequence[str] = (), score: str = "score", label: str = "label", n_bins: int = 10
) -> DataFrame:
    """One row per non-empty bin: edges, count, mean score and positive share."""
    g = list(group)
    width = 1.0 / n_bins
    binned = pairs.withColumn("bin", right_closed_bin(F.col(score).cast("double"), n_bins))
    out = binned.groupBy(*g, "bin").agg(
        F.count("*").alias("n"),
        F.avg(F.col(score).cast("double")).alias("mean_score"),
        F.avg(F.col(label).cast("boolean").cast("double")).alias("positive_rate"),
    )
    return out.select(
        *g,
        "bin",
        (F.col("bin") * F.lit(width)).alias("lower"),
        ((F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.col("n").cast("bigint").alias("n"),
        "mean_score",
        "positive_rate",
    )


def calibration_error(
    pairs: DataFrame, group: Sequence[str] = (), score: str = "score", label: str = "label", n_bins: int = 10
) -> DataFrame:
    """Per group: ``n`` and ``ece = sum(n_b / n * |positive_rate_b - mean_score_b|)``."""
    g = list(group)
    table = reliability_table(pairs, g, score, label, n_bins)
    agg = table.groupBy(*g).agg(
        F.sum("n").alias("_n"),
        F.sum(F.col("n") * F.abs(F.col("positive_rate") - F.col("mean_score"))).alias("_w"),
    )
    return agg.select(*g, F.col("_n").cast("bigint").alias("n"), (F.col("_w") / F.col("_n")).alias("ece"))


def fit_isotonic(pairs: DataFrame, score: str = "score", label: str = "label") -> IsotonicRegressionModel:
    data = pairs.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("boolean").cast("double").alias("_y"))
    return IsotonicRegression(featuresCol="_s", labelCol="_y", predictionCol="_iso", isotonic=True).fit(data)


def apply_isotonic(model: IsotonicRegressionModel, df: DataFrame, score: str, out: str) -> DataFrame:
    scored = model.transform(df.withColumn("_s", F.col(score).cast("double")))
    return scored.withColumnRenamed("_iso", out).drop("_s")


class PlattCalibrator:
    """Unregularised ``sigmoid(a * p + b)`` fitted by maximum likelihood on the probability ``p``.

    When the pairs are of one class, or their scores separate the classes, the optimum does
    not exist and ``a`` and ``b`` are None.
    """

    def __init__(self, a: float | None, b: float | None):
        self.a = a
        self.b = b

    @classmethod
    def fit(cls, pairs: DataFrame, score: str = "score", label: str = "label", max_iter: int = 200) -> PlattCalibrator:
        s = F.col(score).cast("double")
        y = F.col(label).cast("boolean")
        stats = pairs.agg(
            F.count_if(y).alias("pos"),
            F.count_if(~y).alias("neg"),
            F.max(F.when(~y, s)).alias("max_neg"),
            F.min(F.when(y, s)).alias("min_pos"),
            F.max(F.when(y, s)).alias("max_pos"),
            F.min(F.when(~y, s)).alias("min_neg"),
        ).collect()[0]
        if not stats["pos"] or not stats["neg"]:
            return cls(None, None)
        if stats["max_neg"] <= stats["min_pos"] or stats["max_pos"] <= stats["min_neg"]:
            return cls(None, None)
        data = VectorAssembler(inputCols=["_s"], outputCol="_v").transform(
            pairs.select(s.alias("_s"), y.cast("double").alias("_y"))
        )
        lr = LogisticRegression(
            featuresCol="_v", labelCol="_y", regParam=0.0, elasticNetParam=0.0,
            standardization=False, maxIter=max_iter, tol=1e-12,
        )
        model = lr.fit(data)
        return cls(float(model.coefficients[0]), float(model.intercept))

    def column(self, score: Column) -> Column:
        if self.a is None:
            return F.lit(None).cast("double")
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(self.a) * score + F.lit(self.b))))
