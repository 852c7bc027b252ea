"""Ranking metrics over scored pairs: average precision, ROC AUC and the precision-recall table.

All three rest on cumulative sums over distinct scores in descending order.  Pairs are
first reduced to one row per ``(group, score)``; :func:`cumulative` then runs the
running sums without putting a whole group into one partition: each group's scores are
cut into ordered buckets at approximate quantiles, bucket totals give the offsets (a
table of groups x buckets rows, broadcast) and the running sum runs inside buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize

DEFAULT_BUCKETS = 64


def _group_cols(group: Sequence[str]) -> list[str]:
    return list(group) if group else []


def cumulative(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    sums: Sequence[str],
    descending: bool = False,
    n_buckets: int = DEFAULT_BUCKETS,
    with_next: bool = False,
) -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` of ``sums`` over ``order`` within each group.

    ``df`` should hold one row per ``(group, order)`` value; ties are summed beforehand.
    With ``with_next`` (ascending order only) also ``next_<order>``: the group's next
    larger value, null on its last row.
    """
    g = _group_cols(group)
    key = g if g else ["_all"]
    base = df if g else df.withColumn("_all", F.lit(0))
    o = F.col(order).cast("double")
    base = base.withColumn("_o", -o if descending else o)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = base.groupBy(*key).agg(F.percentile_approx("_o", probs, 10000).alias("_bounds"))
    tagged = base.join(F.broadcast(bounds), key, "inner").withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_o")))
    )
    totals = tagged.groupBy(*key, "_bucket").agg(
        F.min("_o").alias("_bmin"), *[F.sum(c).alias(f"_t_{c}") for c in sums]
    )
    by_bucket = Window.partitionBy(*key).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *key,
        "_bucket",
        F.lead("_bmin").over(by_bucket).alias("_next_bmin"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    joined = tagged.join(F.broadcast(offsets), [*key, "_bucket"], "inner")
    ordered = Window.partitionBy(*key, "_bucket").orderBy("_o")
    inside = ordered.rowsBetween(Window.unboundedPreceding, 0)
    extra = []
    if with_next:
        extra.append(F.coalesce(F.lead("_o").over(ordered), F.col("_next_bmin")).alias(f"next_{order}"))
    out = joined.select(
        "*", *[(F.sum(c).over(inside) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums], *extra
    )
    drop = ["_o", "_bounds", "_bucket", "_next_bmin", *[f"_off_{c}" for c in sums]] + ([] if g else ["_all"])
    return out.drop(*drop)


def exact_percentiles(values: DataFrame, key: str, value: str, shares: Sequence[float]) -> DataFrame:
    """``key, n, percentiles`` per key: exact percentiles of its non-null values, linearly interpolated.

    Equal values are counted first and running sums over the counts locate the ranks, so no task
    holds all values of a key.
    """
    present = values.where(F.col(value).isNotNull()).select(key, F.col(value).cast("double").alias("value"))
    counts = materialize(present.groupBy(key, "value").agg(F.count("*").alias("cnt")))
    totals = counts.groupBy(key).agg(F.sum("cnt").alias("n"))
    placed = cumulative(counts, [key], "value", ["cnt"], with_next=True).join(totals, key)
    found = []
    for share in shares:
        place = F.lit(float(share)) * (F.col("n") - 1)
        low = F.floor(place)
        inside = (low < F.col("cum_cnt")) & (low >= F.col("cum_cnt") - F.col("cnt"))
        between = (low + 1 - place) * F.col("value") + (place - low) * F.col("next_value")
        exact = (place == low) | (low + 1 < F.col("cum_cnt"))
        found.append(F.max(F.when(inside, F.when(exact, F.col("value")).otherwise(between))))
    return placed.groupBy(key).agg(F.first("n").alias("n"), F.array(*found).alias("percentiles"))


def score_counts(pairs: DataFrame, group: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """One row per ``(group, score)``: positives, negatives and rows, saved to the shared folder.

    The running sums read this table in three branches (bucket bounds, bucket totals, the
    sums themselves); saving it once means the pairs behind it (a log scan and a join, or a
    model's scoring) are computed once rather than per branch.
    """
    y = F.col(label).cast("boolean")
    return materialize(
        pairs.groupBy(*_group_cols(group), score).agg(
            F.count_if(y).cast("double").alias("pos"),
            F.count_if(~y).cast("double").alias("neg"),
            F.count("*").cast("double").alias("cnt"),
        )
    )


def ranking_metrics(pairs: DataFrame, group: Sequence[str] = (), score: str = "score", label: str = "label") -> DataFrame:
    """Per group: n, prevalence, average precision (a step sum) and ROC AUC (ties count half).

    Over distinct scores descending with ``P`` positives and ``N`` negatives,
    ``AP = sum(pos_s / P * cum_pos / cum_n)`` and
    ``AUC = sum(neg_s * (cum_pos - pos_s / 2)) / (P * N)``.
    AP is null without positives, AUC without both classes.
    """
    g = _group_cols(group)
    cum = cumulative(score_counts(pairs, g, score, label), g, score, ["pos", "neg", "cnt"], descending=True)
    agg = cum.groupBy(*g).agg(
        F.sum("cnt").alias("_n"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_q"),
        F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_cnt")).alias("_ap"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2)).alias("_auc"),
    )
    return agg.select(
        *g,
        F.col("_n").cast("bigint").alias("n"),
        (F.col("_p") / F.col("_n")).alias("prevalence"),
        F.when(F.col("_p") > 0, F.col("_ap") / F.col("_p")).alias("average_precision"),
        F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("_auc") / (F.col("_p") * F.col("_q"))).alias("roc_auc"),
    )


def average_precision(pairs: DataFrame, group: Sequence[str] = (), score: str = "score", label: str = "label") -> DataFrame:
    return ranking_metrics(pairs, group, score, label).select(*_group_cols(group), "average_precision")


def pr_curve(pairs: DataFrame, group: Sequence[str] = (), score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score: pairs with score >= it are flagged."""
    g = _group_cols(group)
    counts = score_counts(pairs, g, score, label)
    cum = cumulative(counts, g, score, ["pos", "neg"], descending=True)
    totals = counts.groupBy(*g).agg(F.sum("pos").alias("_P")) if g else None
    if g:
        cum = cum.join(F.broadcast(totals), g, "inner")
    else:
        total = counts.agg(F.sum("pos")).collect()[0][0] or 0.0
        cum = cum.withColumn("_P", F.lit(float(total)))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    return cum.select(
        *g,
        F.col(score).alias("score"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.coalesce(F.try_divide(tp, F.col("_P")), F.lit(0.0)).alias("recall"),
    )
