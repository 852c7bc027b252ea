"""Cost-based decision thresholds on the grid 0.01 .. 0.99.

A pair is flagged at threshold ``k / 100`` when its score is at or above that double.
Each pair is placed once at its grid index (:func:`grid_index`); a histogram of
``(group, label, index)`` of at most 200 cells per group then yields every threshold's
confusion counts by suffix sums, so one pass over the pairs serves all 99 thresholds,
every group and every bootstrap replicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions import stats
from riskframe.functions.binning import grid_index

GRID_STEPS = 100


def histogram(
    pairs: DataFrame, group: Sequence[str] = (), score: str = "score", label: str = "label", weight: Column | None = None
) -> DataFrame:
    """Per ``(group, index)``: weighted positives and negatives at that grid index."""
    y = F.col(label).cast("boolean")
    w = weight if weight is not None else F.lit(1.0)
    return pairs.groupBy(*group, grid_index(F.col(score).cast("double"), GRID_STEPS).alias("_c")).agg(
        F.sum(F.when(y, w).otherwise(0.0)).alias("_pos"), F.sum(F.when(~y, w).otherwise(0.0)).alias("_neg")
    )


def sweep_from_histogram(
    hist: DataFrame, group: Sequence[str] = (), fn_cost: float = config.FN_COST, fp_cost: float = config.FP_COST
) -> DataFrame:
    """99 rows per group: tp, fp, fn, tn, total cost, precision, recall and F1 at each threshold."""
    g = list(group)
    per_group = hist.groupBy(*g).agg(
        F.map_from_entries(F.collect_list(F.struct("_c", F.struct("_pos", "_neg")))).alias("_m"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )

    # Dense per-index counts (at most 200 cells per group, whatever the number of pairs), then
    # suffix sums down the grid: the counts at or above each threshold.  The window reuses the
    # grouping's partitioning, so it adds a sort but no shuffle.
    m = F.col("_m")
    dense = F.transform(
        F.sequence(F.lit(1), F.lit(GRID_STEPS - 1)),
        lambda k: F.struct(
            k.alias("_k"),
            F.coalesce(m[k]["_pos"], F.lit(0.0)).alias("_kpos"),
            F.coalesce(m[k]["_neg"], F.lit(0.0)).alias("_kneg"),
        ),
    )
    w = Window.partitionBy(*g).orderBy(F.desc("_k")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = per_group.select(*g, "_P", "_N", F.inline(dense)).select(
        *g,
        "_P",
        "_N",
        (F.col("_k") / F.lit(float(GRID_STEPS))).alias("threshold"),
        F.sum("_kpos").over(w).alias("tp"),
        F.sum("_kneg").over(w).alias("fp"),
    )
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("_P") - tp, F.col("_N") - fp
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    out = rows.select(
        *g,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
        (fn * F.lit(fn_cost) + fp * F.lit(fp_cost)).alias("cost"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0)))


def sweep(
    pairs: DataFrame,
    group: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    fn_cost: float = config.FN_COST,
    fp_cost: float = config.FP_COST,
) -> DataFrame:
    out = sweep_from_histogram(histogram(pairs, group, score, label), group, fn_cost, fp_cost)
    return out.select(
        *group,
        "threshold",
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        "cost",
        "precision",
        "recall",
        "f1",
    )


def choose(sweep_rows: DataFrame, group: Sequence[str] = (), default: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """Per group: cost-optimal, F1-maximal and default thresholds; ties go to the lowest threshold."""
    g = list(group)
    rec = F.struct("threshold", "cost", "f1")
    agg = sweep_rows.groupBy(*g).agg(
        F.min_by(rec, F.struct("cost", "threshold")).alias("cost_optimal"),
        F.min_by(rec, F.struct(-F.col("f1"), F.col("threshold"))).alias("f1_max"),
        F.min_by(rec, F.struct(F.abs(F.col("threshold") - F.lit(default)), F.col("threshold"))).alias("default"),
    )
    entries = F.array(
        *[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("r")) for rule in ("cost_optimal", "f1_max", "default")]
    )
    return agg.select(*g, F.inline(entries)).select(
        *g, "rule", F.col("r.threshold").alias("threshold"), F.col("r.cost").alias("cost"), F.col("r.f1").alias("f1")
    )


def decision_metrics(
    pairs: DataFrame,
    thresholds: dict[str, float],
    score: str = "score",
    label: str = "label",
    fn_cost: float = config.FN_COST,
    fp_cost: float = config.FP_COST,
) -> DataFrame:
    """One row per named threshold: confusion counts, precision, recall, F1, cost and FPR."""
    s = F.col(score).cast("double")
    y = F.col(label).cast("boolean")
    aggs = []
    for i, t in enumerate(thresholds.values()):
        flagged = s >= F.lit(float(t))
        aggs += [
            F.count_if(flagged & y).alias(f"tp{i}"),
            F.count_if(flagged & ~y).alias(f"fp{i}"),
            F.count_if(~flagged & y).alias(f"fn{i}"),
            F.count_if(~flagged & ~y).alias(f"tn{i}"),
        ]
    wide = pairs.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(float(t)).alias("threshold"),
                *[F.col(f"{c}{i}").cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
            )
            for i, (rule, t) in enumerate(thresholds.items())
        ]
    )
    rows = wide.select(F.inline(entries))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    rows = rows.select("*", precision.cast("double").alias("precision"), recall.cast("double").alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return rows.select(
        "rule", "threshold", "tp", "fp", "fn", "tn", "precision", "recall",
        F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0)).alias("f1"),
        (fn * F.lit(fn_cost) + fp * F.lit(fp_cost)).cast("double").alias("cost"),
        F.coalesce(F.try_divide(fp, fp + tn), F.lit(0.0)).cast("double").alias("fpr"),
    )


def bootstrap_optima(
    pairs: DataFrame,
    n_replicates: int = 1000,
    seed: int = 42,
    score: str = "score",
    label: str = "label",
    fn_cost: float = config.FN_COST,
    fp_cost: float = config.FP_COST,
    include_full: bool = False,
) -> DataFrame:
    """Cost-optimal threshold of each Poisson-bootstrap replicate.

    Resampling gives every pair an independent Poisson(1) weight, and the decision at
    every threshold depends on a pair only through its (label, grid index) cell, so a
    replicate needs only the total weight per cell: a sum of ``m`` Poisson(1) weights is
    a single Poisson(m) draw.  One pass builds the histogram of at most 200 cells; each
    cell's weights for all replicates come from one generator seeded by ``(seed, cell)``,
    so replicates are reproducible and independent of partitioning, and the work does not
    grow with the number of pairs.  With ``include_full`` the unweighted sample is replicate -1.
    """
    hist = histogram(pairs, (), score, label)
    cells = hist.select(
        "_c",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("_label"), F.col("_pos").alias("_m")),
                F.struct(F.lit(0).alias("_label"), F.col("_neg").alias("_m")),
            )
        ),
    ).where(F.col("_m") > 0)
    cell_id = F.col("_c") * 2 + F.col("_label")
    draws = stats.poisson_draws_udf(F.lit(int(seed)), cell_id, F.col("_m"), F.lit(int(n_replicates)))
    if include_full:
        # The unweighted count leads the array, so it lands at replicate -1.
        draws = F.concat(F.array(F.col("_m")), draws)
    first = -1 if include_full else 0
    weighted = cells.select("_c", "_label", F.posexplode(draws).alias("_pos_i", "_w")).select(
        "_c", "_label", (F.col("_pos_i") + first).alias("replicate"), "_w"
    )
    rep_hist = weighted.groupBy("replicate", "_c").agg(
        F.sum(F.when(F.col("_label") == 1, F.col("_w")).otherwise(0.0)).alias("_pos"),
        F.sum(F.when(F.col("_label") == 0, F.col("_w")).otherwise(0.0)).alias("_neg"),
    )
    rows = sweep_from_histogram(rep_hist, ["replicate"], fn_cost, fp_cost)
    return rows.groupBy("replicate").agg(F.min_by("threshold", F.struct("cost", "threshold")).alias("optimum"))
