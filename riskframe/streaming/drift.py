"""Windowed feature drift of logged predictions against the train split.

Bins are frozen from the train rows: strings and booleans bin by value (unseen values
share one extra bin); a numeric feature with at most 20 distinct train values bins by
value, otherwise by its 9 exact train deciles as right-closed edges.  The stream counts
rows per (tumbling window, feature, bin) with a watermark on ``created_at`` in update
mode, so state is bounded by open windows x features x bins; the report computes the Jensen-Shannon
distance of every window's bin shares against the train shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import drift
from riskframe.operators.ranking import exact_percentiles
from riskframe.streaming.sources import job_paths, latest_rows, run_update_query, table_stream

UNSEEN = "__unseen__"
VALUE_BIN_LIMIT = 20


def bin_rules(train_long: DataFrame) -> DataFrame:
    """One row per feature: ``by_value``, or the nine train deciles as ``edges``."""
    stats = train_long.groupBy("feature").agg(F.min("is_num").alias("numeric"), F.count_distinct("cat").alias("n_values"))
    deciles = exact_percentiles(train_long, "feature", "num", [k / 10 for k in range(1, 10)])
    by_value = ~F.col("numeric") | (F.col("n_values") <= VALUE_BIN_LIMIT)
    return stats.join(deciles, "feature", "left").select(
        "feature", by_value.alias("by_value"), F.when(~by_value, F.col("percentiles")).alias("edges"))


def _edge_bin() -> Column:
    return F.concat(F.lit("b"), F.size(F.filter(F.col("edges"), lambda e: e < F.col("num"))).cast("string"))


def train_bins(train_long: DataFrame, rules: DataFrame) -> DataFrame:
    """``feature, bin, n_train``: the train rows of every bin; the values of a value-binned feature are its bins."""
    placed = train_long.join(F.broadcast(rules), "feature")
    label = F.when(F.col("by_value"), F.col("cat")).otherwise(_edge_bin())
    return placed.groupBy("feature", label.alias("bin")).agg(F.count("*").alias("n_train"))


def run(
    spark: SparkSession, data_dir: str, rules: DataFrame, train: DataFrame, version: str,
    window: str = "7 days", watermark: str = "30 days",
) -> dict[str, str]:
    """Start (or resume) the counts for one ``version`` of the frozen bins."""
    paths = job_paths(spark, "drift", data_dir, window, version)
    stream = table_stream(spark, data_dir, "prediction_log").where(F.col("features").isNotNull())
    long = drift.long_features(stream.select("features", "created_at"), batch=F.col("created_at")).withColumnRenamed(
        "batch", "created_at"
    )
    known = train.select("feature", F.col("bin").alias("cat"), F.lit(True).alias("known"))
    value_bin = F.when(F.col("known"), F.col("cat")).otherwise(F.lit(UNSEEN))
    binned = long.join(F.broadcast(rules), "feature").join(known, ["feature", "cat"], "left").withColumn(
        "bin", F.when(F.col("by_value"), value_bin).otherwise(_edge_bin()))
    counts = (
        binned.withWatermark("created_at", watermark)
        .groupBy(F.window("created_at", window).alias("w"), "feature", "bin")
        .agg(F.count("*").alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "feature", "bin", "n")
    )
    run_update_query(counts, paths["checkpoint"], paths["output"])
    return paths


def report(spark: SparkSession, paths: dict[str, str], train: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Per (window, feature): rows, JS distance against train and the drift flag."""
    ref = train.withColumnRenamed("n_train", "nr")
    ref_tot = ref.groupBy("feature").agg(F.sum("nr").alias("tr"))
    ref = ref.join(ref_tot, "feature").select("feature", "bin", (F.col("nr") / F.col("tr")).alias("sr"))
    cur = latest_rows(spark, paths["output"], ["window_start", "window_end", "feature", "bin"])
    windows = cur.select("window_start", "window_end", "feature").distinct()
    cur_tot = cur.groupBy("window_start", "window_end", "feature").agg(F.sum("n").alias("tc"))
    cur = cur.join(cur_tot, ["window_start", "window_end", "feature"]).select(
        "window_start", "window_end", "feature", "bin", (F.col("n") / F.col("tc")).alias("sc")
    )
    ref_w = ref.join(windows, "feature", "inner")
    j = ref_w.join(cur, ["window_start", "window_end", "feature", "bin"], "full")
    sr, sc = F.coalesce("sr", F.lit(0.0)), F.coalesce("sc", F.lit(0.0))
    m = (sr + sc) / 2
    div = j.groupBy("window_start", "window_end", "feature").agg(
        F.sum(F.when(sr > 0, sr * F.ln(sr / m)).otherwise(0.0)).alias("a"),
        F.sum(F.when(sc > 0, sc * F.ln(sc / m)).otherwise(0.0)).alias("b"),
    )
    js = F.sqrt(F.greatest(F.lit(0.0), 0.5 * F.col("a") + 0.5 * F.col("b")))
    out = div.join(cur_tot, ["window_start", "window_end", "feature"]).select(
        "window_start", "window_end", "feature", F.col("tc").cast("bigint").alias("n"), js.alias("js_distance")
    )
    return out.withColumn("drifted", F.col("js_distance") > F.lit(threshold))
