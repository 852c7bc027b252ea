"""The stored training table: typed reads, key diffs and snapshot upserts.

The table holds ``nct_id, features (JSON object), label, split, created_at``.  It is
never updated in place: an upsert writes a complete new snapshot below the shared
folder and never overwrites the snapshot being read (one writer is assumed).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import config
from riskframe.functions import jsonfeat


def flatten(training: DataFrame, splits: Sequence[str] | None = config.SPLITS) -> DataFrame:
    """Rows of the listed splits with one typed column per current feature; nothing imputed."""
    rows = training if splits is None else training.where(F.col("split").isin(*splits))
    return rows.select(
        "nct_id", "label", "split", *jsonfeat.flatten_features(F.col("features"), config.FEATURE_TYPES)
    )


def pack(built: DataFrame, feature_columns: Sequence[str] = config.FEATURE_COLUMNS) -> DataFrame:
    """Built rows as stored rows: the feature columns packed into one JSON object."""
    return built.select("nct_id", jsonfeat.pack_features(feature_columns).alias("features"), "label", "split")


def diff(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify every key as 'new', 'changed', 'unchanged' or 'stored_only'.

    Features compare as parsed JSON objects through their canonical form, so key order
    and number spelling do not matter while a missing key differs from a JSON null.
    """
    n = new_rows.select(
        "nct_id",
        jsonfeat.canonical_json(F.col("features")).alias("_nf"),
        F.col("label").alias("_nl"),
        F.col("split").alias("_ns"),
        F.lit(True).alias("_in_new"),
    )
    s = stored.select(
        "nct_id",
        jsonfeat.canonical_json(F.col("features")).alias("_sf"),
        F.col("features").alias("_sraw"),
        F.col("label").alias("_sl"),
        F.col("split").alias("_ss"),
        F.lit(True).alias("_in_stored"),
    )
    j = n.join(s, "nct_id", "full")
    both = F.col("_in_new").isNotNull() & F.col("_in_stored").isNotNull()
    label_changed = F.when(both, ~F.col("_nl").eqNullSafe(F.col("_sl")))
    split_changed = F.when(both, ~F.col("_ns").eqNullSafe(F.col("_ss")))
    # An invalid stored object has no canonical form; it differs unless both texts are null.
    same_features = F.when(
        F.col("_sf").isNull() & F.col("_sraw").isNotNull(), F.lit(False)
    ).otherwise(F.col("_nf").eqNullSafe(F.col("_sf")))
    features_changed = F.when(both, ~same_features)
    status = (
        F.when(F.col("_in_stored").isNull(), "new")
        .when(F.col("_in_new").isNull(), "stored_only")
        .when(label_changed | split_changed | features_changed, "changed")
        .otherwise("unchanged")
    )
    return j.select(
        "nct_id",
        status.alias("status"),
        label_changed.alias("label_changed"),
        split_changed.alias("split_changed"),
        features_changed.alias("features_changed"),
    )


def merge(new_rows: DataFrame, stored: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Upsert by key: new features, label and split; stored ``created_at`` kept; nothing deleted."""
    n = new_rows.select(
        "nct_id",
        F.col("features").alias("_nf"),
        F.col("label").alias("_nl"),
        F.col("split").alias("_ns"),
        F.lit(True).alias("_in_new"),
    )
    s = stored.select(
        "nct_id",
        F.col("features").alias("_sf"),
        F.col("label").alias("_sl"),
        F.col("split").alias("_ss"),
        F.col("created_at").alias("_sc"),
        F.lit(True).alias("_in_stored"),
    )
    j = n.join(s, "nct_id", "full")
    is_new = F.col("_in_new").isNotNull()
    return j.select(
        "nct_id",
        F.when(is_new, F.col("_nf")).otherwise(F.col("_sf")).alias("features"),
        F.when(is_new, F.col("_nl")).otherwise(F.col("_sl")).alias("label"),
        F.when(is_new, F.col("_ns")).otherwise(F.col("_ss")).alias("split"),
        F.when(F.col("_in_stored").isNotNull(), F.col("_sc"))
        .otherwise(F.lit(run_time).cast("timestamp"))
        .alias("created_at"),
    )


def upsert_report(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows inserted (new keys) and updated (keys already stored) by an upsert."""
    status = diff(new_rows, stored)
    return status.agg(
        F.count_if(F.col("status") == "new").alias("rows_inserted"),
        F.count_if(F.col("status").isin("changed", "unchanged")).alias("rows_updated"),
        F.count_if(F.col("status") == "stored_only").alias("rows_kept"),
    )

