"""Temporal, seeded-random and ablation splits, expanding time folds, and a global rank.

:func:`global_rank` numbers rows in a total order without sending them all to one
partition: rows are grouped into ordered buckets (a coarsening of the order, such as
a hash prefix or a year), bucket sizes are totalled, the running offsets of the few
bucket rows are computed and broadcast, and rows are numbered inside their bucket.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import config

HASH_BUCKET_SHIFT = 52  # 64-bit hash >> 52 gives 4,096 ordered buckets


def temporal_split(date: Column, cuts: Sequence[dt.date] = config.SPLIT_CUTS) -> Column:
    """'train' before the first cut, 'calib' before the second, else 'test'; a null date raises."""
    first, second = cuts
    return (
        F.when(date.isNull(), F.raise_error(F.lit("temporal_split: null start date")).cast("string"))
        .when(date < F.lit(first), F.lit("train"))
        .when(date < F.lit(second), F.lit("calib"))
        .otherwise(F.lit("test"))
    )


def seeded_hash(seed: int, key: Column) -> Column:
    """64-bit hash of ``(seed, key)``; depends only on the values, not on partitioning."""
    return F.xxhash64(F.lit(int(seed)), key)


def global_rank(df: DataFrame, bucket: Sequence[Column], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 0-based rank column in the total order ``order``.

    ``bucket`` must be a coarsening of ``order``: rows in a lower bucket come first.
    Offsets have two levels: one row per value of the first bucket column passes through a single
    window, the buckets below each value through one of their own.
    """
    bucket_names = [f"_b{i}" for i in range(len(bucket))]
    tagged = df.select("*", *[b.alias(n) for b, n in zip(bucket, bucket_names)])
    sizes = tagged.groupBy(*bucket_names).agg(F.count("*").alias("_size"))
    top = bucket_names[0]

    def before(w) -> Column:
        return F.coalesce(F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    tops = sizes.groupBy(top).agg(F.sum("_size").alias("_size"))
    tops = tops.select(F.col(top).alias("_top"), before(Window.orderBy(top)).alias("_above"))
    inner = before(Window.partitionBy(top).orderBy(*bucket_names[1:] or [top])).alias("_inner")
    offsets = sizes.select(*bucket_names, inner).join(tops, F.col(top).eqNullSafe(F.col("_top")))
    small = offsets.select(*[F.col(n).alias(f"{n}_o") for n in bucket_names], (F.col("_above") + F.col("_inner")).alias("_offset"))
    # Null-safe: a null bucket (nulls sort first) is a bucket like any other.
    cond = [tagged[n].eqNullSafe(small[f"{n}_o"]) for n in bucket_names]
    joined = tagged.join(small, cond, "inner").drop(*[f"{n}_o" for n in bucket_names])
    inside = Window.partitionBy(*bucket_names).orderBy(*order)
    ranked = joined.withColumn(name, (F.row_number().over(inside) - 1 + F.col("_offset")).cast("bigint"))
    return ranked.drop(*bucket_names, "_offset")


def _floor_fraction(n: int, frac: float) -> int:
    return int((Decimal(n) * Decimal(str(frac))) // 1)


def random_split(
    df: DataFrame,
    key: str = "nct_id",
    seed: int = 42,
    train_frac: float = 0.6,
    calib_frac: float = 0.2,
) -> DataFrame:
    """Exactly ``floor(train_frac n)`` train, ``floor(calib_frac n)`` calib, the rest test.

    Rows are ordered by a seeded hash of the key (ties by key), so the split depends
    only on the seed and the rows.
    """
    n = df.count()
    n_train = _floor_fraction(n, train_frac)
    n_calib = _floor_fraction(n, calib_frac)
    h = seeded_hash(seed, F.col(key))
    ranked = global_rank(
        df.withColumn("_h", h),
        bucket=[F.shiftright(F.col("_h"), HASH_BUCKET_SHIFT)],
        order=[F.col("_h"), F.col(key)],
        name="_rank",
    )
    split = (
        F.when(F.col("_rank") < n_train, "train")
        .when(F.col("_rank") < n_train + n_calib, "calib")
        .otherwise("test")
    )
    return ranked.withColumn("split", split).drop("_h", "_rank")


def ablation_sets(
    df: DataFrame,
    date_col: str = "start_date",
    key: str = "nct_id",
    window_start: dt.date = dt.date(2020, 1, 1),
    window_end: dt.date = dt.date(2022, 1, 1),
    seed: int = 42,
) -> DataFrame:
    """Rows tagged 'test' (inside the window), 'honest' (before it) and 'leaky'.

    The leaky set is a seeded sample without replacement, of exactly as many rows as the
    honest set, drawn from every row outside the window (before and after it).
    """
    d = F.col(date_col)
    inside = (d >= F.lit(window_start)) & (d < F.lit(window_end))
    honest = d < F.lit(window_start)
    outside = d.isNotNull() & ~inside
    n_honest = df.where(honest).count()
    test_rows = df.where(inside).select(key, F.lit("test").alias("set"))
    honest_rows = df.where(honest).select(key, F.lit("honest").alias("set"))
    pool = df.where(outside).select(key).withColumn("_h", seeded_hash(seed, F.col(key)))
    ranked = global_rank(
        pool, bucket=[F.shiftright(F.col("_h"), HASH_BUCKET_SHIFT)], order=[F.col("_h"), F.col(key)], name="_rank"
    )
    leaky_rows = ranked.where(F.col("_rank") < n_honest).select(key, F.lit("leaky").alias("set"))
    return test_rows.unionByName(honest_rows).unionByName(leaky_rows)


def time_rank(rows: DataFrame, order: Sequence[str] = ("start_year", "start_quarter", "nct_id"), id_prefix: int = 7) -> DataFrame:
    """Add ``rank``, 0-based in the given order (nulls first).

    The last column is a text id; rows are numbered within one period and id prefix, so no
    task sorts a whole year.
    """
    *period, last = order
    return global_rank(
        rows, bucket=[*map(F.col, period), F.substring(last, 1, id_prefix)], order=[F.col(c).asc_nulls_first() for c in order])


def expanding_folds(
    rows: DataFrame,
    order: Sequence[str] = ("start_year", "start_quarter", "nct_id"),
    n_folds: int = 5,
    key: str = "nct_id",
) -> DataFrame:
    """Expanding time folds over ``rows``: fold i validates a later block, trains on all before it.

    Rows are ranked 0..n-1 by ``order`` (nulls first).  With ``m = n div (n_folds + 1)``,
    fold i validates ranks ``n-(n_folds-i)*m .. +m-1`` and trains on all lower ranks.
    """
    n = rows.count()
    m = n // (n_folds + 1)
    if m == 0:
        return rows.sparkSession.createDataFrame([], "fold int, nct_id string, role string, rank bigint")
    ranked = time_rank(rows, order)
    folds = F.sequence(F.lit(0), F.lit(n_folds - 1))
    exploded = ranked.select(key, "rank", F.explode(folds).alias("fold"))
    lo = F.lit(n) - (F.lit(n_folds) - F.col("fold")) * F.lit(m)
    role = F.when(F.col("rank") < lo, "train").when(F.col("rank") < lo + F.lit(m), "validate")
    return exploded.select(
        F.col("fold").cast("int").alias("fold"), F.col(key).alias("nct_id"), role.alias("role"), "rank"
    ).where(F.col("role").isNotNull())
