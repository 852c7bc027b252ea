"""Versioned folders below the shared folder: snapshots, fitted state, logs and quarantines."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import work_path


def new_version() -> str:
    """Sortable, unique version name: UTC time then a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Newest completed version folder below ``base`` (one holding a ``_SUCCESS`` marker)."""
    hpath, fs = _fs(spark, base)
    if not fs.exists(hpath):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        marker, _ = _fs(spark, f"{base}/{name}/_SUCCESS")
        if fs.exists(marker):
            return f"{base}/{name}"
    return None


def versioned(spark: SparkSession, *parts: str) -> tuple[str, str]:
    """``(base, new_path)`` for a new version below ``work_path(spark, *parts)``."""
    base = work_path(spark, *parts)
    return base, f"{base}/{new_version()}"


def write_new_version(df: DataFrame, *parts: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new complete version and return its path."""
    _, path = versioned(df.sparkSession, *parts)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def reuse_or_write(spark: SparkSession, build, *parts: str, refresh: bool = False) -> DataFrame:
    """Read the newest version below ``parts`` unless ``refresh``; otherwise build, write, read back."""
    base = work_path(spark, *parts)
    if not refresh:
        found = latest_version(spark, base)
        if found:
            return spark.read.parquet(found)
    path = write_new_version(build(), *parts)
    return spark.read.parquet(path)


def append(df: DataFrame, *parts: str, partition_by: list[str] | None = None) -> str:
    """Append ``df`` to the log folder below ``parts``."""
    path = work_path(df.sparkSession, *parts)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def path_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (for example an append-only log folder)."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker of a folder assembled from several writes."""
    hpath, fs = _fs(spark, path + "/_SUCCESS")
    fs.create(hpath, True).close()
