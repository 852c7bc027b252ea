"""Session settings and the shared working folder.

Snapshots, bundles, logs and streaming checkpoints are written below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never to a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "riskframe", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return path.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> None:
    """Let checkpoints go to the shared folder unless the context has a folder for them."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and continue from the saved copy.

    For a small aggregated table that feeds several branches of one plan: without it every
    branch would re-read and re-parse the inputs.  The copy is a reliable checkpoint, so it
    survives lost executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'snapshots', 'raw')``."""
    return "/".join([shared_dir(spark), "riskframe", *[p.strip("/") for p in parts]])


# Bumped whenever the layout or meaning of saved artefacts changes, so older ones are not reused.
STORAGE_VERSION = "5"


def digest(*values: object) -> str:
    """Short stable digest of parameters (and the storage version), used to key reusable artefacts."""
    # Paths are compared without a trailing slash, so "dir" and "dir/" share their artefacts.
    text = "\x1f".join(str(v).rstrip("/") if isinstance(v, str) else str(v) for v in (STORAGE_VERSION, *values))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]
