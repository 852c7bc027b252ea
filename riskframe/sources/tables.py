"""Warehouse tables as DataFrames.

Tables are Parquet datasets named ``<name>.parquet`` below one folder.  Reads are
lazy, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import digest

TRIALS = "trials"
TRIAL_CONDITIONS = "trial_conditions"
CONDITIONS = "conditions"
SPONSORS = "sponsors"
REGISTRY_STUDIES = "registry_studies"
TRAINING_ROWS = "training_rows"
SCORE_REQUESTS = "score_requests"
PREDICTION_LOG = "prediction_log"
DRIFT_RUNS = "drift_runs"

ALL_TABLES = (
    TRIALS,
    TRIAL_CONDITIONS,
    CONDITIONS,
    SPONSORS,
    REGISTRY_STUDIES,
    TRAINING_ROWS,
    SCORE_REQUESTS,
    PREDICTION_LOG,
    DRIFT_RUNS,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _status(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hpath, fs


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when the table is a folder of part files rather than one file."""
    hpath, fs = _status(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _status(spark, path)
    return bool(fs.exists(hpath))


def data_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Digest of the names, sizes and change times of the tables' files.

    Saved results carry it in their key, so they are rebuilt once their input has changed.
    """
    files = []
    for name in names:
        hpath, fs = _status(spark, table_path(data_dir, name))
        if not fs.exists(hpath):
            continue
        found = fs.listFiles(hpath, True)
        while found.hasNext():
            f = found.next()
            files.append((name, f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return digest(*sorted(files))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


class Warehouse:
    """Lazy handles to the warehouse tables below ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def trials(self) -> DataFrame:
        return self.table(TRIALS)

    @property
    def trial_conditions(self) -> DataFrame:
        return self.table(TRIAL_CONDITIONS)

    @property
    def conditions(self) -> DataFrame:
        return self.table(CONDITIONS)

    @property
    def sponsors(self) -> DataFrame:
        return self.table(SPONSORS)

    @property
    def registry_studies(self) -> DataFrame:
        return self.table(REGISTRY_STUDIES)

    @property
    def training_rows(self) -> DataFrame:
        return self.table(TRAINING_ROWS)

    @property
    def score_requests(self) -> DataFrame:
        return self.table(SCORE_REQUESTS)

    @property
    def prediction_log(self) -> DataFrame:
        return self.table(PREDICTION_LOG)

    @property
    def drift_runs(self) -> DataFrame:
        return self.table(DRIFT_RUNS)
