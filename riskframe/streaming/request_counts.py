"""Request counts per day of sending, with an allowance for late arrivals.

A day closes when the arrival time reaches its end plus a delay.  A request that arrives before
that is on time, whatever else arrives; a later one is too late and never added to its day.  Both
follow from the request alone, so the result doesn't depend on how the stream is cut.

On-time requests are kept in state per day until it closes.  The state of a day is split by request
id, which keeps distinct counts exact and busy days spread.  When the watermark on the arrival time
passes the closing time, all parts of the day time out in one micro-batch, the day's counts are
written once and its state is dropped.  Too-late requests have an output of their own.

If files are read long out of arrival order, Spark drops on-time requests that turn up after the
watermark has passed them.  The report finds the days that lack some and counts them anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskframe.session import materialize
from riskframe.sources.tables import path_exists, read_table
from riskframe.streaming.sources import job_paths, table_stream

PARTS = 16
COUNTS = "day date, n_on_time long, n_distinct_on_time long"


def classified(rows: DataFrame, delay_days: int) -> DataFrame:
    """``request_id, received_at, day, closes_ms, on_time`` per request."""
    day = F.to_date("sent_at")
    closes = F.to_timestamp(F.date_add(day, 1)) + F.make_dt_interval(F.lit(delay_days))
    return rows.select("request_id", "received_at", day.alias("day"), F.unix_millis(closes).alias("closes_ms"),
                       (F.col("received_at") < closes).alias("on_time"))


def count_until_closed(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counts one part of a day; hands the counts out when the day closes."""
    n, ids = state.get if state.exists else (0, [])
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame({"day": [key[0]], "n_on_time": [n], "n_distinct_on_time": [len(ids)]})
        return
    ids = set(ids)
    for batch in batches:
        n += len(batch)
        ids.update(batch["request_id"])
        closes = int(batch["closes_ms"].iloc[0])
    state.update((n, sorted(ids)))
    state.setTimeoutTimestamp(closes)


def run(spark: SparkSession, data_dir: str, delay_days: int = 2, disorder: str = "1 hour",
        files_per_batch: int = 1000) -> dict[str, str]:
    """Start (or resume) both outputs, process what is available and stop.

    ``disorder`` is how far the arrival order of the files may be off before Spark drops requests.
    """
    paths = job_paths(spark, "request_counts", data_dir, delay_days)

    def write_closed(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("day").agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_distinct_on_time").alias("n_distinct_on_time"))
        days.write.mode("overwrite").parquet(f"{paths['output']}/closed/batch={batch_id}")  # a replayed batch overwrites itself

    rows = classified(table_stream(spark, data_dir, "score_requests", files_per_batch), delay_days)
    parts = rows.where("on_time").withColumn("part", F.pmod(F.xxhash64("request_id"), F.lit(PARTS)))
    closed = parts.withWatermark("received_at", disorder).groupBy("day", "part").applyInPandasWithState(
        count_until_closed, COUNTS, "n long, ids array<string>", "append", GroupStateTimeout.EventTimeTimeout)
    late = rows.where("NOT on_time").select("request_id", "received_at", "day")
    queries = [
        closed.writeStream.foreachBatch(write_closed).option("checkpointLocation", f"{paths['checkpoint']}/closed"),
        late.writeStream.format("parquet").option("path", f"{paths['output']}/too_late").option(
            "checkpointLocation", f"{paths['checkpoint']}/too_late"),
    ]
    for q in [q.trigger(availableNow=True).start() for q in queries]:
        q.awaitTermination()
    return paths


def closed_days(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The counts written so far, one row per closed day."""
    path = f"{paths['output']}/closed"
    empty = spark.createDataFrame([], COUNTS)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


def report(spark: SparkSession, data_dir: str, paths: dict[str, str], delay_days: int = 2) -> DataFrame:
    """Closed days as written, days still open or incomplete as they stand in the table, and the too-late requests of each."""
    rows = classified(read_table(spark, data_dir, "score_requests"), delay_days)
    held = rows.where("on_time").groupBy("day").agg(F.count("*").alias("n_on_time"))
    closed = materialize(closed_days(spark, paths).join(held, ["day", "n_on_time"], "left_semi"))
    still_open = rows.where("on_time").join(F.broadcast(closed.select("day")), "day", "left_anti")  # one row per day
    still_open = still_open.groupBy("day").agg(
        F.count("*").alias("n_on_time"), F.count_distinct("request_id").alias("n_distinct_on_time"))
    path = f"{paths['output']}/too_late"
    late = spark.read.schema("day date").parquet(path) if path_exists(spark, path) else spark.createDataFrame([], "day date")
    late = late.groupBy("day").agg(F.count("*").alias("n_too_late"))
    n, distinct, too_late = (F.coalesce(c, F.lit(0)) for c in ("n_on_time", "n_distinct_on_time", "n_too_late"))
    return closed.unionByName(still_open).join(late, "day", "full").select(
        "day", n.alias("n_on_time"), distinct.alias("n_distinct_on_time"), (n - distinct).alias("n_repeat"), too_late.alias("n_too_late"))
