"""Saving an intermediate table to the shared folder keeps its rows and cuts its lineage."""

import contextlib
import io

from pyspark.sql import functions as F

from riskframe.session import materialize


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    # Repeated keys and a null key, aggregated: the saved copy must hold exactly these rows.
    rows = [(1, 1.0), (1, 2.0), (2, None), (None, 3.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "k int, v double").groupBy("k").agg(F.sum("v").alias("s"), F.count("*").alias("n"))
    saved = materialize(df)
    assert sorted(saved.collect(), key=str) == sorted(df.collect(), key=str)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        saved.explain()
    assert "Aggregate" not in buf.getvalue()
    assert "Scan ExistingRDD" in buf.getvalue()
