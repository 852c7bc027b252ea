"""Cases that are easy to get wrong.  All rows are made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from riskframe.functions import jsonfeat, text
from riskframe.plans import monitoring


@pytest.mark.parametrize("tail, items", [
    ("\n- one\n-\n- three\n", 3), ("\n-\n  * indented\n", 2), ("\n1. a\r\n2)\r\n3. c", 3), ("\n- one\n-", 1), ("\n1.5 mg\na. b\n--\n", 0),
    ("\n\n  - after a blank line\n", 1)])
def test_an_empty_item_counts_and_hides_no_other(spark, tail, items):
    row = spark.createDataFrame([("Exclusion criteria" + tail,)], "t string").select(text.exclusion_item_count("t")).first()
    assert row[0] == items


def test_fingerprints_tell_large_integers_apart(spark):
    same = ['{"a": 1, "b": 2.5}', '{"b":25e-1,"a":1.0}', '{"b": 2.5, "a": 1e0}']
    apart = ['{"a": 9007199254740992}', '{"a": 9007199254740993}', '{"a": 9007199254740993.5}', '{"a": 0.5}', '{"a": 0}', '{"a": 1e-12}',
             '{"a": "0"}', '{"a": false}', '{"a": null}', "{}", '{"a": 123456789012345678901234567890}', '{"a": 1e300}']
    rows = spark.createDataFrame([(t,) for t in same + apart], "t string").select(jsonfeat.fingerprint("t")).collect()
    hashes = [r[0] for r in rows]
    assert None not in hashes and len(set(hashes[:3])) == 1
    assert len(set(hashes)) == 1 + len(apart)


def test_changed_rows_log_a_new_verdict_for_their_folder_only(spark, tmp_path):
    def write(name, shift):
        rows = [(json.dumps({"a": k % 7 + shift * (k % 2)}), "train" if k % 2 else "test") for k in range(200)]
        spark.createDataFrame(rows, "features string, split string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/training_rows.parquet")
        runs = "id int, drifted boolean, created_at timestamp"
        spark.createDataFrame([], runs).write.mode("ignore").parquet(f"{tmp_path}/{name}/drift_runs.parquet")

    for name in ("x", "y"):
        write(name, 0)
        monitoring.drift_job(spark, f"{tmp_path}/{name}")
    monitoring.drift_job(spark, f"{tmp_path}/x")
    assert monitoring.all_verdicts(spark, f"{tmp_path}/x").count() == 1
    write("x", 9)
    monitoring.drift_job(spark, f"{tmp_path}/x")
    assert monitoring.all_verdicts(spark, f"{tmp_path}/x").count() == 2
    assert monitoring.all_verdicts(spark, f"{tmp_path}/y").where(F.col("drifted")).count() == 0
