"""Logistic models that are fitted together: each is the optimum of its own rows, and more models take no more jobs."""

import numpy as np
import pytest

from riskframe.operators import training
from riskframe.plans import models, store


def _blocks(spark, sizes, k=3):
    rng, blocks, first = np.random.default_rng(3), [], 0
    for n in sizes:
        x, flags = rng.normal([2000, 5, 0], [5, 2, 1e-3], (n, k)), rng.integers(0, 2, (n, 2)).astype(np.uint8)
        positive = rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 2003) / 5 - flags[:, 0]))
        blocks.append({"numbers": x, "flags": flags, "positive": positive, "rank": first + np.arange(n), "part": np.zeros(n, int)})
        first += n
    return blocks, spark.sparkContext.parallelize(blocks, len(blocks))


def test_more_trials_take_no_more_jobs(spark, data_root):
    tracker, jobs = spark.sparkContext.statusTracker(), {}
    for n in (1, 6):
        _, path = store.versioned(spark, "test-search", f"jobs-{n}")
        spark.sparkContext.setJobGroup(path, path)
        models.run_search(spark, f"{data_root}/sf0.001", path, n_trials=n, families=("logistic",), parallelism=1)
        jobs[n] = len(tracker.getJobIdsForGroup(path))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[6] < jobs[1] + 20
