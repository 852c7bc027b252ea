"""Model families, class weights, expanding-fold random search and fitted-model summaries.

The logistic models of a random search are fitted together over all encoded rows (see ``logistic``), its
tree models side by side (see ``tree_search``), and the champion is fitted to all rows by ``boosted``.
Single logistic models are MLlib fits.
A search trial is scored by the mean average precision over expanding time folds of the train split
(never by test rows); the test score of a refit on all train rows is recorded beside it.
"""

from __future__ import annotations

import json
import logging
import math
import random
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks carry these helpers with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG = logging.getLogger(__name__)

FAMILIES = ("logistic", "forest", "boosted", "leaf_budget")
FEATURES_COL = "features_vec"
LABEL_COL = "_y"
WEIGHT_COL = "_w"

# Champion boosted-tree parameters (452 trees, depth 3, rate 0.0344, row sample 0.646,
# column sample 0.742, child weight 3).
CHAMPION_PARAMS = {
    "n_estimators": 452,
    "max_depth": 3,
    "learning_rate": 0.0344,
    "subsample": 0.646,
    "colsample": 0.742,
    "min_child_weight": 3,
}


def with_label_and_weight(df: DataFrame, pos_weight: float, label: str = "label") -> DataFrame:
    """Add the 0/1 label and the class weight (positives weighted by ``pos_weight``)."""
    y = F.col(label).cast("boolean")
    return df.withColumn(LABEL_COL, y.cast("double")).withColumn(
        WEIGHT_COL, F.when(y, F.lit(float(pos_weight))).otherwise(F.lit(1.0))
    )


def positive_weight(df: DataFrame, label: str = "label") -> tuple[float, float]:
    """``(negatives / positives, total weight)`` of the labelled rows."""
    r = df.agg(F.count_if(F.col(label)).alias("p"), F.count_if(~F.col(label)).alias("n")).collect()[0]
    pos, neg = r["p"] or 0, r["n"] or 0
    w = neg / pos if pos else 1.0
    return w, neg + w * pos


def positive_probability(model_output: DataFrame, prob_col: str = "probability", out: str = "score") -> DataFrame:
    return model_output.withColumn(out, vector_to_array(F.col(prob_col))[1])


def draw_params(family: str, rng: random.Random) -> dict:
    """One random draw from the family's search space."""
    if family == "logistic":
        return {"C": 10 ** rng.uniform(-3, 2)}
    if family == "forest":
        return {
            "n_estimators": rng.randint(100, 500),
            "max_depth": rng.randint(3, 20),
            "min_samples_leaf": rng.randint(1, 20),
            "max_features": rng.choice(["sqrt", "log2", 0.5]),
        }
    if family == "boosted":
        return {
            "n_estimators": rng.randint(100, 500),
            "max_depth": rng.randint(3, 10),
            "learning_rate": 10 ** rng.uniform(math.log10(0.01), math.log10(0.3)),
            "subsample": rng.uniform(0.5, 1.0),
            "colsample": rng.uniform(0.5, 1.0),
            "min_child_weight": rng.randint(1, 10),
        }
    if family == "leaf_budget":
        return {
            "n_estimators": rng.randint(100, 500),
            "num_leaves": rng.randint(15, 255),
            "learning_rate": 10 ** rng.uniform(math.log10(0.01), math.log10(0.3)),
            "subsample": rng.uniform(0.5, 1.0),
            "colsample": rng.uniform(0.5, 1.0),
        }
    raise ValueError(f"unknown family {family!r}")


def penalty(params: dict, total_weight: float) -> float:
    """Penalty on the squared coefficients of a logistic model beside its mean loss."""
    return 1.0 / (params["C"] * total_weight)


def build_estimator(family: str, params: dict, total_weight: float, seed: int = 42):
    """The MLlib estimator of a family for one parameter draw."""
    common = {"featuresCol": FEATURES_COL, "labelCol": LABEL_COL, "weightCol": WEIGHT_COL}
    if family == "logistic":
        return LogisticRegression(
            regParam=penalty(params, total_weight),
            elasticNetParam=0.0,
            standardization=False,
            maxIter=2000,
            **common,
        )
    raise ValueError(f"unknown family {family!r}")


@dataclass
class Trial:
    family: str
    trial: int
    params: dict


def fit_cost(trial: Trial) -> float:
    """Rough relative cost of fitting a tree model: its number of trees times their depth."""
    p = trial.params
    return float(p["n_estimators"] * (p.get("max_depth") or math.ceil(math.log2(p["num_leaves"]))))


def plan_trials(families=FAMILIES, n_trials: int = 8, seed: int = 42) -> list[Trial]:
    trials = []
    for family in families:
        rng = random.Random(f"{seed}:{family}")
        trials += [Trial(family, i, draw_params(family, rng)) for i in range(n_trials)]
    return trials


def run_concurrently(tasks: list[Callable[[], object]], parallelism: int = 8) -> list[object]:
    """Run independent Spark fits from a thread pool; results keep the task order."""
    if parallelism <= 1:
        return [t() for t in tasks]
    done = [0]

    def tracked(task):
        out = task()
        done[0] += 1
        LOG.info("fit %d of %d done", done[0], len(tasks))
        return out

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(tracked, t) for t in tasks]
        return [f.result() for f in futures]


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


def scored(model, df: DataFrame, keep: list[str]) -> DataFrame:
    out = model.transform(df)
    return positive_probability(out).select(*keep, "score")
