"""Additive attributions: linear (weight times distance from the background mean) and
exact tree Shapley values for boosted-tree models.

Tree attributions follow the path-dependent TreeSHAP of Lundberg et al. (2020).  The
fitted trees are read from the saved model (split feature, threshold, children, leaf
value and the weighted cover of every node) and reduced on the driver to one record per
leaf: its value, the distinct features on its path, the share of the cover that follows
the path through each feature (``z``) and the conditions each feature must meet.  That
table is bounded by the model size; it is tabulated (:class:`LeafTables`) and travels with the
task, and the rows are explained batch by batch with NumPy inside ``mapInPandas``.  For a leaf with ``d`` path features,
feature ``i`` receives ``v * (o_i - z_i) * sum_k k! (d-1-k)! / d! * e_k``, where ``o_j``
says whether the row meets every condition on feature ``j`` and ``e_k`` is the
coefficient of ``t^k`` in ``prod_{j != i} (z_j + o_j t)``.  Values are on the log-odds
scale of MLlib's boosted classifier (twice the tree margin).
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

try:
    from pyspark import cloudpickle as _cloudpickle

    # Ship these helpers with the task so executors need not have the package installed.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass


MAX_CELLS = 4096


def read_tree_nodes(spark: SparkSession, model_path: str) -> pd.DataFrame:
    """Nodes of a saved tree-ensemble model (bounded by the model size, not the data)."""
    nodes = spark.read.parquet(model_path + "/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("value"),
        F.get(F.col("nodeData.impurityStats"), 0).alias("cover"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    )
    return nodes.toPandas()


def leaf_table(nodes: pd.DataFrame, tree_weights: Sequence[float], scale: float = 2.0) -> tuple[list[dict], float]:
    """Per-leaf path records and the base value (expected log-odds under the cover)."""
    leaves = []
    base = 0.0
    for tree_id, group in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in group.itertuples()}
        w = scale * float(tree_weights[int(tree_id)])
        root = by_id[0]

        def walk(node_id: int, conds: dict, zs: dict):
            nonlocal base
            node = by_id[node_id]
            if node.left < 0:
                value = w * float(node.value)
                share = float(node.cover) / float(root.cover) if root.cover else 0.0
                base += value * share
                feats = sorted(conds)
                leaves.append(
                    {
                        "value": value,
                        "features": np.array(feats, dtype=np.int64),
                        "z": np.array([zs[f] for f in feats], dtype=np.float64),
                        "conds": [conds[f] for f in feats],
                    }
                )
                return
            f = int(node.feature)
            t = float(node.threshold)
            for child, is_left in ((int(node.left), True), (int(node.right), False)):
                ratio = float(by_id[child].cover) / float(node.cover) if node.cover else 0.0
                c2 = {k: list(v) for k, v in conds.items()}
                c2.setdefault(f, []).append((t, is_left))
                z2 = dict(zs)
                z2[f] = z2.get(f, 1.0) * ratio
                walk(child, c2, z2)

        walk(0, {}, {})
    return leaves, base


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(k) * math.factorial(d - 1 - k) / math.factorial(d) for k in range(d)])


def explain_matrix(x: np.ndarray, leaves: list[dict]) -> np.ndarray:
    """Tree Shapley values (rows x features) of the ensemble described by ``leaves``."""
    n, p = x.shape
    phi = np.zeros((n, p))
    for leaf in leaves:
        feats, z, d = leaf["features"], leaf["z"], len(leaf["features"])
        if d == 0:
            continue
        o = np.ones((n, d))
        for j, f in enumerate(feats):
            col = x[:, f]
            ok = np.ones(n, dtype=bool)
            for t, is_left in leaf["conds"][j]:
                ok &= (col <= t) if is_left else (col > t)
            o[:, j] = ok
        weights = _shapley_weights(d)
        for i in range(d):
            # Polynomial prod_{j != i} (z_j + o_j t), coefficients per row.
            coef = np.zeros((n, d))
            coef[:, 0] = 1.0
            deg = 0
            for j in range(d):
                if j == i:
                    continue
                new = coef * z[j]
                new[:, 1:] += coef[:, :-1] * o[:, j : j + 1]
                coef = new
                deg += 1
            total = coef[:, : deg + 1] @ weights[: deg + 1]
            phi[:, feats[i]] += leaf["value"] * (o[:, i] - z[i]) * total
    return phi


class LeafTables:
    """Attributions of an ensemble, tabulated so that a row is explained by a few look-ups.

    What a leaf contributes depends only on which side of its thresholds a row lies.  Leaves on the
    same features are tabulated together, one cell per combination of intervals, as long as a table
    has at most ``MAX_CELLS`` cells.  Leaves too deep for that are evaluated row by row.
    """

    def __init__(self, leaves: list[dict]):
        self.direct: list[dict] = []
        cuts: dict[int, set] = {}
        groups: list[tuple[dict[int, set], list[dict]]] = []
        place: dict[tuple, int] = {}
        for leaf in sorted(leaves, key=lambda leaf: (-len(leaf["features"]), leaf["features"].tolist())):
            features = tuple(leaf["features"].tolist())
            if not features:
                continue
            own = {f: {t for t, _ in conds} for f, conds in zip(features, leaf["conds"])}
            if math.prod(len(t) + 1 for t in own.values()) > MAX_CELLS:
                self.direct.append(leaf)
                continue
            for f, found in own.items():
                cuts.setdefault(f, set()).update(found)
            if features in place:
                known, members = groups[place[features]]
                joined = {f: t | own.get(f, set()) for f, t in known.items()}
                if math.prod(len(t) + 1 for t in joined.values()) <= MAX_CELLS:
                    known.update(joined)
                    members.append(leaf)
                    continue
            parts = range(1, len(features) + 1) if len(features) <= 4 else [len(features)]
            place.update((part, len(groups)) for k in parts for part in itertools.combinations(features, k))
            groups.append((own, [leaf]))
        self.cuts = {f: np.array(sorted(found)) for f, found in cuts.items()}
        self.tables = [self._table(known, members) for known, members in groups]

    def _table(self, known: dict[int, set], members: list[dict]) -> tuple[list[int], list[np.ndarray], np.ndarray]:
        """Features, the share of each interval in the cell number, and the attributions per feature and cell."""
        features, edges = list(known), [np.array(sorted(t)) for t in known.values()]
        sizes = [len(e) + 1 for e in edges]
        # A threshold itself lies in the interval below it.
        points = np.meshgrid(*[np.append(e, np.inf) for e in edges], indexing="ij")
        grid = np.stack([x.ravel() for x in points], 1)
        local = [{**leaf, "features": np.array([features.index(f) for f in leaf["features"]])} for leaf in members]
        steps = []
        for i, (f, e) in enumerate(zip(features, edges)):
            steps.append(np.searchsorted(e, np.append(self.cuts[f], np.inf)) * math.prod(sizes[i + 1:]))
        return features, steps, np.ascontiguousarray(explain_matrix(grid, local).T)

    def explain(self, x: np.ndarray) -> np.ndarray:
        """Tree Shapley values (rows x features), as :func:`explain_matrix` gives them."""
        phi = np.ascontiguousarray(explain_matrix(x, self.direct).T)
        interval = {f: np.searchsorted(cuts, x[:, f]) for f, cuts in self.cuts.items()}
        for features, steps, table in self.tables:
            cell = sum(step[interval[f]] for f, step in zip(features, steps))
            for f, values in zip(features, table):
                phi[f] += values[cell]
        return phi.T


def tree_attributions(
    rows: DataFrame,
    x_col: str,
    key: str,
    feature_names: Sequence[str],
    leaves: list[dict],
    base_value: float,
) -> DataFrame:
    """Long table ``(key, feature, contribution, base_value)`` for every row and input."""
    names = np.array(list(feature_names), dtype=object)
    tables = LeafTables(leaves)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = np.vstack(batch[x_col].to_numpy()).astype(np.float64)
            phi = tables.explain(x)
            n, p = phi.shape
            yield pd.DataFrame(
                {
                    key: np.repeat(batch[key].to_numpy(), p),
                    "feature": np.tile(names, n),
                    "contribution": phi.reshape(-1),
                    "base_value": np.full(n * p, base_value),
                }
            )

    schema = f"{key} string, feature string, contribution double, base_value double"
    return rows.select(key, x_col).mapInPandas(explain, schema)


def linear_attributions(
    rows: DataFrame, x_col: str, key: str, feature_names: Sequence[str], weights: Sequence[float], means: Sequence[float]
) -> DataFrame:
    """``(key, feature, value, contribution)`` with ``contribution = w_j * (x_j - mean_j)``, native expressions."""
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                F.col(x_col)[j].alias("value"),
                (F.lit(float(w)) * (F.col(x_col)[j] - F.lit(float(m)))).alias("contribution"),
            )
            for j, (name, w, m) in enumerate(zip(feature_names, weights, means))
        ]
    )
    return rows.select(key, F.inline(entries))


def _rollup_matrix(feature_names: Sequence[str], parents: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """Output names and a (features x outputs) 0/1 matrix summing one-hot parts into parents."""
    out_names: list[str] = []
    index = {}
    for p in parents:
        if p not in index:
            index[p] = len(out_names)
            out_names.append(p)
    m = np.zeros((len(feature_names), len(out_names)))
    for j, p in enumerate(parents):
        m[j, index[p]] = 1.0
    return out_names, m


def top_contributors(
    rows: DataFrame,
    x_col: str,
    key: str,
    feature_names: Sequence[str],
    parents: Sequence[str],
    leaves: list[dict],
    k: int = 5,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Per row: the ``k`` largest rolled-up attributions by magnitude (ties by name), computed in the task.

    ``parents[j]`` names the reported feature of encoded input ``j`` (itself, or the parent
    of a one-hot part).  ``passthrough`` columns (primitive types) ride along, so callers
    stay map-only: no per-feature rows are shuffled and nothing is joined back.
    """
    from pyspark.sql.types import StructType

    keep = [key, *[c for c in passthrough if c != key]]
    out_names, roll = _rollup_matrix(feature_names, parents)
    tables = LeafTables(leaves)
    name_rank = np.argsort(np.argsort(np.array(out_names, dtype=object)))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = np.vstack(batch[x_col].to_numpy()).astype(np.float64)
            phi = tables.explain(x) @ roll
            tops = []
            for row in phi:
                order = np.lexsort((name_rank, -np.abs(row)))[:k]
                tops.append([{"feature": out_names[i], "contribution": float(row[i])} for i in order])
            out = batch[keep].copy()
            out["top"] = tops
            yield out

    top_type = StructType.fromDDL("top array<struct<feature:string,contribution:double>>")
    schema = StructType([*rows.select(*keep).schema.fields, *top_type.fields])
    return rows.select(*keep, x_col).mapInPandas(explain, schema)


def mean_abs_attribution(
    rows: DataFrame, x_col: str, feature_names: Sequence[str], parents: Sequence[str], leaves: list[dict]
) -> DataFrame:
    """Mean absolute (rolled-up) attribution per feature; each task sends one partial sum per feature."""
    out_names, roll = _rollup_matrix(feature_names, parents)
    tables = LeafTables(leaves)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = np.vstack(batch[x_col].to_numpy()).astype(np.float64)
            phi = tables.explain(x) @ roll
            yield pd.DataFrame({"feature": out_names, "abs_sum": np.abs(phi).sum(axis=0), "n": len(batch)})

    sums = rows.select(x_col).mapInPandas(partial, "feature string, abs_sum double, n long")
    return sums.groupBy("feature").agg((F.sum("abs_sum") / F.sum("n")).alias("mean_abs"))
