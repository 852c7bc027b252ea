"""Forests and boosted trees for random search: all trials and folds are fitted side by side.

Boosting adds hundreds of trees one after another, so a cluster gains little by sharing out one
small tree, but much by fitting many models at once.  Each task therefore fits one model, on a
sample of the labelled rows whose size is bounded (``max_rows``).  Every fitted model is then
applied to all rows of its validation block, and ranked by Spark.

Rows are binned first: a row holds one *slot* per feature, the interval of a number or the level
of a category.  A split sends the slots ``low[s] .. s`` to the left: all intervals up to ``s``, or
the single level ``s``.  So each encoded input of the linear models is a possible split here.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import config
from riskframe.operators.encoding import FeatureEncoder
from riskframe.operators.training import Trial

# Tasks carry these helpers with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32
BLOCK_ROWS = 20_000
NODES_AT_ONCE = 256  # bounds the histograms of a deep tree
UNIT = 2.0 ** 30  # sums of up to 2^23 stay exact
PACK = 2.0 ** 26
JOINT_CELLS = 4096
NODE = np.dtype([("column", "i2"), ("slot", "i2"), ("child", "i4"), ("value", "f4"), ("gain", "f4")])
MODEL_SCHEMA = "fit int, nodes binary, roots binary"


@dataclass
class Slots:
    """Layout of the slots: per slot its feature column, the first slot of its left side, its encoded input."""

    column: np.ndarray
    low: np.ndarray
    inputs: np.ndarray

    @cached_property
    def spans(self) -> list[tuple[int, int]]:
        """First slot and end of every feature column."""
        ends = np.bincount(self.column).cumsum().tolist()
        return list(zip([0, *ends], ends))


class Binning:
    """Intervals of the numeric inputs, from quantiles of the train rows, and levels of the categories."""

    def __init__(self, encoder: FeatureEncoder, train: DataFrame):
        n = len(encoder.numeric) + len(config.BOOLEAN_FEATURES)
        self.levels = encoder.levels
        self.numbers = encoder.encoded_columns()[:n]
        shares = [i / N_BINS for i in range(1, N_BINS)]
        found = train.agg(*(F.percentile_approx(c, shares).alias(f"q{i}") for i, c in enumerate(self.numbers))).first()
        self.edges = [sorted(set(q or [])) for q in found]

    def slots(self) -> Slots:
        column, low, inputs = [], [], []
        for i, edges in enumerate(self.edges):
            low += [len(low)] * (len(edges) + 1)
            column += [i] * (len(edges) + 1)
            inputs += [i] * (len(edges) + 1)
        for i, levels in enumerate(self.levels.values(), len(self.edges)):
            start = inputs[-1] + 1
            low += range(len(low), len(low) + len(levels) + 1)
            column += [i] * (len(levels) + 1)
            # The last slot holds values not seen in training, so no split ever uses it.
            inputs += [*range(start, start + len(levels)), start + len(levels) - 1]
        return Slots(np.array(column), np.array(low), np.array(inputs))

    def codes(self) -> Column:
        """The slots of a row, one per feature."""
        out, start = [], 0
        for value, edges in zip(self.numbers, self.edges):
            out.append(F.lit(start) + sum((F.lit(e) < value).cast("int") for e in edges))
            start += len(edges) + 1
        for feature, levels in self.levels.items():
            place = F.array_position(F.array(*map(F.lit, levels)).cast("array<string>"), F.col(feature))
            out.append(F.when(place > 0, place - 1).otherwise(len(levels)) + start)
            start += len(levels) + 1
        return F.array(*(c.cast("short") for c in out))


# ---- one model -----------------------------------------------------------------------------


def joint_codes(codes: np.ndarray, slots: Slots) -> list[tuple[list[int], list[int], np.ndarray]]:
    """Feature columns joined while their combinations are few: columns, widths and the combination of each row.

    One pass over the rows then counts for several columns.
    """
    groups: list[tuple[list[int], list[int]]] = []
    widths = [end - first for first, end in slots.spans]
    for column in np.argsort(widths, kind="stable")[::-1].tolist():
        for columns, sizes in groups:
            if math.prod(sizes) * widths[column] <= JOINT_CELLS:
                columns.append(column)
                sizes.append(widths[column])
                break
        else:
            groups.append(([column], [widths[column]]))
    return [(columns, sizes, np.ravel_multi_index([codes[:, c] - slots.spans[c][0] for c in columns], sizes))
            for columns, sizes in groups]


def _left_sums(joint: list[tuple[list[int], list[int], np.ndarray]], codes: np.ndarray, slots: Slots,
               measures: Sequence[np.ndarray], rows: np.ndarray, at: np.ndarray, m: int) -> np.ndarray:
    """What a split at each slot would send left: a sum per measure, node and slot."""
    out = np.empty((len(measures), m, len(slots.low)))
    weights = [x[rows] for x in measures]

    def enter(sums: np.ndarray, column: int, found: np.ndarray) -> None:
        first, end = slots.spans[column]
        if slots.low[end - 1] == first:
            found.cumsum(1, out=sums[:, first:end])
        else:
            sums[:, first:end] = found

    for columns, sizes, code in joint:
        cells = math.prod(sizes)
        if len(columns) > 1 and m * cells <= len(rows):
            keys = at * cells
            keys += code[rows]
            for sums, weight in zip(out, weights):
                found = np.bincount(keys, weight, m * cells).reshape(m, *sizes)
                for axis, column in enumerate(columns, 1):
                    enter(sums, column, found.sum(tuple(i for i in range(1, len(sizes) + 1) if i != axis)))
            continue
        for column, width in zip(columns, sizes):
            keys = at * width - slots.spans[column][0]
            keys += codes[:, column][rows]
            for sums, weight in zip(out, weights):
                enter(sums, column, np.bincount(keys, weight, m * width).reshape(m, width))
    return out


def best_splits(left: np.ndarray, right: np.ndarray, totals: np.ndarray, usable: np.ndarray,
                damping: float) -> tuple[np.ndarray, np.ndarray]:
    """Per node the usable slot of highest gain, and that gain."""
    gain = left[0] ** 2 / (left[1] + damping)
    gain += right[0] ** 2 / (right[1] + damping)
    gain[~usable] = -np.inf
    best = gain.argmax(1)
    return best, gain[np.arange(len(best)), best] - totals[0] ** 2 / (totals[1] + damping)


def grow(codes: np.ndarray, slots: Slots, measures: Sequence[np.ndarray], least: float, depth: int, damping: float,
         rng: np.random.Generator, leaves: int | None = None, allowed: np.ndarray | None = None,
         tried: int | None = None, reached: np.ndarray | None = None, joint: list | None = None,
         unpack: Callable[[np.ndarray], np.ndarray] = lambda sums: sums) -> np.ndarray:
    """One tree, grown level by level.

    ``measures`` are gradient and hessian per row and what a leaf must hold ``least`` of, the
    hessian if not given.  With ``leaves``, each level splits its best nodes while the budget
    lasts.  ``allowed`` marks the inputs open to the tree, ``tried`` is their number per node.
    ``reached`` takes the leaf of every row with a hessian.  ``unpack`` makes the measures from sums
    of the given arrays.

    Only the smaller child of a split is summed; the larger one is the rest of its parent.  Measures
    are rounded to a fixed unit, so that sums and differences are exact.
    """
    n_inputs = slots.inputs.max() + 1
    measures = [np.rint(x * UNIT) / UNIT for x in measures]
    joint = joint or joint_codes(codes, slots)
    rows = np.flatnonzero(measures[-1] > 0)
    totals = unpack(np.array([[x[rows].sum()] for x in measures]))
    tree = np.zeros(1, NODE)
    tree["value"] = -totals[0] / (totals[1] + damping)
    todo, n_leaves = [(rows, np.zeros(len(rows), np.int64), np.zeros(1, np.int64), 0, totals, None)], 1
    while todo:
        rows, at, numbers, level, totals, above = todo.pop()
        m = len(numbers)
        if above is None:
            sums = _left_sums(joint, codes, slots, measures, rows, at, m)
        else:
            sizes = np.bincount(at, minlength=m)
            small = np.arange(0, m, 2) + (sizes[1::2] < sizes[::2])
            inside = small[at >> 1] == at
            part = _left_sums(joint, codes, slots, measures, rows[inside], at[inside] >> 1, m // 2)
            sums = np.empty((len(measures), m, len(slots.low)))
            sums[:, small] = part
            sums[:, small ^ 1] = above - part
        left = unpack(sums)
        right = totals[:, :, None] - left
        usable = (left[-1] >= least) & (right[-1] >= least)
        if allowed is not None:
            usable &= allowed[slots.inputs]
        if tried is not None:
            usable &= (rng.random((m, n_inputs)).argsort(1) < tried)[:, slots.inputs]
        best, top = best_splits(left, right, totals, usable, damping)
        split = np.flatnonzero(top > 1e-6)
        if leaves is not None:
            split = np.sort(split[np.argsort(-top[split], kind="stable")[:leaves - n_leaves]])
        if not len(split):
            continue
        n_leaves += len(split)
        slot = best[split]
        totals = np.stack([left[:, split, slot], right[:, split, slot]], 2).reshape(len(left), -1)
        new = np.zeros(2 * len(split), NODE)
        new["value"] = -totals[0] / (totals[1] + damping)
        for name, x in (("column", slots.column[slot]), ("slot", slot), ("gain", top[split]),
                        ("child", len(tree) + 2 * np.arange(len(split)))):
            tree[name][numbers[split]] = x
        children = len(tree) + np.arange(len(new))
        tree = np.concatenate([tree, new])
        if level + 1 == depth and reached is None:
            continue
        place = np.full(m, -1)
        place[split] = 2 * np.arange(len(split))
        if len(split) < m:
            inside = place[at] >= 0
            rows, at = rows[inside], at[inside]
        code = codes[rows, slots.column[best][at]]
        at = place[at] + ((code > best[at]) | (code < slots.low[best][at]))
        if reached is not None:
            reached[rows] = children[at]
        if level + 1 == depth:
            continue
        for start in range(0, len(new), NODES_AT_ONCE):
            part = slice(start, start + NODES_AT_ONCE)
            inside = (at >= start) & (at < start + NODES_AT_ONCE) if len(new) > NODES_AT_ONCE else slice(None)
            todo.append((rows[inside], at[inside] - start, children[part], level + 1, totals[:, part],
                         sums[:, split[start // 2:(start + NODES_AT_ONCE) // 2]]))
    return tree


def predict(nodes: np.ndarray, roots: np.ndarray, codes: np.ndarray, slots: Slots) -> np.ndarray:
    """Sum of the values of the leaves that each row reaches."""
    out = np.zeros(len(codes))
    step = max(1, 1_000_000 // max(len(roots), 1))
    for start in range(0, len(codes), step):
        part = codes[start:start + step]
        at = np.repeat(roots[None], len(part), 0)
        while (inner := nodes["child"][at] > 0).any():
            slot = nodes["slot"][at]
            code = np.take_along_axis(part, nodes["column"][at].astype(np.int64), 1)
            at = np.where(inner, nodes["child"][at] + ((code > slot) | (code < slots.low[slot])), at)
        out[start:start + step] = nodes["value"][at].sum(1, dtype=float)
    return out


def fit(codes: np.ndarray, positive: np.ndarray, slots: Slots, trial: Trial, pos_weight: float,
        seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``nodes, roots`` of a forest or of boosted trees; positives weigh ``pos_weight``."""
    p, rng = trial.params, np.random.default_rng([seed, trial.trial])
    y, weight = positive.astype(float), np.where(positive, pos_weight, 1.0)
    n_inputs = int(slots.inputs.max()) + 1
    codes = np.asfortranarray(codes)  # read column by column
    joint = joint_codes(codes, slots)

    def unpack(sums: np.ndarray) -> np.ndarray:
        positives = np.floor(sums[0] / PACK)
        drawn = sums[0] - positives * PACK
        return np.stack([-pos_weight * positives, drawn + (pos_weight - 1) * positives, drawn])

    trees, margin = [], np.zeros(len(y))
    for _ in range(p["n_estimators"]):
        if trial.family == "forest":
            times = np.bincount(rng.integers(0, max(len(y), 1), len(y)), minlength=len(y)).astype(float)
            share = {"sqrt": n_inputs ** 0.5, "log2": np.log2(n_inputs)}.get(p["max_features"]) or p["max_features"] * n_inputs
            # Draws and positive draws are whole numbers, so one sum holds both.
            tree = grow(codes, slots, (times + PACK * times * y,), p["min_samples_leaf"], p["max_depth"],
                        1e-9, rng, tried=max(1, int(share)), joint=joint, unpack=unpack)
            tree["value"] /= p["n_estimators"]
        else:
            chance = 1 / (1 + np.exp(-margin))
            drawn = weight * (rng.random(len(y)) < p["subsample"])
            allowed = rng.permutation(n_inputs) < max(1, round(p["colsample"] * n_inputs))
            reached = np.zeros(len(y), np.int64)
            # A budget of leaves replaces the limit on depth.
            tree = grow(codes, slots, (drawn * (chance - y), drawn * chance * (1 - chance)), p.get("min_child_weight", 1),
                        p.get("max_depth", -1), 1.0, rng, p.get("num_leaves"), allowed, reached=reached,
                        joint=joint)
            tree["value"] *= p["learning_rate"]
            left_out = np.flatnonzero(reached == 0)
            margin += tree["value"][reached]
            margin[left_out] += predict(tree, np.zeros(1, np.int64), codes[left_out], slots) - tree["value"][0]
        trees.append(tree)
    roots = np.cumsum([0, *map(len, trees)])[:-1]
    for tree, root in zip(trees, roots):
        tree["child"][tree["child"] > 0] += root
    return np.concatenate(trees), roots


def importances(nodes: np.ndarray, slots: Slots) -> np.ndarray:
    """Share of each encoded input in the gain of all splits; zeros for a model without splits."""
    inner = nodes[nodes["child"] > 0]
    gains = np.bincount(slots.inputs[inner["slot"]], inner["gain"], slots.inputs.max() + 1)
    return gains / max(gains.sum(), 1e-12)


# ---- all models ----------------------------------------------------------------------------


def _matrix(codes: pa.Array, n_columns: int) -> np.ndarray:
    return codes.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, n_columns)


def fit_models(train: DataFrame, slots: Slots, fits: Sequence[tuple[Trial, int]], n_train: int, pos_weight: float,
               seed: int = 42, max_rows: int = 200_000) -> DataFrame:
    """``fit, nodes, roots`` of every (trial, rank) in ``fits``, each fitted to the rows below its rank.

    ``train`` holds ``nct_id, rank, label, codes``.  About ``max_rows`` of its rows are used,
    chosen by a hash of their id.
    """
    spark = train.sparkSession
    kept = F.pmod(F.xxhash64("nct_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, max_rows / max(n_train, 1)))
    sample = train.where(kept).select("rank", "label", "codes", "nct_id").toArrow().sort_by([("rank", "ascending"), ("nct_id", "ascending")])
    n_columns = int(slots.column.max()) + 1
    shared = spark.sparkContext.broadcast((
        _matrix(sample["codes"].combine_chunks(), n_columns).astype(np.int16), sample["label"].to_numpy().astype(bool),
        sample["rank"].to_numpy()))
    wanted = list(fits)  # travels with the task, since a broadcast would need the package on the executors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, positive, rank = shared.value
        for batch in batches:
            for i in batch.column("id").to_pylist():
                trial, until = wanted[i]
                n = np.searchsorted(rank, until)
                nodes, roots = fit(codes[:n].astype(np.int64), positive[:n], slots, trial, pos_weight, seed)
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([nodes.tobytes()]), pa.array([roots.tobytes()])],
                                      ["fit", "nodes", "roots"])

    return spark.range(0, len(fits), 1, max(len(fits), 1)).mapInArrow(run, MODEL_SCHEMA)


def score_rows(models: DataFrame, rows: DataFrame, slots: Slots, n_rows: int) -> DataFrame:
    """``fit, label, score``: every model applied to all rows of its ``part``.

    ``rows`` holds ``nct_id, part, label, codes`` and ``models`` a ``part`` each.  Rows travel in
    blocks, so a model is joined once per block and not once per row.
    """
    n_blocks = max(1, n_rows // BLOCK_ROWS)
    blocks = rows.groupBy("part", F.pmod(F.xxhash64("nct_id"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list(F.struct("label", "codes")).alias("rows"))
    n_columns = int(slots.column.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                found = one.column("rows").flatten()
                nodes = np.frombuffer(one.column("nodes")[0].as_py(), NODE)
                roots = np.frombuffer(one.column("roots")[0].as_py(), np.int64)
                score = predict(nodes, roots, _matrix(found.field("codes"), n_columns), slots)
                yield pa.record_batch([pa.array(np.full(len(score), one.column("fit")[0].as_py(), np.int32)),
                                       found.field("label"), pa.array(score)], ["fit", "label", "score"])

    return models.join(blocks, "part").select("fit", "nodes", "roots", "rows").mapInArrow(
        run, "fit int, label boolean, score double")
