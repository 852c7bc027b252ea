"""Hard negatives: vectors of another label that lie almost as close to an anchor as its positives.

The rows are indexed as an inverted multi-index.  Each vector is cut into two halves, each half
is matched to the nearest code of a small codebook, and the pair of codes names the vector's
cell.  For an anchor, a half can score at most the product with the code plus the anchor's length
times the code's radius.  A heap takes the cells in order of their summed bounds, starting from
the best code of each half.  The search for a score window ends when enough vectors inside it
score higher than the next bound, or when that bound lies below it; then no cell left can change
the answer, which is therefore exact.

Codebooks are fitted on a bounded sample and only decide which rows share a cell.  Cells are
dealt out to shards of bounded size; a cell that is larger is cut into slices.  Anchors travel to
the shards in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import saved
from riskframe.session import materialize

SAMPLE_ROWS = 20_000
CODES = 16  # per half
SHARD_ROWS = 20_000
BLOCK_ANCHORS = 10_000


def fit_codebook(points: np.ndarray, codes: int = CODES, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Centres of k-means with at most ``codes`` clusters."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:codes]]
    for _ in range(rounds):
        own = nearest_code(points, centres)
        centres = np.array([points[own == k].mean(0) if (own == k).any() else c for k, c in enumerate(centres)])
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


class MultiIndex:
    """The vectors of one shard, sorted by cell, with the radius of every code that occurs."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, halves: list[np.ndarray]):
        middle = vectors.shape[1] // 2
        parts = vectors[:, :middle], vectors[:, middle:]
        codes = [nearest_code(p, h) for p, h in zip(parts, halves)]
        cell = codes[0] * CODES + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.vectors, self.labels = vectors[self.order], labels[self.order]
        found, start = np.unique(cell[self.order], return_index=True)
        self.cells = dict(zip(found.tolist(), zip(start.tolist(), [*start[1:].tolist(), len(cell)])))
        self.middle, self.codes, self.centres, self.radii = middle, [], [], []
        for part, code, half in zip(parts, codes, halves):
            own = np.unique(code)
            away = np.sqrt(((part - half[code]) ** 2).sum(1))
            self.codes.append(own)
            self.centres.append(half[own])
            self.radii.append(np.array([away[code == k].max() for k in own]))

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """The most that any stored half of each code can score with each anchor's half."""
        parts = anchors[:, :self.middle], anchors[:, self.middle:]
        # The last factor covers rounding.
        return [p @ c.T + np.sqrt((p ** 2).sum(1))[:, None] * (r * (1 + 1e-9) + 1e-6)
                for p, c, r in zip(parts, self.centres, self.radii)]

    def search(self, anchor: np.ndarray, bounds: list[np.ndarray], usable: Callable, windows: np.ndarray, k: int) -> tuple:
        """Rows and scores of the ``k`` best usable rows in each window ``[low, high]``, as one set.

        ``usable`` tells which labels count.  Among equal scores earlier rows come first.
        """
        by_bound = [np.argsort(-b, kind="stable") for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, by_bound))
        code = [c[o].tolist() for c, o in zip(self.codes, by_bound)]
        low, high = windows[:, 0].min(), windows[:, 1].max()
        rows, scores = np.empty(0, np.int64), np.empty(0)
        heap, seen = [(-first[0] - second[0], 0, 0)], {(0, 0)}
        # ``low`` is the least score that can still enter a window's best ones.
        while heap and -heap[0][0] >= low:
            _, i, j = heapq.heappop(heap)
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(first) and b < len(second) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-first[a] - second[b], a, b))
            start, stop = self.cells.get(code[0][i] * CODES + code[1][j], (0, 0))
            found = self.vectors[start:stop] @ anchor
            hits = np.flatnonzero((found >= low) & (found <= high))
            hits = hits[usable(self.labels[start + hits])]
            if len(hits):
                rows = np.append(rows, self.order[start + hits])
                scores = np.append(scores, found[hits])
                keep, low = best_in_windows(rows, scores, windows, k)
                rows, scores = rows[keep], scores[keep]
        return rows, scores


def best_in_windows(rows: np.ndarray, scores: np.ndarray, windows: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Places of the ``k`` best of each window, and the least score that could still displace one."""
    order = np.lexsort((rows, -scores))
    inside = (scores[order] >= windows[:, :1]) & (scores[order] <= windows[:, 1:])
    count = inside.cumsum(1)
    last = np.where(count[:, -1] >= k, scores[order][(count >= k).argmax(1)], windows[:, 0])
    return order[(inside & (count <= k)).any(0)], last.min()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors stored as bytes, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def indexed_rows(df: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str,
                 scale: float) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows that take part, each with its cell, saved; and the codebooks of both halves."""
    vector = F.transform(df[vector_col], lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.forall(df[vector_col], lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    rows = df.where(df[label_col].isNotNull() & df[id_col].isNotNull() & (F.size(df[vector_col]) > 0) & finite).select(
        df[id_col].alias("id"), F.xxhash64(df[label_col]).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        vector.alias("vector"))
    every = max(1, -(-rows.count() // SAMPLE_ROWS))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("vector").toArrow()["vector"].to_pylist()
    size = Counter(map(len, sample)).most_common(1)[0][0] if sample else 0
    usual = [v for v in sample if len(v) == size]
    points = np.array(usual).reshape(len(usual), size)
    halves = [fit_codebook(p) for p in (points[:, :size // 2], points[:, size // 2:])] if len(points) else []
    shared = df.sparkSession.sparkContext.broadcast(halves)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            one, two = (nearest_code(p, h) for p, h in zip((found[:, :size // 2], found[:, size // 2:]), shared.value))
            yield pa.record_batch(
                [*(batch.column(c) for c in ("row", "id", "label", "anchor")), pa.array((one * CODES + two).astype(np.int32)),
                 pa.array([v.tobytes() for v in found], pa.binary())], ["row", "id", "label", "anchor", "cell", "vector"])

    id_type = rows.schema["id"].dataType.simpleString()
    numbered = rows.where(F.size("vector") == size).withColumn("row", F.monotonically_increasing_id())
    schema = f"row long, id {id_type}, label long, anchor boolean, cell int, vector binary"
    return saved(numbered.mapInArrow(encode, schema), "vectors"), halves


def shard_plan(cells: list[tuple[int, int]], most: int) -> tuple[list[tuple[int, int, int]], int]:
    """``(cell, first shard, slices)`` for ``(cell, rows)``, and the number of shards.

    Small cells share a shard; one of more than ``most`` rows has several to itself.
    """
    plan, shard, filled = [], 0, 0
    for cell, n in sorted(cells):
        if filled and filled + n > most:
            shard, filled = shard + 1, 0
        slices = -(-n // most)
        plan.append((cell, shard, slices))
        filled = filled + n if slices == 1 else most
        shard += slices - 1
    return plan, shard + bool(cells)


def mine_hard_negatives(df: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", k: int = 5, margin: tuple[int, int] = (80, 100),
                        scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of the vectors with components ``floor(scale * x)``, exact below
    2^53; higher ones come first, ties by smaller id.  The positives of an anchor are its ``k``
    best other rows of the same label.  For each of them the ``k`` best rows of other labels are
    returned whose score lies between the two ``margin`` percentages of the positive's.

    Rows with a null id, label or vector, or with a null or non-finite component take no part, nor
    do vectors whose length is not the usual one.  A repeated row counts as another row.  Anchors
    without positives, and positives without such negatives, have no rows.
    """
    spark = df.sparkSession
    rows, halves = indexed_rows(df, is_anchor, id_col, vector_col, label_col, scale)
    plan, n_shards = shard_plan([tuple(r) for r in rows.groupBy("cell").count().collect()], SHARD_ROWS)  # CODES ** 2 cells
    cells = F.broadcast(spark.createDataFrame(plan, "cell int, first int, slices int"))
    anchors = rows.where("anchor")
    n_blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    shards = rows.join(cells, "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("row"), "slices")).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.col("row").alias("number"), "id", F.col("label").alias("kind"), F.col("vector").alias("point"))
    id_type = rows.schema["id"].dataType.simpleString()

    def best(asking: DataFrame, same_label: bool) -> DataFrame:
        """The ``k`` best rows of each wanted window: ``row`` and ``wanted`` of the anchor, ``id, score, rank``."""
        def search(shard: pa.Table, asking: pa.Table) -> pa.Table:
            out = []
            if len(shard) and len(asking):
                shard = shard.sort_by([("id", "ascending"), ("number", "ascending")])
                index = MultiIndex(_matrix(shard["point"]), shard["kind"].to_numpy(), halves)
                numbers, vectors = shard["number"].to_numpy(), _matrix(asking["vector"])
                bounds = index.bounds(vectors)
                for q, (own, label, wanted) in enumerate(zip(*(asking[c].to_pylist() for c in ("row", "label", "wanted")))):
                    windows = np.array([(w["low"], w["high"]) for w in wanted], float)
                    usable = (lambda x, y=label: x == y) if same_label else (lambda x, y=label: x != y)
                    # An anchor may find itself, so one more is asked for.
                    found, scores = index.search(vectors[q], [b[q] for b in bounds], usable, windows, k + same_label)
                    other = numbers[found] != own
                    for w, (low, high) in enumerate(windows):
                        inside = other & (scores >= low) & (scores <= high)
                        out += [(own, w, at, score) for at, score in zip(found[inside].tolist(), scores[inside].tolist())]
            own, w, at, score = zip(*out) if out else [()] * 4
            return pa.table({"row": pa.array(own, pa.int64()), "window": pa.array(w, pa.int32()),
                             "id": shard["id"].take(pa.array(at, pa.int64())), "score": pa.array(score, pa.float64()).cast(pa.int64())})

        sent = asking.select(
            F.explode(F.sequence(F.lit(0), F.lit(max(n_shards, 1) - 1))).alias("shard"),
            F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int").alias("block"), "row", "label", "vector", "wanted")
        found = shards.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInArrow(
            search, f"row long, window int, id {id_type}, score long")
        order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    positives = best(anchors.withColumn("wanted", everything), True)
    # Whole scores between two percentages of the positive's: none if it is negative.
    low, high = (F.expr(f"{rounding}({p}BD * score / 100)").cast("double") for rounding, p in zip(("ceil", "floor"), margin))
    wanted = positives.select("row", F.struct("rank", "id", "score", low.alias("low"), high.alias("high")).alias("w")).where(
        "w.low <= w.high").groupBy("row").agg(F.array_sort(F.collect_list("w")).alias("wanted"))
    asking = materialize(anchors.join(wanted, "row"))
    negatives = best(asking, False).withColumnRenamed("id", "negative_id").withColumnRenamed("score", "negative_score")
    pair = asking.select("row", F.col("id").alias("anchor_id"), F.posexplode("wanted").alias("window", "w"))
    return negatives.join(pair, ["row", "window"]).select(
        "anchor_id", F.col("w.id").alias("positive_id"), F.col("rank").cast("int").alias("rank"), "negative_id",
        F.col("w.score").alias("positive_score"), "negative_score")
