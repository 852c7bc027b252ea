"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Finding the links uses the generalised pigeonhole principle.  The 64 bits are grouped into
partitions of correlated bits; if two fingerprints differ in at most ``t`` bits and the
partition thresholds plus one add up to ``t + 1``, then in some partition they differ by no
more than its threshold (-1 skips a partition).  Dynamic programming picks the thresholds
with the fewest estimated candidates.  Fingerprints are probed by partition value and every
candidate is verified on all 64 bits.

Work is done on distinct fingerprints, so copies never multiply into pairs.  A fingerprint
has at most C(64,1) + C(64,2) = 2080 others within two bits, which bounds the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import byte_texts, sized_broadcast, slices, texts
from riskframe.session import materialize

BITS = 64
SEED = 42


def fingerprint(text: bytes, width: int = 3) -> int:
    """Majority vote per bit over the hashes of all ``width``-word shingles, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8", n)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, 65536):
        votes += np.unpackbits(hashes[start:start + 65536].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">u8")[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``doc_id, text_key, fp`` per input row: a hash of the text and its signed 64-bit fingerprint.

    A text without words, or a null one, has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(t, width) for t in byte_texts(batch)], np.uint64)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(values.view(np.int64))], ["doc_id", "text_key", "fp"])

    rows = texts(df, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_key long, fp long")


def correlated_partitions(fps: DataFrame, parts: int = 4) -> list[list[int]]:
    """Splits the bits into equal groups, each grown around the most correlated free bits."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in slices(batches, 1_000_000):
            values = batch.column("fp").to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
            n, both = n + len(bits), both + bits.T @ bits
        cell = np.arange(BITS * BITS + 1)
        yield pa.record_batch([pa.array(cell), pa.array(np.append(both.ravel(), float(n)))], ["cell", "total"])

    sums = fps.select("fp").mapInArrow(moments, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    flat = np.zeros(BITS * BITS + 1)
    for cell, total in sums.collect():  # always 64 * 64 + 1 cells
        flat[cell] = total
    n = max(flat[-1], 1)
    both = flat[:-1].reshape(BITS, BITS) / n
    mean = both.diagonal()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    likeness = np.abs((both - np.outer(mean, mean)) / np.outer(spread, spread))
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        size, group = len(free) // left, []
        while len(group) < size:
            near = likeness[np.ix_(free, group or free)].sum(1)
            group.append(free.pop(int(near.argmax())))
        groups.append(sorted(group))
    return groups


def _mask(bits: list[int]) -> int:
    """The bits as a signed 64-bit mask."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def candidate_counts(fps: DataFrame, groups: list[list[int]], max_bits: int) -> np.ndarray:
    """Candidates per partition (row) if it were probed with threshold -1, 0, 1, ... (column).

    Threshold 0 is counted exactly from the partition's value counts.  Wider ones scale it by
    the growth of the probed values, of which there are C(b, 0) + ... + C(b, t).
    """
    costs = []
    for group in groups:
        pairs = fps.groupBy((F.col("fp").bitwiseAND(F.lit(_mask(group)))).alias("v")).count().agg(
            F.sum(F.col("count").cast("double") * F.col("count"))).first()[0] or 0.0
        probes = np.cumsum([1.0, *(np.prod([(len(group) - j) / (j + 1) for j in range(t)]) for t in range(1, max_bits + 1))])
        costs.append([0.0, *(pairs * probes)])
    return np.array(costs)


def allocate_thresholds(costs: np.ndarray, max_bits: int) -> list[int]:
    """Thresholds whose values plus one add up to ``max_bits + 1`` at the least total cost."""
    best = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more in range(min(len(row), max_bits + 2 - used)):
                option = (cost + row[more], [*chosen, more - 1])
                if used + more not in step or option < step[used + more]:
                    step[used + more] = option
        best = step
    return best[max_bits + 1][1]


def near_links(fps: DataFrame, max_bits: int = 2, parts: int = 4) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits, each once.

    ``fps`` holds distinct values in ``fp``.  Besides the partition, the other bits are split
    into ``max_bits + 1`` groups of which one must agree as well; this keeps probe groups small
    where many fingerprints share a partition's value.
    """
    groups = correlated_partitions(fps, parts)
    thresholds = allocate_thresholds(candidate_counts(fps, groups, max_bits), max_bits)
    index, probe = [], []
    for k, (group, threshold) in enumerate(zip(groups, thresholds)):
        if threshold < 0:
            continue
        rest = sorted(set(range(BITS)) - set(group))
        flips = reduce(lambda seen, _: seen | {f ^ (1 << b) for f in seen for b in group}, range(threshold), {0})
        for j in range(max_bits + 1):
            mask = F.lit(_mask(group + rest[j::max_bits + 1]))
            slot = F.lit(k * (max_bits + 1) + j)
            key = F.col("fp").bitwiseAND(mask)
            index.append(F.struct(slot.alias("slot"), key.alias("key")))
            probe += [F.struct(slot.alias("slot"), key.bitwiseXOR(F.lit(_mask(
                [b for b in group if f >> b & 1]))).alias("key")) for f in sorted(flips)]

    def spread(keys: list[Column], name: str) -> DataFrame:
        return fps.select(F.col("fp").alias(name), F.explode(F.array(*keys)).alias("at")).select(name, "at.*")

    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    near = (F.col("a") < F.col("b")) & (distance <= max_bits)
    left, right = spread(probe, "a"), spread(index, "b")
    match = (left["slot"] == right["slot"]) & (left["key"] == right["key"]) & near
    return left.join(right, match).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links; the root is the component's smallest node.

    Alternates two star steps: every node links its larger neighbours, then its smaller ones,
    to the smallest it knows, until nothing changes.  Each round is saved to the shared folder.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        edges = materialize(small.where("a <> b").distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                          max_bits: int = 2) -> DataFrame:
    """``doc_id, text_key, fp, component_id`` per input row.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` bits.
    Null ids are ignored for it; a group of null ids only has a null component id.
    """
    return _grouped(df, id_col, text_col, width, max_bits).select(
        "doc_id", "text_key", "fp", F.col("head.doc_id").alias("component_id"))


def _grouped(df: DataFrame, id_col: str, text_col: str, width: int, max_bits: int) -> DataFrame:
    """Fingerprints with ``head``, the first document of the component (by id, nulls last)."""
    marked = materialize(fingerprints(df, id_col, text_col, width))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    distinct = materialize(marked.groupBy("fp").agg(first.alias("least")))
    roots = components(near_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    heads = grouped.groupBy("root").agg(F.min("least").alias("head"))
    return marked.join(grouped.join(heads, "root").select("fp", "head"), "fp")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``df`` with one row per near-duplicate group, that of the smallest id, all columns unchanged.

    Rows that repeat the kept id and text are reduced to one of them.
    """
    own = F.struct("doc_id", "text_key")
    marked = _grouped(df, id_col, text_col, width, max_bits).select(
        own.alias("own"), own.eqNullSafe(F.struct("head.doc_id", "head.text_key")).alias("kept"))
    counts = materialize(marked.groupBy("own", "kept").count().where("NOT kept OR count > 1"))
    tag = F.struct(df[id_col].alias("doc_id"), F.xxhash64(F.coalesce(df[text_col], F.lit(""))).alias("text_key"))
    rows = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), tag.alias("tag"))
    same = F.col("tag").eqNullSafe(F.col("own"))
    kept = rows.join(sized_broadcast(counts.where("NOT kept").select("own")), same, "left_anti")
    again = counts.where("kept").select("own")
    if not again.isEmpty():
        kept = kept.join(again, same, "left_anti").unionByName(
            kept.join(again, same, "left_semi").dropDuplicates(["tag"]))
    return kept.select("row.*")
