"""MinHash near-duplicates: documents whose sets of word shingles overlap almost completely.

Table keys come from tensored banding.  Two small collections hold ``m`` bands each, every band a
few minhashes.  A table key joins one band of the first collection with one of the second, which
gives ``m * m`` tables from ``2 * m`` bands, about a square root of the minhashes that separate
tables would take.  A pair at the lowest accepted similarity shares some key unless all bands of
one collection fail: with the defaults, 2 times in 100,000.

Equal sets are merged first.  Sets with a common key are candidates, and every link is confirmed on
the full shingle sets.  First each set is compared with the most central one of each of its keys,
the one that shares most keys with others, such as the original of many edited copies.  In crowded
keys that leaves pairs open; those of different groups so far are then compared too, each at the
first key it shares, if the sizes and a parity sketch of the sets, exact bounds both, allow the
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import ascii_lower, byte_texts, saved, sized_broadcast, slices, texts
from riskframe.llm.simhash import components
from riskframe.session import materialize

BANDS = 12  # per collection
ROWS = 3  # minhashes per band
SKETCH_WORDS = 16  # of 64 parity bits

_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 1 << 64, 2 * BANDS * ROWS, np.uint64) | np.uint64(1)
OFFSETS = _random.integers(0, 1 << 64, 2 * BANDS * ROWS, np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word shingles of a lower-case text.

    A text of fewer words has one shingle, one without words none.
    """
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
    n = min(width, len(hashes))
    found = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        found = _mix(found * STEP + hashes[k:k + len(found)])
    return np.unique(found)


def bands(found: np.ndarray) -> np.ndarray:
    """One hash per band of both collections, from the minhashes of a set."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(found), 4096):
        part = found[start:start + 4096]
        least = np.minimum(least, (part * FACTORS[:, None] + OFFSETS[:, None]).min(1))
    out = np.zeros(2 * BANDS, np.uint64)
    for row in least.reshape(2 * BANDS, ROWS).T:
        out = _mix(out * STEP + row)
    return out


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """For each of 1024 places whether an odd number of elements falls on it.

    Two sets differ in at least as many elements as their sketches in bits.
    """
    bits = np.bincount((found >> np.uint64(20)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def described_texts(rows: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, digest, bands, sketch`` per row, without the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, width) for t in byte_texts(batch)]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                 pa.array([bands(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                 pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "digest", "bands", "sketch"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_key string, n_shingles long, "
                                "digest binary, bands array<long>, sketch array<long>")


def table_keys(sets: DataFrame) -> DataFrame:
    """``key, i, j, node``: every band of the first collection joined with every one of the second."""
    place = F.posexplode(F.slice("bands", 1, BANDS)).alias("i", "one")
    halves = sets.select("node", place, F.slice("bands", BANDS + 1, BANDS).alias("others"))
    return halves.select("node", "i", "one", F.posexplode("others").alias("j", "two")).select(
        F.xxhash64("i", "one", "j", "two").alias("key"), F.col("i").cast("byte").alias("i"), F.col("j").cast("byte").alias("j"), "node")


def _possible(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be as similar as asked, by their sizes and sketches."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    apart = sum(F.bit_count(F.get("a.sketch", k).bitwiseXOR(F.get("b.sketch", k))) for k in range(SKETCH_WORDS))
    # At similarity s the sets differ in at most (1 - s) / (1 + s) of the sum of their sizes.
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * apart <= (100 - percent) * (a + b))


def _first_shared() -> Column:
    """Whether bands ``i`` and ``j`` are the first of their collections that sets ``a`` and ``b`` share."""
    same = F.zip_with("a.bands", "b.bands", lambda x, y: x == y)
    return (F.array_position(F.slice(same, 1, BANDS), True) == F.col("i") + 1) & (
        F.array_position(F.slice(same, BANDS + 1, BANDS), True) == F.col("j") + 1)


def confirmed(pairs: DataFrame, sets: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) whose full shingle sets are similar enough, by the texts of ``rows``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            before, left, good = None, None, []
            for a, b in zip(byte_texts(batch, "text_a"), byte_texts(batch, "text_b")):
                if a != before:
                    before, left = a, shingles(a, width)
                right = shingles(b, width)
                both = len(np.intersect1d(left, right, assume_unique=True))
                good.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    pairs = materialize(pairs)
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = materialize(sets.select("node", "text_key").join(nodes, "node", "left_semi"))
    # Copies of a text are merged within each task before they are shuffled.
    found = rows.join(sized_broadcast(wanted), "text_key").groupBy("node").agg(F.first("text").alias("text"))
    found = saved(found, "candidates")
    for side in "ba":
        pairs = pairs.join(found.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
    return materialize(pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def near_duplicate_links(sets: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b``: enough confirmed links between ``sets`` to connect all that are linked."""
    keys = table_keys(sets)
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(keys.join(sizes, "key"), "shared-keys")  # most sets share none
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    central = shared.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("head"))
    about = sets.select("node", F.struct("n_shingles", "sketch", "bands").alias("about"))

    def possible(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(about.select(F.col("node").alias(f"{side}_node"), F.col("about").alias(side)), f"{side}_node")
        return pairs.where(_possible(percent)).select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))

    first = shared.join(central, "key").where("head <> node").select(F.col("head").alias("a_node"), F.col("node").alias("b_node"))
    links = confirmed(possible(first.distinct()), sets, rows, width, percent)

    # Sets of one key that are still in different groups.
    groups = components(links)
    placed = shared.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_keys = placed.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    left = saved(placed.join(open_keys.select("key"), "key", "left_semi").join(about, "node"), "open-keys")
    a, b = (left.select("key", "i", "j", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "root")), F.col("about").alias(side))
            for side in "ab")
    apart = (F.col("a_node") < F.col("b_node")) & (F.col("a_root") != F.col("b_root"))
    more = a.join(b, ["key", "i", "j"]).where(apart & _possible(percent) & _first_shared())
    return links.unionByName(confirmed(more.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")), sets, rows, width, percent))


def near_duplicate_sets(df: DataFrame, width: int = 5, percent: int = 85, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per input row.

    A document's set holds its distinct ``width``-word shingles, A-Z lowered; with fewer words the
    whole sequence is one.  Documents are linked if their sets share at least ``percent`` of their
    union.  ``component_id`` is the smallest id reachable over links, and ``kept`` marks its row.
    A document without words, or with a null text, is linked with nothing, not even its like.
    Null ids are ignored for the component; a component of null ids only has a null one, and its
    rows are kept.  Repeated rows are marked alike.
    """
    rows = texts(df, id_col, text_col).withColumn("text", ascii_lower(F.col("text"))).withColumn("text_key", F.md5("text"))
    marked = saved(described_texts(rows, width), "shingle-sets")
    merged = marked.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n"),
        F.min(F.struct("text_key", "n_shingles", "bands", "sketch")).alias("set"))
    sets = saved(merged.select("digest", "least", "n", "set.*", F.monotonically_increasing_id().alias("node")), "distinct-sets")

    groups = components(near_duplicate_links(sets, rows, width, percent))
    grouped = sets.join(groups, "node", "left").select("digest", "least", "n", F.coalesce("root", "node").alias("root"))
    heads = grouped.groupBy("root").agg(F.min("least").alias("component"), F.sum("n").alias("size")).where("size > 1")
    # Only documents with a like need another row's id.
    joint = materialize(grouped.join(heads, "root").select("digest", "component"))
    found = marked.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(
        sized_broadcast(joint), "digest", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
