"""Spelling variants: words one edit apart, each led to the frequent form it probably stands for.

A word is a point in the space of letter counts.  Inserting or deleting a letter moves it by an
L1 distance of one, replacing a letter by two, so the words near another one lie in a small ball
around it, within the words of the same length or of one letter more.  Each length has a k-d tree
whose leaves are the units of distribution.  A word is sent to every leaf whose box its ball
meets.  There a second tree over the leaf's own words prunes again, and what is left is compared
letter by letter.

The upper trees are grown from a bounded sample of the words.  It only decides where the boxes
are cut: every word is indexed and every word searches, whatever the sample holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved, slices, texts
from riskframe.session import materialize

# Words consist of a-z (A-Z are lowered) and U+00C0 to U+00FF, so one byte holds a letter.
LETTERS = bytes(range(97, 123)) + bytes(range(0xC0, 0x100))
RUNS = bytes(b if b in LETTERS else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
PLACE = np.zeros(256, np.int64)
PLACE[list(LETTERS)] = np.arange(len(LETTERS))

SAMPLE_WORDS = 100_000
LEAF_WORDS = 10_000  # words indexed by one task
SEARCH_WORDS = 10_000  # words that search it at a time
BUCKET_WORDS = 48
CHUNK = 4_000_000


def count_words(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word, n`` for every maximal run of letters in the texts, A-Z lowered."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16_000_000):
            found = Counter()
            for text in batch.column("text").to_pylist():
                found.update(text.encode("latin-1", "replace").translate(RUNS).split())
            words = [w.decode("latin-1") for w in found]
            yield pa.record_batch([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    rows = texts(df, id_col, text_col).select("text")
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


# ---- k-d trees over letter counts ---------------------------------------------------------


def codes(words: list[bytes]) -> np.ndarray:
    """The letters of words of one length, one row each."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row."""
    n, size = len(letters), len(LETTERS)
    slots = np.arange(n)[:, None] * size + PLACE[letters]
    return np.bincount(slots.ravel(), minlength=n * size).reshape(n, size).astype(np.int32)


def grow(points: np.ndarray, most: float) -> tuple[object, list[np.ndarray]]:
    """A k-d tree and the rows in each of its leaves.

    A node is (letter, cut, left, right), with counts up to ``cut`` to the left; a leaf is its
    number.  A leaf holds at most ``most`` rows unless all of its rows are equal.
    """
    leaves: list[np.ndarray] = []

    def split(rows: np.ndarray):
        if len(rows) > most:
            spread = points[rows].std(0)
            letter = int(spread.argmax())
            if spread[letter] > 0:
                values = points[rows, letter]
                cut = min(int(np.median(values)), int(values.max()) - 1)
                low = values <= cut
                return letter, cut, split(rows[low]), split(rows[~low])
        leaves.append(rows)
        return len(leaves) - 1

    return split(np.arange(len(points))), leaves


def visits(tree, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows of ``points`` whose ball of L1 radius ``reach`` meets the leaf's box."""
    stack = [(tree, np.arange(len(points)), np.zeros(len(points), np.int32), {})]
    while stack:
        node, rows, far, box = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        letter, cut, left, right = node
        x = points[rows, letter]
        low, high = box.get(letter, (0, np.iinfo(np.int32).max))
        rest = far - np.maximum(np.maximum(low - x, x - high), 0)  # distance over the other letters
        for child, (a, b) in ((left, (low, cut)), (right, (cut + 1, high))):
            distance = rest + np.maximum(np.maximum(a - x, x - b), 0)
            near = distance <= reach
            stack.append((child, rows[near], distance[near], {**box, letter: (a, b)}))


# ---- comparing words ----------------------------------------------------------------------


def _parity(letters: np.ndarray) -> np.ndarray:
    """One bit per letter that occurs an odd number of times; an edit flips two bits at most."""
    return np.bitwise_xor.reduce(np.uint64(1) << (PLACE[letters] % 64).astype(np.uint64), axis=1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b`` by one replaced or inserted letter."""
    n = a.shape[1]
    if n == b.shape[1]:
        return (a != b).sum(1) == 1
    head, tail = a == b[:, :-1], a == b[:, 1:]
    same_head = np.where(head.all(1), n, head.argmin(1))
    same_tail = np.where(tail.all(1), n, tail[:, ::-1].argmin(1))
    return same_head + same_tail >= n


def near_pairs(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``i`` of ``other`` and ``j`` of ``own`` that are one edit apart.

    The words of ``other`` are as long as those of ``own`` or one letter shorter.
    """
    tree, buckets = grow(letter_counts(own), BUCKET_WORDS)
    odd_own, odd_other = _parity(own), _parity(other)
    reach = 2 if own.shape[1] == other.shape[1] else 1
    most = max(1, CHUNK // own.shape[1])  # pairs compared letter by letter at a time
    found, waiting, n_waiting = [], [], 0

    def compare() -> None:
        i, j = map(np.concatenate, zip(*waiting))
        for k in range(0, len(i), most):
            good = _one_edit(other[i[k:k + most]], own[j[k:k + most]])
            found.append((i[k:k + most][good], j[k:k + most][good]))

    for start in range(0, len(other), SEARCH_WORDS):
        for leaf, rows in visits(tree, letter_counts(other[start:start + SEARCH_WORDS]), reach):
            i, bucket = rows + start, buckets[leaf]
            step = max(1, CHUNK // (8 * len(bucket)))
            for at in range(0, len(i), step):
                x, y = np.nonzero(np.bitwise_count(odd_other[i[at:at + step]][:, None] ^ odd_own[bucket]) <= reach)
                waiting.append((i[at + x], bucket[y]))
                n_waiting += len(x)
                if n_waiting > most:
                    compare()
                    waiting, n_waiting = [], 0
    if waiting:
        compare()
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    i, j = map(np.concatenate, zip(*found))
    return i, j


def _best(of: np.ndarray, partner: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: how many partners it has, and the most frequent, the first in order among equals."""
    order = np.lexsort((partner, -n[partner], of))
    word, first, count = np.unique(of[order], return_index=True, return_counts=True)
    return word, count, partner[order][first]


# ---- distribution -------------------------------------------------------------------------

PARTIAL = "word string, n_near long, best_n long, best string"


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best_n, best`` per word that has near ones, from a saved table of ``word, n``.

    ``best`` is the near word of largest ``n``, the first in code-point order among equals.
    """
    every = max(1, -(-words.count() // SAMPLE_WORDS))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toArrow()["word"].to_pylist()
    by_length: dict[int, list[bytes]] = {}
    for w in sorted(sample):
        by_length.setdefault(len(w), []).append(w.encode("latin-1"))
    trees = {n: grow(letter_counts(codes(own)), LEAF_WORDS / every)[0] for n, own in by_length.items()}
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def by_lengths(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The rows of each word length, with the letter counts."""
        raw = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            for part in np.array_split(rows, -(-len(rows) * int(n) // CHUNK)):
                yield int(n), part, letter_counts(codes([raw[k] for k in part]))

    def route(own: bool):
        """Sends words to their own leaf, or to all leaves that may hold near ones."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for n, rows, points in by_lengths(batch):
                    for length, reach in ((n, 0),) if own else ((n, 2), (n + 1, 1)):
                        for leaf, inside in visits(shared.value.get(length, 0), points, reach):
                            part = batch.take(pa.array(rows[inside]))
                            key = [pa.array(np.full(len(inside), v, np.int32)) for v in (length, leaf)]
                            yield pa.record_batch([*key, *part.columns], ["length", "leaf", "word", "n"])
        return run

    place = "length int, leaf int, word string, n long"
    index = words.mapInArrow(route(True), place)
    # The sample leaves some leaves fuller than others; those are indexed in several parts.
    parts = materialize(index.groupBy("length", "leaf").agg(F.ceil(F.count("*") / LEAF_WORDS).cast("int").alias("parts")))
    parts = F.broadcast(parts)  # one row per leaf, few beside the words
    index = index.join(parts, ["length", "leaf"]).select(
        "length", "leaf", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(True).alias("own"), "word", "n")
    search = words.mapInArrow(route(False), place).join(parts, ["length", "leaf"]).select(
        "length", "leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("own"), "word", "n")

    def compare(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("word")
        word, n = leaf["word"].to_pylist(), leaf["n"].to_numpy()
        raw = [w.encode("latin-1") for w in word]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        own = np.flatnonzero(leaf["own"].to_numpy())
        searching = ~leaf["own"].to_numpy()
        results = []
        for shorter in (0, 1):
            other = np.flatnonzero(searching & (size == size[own[0]] - shorter)) if len(own) else own
            if not len(other):
                continue
            i, j = near_pairs(codes([raw[k] for k in own]), codes([raw[k] for k in other]))
            results.append(_best(other[i], own[j], n))
            if shorter:  # the longer word does not search here
                results.append(_best(own[j], other[i], n))
        of, count, best = (np.concatenate(x) for x in zip(*results)) if results else [np.empty(0, np.int64)] * 3
        names = leaf["word"].combine_chunks()
        return pa.table({"word": names.take(pa.array(of)), "n_near": pa.array(count, pa.int64()),
                         "best_n": pa.array(n[best], pa.int64()), "best": names.take(pa.array(best))})

    found = index.unionByName(search).groupBy("length", "leaf", "part").applyInArrow(compare, PARTIAL)
    first = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", (-F.col("first.n")).alias("best_n"), F.col("first.word").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the end of the chain of forms, by doubling its reach.

    Each form occurs at least ``ratio`` times as often as its word, so chains are short and never close.
    """
    reached, before = materialize(forms.select("word", F.col("form").alias("root"))), None
    while True:
        state = reached.agg(F.sum(F.xxhash64("word", "root").cast("decimal(38,0)"))).first()[0]
        if state == before:
            break
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached, before = materialize(reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))), state
    return reached


def spelling_variants(df: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per distinct word of the texts: ``word, n, n_near, form, form_n, root``.

    Words are maximal runs of letters (A-Z, a-z, U+00C0 to U+00FF; A-Z are lowered) with at least
    ``min_length`` letters and ``min_count`` occurrences.  Near words differ by one inserted,
    deleted or replaced letter.  ``form`` is the near word that occurs most often (the first in
    code-point order among equals) if it occurs at least ``ratio`` times (more than once) as often
    as the word, otherwise null.  ``root`` follows the forms to the last.  A null text counts as
    empty, repeated rows count again, other columns and null ids have no effect.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1")
    counted = count_words(df, id_col, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = saved(counted, "words")
    frequent = F.col("best_n") >= F.col("n") * ratio
    rows = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best")).alias("form"), F.when(frequent, F.col("best_n")).alias("form_n")))
    return rows.join(roots(rows.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
