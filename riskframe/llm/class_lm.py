"""Class-based bigram language model: scores texts by word classes learned from the corpus.

Every word w of class c after a word of class b has probability P(c | b) * P(w | c).  Classes
come from exchange clustering: a word moves to the class that raises the likelihood of the
training text most, judged from the classes of its neighbours.  Words move in blocks, and the
neighbours' classes are counted anew before each block: words that all move at once keep
following each other's old classes and never settle.  Words that make up a fixed
share of all tokens are clustered; their number is bounded by that share's inverse, at every
corpus size.  All rarer words and unseen ones form one class of their own, in which each keeps
the probability of its own corpus count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved, slices

END = " "  # no word is a space
CHUNK = 32_000_000


def _words(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch, A-Z lowered, and the number of words of each text."""
    text = pc.ascii_trim_whitespace(pc.ascii_lower(batch.column("text")))
    words = pc.ascii_split_whitespace(text)
    lengths = np.where(pc.equal(text, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(words).to_numpy()).astype(np.int64)
    flat = words.flatten()
    return flat.filter(pc.not_equal(flat, "")), lengths


@dataclass
class Classes:
    """The clustered words, the class of each, and the number of classes.

    Two more classes hold the end token and all other words.
    """

    words: pa.Array
    of: np.ndarray
    k: int

    def sequence(self, flat: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Word numbers of all texts, each followed by the end token, after one leading end token.

        The end token has number len(of), any word that is not clustered len(of) + 1.
        """
        ids = pc.index_in(flat, value_set=self.words).fill_null(len(self.of) + 1).to_numpy().astype(np.int64)
        return np.insert(ids, np.append(0, np.cumsum(lengths)), len(self.of))

    def table(self) -> np.ndarray:
        return np.append(self.of, [self.k, self.k + 1])


def count_words(train: DataFrame) -> DataFrame:
    """``word, n`` over all training texts, the end token included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK):
            found = _words(batch)[0].value_counts()
            yield pa.record_batch(
                [pa.concat_arrays([found.field("values"), pa.array([END])]),
                 pa.concat_arrays([found.field("counts"), pa.array([batch.num_rows])])], ["word", "n"])

    return train.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode(train: DataFrame, classes: Classes) -> DataFrame:
    """The word numbers of each text and its end token, as 32-bit integers in ``ids``."""
    shared = train.sparkSession.sparkContext.broadcast(classes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK // 2):
            flat, lengths = _words(batch)
            ids = shared.value.sequence(flat, lengths)[1:].astype(np.int32)
            places = np.append(0, 4 * np.cumsum(lengths + 1)).astype(np.int32)
            buffers = [None, pa.py_buffer(places), pa.py_buffer(ids)]
            yield pa.record_batch([pa.Array.from_buffers(pa.binary(), len(lengths), buffers)], ["ids"])

    return train.select("text").mapInArrow(write, "ids binary")


def class_counts(encoded: DataFrame, classes: Classes, words: range) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of the given words, and how often each class follows each other one.

    The first matrix has one row per given word: next classes, previous classes, and how often
    the word follows itself.  Its size is bounded like the number of clustered words.
    """
    size, end = classes.k + 2, len(classes.of)
    width, n_slots = 2 * size + 1, len(words) * (2 * size + 1)
    row = np.full(end + 2, -1)
    row[words] = np.arange(len(words))
    shared = encoded.sparkSession.sparkContext.broadcast((classes.table(), row))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, row = shared.value
        total = np.zeros(n_slots + size * size, np.int64)
        for batch in slices(batches, CHUNK):
            ids = np.frombuffer(b"".join([np.int32(end).tobytes(), *batch.column("ids").to_pylist()]), np.int32)
            kinds, rows = table[ids], row[ids]
            left, right = np.flatnonzero(rows[:-1] >= 0), np.flatnonzero(rows[1:] >= 0)
            same = left[ids[left] == ids[left + 1]]
            for key in (rows[left] * width + kinds[left + 1], rows[right + 1] * width + size + kinds[right],
                        rows[same] * width + width - 1, n_slots + kinds[:-1] * size + kinds[1:]):
                total += np.bincount(key, minlength=len(total))
        slot = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    sums = encoded.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_slots + size * size)
    total[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return total[:n_slots].reshape(-1, width), total[n_slots:].reshape(size, size)


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(classes: Classes, counts: np.ndarray, neighbours: np.ndarray, words: range | None = None,
             pairs: np.ndarray | None = None) -> np.ndarray:
    """New classes after offering each of ``words`` its best class once, most frequent words first.

    ``neighbours`` has one row for each of them.  Without ``words`` all are offered one, and
    the counts of class ``pairs`` follow from their neighbours.

    The gain is the exact change of the class bigram likelihood, sum of n log n over class
    pairs less twice that over classes, with the neighbours' classes as last counted.
    """
    k, size = classes.k, classes.k + 2
    of = classes.of.copy()
    after, before, itself = neighbours[:, :size], neighbours[:, size:-1], neighbours[:, -1]
    totals = np.bincount(of, counts, size)
    if words is None:
        words, pairs = range(len(of)), np.zeros((size, size))
        np.add.at(pairs, of, after)
        for c in (k, k + 1):  # rows of the two fixed classes, known from their right neighbours
            pairs[c] = np.bincount(of, before[:, c], size)
    else:
        pairs = pairs.copy()

    def shift(c: int, sign: int) -> None:
        pairs[c] += sign * right
        pairs[:, c] += sign * left
        pairs[c, c] += sign * s
        totals[c] += sign * n

    for row, w in enumerate(words):
        old, n, s = of[w], counts[w], itself[row]
        right, left = after[row].copy(), before[row].copy()
        right[old] -= s
        left[old] -= s
        shift(old, -1)
        there, middle = _h(pairs), np.diagonal(pairs)
        gain = (_h(pairs + right) - there).sum(1) + (_h(pairs + left[:, None]) - there).sum(0)
        gain += _h(middle + right + left + s) + _h(middle) - _h(middle + right) - _h(middle + left)
        gain -= 2 * (_h(totals + n) - _h(totals))
        of[w] = gain[:k].argmax()
        shift(of[w], 1)
    return of


def settle(encoded: DataFrame, classes: Classes, counts: np.ndarray, rounds: int | None = None,
           blocks: int = 4, least_rise: float = 1e-3) -> tuple[Classes, np.ndarray]:
    """Moves words until a round raises the likelihood by ``least_rise`` nats a token at most.

    Returns the classes of the highest likelihood and how often each follows each other one.
    ``rounds`` ends the search earlier.
    """
    parts = [range(b, len(classes.of), blocks) for b in range(blocks)]
    best, done = None, 0
    while True:
        neighbours, pairs = class_counts(encoded, classes, parts[0])
        likelihood = _h(pairs).sum() - _h(pairs.sum(0)).sum() - _h(pairs.sum(1)).sum()
        rise = np.inf if best is None else likelihood - best[0]
        if rise > 0:
            best = likelihood, classes, pairs
        if rise <= least_rise * pairs.sum() or done == rounds or not len(classes.of):
            return best[1:]
        for part in parts:
            if part.start:
                neighbours, pairs = class_counts(encoded, classes, part)
            classes = Classes(classes.words, exchange(classes, counts, neighbours, part, pairs), classes.k)
        done += 1


def score_texts(df: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", n_classes: int = 32,
                rounds: int | None = None, min_share: float = 5e-6) -> DataFrame:
    """Log10 probabilities of every text under a model of the texts that are not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per input
    row.  ``base_score`` is that of add-one word frequencies, ``score`` that of the class model.
    A null text counts as empty and scores its end token; a null ``held_out`` is false.
    Words change classes until the likelihood settles, or for ``rounds`` rounds at most.
    """
    spark = df.sparkSession
    rows = df.select(df[id_col].alias("doc_id"), F.coalesce(df[text_col], F.lit("")).alias("text"),
                     F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = rows.where("NOT held_out")
    counts = saved(count_words(train), "word-counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = (F.col("n") >= max(min_share * n, 2)) & (F.col("word") != END)
    top = counts.where(frequent).toArrow().sort_by([("n", "descending"), ("word", "ascending")])  # at most 1 / min_share words
    word_counts = top["n"].to_numpy().astype(float)
    classes = Classes(top["word"].combine_chunks().cast(pa.string()), np.arange(len(top)) % n_classes, n_classes)
    classes, pairs = settle(saved(encode(train, classes), "word-numbers"), classes, word_counts, rounds)

    # Transitions are mixed with one count spread by class frequency.
    size = n_classes + 2
    share = (pairs.sum(0) + 1) / (pairs.sum() + size)
    step = np.log10((pairs + share) / (pairs.sum(1, keepdims=True) + 1))
    in_class = np.bincount(classes.of, word_counts, n_classes)
    emit = np.append(np.log10(word_counts / in_class[classes.of]), [0.0, 0.0])
    base = np.append(np.log10(word_counts + 1), [0.0, 0.0])

    # Rarer words give up a discount each, which together is the probability of an unseen word.
    rare = counts.where(~frequent & (F.col("word") != END))
    n_rare, v_rare, once, twice = rare.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(once / max(once + 2 * twice, 1), 0.95)
    model = spark.sparkContext.broadcast((classes, step, emit, base))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row with what is known here, and one row per distinct rarer word."""
        own, step, emit, base = model.value
        for batch in slices(batches, 16_000_000):
            flat, lengths = _words(batch)
            ids = own.sequence(flat, lengths)
            kinds = own.table()[ids]
            ends = np.cumsum(lengths + 1)
            ids = ids[1:]
            sums = [np.add.reduceat(x, ends - lengths - 1) for x in (
                step[kinds[:-1], kinds[1:]] + emit[ids], base[ids], (ids < len(own.of)).astype(float))]
            other = pa.array(np.delete(ids, ends - 1) == len(own.of) + 1)
            keys = batch.column("row")
            pairs = pa.table({"row": keys.take(pa.array(np.repeat(np.arange(len(keys)), lengths))).filter(other), "word": flat.filter(other)})
            pairs = pairs.group_by(["row", "word"]).aggregate([([], "count_all")])
            # A word of its own keeps the text's row apart from all counted words.
            alone = pc.binary_join_element_wise(END, keys.cast(pa.string()), "")
            yield pa.record_batch(
                [keys, alone, pa.nulls(len(keys), pa.int64()), pa.array(lengths + 1), *map(pa.array, sums),
                 batch.column("doc_id"), batch.column("held_out")], names)
            blank = [pa.nulls(len(pairs), t) for t in (pa.int64(), pa.float64(), pa.float64(), pa.float64())]
            for part in pairs.to_batches():
                m = part.num_rows
                yield pa.record_batch(
                    [part["row"], part["word"], part["count_all"], *(b.slice(0, m) for b in blank),
                     pa.nulls(m, batch.schema.field("doc_id").type), pa.nulls(m, pa.bool_())], names)

    names = ["row", "word", "times", "n_tokens", "score", "base", "known", "doc_id", "held_out"]
    schema = f"row long, word string, times long, n_tokens long, score double, base double, known double, doc_id {id_type}, held_out boolean"
    parts = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(measure, schema)
    found = parts.join(counts, "word", "left")
    log_word = F.log10(F.when(F.col("n").isNull(), discount * v_rare + 1).otherwise(F.col("n") - discount) / (n_rare + 1))
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    totals = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.sum(F.coalesce("known", F.when(F.col("n").isNotNull(), F.col("times")), F.lit(0.0))) + int(ends > 0)).cast("long").alias("n_known"),
        F.sum(F.coalesce("base", F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1.0))).alias("base"),
        F.sum(F.coalesce("score", F.col("times") * log_word)).alias("score"))
    return totals.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"), "score")
