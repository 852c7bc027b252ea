"""Substring deduplication: removes long word passages that also occur elsewhere.

A window is ``width`` consecutive words.  Counting every window of a corpus exactly would
move as many hashes as there are words, so a count-min sketch comes first.  A window is
entered under its anchor, the short word run with the smallest hash inside it: equal windows
have equal anchors at equal places, so the count of an anchor's cell is never below that of
its windows, while neighbouring windows share an anchor and the sketch stays small.
The sketch has ``DEPTH`` rows of 2^32 counters, each row with a hash of its own.  Partition
sketches are merged by adding, one block of counters at a time.  An anchor's estimate is the least
of its counters; which of them exceed one goes into bitmaps of fixed size, and a second pass
exactly groups only the windows estimated repeated.  No repeated window is lost, whatever the
sketch's load.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.llm.common import byte_texts, slices, texts

STEP = np.uint64(0x9E3779B97F4A7C15)
DEPTH = 2  # counter rows
BLOCK_BITS = 22  # counters of a row merged at a time: 4 MB
FOLD_BITS = 5  # neighbouring counters that share a bit of the bitmaps: 16 MB a row, whatever the corpus
CHUNK = 48_000_000


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbours, by doubling: order matters, position does not."""
    done, out, at, power = hashes, None, 0, 1
    while power <= width:
        if width & power:
            if out is None:
                out, at = done, power
            else:
                n = min(len(out), len(done) - at)
                out, at = _mix(out[:n] * STEP + done[at:at + n]), at + power
        power *= 2
        if power <= width:
            done = _mix(done[:-power // 2] * STEP + done[power // 2:])
    return out[:max(0, len(hashes) - width + 1)]


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` neighbours, by doubling."""
    n, reach = len(hashes) - width + 1, 1
    while 2 * reach <= width:
        hashes, reach = np.minimum(hashes[:-reach], hashes[reach:]), 2 * reach
    return np.minimum(hashes[:n], hashes[width - reach:width - reach + n])


def _hashes(words: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes per word, one per row."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T.copy()


def _anchors(word_hashes: np.ndarray, width: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and the hashes at all places that anchor some window."""
    runs, reach = _runs(word_hashes, anchor), width - anchor + 1
    anchors = _smallest(runs, reach)
    edge = np.zeros(reach - 1, np.uint64)
    # A run anchors a window exactly if it equals the largest of the minima around it.
    largest = ~_smallest(~np.concatenate([edge, anchors, edge]), reach)
    return anchors, runs[runs == largest]


def _documents(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    for row, text in enumerate(byte_texts(batch)):
        words = text.split()
        if len(words) >= width:
            yield row, _hashes(words)


def _counters(anchors: np.ndarray) -> Iterator[np.ndarray]:
    """The counter of every anchor in each row of the sketch: the two halves of its mixed hash."""
    mixed = _mix(anchors + STEP)
    return (((mixed >> np.uint64(32 * row)) & np.uint64(0xFFFFFFFF)).astype(np.uint32) for row in range(DEPTH))


def partition_sketches(rows: DataFrame, width: int, anchor: int) -> DataFrame:
    """``block, places, counts``: the counters that each chunk of texts raises, block by block.

    ``places`` are 32-bit places within the block; counts are capped at two, all that is asked.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK):
            found = [_anchors(hashes[0], width, anchor)[1] for _, hashes in _documents(batch, width)]
            if not found:
                continue
            for row, counters in enumerate(_counters(np.concatenate(found))):
                counter, n = np.unique(counters, return_counts=True)
                block, begins = np.unique(counter >> np.uint32(BLOCK_BITS), return_index=True)
                places = np.split(counter & np.uint32((1 << BLOCK_BITS) - 1), begins[1:])
                counts = np.split(np.minimum(n, 2).astype(np.uint8), begins[1:])
                yield pa.record_batch(
                    [pa.array((block + (row << (32 - BLOCK_BITS))).astype(np.int32)), pa.array([p.tobytes() for p in places], pa.binary()),
                     pa.array([c.tobytes() for c in counts], pa.binary())], ["block", "places", "counts"])

    return rows.select("text").mapInArrow(count, "block int, places binary, counts binary")


def repeated_anchors(rows: DataFrame, width: int, anchor: int) -> np.ndarray:
    """Adds up the partitions' sketches; per counter row a bitmap of the counters above one."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks arrive one after the other, so that one is held at a time."""
        def folded() -> pa.RecordBatch:
            bits = np.packbits(total.reshape(-1, 1 << FOLD_BITS).max(1) > 1, bitorder="little")
            return pa.record_batch([pa.array([current], pa.int32()), pa.array([bits.tobytes()])], ["block", "bits"])

        current, total = None, np.zeros(1 << BLOCK_BITS, np.uint8)
        for batch in batches:
            for block, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if block != current:
                    if current is not None:
                        yield folded()
                    current = block
                    total[:] = 0
                at = np.frombuffer(places, np.uint32)
                total[at] = np.minimum(total[at] + np.frombuffer(counts, np.uint8), 2)
        if current is not None:
            yield folded()

    blocks = partition_sketches(rows, width, anchor).repartition("block").sortWithinPartitions("block")
    bitmaps = np.zeros((DEPTH << (32 - BLOCK_BITS), 1 << (BLOCK_BITS - FOLD_BITS - 3)), np.uint8)
    for block, bits in blocks.mapInArrow(merge, "block int, bits binary").collect():  # at most 2048 bitmaps of 16 KB
        bitmaps[block] = np.frombuffer(bits, np.uint8)
    return bitmaps.reshape(DEPTH, -1)


def estimated_repeated(bitmaps: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether the least of each anchor's counters exceeds one."""
    repeated = np.ones(len(anchors), bool)
    for bits, counter in zip(bitmaps, _counters(anchors)):
        place = counter >> np.uint32(FOLD_BITS)
        repeated &= (bits[place >> np.uint32(3)] >> (place & np.uint32(7)).astype(np.uint8) & 1).astype(bool)
    return repeated


def repeated_windows(rows: DataFrame, width: int, anchor: int) -> DataFrame:
    """``doc_id, text_key, starts``: the first words of all windows that also start elsewhere.

    ``starts`` holds arrays of little-endian 32-bit word positions, in any order.
    """
    bitmaps = rows.sparkSession.sparkContext.broadcast(repeated_anchors(rows, width, anchor))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows estimated repeated, each once per chunk with its place and count.

        Further places of a window within the chunk are known to be repeats.  They travel as
        one row per document, so a passage in every document adds one counted row per chunk.
        """
        for batch in slices(batches, CHUNK):
            found = []
            for row, (one, two) in _documents(batch, width):
                at = np.flatnonzero(estimated_repeated(bitmaps.value, _anchors(one, width, anchor)[0]))
                if len(at):
                    found.append((np.full(len(at), row, np.int32), at.astype("<i4"), _runs(one, width)[at], _runs(two, width)[at]))
            if not found:
                continue
            row, at, one, two = map(np.concatenate, zip(*found))
            order = np.lexsort((two, one))
            new = np.append(True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0))
            n = np.minimum(np.diff(np.append(np.flatnonzero(new), len(new))), 2)
            # In reading order neighbours share a document, which compresses well.
            reading = np.argsort(order[new])
            first, n, more = order[new][reading], n[reading], np.sort(order[~new])
            # Rows of known repeats count as two; their keys only spread them.
            docs, begins = np.unique(row[more], return_index=True)
            packed = [a.tobytes() for a in np.split(at[more], begins[1:])] if len(more) else []
            keys = batch.column("text_key").to_numpy()[docs].astype(np.int64).view(np.uint64)
            own = _mix(keys + STEP), _mix(docs.astype(np.uint64) + STEP)
            places = pa.array(np.append(row[first], docs))
            single = pa.Array.from_buffers(pa.binary(4), len(first), [None, pa.py_buffer(at[first].tobytes())]).cast(pa.binary())
            yield pa.record_batch(
                [batch.column("doc_id").take(places), batch.column("text_key").take(places),
                 pa.concat_arrays([single, pa.array(packed, pa.binary())]),
                 pa.array(np.append(one[first], own[0]).view(np.int64)), pa.array(np.append(two[first], own[1]).view(np.int64)),
                 pa.array(np.append(n, np.full(len(docs), 2)).astype(np.int32))],
                ["doc_id", "text_key", "starts", "one", "two", "n"])

    found = rows.mapInArrow(suspects, f"doc_id {id_type}, text_key long, starts binary, one long, two long, n int")
    total = F.sum("n").over(Window.partitionBy("one", "two"))
    return found.withColumn("total", total).where("total > 1").groupBy("doc_id", "text_key").agg(
        F.collect_list("starts").alias("starts"))


def remove_repeats(df: DataFrame, width: int = 35, anchor: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per input row.

    Every word inside a repeated window goes, the first occurrence too; the rest is joined by
    single spaces.  A null text counts as empty; a repeated row counts as another occurrence.
    Windows are compared by 128 bits: two independent hashes of their word sequence.
    """
    if not 0 < anchor <= width:
        raise ValueError("anchor must lie between 1 and width")
    rows = texts(df, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    spans = repeated_windows(rows, width, anchor).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "starts")
    joined = rows.join(spans, rows["doc_id"].eqNullSafe(spans["id"]) & (rows["text_key"] == spans["key"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16_000_000):
            sizes, removed, kept = [], [], []
            for text, starts in zip(byte_texts(batch), batch.column("starts").to_pylist()):
                words = text.split()
                gone = np.zeros(len(words) + 1, np.int64)
                if starts:
                    at = np.unique(np.frombuffer(b"".join(starts), "<i4"))
                    gone[at] += 1
                    gone[at + width] -= 1
                    stays = np.cumsum(gone[:-1]) == 0
                    left = list(compress(words, stays.tolist()))
                else:
                    left = words
                sizes.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return joined.select("doc_id", "text", "starts").mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, text string")
