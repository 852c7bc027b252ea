"""Packing by power-of-two decomposition: training sequences that never mix documents.

A document of n tokens is cut into pieces whose lengths are the powers of two that add up to
n, the longest allowed length first.  Every piece is a sequence of its own and needs no
padding; batches are drawn from buckets of equal length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers
from tokenizers.models import BPE

from riskframe.llm.common import slices, texts

# Lower-case Latin letters that normalising leaves alone, with an optional comma or full stop.
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([,.]?)")

TEXT_BYTES = 5_000_000  # texts whose words are looked up together; bounds the memory of a task
WORDS_AT_ONCE = 8_000


class WordTokenizer:
    """Ids of white-space separated words; the tokenizer drops white space, so words are independent.

    Each distinct word of a batch of texts is encoded once.  Plain words skip the normalising and splitting rules, which would return them unchanged.
    """

    def __init__(self, definition: bytes):
        self.full = Tokenizer.from_str(definition.decode())
        model = json.loads(definition)["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.light = Tokenizer(BPE(model["vocab"], merges, cache_capacity=0, end_of_word_suffix=model["end_of_word_suffix"]))
        self.light.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        ends = [i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]
        self.is_end = np.zeros(self.full.get_vocab_size() + 1, bool)
        self.is_end[ends] = True
        self.marks = {"": b"", **{m: self._full([m])[0] for m in ",."}}

    def _full(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.full.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_words(self, strings: list[str]) -> list[bytes]:
        plain = [PLAIN.fullmatch(s) for s in strings]
        rest = iter(self._full([s for s, m in zip(strings, plain) if not m]))
        stems = [m[1] for m in plain if m]
        runs = self.light.encode_batch_fast(
            [" ".join(stems[k:k + 64]) for k in range(0, len(stems), 64)], add_special_tokens=False)
        ids = np.array([i for run in runs for i in run.ids], "<u4")
        stops = (np.flatnonzero(self.is_end[ids]) + 1).tolist()
        flat, starts = ids.tobytes(), [0, *stops]
        parts = iter([flat[4 * a:4 * b] for a, b in zip(starts, stops)])
        return [next(parts) + self.marks[m[2]] if m else next(rest) for m in plain]

    def encode_batch(self, batch: pa.Array) -> list[bytes]:
        """Ids of texts.  Letters A-Z are lowered first, as the tokenizer would, except near special strings."""
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(batch, "<|"), batch, pc.ascii_lower(batch)))
        words = split.flatten().dictionary_encode()
        known = [pa.array(self._encode_words(words.dictionary.slice(k, WORDS_AT_ONCE).to_pylist()), pa.large_binary())
                 for k in range(0, len(words.dictionary), WORDS_AT_ONCE)]
        if not known:
            return []
        _, ends, ids = pa.concat_arrays(known).take(words.indices).buffers()
        # The ids of all words now lie one after another, so those of a text are one stretch.
        bounds = np.frombuffer(ends, np.int64)[np.asarray(split.offsets) - split.offsets[0].as_py()].tolist()
        held = memoryview(ids)
        return [bytes(held[a:b]) for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(definition: bytes) -> WordTokenizer:
    return WordTokenizer(definition)


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, falling, that add up to ``n``; ``longest`` (a power of two) may repeat."""
    return [longest] * (n // longest) + [1 << b for b in reversed(range(longest.bit_length())) if (n % longest) >> b & 1]


def pack_documents(df: DataFrame, tokenizer_file: str, end_id: int = 2, longest: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset, bucket``.

    Each document ends with ``end_id``, so an empty or null text makes one piece of one token.
    ``ids`` holds little-endian unsigned 32-bit ids.  Each piece fills its sequence;
    ``bucket`` is the base-two logarithm of its length, the column to partition batches by.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    definition = df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for batch in slices(batches, TEXT_BYTES):
            rows, starts, lengths, pieces, totals = [], [], [], [], []
            for row, ids in enumerate(tokenizer.encode_batch(batch.column("text"))):
                ids, at = ids + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append(row)
                    starts.append(at)
                    lengths.append(length)
                    pieces.append(ids[4 * at:4 * (at + length)])
                    totals.append(len(ids) // 4)
                    at += length
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = texts(df, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    packed = rows.mapInArrow(run, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long")
    return packed.select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"))
