"""Token counts of whole texts without materialising token ids.

A pre-token is a run of spaces with the characters up to the next space.  No vocabulary piece
has a space mark after another character, so a text's pieces are those of its pre-tokens.
The pieces of every distinct pre-token of the corpus are counted once and saved as a table.
That table is joined to the pre-token frequencies of each document, and the products are
summed.  Frequent pre-tokens, whose number is bounded by their share of the corpus, are joined
by broadcast; only rarer ones are shuffled, so no key of that join is hot.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import saved, slices, texts

PRE_TOKEN = re.compile(r" +[^ ]*")
SPACE_MARK = "▁"

# Longer pre-tokens (texts without spaces, encoded data) hardly repeat: they are counted where
# they stand, and keep the joined keys short.
LONGEST_KEY = 64


@lru_cache(maxsize=1)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def count_pieces(model: bytes, found: list[str]) -> list[int]:
    """Pieces of each pre-token; the library puts one space before a text by itself, unless it is empty."""
    return [len(ids) or 1 for ids in _processor(model).encode([x[1:] for x in found], num_threads=1)] if found else []


def pre_tokens(text: str) -> Counter:
    """The pre-tokens of a text and how often each occurs."""
    return Counter(PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " "))) if text else Counter()


def piece_table(rows: DataFrame, model) -> DataFrame:
    """``pre_token, n, pieces`` for every distinct pre-token in the ``text`` column, save very long ones.

    ``n`` is its number of occurrences; ``model`` is the broadcast model file.
    """
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 16_000_000):
            found = Counter()
            for text in batch.column("text").to_pylist():
                found.update(pre_tokens(text))
            short = {k: n for k, n in found.items() if len(k) <= LONGEST_KEY}
            yield pa.record_batch([pa.array(short, pa.string()), pa.array(short.values(), pa.int64())], ["pre_token", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = count_pieces(model.value, batch.column("pre_token").to_pylist())
            yield pa.record_batch([*batch.columns, pa.array(pieces, pa.int64())], ["pre_token", "n", "pieces"])

    counted = rows.select("text").mapInArrow(distinct, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
    return saved(counted.mapInArrow(encode, "pre_token string, n long, pieces long"), "pre-tokens")


def count_tokens(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 min_share: float = 1e-6) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` per input row; a null text counts as empty.

    Pre-tokens that make up at least ``min_share`` of the corpus are joined by broadcast, at
    most ``1 / min_share`` short strings.  The model file is read where this is called and
    travels with the job.
    """
    spark = df.sparkSession
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())
    rows = texts(df, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    table = piece_table(rows, model)
    total = table.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.col("n") >= max(min_share * total, 1)
    top = table.where(frequent).select("pre_token", "pieces").toArrow()
    common = spark.sparkContext.broadcast(dict(zip(top["pre_token"].to_pylist(), top["pieces"].to_pylist())))
    names = ["row", "pre_token", "times", "n_tokens", "n_bytes", "doc_id"]

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row with the tokens known here, and one row per distinct rarer pre-token."""
        known = common.value
        for batch in slices(batches, 8_000_000):
            keys, totals, owner, rarer, times = batch.column("row"), [], [], [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                found, own = pre_tokens(text), 0
                long = [k for k in found if len(k) > LONGEST_KEY]
                for k, pieces in zip(long, count_pieces(model.value, long)):
                    own += found.pop(k) * pieces
                for k, n in found.items():
                    if k in known:
                        own += n * known[k]
                    else:
                        owner.append(at)
                        rarer.append(k)
                        times.append(n)
                totals.append(own)
            # Pre-tokens begin with a space, so a row number matches none and spreads the texts' own rows.
            yield pa.record_batch(
                [keys, keys.cast(pa.string()), pa.nulls(len(keys), pa.int64()), pa.array(totals, pa.int64()),
                 batch.column("n_bytes"), batch.column("doc_id")], names)
            if rarer:
                blank = pa.nulls(len(rarer), pa.int64())
                yield pa.record_batch(
                    [keys.take(pa.array(owner)), pa.array(rarer, pa.string()), pa.array(times, pa.int64()), blank, blank,
                     pa.nulls(len(rarer), batch.schema.field("doc_id").type)], names)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    parts = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        frequencies, f"row long, pre_token string, times long, n_tokens long, n_bytes long, doc_id {id_type}")
    joined = parts.join(table.where(~frequent).select("pre_token", "pieces"), "pre_token", "left")
    return joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
        F.sum(F.coalesce("n_tokens", F.col("times") * F.col("pieces"))).alias("n_tokens")).drop("row")
