"""Helpers shared by the text operators.

A *word* is a maximal run of characters other than the six ASCII white-space characters.
Python tasks work on UTF-8 bytes, where ``bytes.split()`` splits at exactly those six and
``bytes.lower()`` changes exactly A-Z.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import filterfalse
from sys import getsizeof

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.session import work_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Rows of a lookup side that may be broadcast; beyond it the same join is shuffled.
BROADCAST_ROWS = 500_000


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text columns as ``doc_id`` and ``text``; a null text is an empty one."""
    return df.select(df[id_col].alias("doc_id"), F.coalesce(df[text_col], F.lit("")).alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    upper = "".join(map(chr, range(65, 91)))
    return F.translate(text, upper, upper.lower())


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hints a broadcast when the counted rows of ``df`` (narrow, already saved) are few enough."""
    return F.broadcast(df) if df.count() <= max_rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def byte_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A string column of an Arrow batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 32_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each piece holds about ``max_bytes`` at most (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, int(batch.num_rows * min(1.0, max_bytes / max(1, batch.nbytes))))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the shared folder, for tables too large for a checkpoint."""
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Memo(dict):
    """Remembers ``compute`` for distinct keys, asked for in batches; starts anew beyond ``max_bytes``.

    The bound covers keys, values and their dictionary slots; the keys of one batch may exceed it.
    """

    SLOT = 100

    def __init__(self, compute: Callable[[list], Iterable], max_bytes: int = 24_000_000):
        super().__init__()
        self.compute, self.max_bytes, self.used = compute, max_bytes, 0

    def learn(self, keys: Iterable[Hashable]) -> None:
        if self.used > self.max_bytes:
            self.clear()
        missing = list(set(filterfalse(self.__contains__, keys)))
        values = list(self.compute(missing))
        self.used += sum(map(getsizeof, missing)) + sum(map(getsizeof, values)) + self.SLOT * len(missing)
        self.update(zip(missing, values))

    def clear(self) -> None:
        super().clear()
        self.used = 0
