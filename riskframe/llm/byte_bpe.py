"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens.  A minimal perfect hash resolves pre-tokens that are
vocabulary entries as a whole; the others are merged pair by pair, lowest rank first, with a
heap over a linked list of their bytes, in O(n log n) even for very long ones.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from riskframe.llm.common import Memo, slices, texts

# The published split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


MEMO_BYTES = 96_000_000  # holds the distinct pre-tokens of a usual task, so that each is merged once


class PerfectHash:
    """Maps each of n known keys to its own slot of n, by hash and displace.

    Keys share a bucket by one part of their hash; a bucket's displacement sends them to free
    slots.  Buckets of one key are placed last and name their slot directly (negative).
    """

    def __init__(self, keys: list[bytes]):
        self.keys, self.n = keys, len(keys)
        self.shift = np.zeros(max(1, self.n // 2), np.int64)
        self.owner = np.full(self.n, -1, np.int64)
        hashes = self._hashes(keys)
        buckets: dict[int, list[int]] = {}
        for k, b in enumerate((hashes % np.uint64(len(self.shift))).tolist()):
            buckets.setdefault(b, []).append(k)
        for b, members in sorted(buckets.items(), key=lambda x: -len(x[1])):
            if len(members) == 1:
                break
            own, first = hashes[members], 0
            while True:  # sixteen displacements at a time
                slots = self._slots(own, np.arange(first, first + 16)[:, None])
                fits = [d for d in np.flatnonzero((self.owner[slots] < 0).all(1)) if len({*slots[d].tolist()}) == len(members)]
                if fits:
                    break
                first += 16
            self.shift[b], self.owner[slots[fits[0]]] = first + fits[0], members
        free = iter(np.flatnonzero(self.owner < 0).tolist())
        for b, members in buckets.items():
            if len(members) == 1:
                slot = next(free)
                self.shift[b], self.owner[slot] = -slot - 1, members[0]

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))

    def _slots(self, hashes: np.ndarray, d: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ ((d.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(32)) % np.uint64(self.n)).astype(np.int64)

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Positions of ``keys`` among the known keys, -1 for unknown ones."""
        hashes = self._hashes(keys)
        d = self.shift[(hashes % np.uint64(len(self.shift))).astype(np.int64)]
        slots = np.where(d < 0, -d - 1, self._slots(hashes, np.maximum(d, 0)))
        found = self.owner[slots]
        same = np.fromiter((self.keys[k] == key for k, key in zip(found.tolist(), keys)), bool, len(keys))
        return np.where(same, found, -1)


class ByteBpe:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.known = PerfectHash(list(self.ranks))
        self.ids = np.fromiter(self.ranks.values(), np.uint32, len(self.ranks))
        self.split = regex.compile(SPLIT)
        self.memo = Memo(self._encode_pieces, MEMO_BYTES)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        n, rank = len(piece), self.ranks.get
        end = list(range(1, n + 1))  # end of the part that starts here
        before = list(range(-1, n))  # start of the part to the left
        pair = [rank(piece[k:k + 2]) if k < n - 1 else None for k in range(n)]  # with the part to the right
        heap = [(r << 40) + k for k, r in enumerate(pair) if r is not None]
        heapq.heapify(heap)
        while heap:
            least = heapq.heappop(heap)
            k = least & 0xFFFFFFFFFF
            if pair[k] != least >> 40:
                continue  # one of the two parts has merged since
            pair[end[k]] = None
            end[k] = stop = end[end[k]]
            before[stop] = k
            pair[k] = r = rank(piece[k:end[stop]]) if stop < n else None
            if r is not None:
                heapq.heappush(heap, (r << 40) + k)
            left = before[k]
            if left >= 0:
                pair[left] = r = rank(piece[left:stop])
                if r is not None:
                    heapq.heappush(heap, (r << 40) + left)
        ids, at = [], 0
        while at < n:
            ids.append(self.ranks[piece[at:end[at]]])
            at = end[at]
        return ids

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        raw = [p.encode() for p in pieces]
        found = self.known.find(raw)
        whole = self.ids[found].astype("<u4")
        return [whole[k:k + 1].tobytes() if hit >= 0 else np.array(self.merge(raw[k]), "<u4").tobytes()
                for k, hit in enumerate(found.tolist())]

    def encode_batch(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.split.findall(t) for t in batch]
        self.memo.learn(p for own in pieces for p in own)
        return [b"".join(map(self.memo.__getitem__, own)) for own in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_texts(df: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` per input row; a null text counts as empty.

    ``ids`` holds little-endian unsigned 32-bit token ids, ``decoded`` the bytes they decode to.
    """
    data = df.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(data.value)
        for batch in slices(batches, 2_000_000):
            ids = bpe.encode_batch(batch.column("text").to_pylist())
            decoded = pa.array(map(bpe.decode, ids), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])
        bpe.memo.clear()  # workers outlive their tasks

    rows = texts(df, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
