import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from riskframe.llm import byte_bpe, packing, token_counts
from tests.llm.rows import documents


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    codec = byte_bpe.ByteBpe(open(path, "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    df, rows = documents(spark)
    want = sorted((str(k), np.array(library.encode_ordinary(t), "<u4").tobytes(), t.encode()) for k, t in rows)
    got = byte_bpe.encode_texts(df, path).collect()
    assert sorted((str(r.doc_id), bytes(r.ids), bytes(r.decoded)) for r in got) == want


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = [f"key {k}".encode() for k in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.owner.tolist()) == list(range(3000))
    assert table.find(keys).tolist() == list(range(3000))
    assert set(table.find([b"", b"key", b"key 3000"]).tolist()) == {-1}


def test_token_counts_equal_the_library(spark, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    df, rows = documents(spark)
    want = sorted((str(k), len(t.encode()), len(library.encode(t))) for k, t in rows)
    for min_share in (1e-6, 0.01, 1.1):  # all pre-tokens frequent, some, none
        got = token_counts.count_tokens(df, path, min_share=min_share).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want


def test_packed_pieces_rebuild_every_document(spark, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    df, rows = documents(spark)
    pieces = packing.pack_documents(df, path, longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(p.length == 1 << p.bucket and p.length <= 64 and p.offset == 0 and len(p.ids) == 4 * p.length for p in pieces)
    own = defaultdict(list)
    for p in pieces:
        own[p.doc_id].append((p.start, bytes(p.ids), p.doc_tokens))
    for k, t in dict(rows).items():
        ids = np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes()
        found = dict((start, part) for start, part, _ in own[k])  # a repeated row has the same pieces again
        assert b"".join(part for _, part in sorted(found.items())) == ids
        assert {n for _, _, n in own[k]} == {len(ids) // 4}
        assert zlib.crc32(ids) == zlib.crc32(b"".join(found[s] for s in sorted(found)))


def test_each_distinct_word_of_a_batch_is_encoded_once(folder, monkeypatch):
    with open(os.path.join(folder, "word_bpe_49k.json"), "rb") as file:
        tokenizer = packing.WordTokenizer(file.read())
    asked, encode = [], tokenizer._encode_words
    monkeypatch.setattr(tokenizer, "_encode_words", lambda words: asked.extend(words) or encode(words))
    texts = pa.array([" ".join(f"w{i}" for i in range(start, start + 40_000)) for start in (0, 40_000, 0)])
    first, _, again = tokenizer.encode_batch(texts)
    assert first == again
    assert sorted(asked) == sorted(f"w{i}" for i in range(80_000))
    assert tokenizer.encode_batch(pa.array(["", " ", "\n"])) == [b"", b"", b""]


def test_piece_lengths():
    assert packing.piece_lengths(1, 4096) == [1]
    assert packing.piece_lengths(4096 * 2 + 5, 4096) == [4096, 4096, 4, 1]


def test_empty_tables(spark, folder):
    df, _ = documents(spark, [])
    assert byte_bpe.encode_texts(df, os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(df, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
    assert packing.pack_documents(df, os.path.join(folder, "word_bpe_49k.json")).count() == 0
