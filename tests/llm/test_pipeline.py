"""The corpus pipeline as a whole.  The texts and the credential in them are made up."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from riskframe.llm.simhash import fingerprint

SECRET = "password = Zk81hTq0LmB7xWc4"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n))


def test_pipeline_packs_each_good_document_once(spark, tmp_path):
    texts = {k: prose(k, 60 + 40 * k) for k in range(30)}
    long = prose(99, 6000)
    near = next(t for t in (f"{long} {w}" for w in long.split()) if (fingerprint(long.encode()) ^ fingerprint(t.encode())).bit_count() <= 2)
    texts |= {40: long, 41: near, 42: texts[3].upper(), 43: "too short", 44: "", 45: None, 46: "same three words " * 50,
              47: f"{prose(47, 80)} {SECRET} {prose(48, 80)}"}
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = defaultdict(dict)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert r.start not in pieces[r.doc_id]
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    got = {k: [i for start in sorted(own) for i in own[start]] for k, own in pieces.items()}

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kept = [*range(30), 40, 47]
    want = {k: tokenizer.encode(texts[k].replace(SECRET, "[SECRET]"), add_special_tokens=False).ids + [2] for k in kept}
    assert got == want


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
