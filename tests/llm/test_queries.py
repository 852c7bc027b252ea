"""Jobs over a small folder of tables.  All credentials are made up for these tests."""

import base64
import hashlib
import os
from collections import Counter

import sentencepiece

from riskframe.llm import queries
from tests.llm.rows import documents, random_texts
from tests.llm.test_dedup import plain_removal


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_text_jobs_match_plain_python(spark, tmp_path):
    df, rows = documents(spark, [None, "", "One two", "oNE TWO", "É", "é", *random_texts(60, 4)])
    df.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = dict(r for r in rows if r[0] is not None)
    folder = str(tmp_path)

    lowered = {k: t.encode().lower().decode() for k, t in rows.items()}
    groups = {t: [k for k, own in lowered.items() if own == t] for t in lowered.values()}
    want = [(k, max(groups[t]), len(groups[t]), k == max(groups[t]), digest(t)) for k, t in lowered.items()]
    assert sorted(map(tuple, queries.exact_duplicates(spark, folder).collect())) == sorted(want)

    want = Counter((k, n, gone, digest(left)) for k, n, gone, left in plain_removal(rows.items(), 35))
    assert Counter(map(tuple, queries.repeated_passages(spark, folder).collect())) == want

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = sorted((k, len(t.encode()), len(library.encode(t)), len(library.encode(t)) > 4096) for k, t in rows.items())
    got = queries.piece_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert sorted(map(tuple, got.collect())) == want


def test_page_archive_reports_every_page(spark, tmp_path):
    pages = {1: "<p>é</p>", 2: "other", 3: "<p>é</p>", 4: None, 5: ""}
    spark.createDataFrame([(k, f"http://a/{k}", h) for k, h in pages.items()], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    want = []
    for k, html in pages.items():
        raw = (html or "").encode()
        first = min(other for other, h in pages.items() if (h or "") == (html or ""))
        want.append((k, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), *(("response", None) if k == first else ("revisit", first))))
    assert sorted(map(tuple, queries.page_archive(spark, str(tmp_path)).collect())) == want
