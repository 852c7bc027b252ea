import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import class_lm
from tests.llm.rows import documents


def two_languages(n=160, seed=3):
    """Made-up sentences alternating between word kinds, in two vocabularies."""
    r = random.Random(seed)
    kinds = [[[f"{lang}{kind}{k}" for k in range(12)] for kind in "xyz"] for lang in "ab"]
    return [" ".join(r.choice(kinds[d % 2][k % 3]) for k in range(r.randint(20, 80))) for d in range(n)]


def test_scores(spark):
    texts = [None, "", "never seen words", *two_languages()]
    df, rows = documents(spark, texts)
    held = lambda k: k is not None and k % 5 == 0
    got = class_lm.score_texts(df, F.col("doc_id") % 5 == 0, n_classes=8, rounds=3).collect()
    counts = Counter(w for k, t in rows if not held(k) for w in [*t.encode().lower().split(), b" "])
    n, v = sum(counts.values()), len(counts)
    want = {}
    for k, t in rows:
        own = [*t.encode().lower().split(), b" "]
        want[k] = held(k), len(own), sum(w in counts for w in own), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own)
    assert len(got) == len(rows)
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4])
        assert r.score < 0
    # Word kinds follow each other, so classes predict held-out text far better than counts.
    held_rows = [r for r in got if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held_rows) > 0.75 * sum(r.base_score for r in held_rows)


def test_classes_settle_by_default(spark):
    """More rounds than the default takes change no score."""
    df, _ = documents(spark, two_languages())
    scores = [{r.doc_id: r.score for r in class_lm.score_texts(df, F.lit(False), n_classes=8, **more).collect()}
              for more in ({}, {"rounds": 40})]
    assert scores[0] == pytest.approx(scores[1])


def test_probabilities_after_a_word_add_up(spark):
    """Scores of all one-word texts over seen words and one unseen word, less their shared ends."""
    train = ["a b c a b", "b c d e", "a a f"]
    words = sorted({w for t in train for w in t.split()}) + ["unseen"]
    df, _ = documents(spark, train + words)
    got = {r.doc_id: r for r in class_lm.score_texts(df, F.coalesce(F.col("doc_id") >= 3, F.lit(True)), n_classes=2).collect()}
    total = sum(10 ** got[3 + k].score for k in range(len(words)))
    assert 0 < total <= 1 + 1e-9
    empty, _ = documents(spark, [])
    assert class_lm.score_texts(empty, F.lit(False)).count() == 0


def test_exchange_moves_a_word_to_its_best_class():
    """The first word offered sees exact neighbour counts, so its choice must maximise the likelihood."""
    r = np.random.default_rng(1)
    ids = np.append(r.integers(0, 12, 400), 12)
    counts = np.bincount(ids, minlength=13)[:12].astype(float)

    def likelihood(of):
        kinds, pairs = np.append(of, 4)[ids], np.zeros((5, 5))
        np.add.at(pairs, (np.append(4, kinds[:-1]), kinds), 1)
        h = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return h(pairs) - 2 * h(np.bincount(of, counts, 4))

    for seed in range(8):
        of = np.random.default_rng(seed).integers(0, 4, 12)
        kinds, table = np.append(of, 4), np.zeros((12, 13))
        for left, right in zip(np.append(12, ids[:-1]), ids):
            if left < 12:
                table[left, kinds[right]] += 1
                table[left, 12] += left == right
            if right < 12:
                table[right, 6 + kinds[left]] += 1
        moved = class_lm.exchange(class_lm.Classes(None, of, 4), counts, table)
        options = [likelihood(np.append(b, of[1:])) for b in range(4)]
        assert options[moved[0]] == pytest.approx(max(options))
