"""Word counts and texts are made up for these tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from riskframe.llm import spelling
from tests.llm.rows import ODD_TEXTS, documents


def edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {
        a + c + b for a, b in cuts for c in letters}


def plain_variants(texts, min_length=5, min_count=3):
    found = Counter()
    for t in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t):
            found[re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    words = {w: n for w, n in found.items() if len(w) >= min_length and n >= min_count}
    letters = {c for w in words for c in w}
    near = {w: [o for o in edits(w, letters) if o in words and o != w] for w in words}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, n, len(near[w]), form[w], words.get(form[w]), root))
    return sorted(rows)


def misspelt(n_words=400, seed=3):
    """Texts in which frequent words also occur with a letter missing, doubled or replaced."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeéü", k=r.randint(4, 9))) for _ in range(n_words)]
    texts = []
    for _ in range(60):
        own = []
        for w in r.choices(words, weights=[1 / (k + 1) for k in range(n_words)], k=300):
            if r.random() < 0.3:
                k = r.randrange(len(w))
                w = r.choice([w[:k] + w[k + 1:], w[:k] + w[k] + w[k:], w[:k] + r.choice("xyz") + w[k + 1:]])
            own.append(w.capitalize() if r.random() < 0.1 else w)
        texts.append(r.choice([" ", "-", "3", "\n"]).join(own))
    return texts


@pytest.mark.parametrize("leaf_words", [20_000, 40])
def test_variants_equal_a_search_over_all_edits(spark, monkeypatch, leaf_words):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 20_000 if leaf_words > 40 else 150)
    df, rows = documents(spark, [*ODD_TEXTS, *misspelt(), "ÀÉÎÕÜ " * 3, "ÀÉÎÕ × ÷÷÷÷÷ " * 3, "long" * 150 + " " + "long" * 150 + "s",
                                 "spellin " * 3 + "spelling " * 7 + "spellings " * 20])
    got = spelling.spelling_variants(df).select("word", "n", "n_near", "form", "form_n", "root").collect()
    want = plain_variants([t for _, t in rows])
    assert sorted(map(tuple, got)) == want
    assert sum(r[3] is not None for r in want) > 50 and ("spellin", "spellings") in {(r[0], r[5]) for r in want}


def test_tree_visits_every_box_in_reach():
    points = np.random.default_rng(1).integers(0, 4, (500, 6)).astype(np.int32)
    tree, leaves = spelling.grow(points, 10)
    assert sorted(np.concatenate(leaves)) == list(range(500))
    met = {(int(q), int(p)) for leaf, rows in spelling.visits(tree, points, 2) for q in rows for p in leaves[leaf]}
    close = np.abs(points[:, None] - points).sum(2) <= 2
    assert {(int(a), int(b)) for a, b in zip(*np.nonzero(close))} <= met
    assert len(met) < 500 * 500 / 3


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [])[0]).count() == 0
    assert spelling.spelling_variants(documents(spark, [None, "", "a b c 1 2 3"])[0]).count() == 0
