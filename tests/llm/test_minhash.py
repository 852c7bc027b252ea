"""All texts are made up for these tests."""

import random

import numpy as np

from riskframe.llm import minhash
from tests.llm.rows import ODD_TEXTS, documents, random_texts


def plain_groups(rows, width=5, percent=85):
    sets = []
    for _, t in rows:
        words = t.encode().lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[find(k)] = min(i, least.get(find(k), i))
    return [(i, len(s), least.get(find(k))) for k, ((i, _), s) in enumerate(zip(rows, sets))]


def edited_copies(seed=9):
    """Chains of copies with a few words changed each time, and texts built around one long passage."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    out = []
    for _ in range(8):
        words = [word() for _ in range(r.choice([40, 120, 400]))]
        for _ in range(12):
            words = list(words)
            for _ in range(r.choice([0, 1, 1, 2])):
                words[r.randrange(len(words))] = word()
            out.append(" ".join(words))
    passage = [word() for _ in range(100)]
    out += [" ".join([*(word() for _ in range(r.randint(5, 25))), *passage]) for _ in range(60)]
    r.shuffle(out)
    return out


def test_groups_equal_comparing_all_pairs(spark):
    df, rows = documents(spark, [*ODD_TEXTS, *random_texts(60), *edited_copies()])
    got = minhash.near_duplicate_sets(df).collect()
    want = plain_groups(rows)
    assert sorted(map(str, ((r.doc_id, r.n_shingles, r.component_id) for r in got))) == sorted(map(str, want))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert len({c for _, _, c in want}) < len(want) - 60


def test_pairs_at_the_limit_share_a_key():
    r = np.random.default_rng(3)
    missed = 0
    for _ in range(300):
        union = r.integers(0, 1 << 64, 200, np.uint64)
        a, b = minhash.bands(union[:185]), minhash.bands(union[15:])  # similarity 0.85
        same = (a == b).reshape(2, -1).any(1)
        missed += not same.all()
    assert missed <= 1


def test_sketch_never_exceeds_the_difference():
    r = np.random.default_rng(5)
    for n in (1, 30, 900):
        union = r.integers(0, 1 << 64, 2 * n, np.uint64)
        a, b = union[:n + n // 2], union[n // 3:]
        bits = sum(int(x).bit_count() for x in (minhash.parity_sketch(a) ^ minhash.parity_sketch(b)).view(np.uint64))
        assert bits <= len(set(a.tolist()) ^ set(b.tolist()))


def test_empty_table(spark):
    assert minhash.near_duplicate_sets(documents(spark, [])[0]).count() == 0
    one = minhash.near_duplicate_sets(documents(spark, ["a b c", ""])[0]).collect()
    assert sorted(str(r.component_id) for r in one) == ["0", "1", "1", "None"]
