import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from riskframe.llm import exact_dedup, simhash, substring_dedup
from tests.llm.rows import documents, random_texts


def lower(text):
    return text.encode().lower().decode()


@pytest.mark.parametrize("bits", [128, 4])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups_match_plain_grouping(spark, keep, bits):
    """Four hash bits make almost all hashes collide; the groups must not change."""
    df, rows = documents(spark)
    groups = defaultdict(list)
    for k, t in rows:
        groups[lower(t)].append(k)
    want = Counter()
    for k, t in rows:
        ids = [i for i in groups[lower(t)] if i is not None]
        best = (min if keep == "smallest" else max)(ids)
        want[k, best, len(groups[lower(t)]), k == best] += 1
    got = exact_dedup.duplicate_groups(df, keep=keep, hash_bits=bits)
    assert Counter(tuple(r) for r in got.select("doc_id", "keep_id", "group_size", "kept").collect()) == want


def test_exact_filter_keeps_one_row_per_text(spark):
    df, rows = documents(spark)
    kept = exact_dedup.drop_exact_duplicates(df)
    assert kept.columns == df.columns
    got = kept.collect()
    assert sorted(lower(r.text or "") for r in got) == sorted({lower(t) for _, t in rows})
    first = {}
    for k, t in rows:
        if k is not None:
            first[lower(t)] = min(k, first.get(lower(t), k))
    assert all(r.doc_id == first[lower(r.text or "")] for r in got)


def plain_fingerprint(text):
    words = lower(text).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(rows, prints):
    parent = list(range(len(rows)))

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                parent[find(i)] = find(j)
    least = {}
    for k, (doc, _) in enumerate(rows):
        if doc is not None:
            least[find(k)] = min(doc, least.get(find(k), doc))
    return [least.get(find(k)) for k in range(len(rows))]


def test_near_duplicate_groups_match_all_pairs(spark):
    df, rows = documents(spark)
    prints = [plain_fingerprint(t) for _, t in rows]
    want = Counter((doc, fp, c) for (doc, _), fp, c in zip(rows, prints, plain_components(rows, prints)))
    got = simhash.near_duplicate_groups(df).collect()
    assert Counter((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == want
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in want})


@pytest.mark.parametrize("max_bits,parts", [(1, 4), (2, 2), (2, 4), (3, 4)])
def test_no_link_is_lost_among_crowded_fingerprints(spark, max_bits, parts):
    r = random.Random(max_bits)
    values = {0, 2**64 - 1}
    for _ in range(6):
        seed = r.getrandbits(64)
        for _ in range(60):
            values.add(seed := seed ^ (1 << r.randrange(64)) ^ (r.random() < 0.3) << r.randrange(64))
    values = sorted(int(np.uint64(v).view(np.int64)) for v in values)
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits, parts)
    got = [tuple(x) for x in links.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_thresholds_add_up_and_avoid_costly_partitions():
    costs = np.array([[0, 10, 100, 1000.0], [0, 9999, 99999, 999999.0], [0, 20, 200, 2000.0], [0, 30, 300, 3000.0]])
    assert simhash.allocate_thresholds(costs, 2) == [0, -1, 0, 0]
    assert simhash.allocate_thresholds(costs[:2], 2) == [2, -1]


def test_components_of_long_chains(spark):
    chain = [(k, k + 1) for k in range(0, 60)] + [(100, 101), (102, 101)]
    got = {r.node: r.root for r in simhash.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100, 102: 100}


def plain_removal(rows, width):
    words = [t.encode().split() for _, t in rows]
    seen = Counter(tuple(w[k:k + width]) for w in words for k in range(len(w) - width + 1))
    out = Counter()
    for (doc, _), w in zip(rows, words):
        gone = set()
        for k in range(len(w) - width + 1):
            if seen[tuple(w[k:k + width])] > 1:
                gone.update(range(k, k + width))
        out[doc, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    return out


@pytest.mark.parametrize("width,anchor", [(35, 8), (5, 2), (1, 1)])
def test_repeated_passages_match_plain_counting(spark, monkeypatch, width, anchor):
    monkeypatch.setattr(substring_dedup, "CHUNK", 3000)
    texts = ["", None, "a " * 40, "a " * 33 + "b", "a b " * 30, *random_texts(80, 9)]
    df, rows = documents(spark, texts)
    got = substring_dedup.remove_repeats(df, width, anchor)
    assert Counter(tuple(r) for r in got.collect()) == plain_removal(rows, width)


def test_empty_tables(spark):
    df, _ = documents(spark, [])
    assert exact_dedup.duplicate_groups(df).count() == 0
    assert exact_dedup.drop_exact_duplicates(df).count() == 0
    assert simhash.near_duplicate_groups(df).count() == 0
    assert simhash.drop_near_duplicates(df).count() == 0
    assert substring_dedup.remove_repeats(df).count() == 0
