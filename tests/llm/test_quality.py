import re
from collections import Counter

from riskframe.llm import quality
from tests.llm.rows import documents, random_texts


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(k, k + 3))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
            sum("A" <= c <= "Z" for c in text))


def test_counts_match_plain_counting(spark):
    odd = ["a b c a b c", "a a a a", "x\nx\n\n \n x\nx", "#1 <b>|&|</b>\n*\n*", "a b c d a b c x b c d"]
    df, rows = documents(spark, [None, "", *odd, *random_texts(60)])
    got = quality.text_counts(df).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted((str(k), *plain_counts(t)) for k, t in rows)


def labelled(spark):
    """Clean prose, and prose decorated with symbols or in capitals."""
    clean = [t * 3 for t in random_texts(600, 1) if len(t.split()) > 30]
    texts = [t if k % 4 else " ".join(w + "***" for w in t.split()) if k % 8 else t.upper() for k, t in enumerate(clean)]
    df, _ = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(len(texts))] + [(None, 1), (1, None)], "doc_id long, quality int")
    return df, labels


def test_learned_rules_separate_held_out_documents(spark):
    df, labels = labelled(spark)
    counts = quality.text_counts(df)
    rules = quality.fit_quality_rules(counts, labels.where("doc_id % 2 = 0 OR doc_id IS NULL"))
    assert rules and all(len(r.tests) <= 4 for r in rules)
    verdicts = counts.select("doc_id", quality.decision_list(rules).alias("good")).where("doc_id % 2 = 1 AND doc_id IS NOT NULL")
    assert all(r.good for r in verdicts.collect())
    bad = counts.select("doc_id", quality.decision_list(rules).alias("good")).where("doc_id % 4 = 0").collect()
    assert sum(not r.good for r in bad) >= 0.9 * len(bad)


def test_filter_keeps_columns_and_survives_missing_labels(spark):
    df, labels = labelled(spark)
    for marks in (labels, labels.limit(0)):
        kept = quality.keep_good_documents(df, marks)
        assert kept.columns == df.columns
        assert all(len(r.text.split()) >= 50 for r in kept.collect())
    empty, _ = documents(spark, [])
    assert quality.keep_good_documents(empty, labels).count() == 0


def test_rules_learn_from_a_bounded_share_of_the_labels(spark):
    labels = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 2 AS INT) AS quality")
    assert quality.label_marks(labels).count() == 20_000
    marks = quality.label_marks(labels, max_labels=1000)
    assert 850 < marks.count() < 1150 and 0.4 < marks.where("bad").count() / marks.count() < 0.6
