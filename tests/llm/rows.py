"""Small document tables for the operator tests.  All texts and credentials in them are made up."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("kept", T.StringType()),
    T.StructField("row", T.IntegerType()), T.StructField("counts", T.StringType()), T.StructField("n", T.StringType()),
])

ODD_TEXTS = [
    None, "", " ", "\n\t ", "a", "A", "a b", "a b c", "Élan vital ÀÉ", " x y z", "same same same same same",
    "x" * 5000, "tab\tand\x0bfeed\x0c and\r\nline", "\U0001F600 smile \U0001F600", "it's DON'T <|endoftext|> <s>", "▁mark ▁▁ two  ",
]


def random_texts(n: int, seed: int = 5) -> list[str]:
    """Prose from a small vocabulary with copies, near copies and shared passages."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefgéü", k=r.randint(1, 7))) for _ in range(300)]
    passage = " ".join(r.choices(words, k=60))
    out: list[str] = []
    for _ in range(n):
        pick = r.random()
        if out and pick < 0.15:
            out.append(r.choice(out))
        elif out and pick < 0.3:
            out.append(r.choice(out) + r.choice(["", " ", "\n"]) + r.choice(words))
        else:
            text = r.choice([" ", " ", "\n", "  "]).join(r.choices(words, k=r.randint(1, 150)))
            out.append(text + (f" {passage} tail" if pick > 0.8 else ""))
    return out


def documents(spark, texts=None, parts: int = 3):
    """The texts with ids from 0, then a repeated row and a row without id; other columns clash with inner names."""
    texts = ODD_TEXTS + random_texts(120) if texts is None else texts
    rows = [(k, t, "x", k, "y", None) for k, t in enumerate(texts)]
    if rows:
        rows += [rows[-1], (None, rows[-1][1], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts), [(r[0], r[1] or "") for r in rows]
