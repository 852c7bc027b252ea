"""Quality rules: an ordered list of threshold conjunctions learned from labelled documents.

Each document is described by six counts taken from its whole text.  Labelled documents are
summarised as label counts per cell of a threshold grid; beyond ``MAX_LABELS`` of them an even
share is used.  Sequential covering then grows one conjunction at a time on two thirds of the
labels, prunes it on the rest, and removes what it covers.  The finished list is a Spark CASE
expression that a reader can check by eye.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import WHITE_SPACE, let, texts
from riskframe.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")

MAX_LABELS = 200_000  # labelled documents to learn from, few enough to broadcast

# Ratios the rules are written in; each is defined for every document.
FEATURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
}


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice, the first one included."""
    none = F.lit(0).cast("long")

    def covered(starts: Column) -> Column:
        # A window covers three words, less those the next flagged window covers itself.
        return F.aggregate(
            F.sequence(F.lit(0), F.size(starts) - 1), none,
            lambda n, k: n + F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - F.get(starts, k), F.lit(3))))

    def flagged(keys: Column) -> Column:
        # Sorted by window, equal ones are neighbours.
        twice = F.filter(keys, lambda x, k: x["h"].eqNullSafe(F.get(keys, k - 1)["h"])
                         | x["h"].eqNullSafe(F.get(keys, k + 1)["h"]))
        return let(F.array_sort(F.transform(twice, lambda x: x["at"])), lambda s: F.when(F.size(s) > 0, covered(s)).otherwise(none))

    def windows(w: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda k: F.struct(
            F.xxhash64(F.get(w, k), F.get(w, k + 1), F.get(w, k + 2)).alias("h"), k.alias("at")))
        return F.when(F.size(w) >= 3, let(F.array_sort(keys), flagged)).otherwise(none)

    return let(words, windows)


def text_counts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the six counts of each whole text (a null text has none of anything)."""
    rows = texts(df, id_col, text_col)
    return rows.select("doc_id", count_struct(F.col("text")).alias("counts")).select("doc_id", "counts.*")


def count_struct(text: Column) -> Column:
    """The six counts as one struct column; windows are told apart by a 64-bit hash within one text."""
    def measure(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_upper"))

    return let(F.filter(F.split(text, WHITE_SPACE), lambda w: w != ""), measure)


@dataclass(frozen=True)
class Rule:
    """Reject when every test (feature, ">" or "<=", bound) holds."""

    tests: tuple[tuple[str, str, float], ...]
    bad: int
    good: int

    def sql(self) -> str:
        return " AND ".join(f"({FEATURES[f]}) {op} {bound!r}D" for f, op, bound in self.tests)


def decision_list(rules: Sequence[Rule]) -> Column:
    """True for documents that no rule rejects; the first matching rule decides."""
    if not rules:
        return F.lit(True)
    cases = " ".join(f"WHEN {rule.sql()} THEN false" for rule in rules)
    return F.coalesce(F.expr(f"CASE {cases} ELSE true END"), F.lit(True))


def label_marks(labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", max_labels: int = MAX_LABELS) -> DataFrame:
    """``doc_id, bad``: the labelled documents to learn from, about ``max_labels`` of them at most.

    Beyond that number an even share is taken by a hash of the id.  Rows without a usable label
    or id do not count, and an id labelled both ways counts as good.
    """
    marks = labels.select(labels[id_col].alias("doc_id"), labels[label_col].alias("label")).where(
        "label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("label") <= 0).alias("bad"))
    n = marks.count()
    if n > max_labels:
        marks = marks.where(F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1_000_000)) < 1_000_000 * max_labels // n)
    return materialize(marks)


def label_cells(counts: DataFrame, marks: DataFrame, bins: int = 8) -> tuple[dict[str, list[float]], list[tuple]]:
    """Grid thresholds per feature and label counts per cell and training part.

    The thresholds are quantiles of the documents marked bad and of all marked ones.  No more
    cells are filled than documents are marked.
    """
    rows = counts.join(F.broadcast(marks), "doc_id").select(
        "doc_id", "bad", *(F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()))
    steps = [k / bins for k in range(1, bins)]
    cuts = rows.agg(*(F.percentile_approx(F.when(part, F.col(f)), steps, 1000).alias(f"{f}{k}")
                      for f in FEATURES for k, part in enumerate((F.col("bad"), F.lit(True))))).first()
    grid = {f: sorted({*(cuts[f"{f}0"] or []), *(cuts[f"{f}1"] or [])}) for f in FEATURES}
    place = [sum((F.when(F.col(f) > c, 1).otherwise(0) for c in grid[f]), F.lit(0)).alias(f) for f in FEATURES]
    prune = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune")
    cells = rows.select("bad", prune, *place).groupBy(*FEATURES, "prune").agg(
        F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good"))
    return grid, [tuple(r) for r in cells.sort(*FEATURES, "prune").collect()]


def learn_rules(grid: dict[str, list[float]], cells: list[tuple], min_precision: float = 0.9, min_bad: int = 5,
                max_tests: int = 4) -> list[Rule]:
    """Sequential covering over the cells; a rule stays if it is precise on the pruning part too."""
    names = list(FEATURES)

    def covers(tests, cell) -> bool:
        return all((cell[f] >= k) if op == ">" else (cell[f] < k) for f, op, k in tests)

    def tally(tests, part) -> tuple[int, int]:
        own = [c for c in part if covers(tests, c)]
        return sum(c[-2] for c in own), sum(c[-1] for c in own)

    def precision(bad: int, good: int) -> float:
        return (bad + 1) / (bad + good + 2)

    # Test (f, ">", k): the value exceeds grid[f][k - 1], which is cell index >= k.
    options = [(f, op, k + 1) for f, name in enumerate(names) for k in range(len(grid[name])) for op in (">", "<=")]
    rules: list[Rule] = []
    while True:
        grow, hold = [c for c in cells if not c[-3]], [c for c in cells if c[-3]]
        tests, inside = [], grow
        while len(tests) < max_tests and any(c[-1] for c in inside):
            now = precision(*tally((), inside))
            scored = []
            for option in options:
                bad, good = tally([option], inside)
                if bad >= min_bad:
                    scored.append((bad * (precision(bad, good) - now), precision(bad, good), option))
            gain, _, option = max(scored, default=(0, 0, None))
            if gain <= 0:
                break
            tests.append(option)
            inside = [c for c in inside if covers([option], c)]
        # Prune: drop the last tests while the held part does not get worse.
        worth = lambda t: (lambda bad, good: (bad - 9 * good) / (bad + good + 1))(*tally(t, hold))
        while len(tests) > 1 and worth(tests[:-1]) >= worth(tests):
            tests.pop()
        bad, good = tally(tests, cells) if tests else (0, 0)
        held = tally(tests, hold)
        if bad < min_bad or bad < min_precision * (bad + good) or held[0] < min_precision * sum(held):
            return rules
        bounds = tuple((names[f], op, float(grid[names[f]][k - 1])) for f, op, k in tests)
        rules.append(Rule(bounds, bad, good))
        cells = [c for c in cells if not covers(tests, c)]


def fit_quality_rules(counts: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS, **options) -> list[Rule]:
    """Rules for documents labelled bad; without labels the list is empty and rejects nothing.

    They are learned from about ``max_labels`` labelled documents at most.
    """
    return learn_rules(*label_cells(counts, label_marks(labels, max_labels=max_labels)), **options)


def hard_failures() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def keep_good_documents(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` without documents that fail the fixed limits or a learned rule, columns unchanged.

    A null text is an empty one and goes.  Repeated rows and rows without an id are judged like
    all others; an empty table stays empty.
    """
    marks = label_marks(labels)
    marked = marks.select(F.col("doc_id").alias("marked"))
    labelled = df.join(F.broadcast(marked), df[id_col] == marked["marked"], "left_semi")
    rules = learn_rules(*label_cells(materialize(text_counts(labelled, id_col, text_col)), marks))
    row = F.struct(*(df[c] for c in df.columns)).alias("row")
    counts = count_struct(F.coalesce(df[text_col], F.lit(""))).alias("counts")
    return df.select(row, counts).select("row", "counts.*").where(~hard_failures() & decision_list(rules)).select("row.*")
