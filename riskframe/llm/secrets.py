"""Secret scan: known credential shapes plus windows of high character entropy.

Three patterns find assignments, access keys and long hexadecimal strings.  Beside them,
every long unbroken string is read with a sliding window whose Shannon entropy is kept up to
date from the counts of the characters entering and leaving it.  What counts as high depends
on the string's character class.  Known shapes and an allow-list of harmless ones are left out
of these strings, and the rest of each string is still read.
Everything is a column expression: one pass over the texts, no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import let, texts

# The value of an assignment is its second group.
ASSIGNMENT = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")
MIN_VALUE = 8

SPAN = "array<struct<start:int,rank:int,end:int>>"


@dataclass(frozen=True)
class CharacterClass:
    """A candidate belongs to the first class whose pattern it matches as a whole."""

    pattern: str
    min_entropy: float


# Random strings of a class lie above these bits per character in a 20-character window;
# long words, numbers and identifiers lie below or match no class.  Words with one number,
# as in windows10professionaledition, are as varied as random lower-case strings, so those
# need digits in two places.
CLASSES = (
    CharacterClass(r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+$", 2.9),
    CharacterClass(r"^ASIA[A-Z0-9]{16}$", 3.0),  # temporary access keys
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", 3.45),
    CharacterClass(r"^(?=[a-z]*[0-9]+[a-z]+[0-9])[a-z0-9]+$", 3.5),
    CharacterClass(r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_=-]+$", 3.7),
)

# Harmless wherever they stand; what stands beside them is still scanned.  A telltale word
# covers all letters and digits around it.
ALLOWED = (
    r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])",  # UUID
    r"(?<![A-Za-z0-9])[A-Za-z0-9]*(?i:example|sample|dummy|placeholder|changeme|xxxx|0123456789|abcdefgh)[A-Za-z0-9]*",
    r"wJalrXUtnFEMI/K7MDENG",  # start of the secret key that AWS documentation shows
    r"(?<![A-Za-z0-9])(?:sha1|sha256|sha384|sha512|md5)[-_=]"  # integrity digests, hexadecimal or base64
    r"(?:[0-9a-fA-F]+(?![A-Za-z0-9+/])|(?:[A-Za-z0-9+/]{22}|[A-Za-z0-9+/]{27}|[A-Za-z0-9+/]{43}|[A-Za-z0-9+/]{64}|[A-Za-z0-9+/]{86})(?![A-Za-z0-9+/])=*)",
)

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Letters and digits next to a separator, such as the last part of a path, also count by themselves.
PART = r"(?<=[+/_=-])[A-Za-z0-9]{20,}+|(?<![A-Za-z0-9])[A-Za-z0-9]{20,}+(?=[+/_=-])"


def _located(text: Column, pattern: str, rank: int) -> Column:
    """Spans of all matches: the text between matches and the matches themselves give the offsets."""

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, hit: F.struct(
            F.length(gap).alias("gap"), F.length(hit).alias("width"), _long_enough(hit, rank).alias("ok")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(done: Column, x: Column) -> Column:
            begin = done["at"] + x["gap"]
            span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + x["width"]).alias("end")))
            spans = F.when(x["ok"], F.concat(done["spans"], span)).otherwise(done["spans"])
            return F.struct((begin + x["width"]).alias("at"), spans.cast(SPAN).alias("spans"))

        return F.when(F.size(found) > 0, F.aggregate(steps, start, step, lambda done: done["spans"])).otherwise(
            F.array().cast(SPAN))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _long_enough(hit: Column, rank: int) -> Column:
    if KINDS[rank] != "assign":
        return F.lit(True)
    return F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= MIN_VALUE


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for 0: entropy is log2(w) minus the sum of these over w."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def high_entropy_part(candidate: Column, min_entropy: Column, window: int = 20) -> Column:
    """First start and last end (0-based, exclusive) of the windows that reach ``min_entropy``, or null.

    The counts of the 80 characters from '+' to 'z' change by one character in and one out
    per step, and the entropy with them.
    """
    low, slots = ord("+"), ord("z") - ord("+") + 1
    start = F.struct(
        F.array_repeat(F.lit(0), slots).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def scan(codes: Column) -> Column:
        def step(done: Column, k: Column) -> Column:
            enters = F.get(codes, k)
            leaves = F.when(k >= window, F.get(codes, k - window)).otherwise(F.lit(-1))
            same = enters == leaves
            n_in, n_out = F.get(done["counts"], enters), F.get(done["counts"], leaves)
            total = done["total"] + F.when(same, 0.0).otherwise(
                _weight(n_in + 1) - _weight(n_in)
                + F.when(leaves >= 0, _weight(n_out - 1) - _weight(n_out)).otherwise(0.0))
            counts = F.transform(done["counts"], lambda n, slot: n + (slot == enters).cast("int") - (slot == leaves).cast("int"))
            high = (k >= window - 1) & (math.log2(window) - total / window >= min_entropy)
            return F.struct(
                counts.alias("counts"), total.alias("total"),
                F.when(high & done["first"].isNull(), k - (window - 1)).otherwise(done["first"]).alias("first"),
                F.when(high, k + 1).otherwise(done["last"]).alias("last"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda done: F.when(
            done["first"].isNotNull(), F.struct(done["first"].alias("first"), done["last"].alias("last"))))

    letters = F.filter(F.split(candidate, ""), lambda c: c != "")
    return let(F.transform(letters, lambda c: F.ascii(c) - low), scan)


def _blank(text: Column, spans: Column) -> Column:
    """``text`` with sorted ``spans`` overwritten by spaces; every other character keeps its place."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        at = done["at"]
        piece = F.array(F.substr(text, at + 1, F.greatest(s["start"] - at, F.lit(0))),
                        F.repeat(F.lit(" "), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0))))
        return F.struct(F.greatest(at, s["end"]).alias("at"), F.concat(done["parts"], piece).alias("parts"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text))))).otherwise(text)


def _entropy_spans(text: Column, classes, window: int) -> Column:
    """High-entropy parts of long strings."""
    rank = KINDS.index("entropy")

    def judge(place: Column) -> Column:
        def measured(candidate: Column) -> Column:
            bound = F.lit(None).cast("double")
            for kind in reversed(classes):
                bound = F.when(candidate.rlike(kind.pattern), kind.min_entropy).otherwise(bound)
            part = let(bound, lambda least: F.when(least.isNotNull(), high_entropy_part(candidate, least, window)))
            return let(part, lambda p: F.struct(
                (place["start"] + p["first"]).alias("start"), F.lit(rank).alias("rank"), (place["start"] + p["last"]).alias("end")))

        return let(F.substr(text, place["start"] + 1, place["end"] - place["start"]), measured)

    def widest(spans: Column) -> Column:
        return F.filter(spans, lambda s: ~F.exists(spans, lambda o: (o != s) & (o["start"] <= s["start"]) & (s["end"] <= o["end"])))

    places = F.concat(_located(text, CANDIDATE, rank), _located(text, PART, rank))
    found = F.filter(F.transform(places, judge), lambda s: s["start"].isNotNull())
    return let(found, widest).cast(SPAN)


def scan_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                 classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """One row per input row: ``doc_id, text, known, found``.

    ``known`` holds the spans of the three patterns and ``found`` all spans, each sorted by
    start and kind: structs of start, rank (place in ``KINDS``) and end, in code points, end
    exclusive.  A null text counts as empty and has no spans; repeated rows are each scanned;
    other columns are ignored.
    """
    spans = find_spans(F.col("text"), window, classes, allowed)
    return texts(df, id_col, text_col).withColumn("spans", spans).select("doc_id", "text", "spans.*")


def find_spans(text: Column, window: int = 20, classes: tuple[CharacterClass, ...] = CLASSES,
               allowed: tuple[str, ...] = ALLOWED) -> Column:
    """The spans ``known`` and ``found`` of a text that is not null, as one struct column."""
    none = F.array().cast(SPAN)
    located = F.array_sort(F.concat(*(_located(text, p, k) for k, p in enumerate((ASSIGNMENT, ACCESS_KEY, LONG_HEX)))))
    known = F.when(text.rlike(f"{ASSIGNMENT}|{ACCESS_KEY}|{LONG_HEX}"), located.cast(SPAN)).otherwise(none)

    def add(base: Column) -> Column:
        harmless = _located(text, "|".join(f"(?:{p})" for p in allowed), KINDS.index("entropy")) if allowed else none
        rest = let(F.array_sort(F.concat(base, harmless)), lambda spans: _blank(text, spans))
        more = F.when(text.rlike(CANDIDATE), let(rest, lambda t: _entropy_spans(t, classes, window))).otherwise(none)
        return F.struct(base.alias("known"), F.array_sort(F.concat(base, more)).alias("found"))

    return let(known, add)


def of_kind(kind: str) -> Callable[[Column], Column]:
    """A test for spans of one kind, to filter arrays of them."""
    return lambda span: span["rank"] == KINDS.index(kind)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with each stretch covered by sorted ``spans`` replaced by one mask."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        piece = F.array(F.substr(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), F.lit(mask))
        parts = F.when(fresh, F.concat(done["parts"], piece)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def mask_secrets(df: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``df`` with the secrets in its text column replaced by ``mask``; a null text stays null."""
    text = df[text_col]
    return df.withColumn(text_col, F.when(text.isNotNull(), let(find_spans(text), lambda s: redact(text, s["found"], mask))))
