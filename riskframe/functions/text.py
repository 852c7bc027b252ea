"""Counts over free text, as native regular-expression Column expressions.

Patterns are Java regular expressions:

* a word is a maximal run of characters that are neither Unicode white space
  (no-break space included) nor the separators U+001C..U+001F;
* the exclusion header is ``exclusion criteria`` in any case, with one ASCII space;
* a list item is a line that starts, after optional white space, with ``*``, ``-``,
  ``•`` or digits followed by ``.`` or ``)``, and then white space, be it the line's end.  Only ``\\n``
  ends a line (flag ``d``), and ``\\s`` / ``\\d`` are Unicode-aware (flag ``U``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
EXCLUSION_HEADER_PATTERN = r"(?iu)exclusion criteria"
LIST_ITEM_PATTERN = r"(?mdU)^\s*(?:[*\-•]|\d+[.)])(?=\s)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: str | Column) -> Column:
    """Number of words; null or blank text gives 0."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("int")


def has_exclusion_header(text: str | Column) -> Column:
    return F.coalesce(F.regexp_like(_col(text), F.lit(EXCLUSION_HEADER_PATTERN)), F.lit(False))


def exclusion_tail(text: str | Column) -> Column:
    """Text from just after the first exclusion header to the end; null without a header."""
    return F.get(F.split(_col(text), EXCLUSION_HEADER_PATTERN, 2), 1)


def exclusion_item_count(text: str | Column) -> Column:
    """Listed items after the first exclusion header (later sections included); 0 without one."""
    return F.coalesce(F.regexp_count(exclusion_tail(text), F.lit(LIST_ITEM_PATTERN)), F.lit(0)).cast("int")
