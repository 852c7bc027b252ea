"""Feature maps stored as flat JSON objects.

* :func:`pack_features` writes typed columns into one JSON object, nulls kept.
* :func:`canonical_json` renders a JSON object text in a canonical form (keys sorted,
  whole numbers in full, others as doubles) so that equal objects give equal text whatever their
  key order, spacing or number spelling.
* :func:`fingerprint` is the SHA-256 of that canonical form.
* :func:`flatten_features` reads a JSON object into typed columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_features(columns: Iterable[str]) -> Column:
    """One JSON object holding ``columns``; a null value is written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def json_object(text: str | Column) -> Column:
    """``map<string, variant>`` of a JSON object text; null when the text is not a valid object."""
    t = _col(text)
    is_object = F.regexp_like(t, F.lit(r"^[ \t\r\n]*\{"))
    return F.when(is_object & F.try_parse_json(t).isNotNull(), F.from_json(t, "map<string,variant>"))


def variant_kind(value: Column) -> Column:
    """Type name of a variant value: STRING, BOOLEAN, VOID, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT..., ARRAY..."""
    return F.schema_of_variant(value)


def is_numeric_variant(value: Column) -> Column:
    kind = variant_kind(value)
    return kind.isin(*NUMERIC_VARIANT_TYPES) | kind.startswith("DECIMAL")


def _render_value(value: Column) -> Column:
    # Whole numbers are written with all their digits, so 1, 1.0 and 1e0 render alike while large
    # neighbours stay apart; all others are written as doubles.
    as_double = F.try_variant_get(value, "$", "double")
    whole, tail = (F.try_variant_get(value, "$", t) for t in ("decimal(38,0)", "decimal(38,9)"))
    is_whole = (as_double == F.floor(as_double)) & whole.isNotNull() & F.coalesce(whole == tail, F.lit(True))
    number = F.when(is_whole, whole.cast("string")).otherwise(as_double.cast("string"))
    return F.when(is_numeric_variant(value), number).otherwise(F.to_json(value))


def _quoted(key: Column) -> Column:
    # JSON string literal of a key: to_json of a one-element array, brackets removed.
    return F.regexp_extract(F.to_json(F.array(key)), r"^\[(.*)\]$", 1)


def canonical_json(text: str | Column) -> Column:
    """Canonical text of a JSON object: keys sorted, numbers in one spelling; null for invalid input."""
    m = json_object(text)
    # Walk the sorted (key, value) entries rather than looking each key up in the map: a
    # lookup inside the lambda would re-parse the whole text once per key.
    # A null map stays null through every step, so the text is null for invalid input.
    entries = F.array_sort(
        F.map_entries(m),
        lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0),
    )
    pieces = F.transform(
        entries,
        lambda e: F.concat(_quoted(e["key"]), F.lit(":"), _render_value(e["value"])),
    )
    return F.concat(F.lit("{"), F.array_join(pieces, ","), F.lit("}"))


def fingerprint(text: str | Column) -> Column:
    """64 lower-case hex digits: SHA-256 of the canonical JSON; null for null or invalid input."""
    return F.sha2(canonical_json(text), 256)


def json_keys(text: str | Column) -> Column:
    return F.map_keys(json_object(text))


def typed_value(m: Column, key: str, spark_type: str) -> Column:
    """Value of ``key`` in a ``map<string, variant>`` read as ``spark_type``.

    An absent key or JSON null gives null; numbers written as integers or decimals both
    read as the column's type; an integer column holding a fractional value gives null.
    """
    v = m[key]
    kind = variant_kind(v)
    if spark_type == "string":
        return F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    if spark_type == "boolean":
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    as_double = F.when(is_numeric_variant(v), F.try_variant_get(v, "$", "double"))
    if spark_type == "double":
        return as_double
    whole = as_double == F.floor(as_double)
    exact = F.when(is_numeric_variant(v) & whole, F.try_variant_get(v, "$", "decimal(38,0)"))
    return exact.try_cast(spark_type)


def flatten_features(text: str | Column, feature_types: Sequence[tuple[str, str]]) -> list[Column]:
    """Typed columns, one per ``(name, type)``; all null when the text is not a valid object."""
    m = json_object(text)
    return [typed_value(m, name, spark_type).alias(name) for name, spark_type in feature_types]
