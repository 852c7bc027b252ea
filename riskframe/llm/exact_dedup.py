"""Exact deduplication of texts that are identical after lower-casing A-Z.

Rows are grouped by a 128-bit content hash in a narrow, pre-aggregated shuffle.  Only texts
whose hash repeats are then compared byte by byte, by grouping on the text itself, so a hash
collision never merges two different texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import ascii_lower, sized_broadcast, texts
from riskframe.session import materialize


def duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     hash_bits: int = 128) -> DataFrame:
    """One row per input row: ``doc_id, text_sha256, keep_id, group_size, kept``.

    ``keep`` ("smallest" or "largest") says which id of a group stays.  A null text counts as
    empty.  A null id never wins over another id.  Rows that repeat both id and text are the
    same document: all of them are marked alike and count in ``group_size``.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = texts(df, id_col, text_col).withColumn("text", ascii_lower(F.col("text")))
    rows = rows.withColumn("text_sha256", F.sha2("text", 256))
    rows = rows.withColumn("hash", F.substring("text_sha256", 1, hash_bits // 4))
    narrow = materialize(rows.drop("text"))
    shared = materialize(narrow.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))

    # Texts with a repeated hash, compared whole: one class per distinct text.
    suspects = rows.join(sized_broadcast(shared), "hash", "left_semi")
    by_text = suspects.groupBy("hash", "text").agg(
        best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    classes = materialize(by_text.drop("text"))
    collided = materialize(classes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    if collided.isEmpty():
        marked = narrow.join(classes, "hash", "left")
    else:
        apart = suspects.join(collided, "hash", "left_semi")
        groups = apart.groupBy("hash", "text").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        parts = [
            narrow.join(collided, "hash", "left_anti").join(classes, "hash", "left"),
            apart.join(groups, ["hash", "text"]).drop("text"),
        ]
        marked = reduce(DataFrame.unionByName, parts)
    return marked.select(
        "doc_id", "text_sha256",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``df`` with one row per distinct text, all its columns unchanged.

    Rows that repeat the kept id and text as well are reduced to one of them.
    """
    marked = materialize(duplicate_groups(df, id_col, text_col, keep).where("group_size > 1"))
    tag = F.struct(
        df[id_col].alias("doc_id"), F.sha2(ascii_lower(F.coalesce(df[text_col], F.lit(""))), 256).alias("text_sha256"))
    rows = df.select(F.struct(*(df[c] for c in df.columns)).alias("row"), tag.alias("tag"))

    def tags(part: DataFrame) -> DataFrame:
        return sized_broadcast(materialize(part.select(F.struct("doc_id", "text_sha256").alias("own")).distinct()))

    dropped = tags(marked.where("NOT kept"))
    single = rows.join(dropped, F.col("tag").eqNullSafe(F.col("own")), "left_anti")
    twins = materialize(marked.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1"))
    if not twins.isEmpty():
        again = tags(twins)
        same = F.col("tag").eqNullSafe(F.col("own"))
        once = single.join(again, same, "left_semi").dropDuplicates(["tag"])
        single = single.join(again, same, "left_anti").unionByName(once)
    return single.select("row.*")
