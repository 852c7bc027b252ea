"""Raw registry payloads: parse the completion-date struct and decide which dates to trust.

A payload is trusted when its completion-date type is exactly ``ACTUAL``.  Invalid
JSON (for example a truncated download) and null payloads are never trusted.  Ids
may repeat (re-fetched studies); a trial is trusted when any copy says ACTUAL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import config


def _parsed(payload: F.Column) -> F.Column:
    is_object = F.regexp_like(payload, F.lit(r"^[ \t\r\n]*\{"))
    v = F.try_parse_json(payload)
    return F.when(is_object, v)


def _string_at(v: F.Column, path: str) -> F.Column:
    value = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(v, path, "string"))


def completion_type(payload: F.Column) -> F.Column:
    """The string at ``completionDateStruct.type`` exactly as written; null if absent, null or not a string."""
    return _string_at(_parsed(payload), config.COMPLETION_STRUCT_PATH + ".type")


def parse_payloads(registry: DataFrame) -> DataFrame:
    """One row per payload row: parse status, completion type, date text and parsed date."""
    payload = F.col("payload")
    v = _parsed(payload)
    status = F.when(payload.isNull(), "null").when(v.isNull(), "invalid").otherwise("ok")
    ctype = _string_at(v, config.COMPLETION_STRUCT_PATH + ".type")
    ctext = _string_at(v, config.COMPLETION_STRUCT_PATH + ".date")
    full = F.to_date(F.try_to_timestamp(ctext, F.lit("yyyy-MM-dd")))
    month = F.to_date(F.try_to_timestamp(ctext, F.lit("yyyy-MM")))
    cdate = (
        F.when(ctext.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), full)
        .when(ctext.rlike(r"^[0-9]{4}-[0-9]{2}$"), month)
    )
    return registry.select(
        "nct_id",
        status.alias("parse_status"),
        ctype.alias("completion_type"),
        ctext.alias("completion_date_text"),
        cdate.alias("completion_date"),
    )


def is_trusted(payload: F.Column) -> F.Column:
    """True when the completion type is exactly ACTUAL.

    Read as a string without the type check of :func:`completion_type`: a number, boolean,
    object or array never reads as the text ACTUAL, and a single reference to the parsed
    payload keeps a filter from parsing it twice.
    """
    ctype = F.try_variant_get(_parsed(payload), config.COMPLETION_STRUCT_PATH + ".type", "string")
    return F.coalesce(ctype == F.lit(config.TRUSTED_COMPLETION_TYPE), F.lit(False))


def trusted_ids(registry: DataFrame) -> DataFrame:
    """Distinct ids with at least one payload whose completion type is exactly ACTUAL."""
    return registry.where(is_trusted(F.col("payload"))).select("nct_id").distinct()


def trusted_completion(trials: DataFrame, registry: DataFrame) -> DataFrame:
    """Per trial: completion date, trusted flag and the completion date kept only when trusted."""
    trusted = trusted_ids(registry).withColumn("_trusted", F.lit(True))
    out = trials.select("nct_id", "completion_date").join(trusted, "nct_id", "left")
    flag = F.coalesce(F.col("_trusted"), F.lit(False))
    return out.select(
        "nct_id",
        "completion_date",
        flag.alias("trusted"),
        F.when(flag, F.col("completion_date")).alias("trusted_completion_date"),
    )


def payload_audit(registry: DataFrame, trials: DataFrame) -> DataFrame:
    """One-row profile of the payloads: repeats, invalid JSON, types, conflicts and coverage.

    Rows are first reduced per id (one shuffle with map-side combine), then joined with the
    distinct trial ids and summed, so no step holds more than one id's rows.
    """
    parsed = parse_payloads(registry)
    ok = F.col("parse_status") == "ok"
    ctype = F.col("completion_type")
    per_id = parsed.groupBy("nct_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("parse_status") == "null").alias("null_payload"),
        F.count_if(F.col("parse_status") == "invalid").alias("invalid"),
        F.count_if(ok & (ctype == "ACTUAL")).alias("actual"),
        F.count_if(ok & (ctype == "ESTIMATED")).alias("estimated"),
        F.count_if(ok & ~F.coalesce(ctype.isin("ACTUAL", "ESTIMATED"), F.lit(False))).alias("other"),
    )
    trial_ids = trials.select("nct_id").distinct().withColumn("_in_trials", F.lit(True))
    rows = F.col("rows")
    out = per_id.join(trial_ids, "nct_id", "full").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"),
        F.count_if(rows.isNotNull()).alias("n_ids"),
        F.count_if(rows > 1).alias("n_repeated_ids"),
        F.coalesce(F.sum("null_payload"), F.lit(0)).alias("n_null_payload"),
        F.coalesce(F.sum("invalid"), F.lit(0)).alias("n_invalid"),
        F.coalesce(F.sum("actual"), F.lit(0)).alias("n_actual"),
        F.coalesce(F.sum("estimated"), F.lit(0)).alias("n_estimated"),
        F.coalesce(F.sum("other"), F.lit(0)).alias("n_other"),
        F.count_if((F.col("actual") > 0) & (F.col("actual") < rows)).alias("n_conflicting_ids"),
        F.count_if(rows.isNotNull() & F.col("_in_trials").isNull()).alias("n_orphan_ids"),
        F.count_if(rows.isNull() & F.col("_in_trials").isNotNull()).alias("n_trials_without_payload"),
    )
    return out.select(*[F.col(c).cast("bigint").alias(c) for c in out.columns])
