"""Content-addressed web archive: payload bytes stored once, exact record headers kept apart.

The first page of every distinct payload is archived as a ``response`` record, the others as
``revisit`` records that refer to it.  Headers and payloads are two Parquet tables joined by a
strong digest, from which the original records can be rebuilt byte for byte.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.common import let

CRLF = "\r\n"
RECORDS_PER_PART = 10_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``data``: 32 digits of five bits each."""
    def digits(sha1: Column) -> Column:
        return F.concat(*(F.lpad(F.conv(F.substring(sha1, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)))

    return F.translate(F.upper(let(F.sha1(data), digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _safe_url(url: Column) -> Column:
    """``url`` with its line separators percent-encoded, so that it stays within its header line."""
    for mark in "\n\x0b\x0c\r\x85\u2028\u2029":
        url = F.replace(url, F.lit(mark), F.lit(quote(mark)))
    return url


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  min_revisit_bytes: int = 0, captured: Column | None = None) -> None:
    """Writes ``path/headers`` and ``path/payloads``; a null html counts as an empty payload.

    Payloads shorter than ``min_revisit_bytes`` never become revisits.  Records without an id
    come last when the first page of a payload is chosen; repeated rows are records too.
    ``captured`` is the timestamp of each page's capture; without it, or where it is null, a
    record bears the time of archiving.

    A payload that many records share is read back in ``parts``, each with about
    ``RECORDS_PER_PART`` of its records.
    """
    payload = F.encode(F.coalesce(pages[html_col].cast("string"), F.lit("")), "UTF-8")
    time = F.current_timestamp() if captured is None else F.coalesce(captured, F.current_timestamp())
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), time.alias("time"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    narrow = rows.select(
        "page_id", "url", "time", "digest", sha1_base32(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("length"))
    parts = F.ceil(F.count("*") / RECORDS_PER_PART).cast("int").alias("parts")
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("first_id"), parts)
    records = narrow.join(first, "digest")
    revisit = (F.col("length") >= min_revisit_bytes) & (F.col("page_id") != F.col("first_id"))
    utc = F.to_utc_timestamp("time", F.current_timezone())
    lines = F.concat_ws(
        CRLF, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), _safe_url(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.col("length").cast("string")))
    part = F.pmod(F.xxhash64("page_id", "url"), F.col("parts")).cast("int").alias("part")
    records.select("page_id", "digest", part, lines.alias("header")).write.parquet(f"{path}/headers")

    # Copies are merged within each task before they are shuffled.
    rows.groupBy("digest").agg(F.first("payload").alias("payload"), parts).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``page_id, record, payload_bytes, payload_digest, record_type, refers_to``.

    ``record`` holds the bytes of the record as they stand in a WARC file, put together from its
    header and its payload.  The other columns are read from these bytes; a record whose header
    states another size or digest than its payload has fails the job.
    """
    headers = spark.read.parquet(f"{path}/headers")
    payloads = spark.read.parquet(f"{path}/payloads")
    payloads = payloads.select("digest", "payload", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    records = headers.join(payloads, ["digest", "part"]).select("page_id", record_bytes(F.col("header"), F.col("payload")).alias("record"))
    return records.select("page_id", "record", let(F.col("record"), _parsed).alias("read")).select("page_id", "record", "read.*")


def _parsed(record: Column) -> Column:
    """Size and digest of a record's payload, its type, and the page it refers to."""
    # The header ends at the first blank line.
    return let(F.substring_index(record.cast("string"), CRLF + CRLF, 1), lambda header: _fields(header, record))


def _fields(header: Column, record: Column) -> Column:
    length = F.octet_length(record).cast("long") - F.octet_length(header) - 8
    payload = F.substring(record, F.octet_length(header) + 5, length.cast("int"))

    def field(name: str, value: str = r"([^\r\n]*)") -> Column:
        found = F.regexp_extract(header, rf"\r\n{name}: {value}(?:\r\n|\z)", 1)
        return F.when(found != "", found)

    def checked(digest: Column) -> Column:
        good = (F.concat(F.lit("sha1:"), digest) == field("WARC-Payload-Digest")) & (length.cast("string") == field("Content-Length"))
        return F.when(good, digest).otherwise(F.raise_error(F.lit("archived payload does not match its header")).cast("string"))

    return F.struct(
        length.alias("payload_bytes"), let(sha1_base32(payload), checked).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), field("WARC-Refers-To", "<urn:page:([^>]*)>").alias("refers_to"))


def record_bytes(header: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file: header, blank line, payload, two line ends."""
    end = F.encode(F.lit(CRLF + CRLF), "UTF-8")
    return F.concat(F.encode(header, "UTF-8"), end, payload, end)
