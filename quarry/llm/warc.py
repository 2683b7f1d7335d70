"""Web archive with content-addressed payloads.

The archive is two tables. ``payloads`` stores each distinct payload once under its SHA-256 digest;
``records`` keeps the exact header bytes of every record and the digest of its payload. Joining the
two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # digits that conv() writes in base 32
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"  # the same digits by RFC 4648
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of binary data: each 10 hex digits are 8 base32 digits."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), HEX_DIGITS, BASE32_DIGITS)


def write_archive(pages: DataFrame, folder: str, date: str) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) under ``folder``.

    The payload is the html in UTF-8 (null: empty). Of equal payloads the record with the largest
    page_id is the response and the others revisit it; rows that repeat that page_id are responses
    too. Payloads count as equal if SHA-256, SHA-1 and length agree; a digest shared by different
    payloads fails the job. A null url is written as an empty one.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce(F.col("url"), F.lit("")).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    check = F.struct(F.octet_length("payload"), F.sha1("payload"))
    same = F.min(check) == F.max(check)
    store = rows.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.any_value("payload").alias("payload"),
                                       same.alias("same"))
    verified = F.when(F.col("same"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("different payloads share the digest "), F.col("digest"))))
    store.select("digest", "response_id", base32_sha1(F.col("payload")).alias("sha1"),
                 F.octet_length("payload").cast("long").alias("bytes"),
                 verified.alias("payload")).write.parquet(f"{folder}/payloads")

    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "response_id", "sha1", "bytes")
    known = rows.select("page_id", "url", "digest").join(stored, "digest")
    is_response = F.col("page_id").eqNullSafe(F.col("response_id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("bytes"), F.lit(CRLF * 2))
    block = F.octet_length(http) + F.when(is_response, F.col("bytes")).otherwise(0)
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(is_response, "response").otherwise("revisit")),
        line("WARC-Record-ID", page("page_id")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        F.when(is_response, "").otherwise(F.concat(line("WARC-Refers-To", page("response_id")),
                                                   line("WARC-Profile", F.lit(REVISIT)))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block.cast("string")), F.lit(CRLF), http)
    known.select("page_id", "digest", header.cast("binary").alias("header")).write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive: page_id, record_type, refers_to, its header bytes and full payload.

    A revisit gets the payload of the record it refers to. ``original`` holds the bytes that stand in
    a WARC file: the header, the payload if the record is a response, and two line ends.
    """
    records, payloads = spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/payloads")
    text = F.col("header").cast("string")
    kind = F.regexp_extract(text, r"\r\nWARC-Type: (\w+)\r\n", 1)
    refers = F.regexp_extract(text, r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    end = F.lit(CRLF * 2).cast("binary")
    return records.join(payloads.select("digest", "payload"), "digest").select(
        "page_id", kind.alias("record_type"), F.when(refers != "", refers).cast("long").alias("refers_to"), "header", "payload",
        F.when(kind == "response", F.concat("header", "payload", end)).otherwise(F.concat("header", end)).alias("original"))


def archive_report(records: DataFrame) -> DataFrame:
    """Per record: payload length and digest, both of the full payload, its type and what it revisits."""
    return records.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
                          base32_sha1(F.col("payload")).alias("payload_digest"), "record_type", "refers_to")
