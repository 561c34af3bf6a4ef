"""Content-addressed WARC archive.

Payload bytes are kept once, under their SHA-256.  The exact header of every
record is kept beside them with that address, so a join restores each record,
and pages that were fetched many times cost one payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import scratch_path, table

CRLF = "\r\n"
CREATED = "1970-01-01T00:00:00Z"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))


def _record_id(page_id: Column) -> Column:
    digits = F.md5(F.coalesce(page_id.cast("string"), F.lit("")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0, created: str = CREATED) -> None:
    """Archive ``page_id``, ``url``, ``html`` below ``path``: ``payloads`` and ``headers``.

    Of records with equal payloads of at least ``min_bytes``, the one with the
    smallest ``page_id`` is a response and the others revisit it; rows that
    repeat that id are responses too.  A null ``html`` is an empty payload.  A
    null ``page_id`` comes after all others.  Line breaks in a URL are
    percent-encoded, as a header line cannot hold them.
    """
    content = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    addressed = content.withColumn("address", F.sha2("payload", 256))
    (addressed.groupBy("address").agg(F.any_value("payload").alias("payload"), F.min("page_id").alias("first_id"))
     .write.parquet(f"{path}/payloads"))
    stored = pages.sparkSession.read.parquet(f"{path}/payloads").select("address", "first_id")
    heads = addressed.select("page_id", "url", "address", F.length("payload").cast("long").alias("size"),
                             base32_sha1(F.col("payload")).alias("digest"))
    revisit = (F.col("size") >= min_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("size").cast("string"), F.lit(CRLF * 2))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.lit(created)),
        _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        _line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("X-Page-ID", F.col("page_id").cast("string")),
        _line("X-Refers-To-Page-ID", F.when(revisit, F.col("first_id")).cast("string")),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.length("http") + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(CRLF), F.col("http"))
    (heads.join(stored, "address").withColumn("http", http)
     .select("address", header.alias("header")).write.parquet(f"{path}/headers"))


def _field(name: str) -> Column:
    # Fields precede the first blank line, so the HTTP head cannot answer for them.
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record, with its header fields, ``header`` and full ``payload``.

    Every payload is checked against its address; a damaged one raises.
    """
    intact = F.sha2("payload", 256) == F.col("address")
    whole = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))))
    payloads = (spark.read.parquet(f"{path}/payloads").select("address", whole.alias("payload"))
                .withColumn("payload_bytes", F.length("payload").cast("long"))
                .withColumn("payload_digest", base32_sha1(F.col("payload"))))
    return (spark.read.parquet(f"{path}/headers").join(payloads, "address")
            .select(_field("X-Page-ID").cast("long").alias("page_id"), _field("WARC-Target-URI").alias("url"),
                    _field("WARC-Type").alias("record_type"), _field("X-Refers-To-Page-ID").cast("long").alias("refers_to"),
                    "payload_bytes", "payload_digest", "header", "payload"))


def export_warc(records: DataFrame, path: str) -> None:
    """Write the records of ``read_archive`` as plain ``.warc`` text below ``path``.

    A record ends with two line breaks, which the text writer puts between rows.
    """
    body = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    records.select(F.concat("header", body)).write.option("lineSep", CRLF * 2).text(path)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in the shared folder and list the records read back."""
    path = scratch_path(spark, "archive")
    write_archive(table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
