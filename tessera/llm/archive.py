"""Web archive records whose payload bytes are stored once per content.

``write_archive`` turns captured pages into WARC/1.1 records kept as two
Parquet tables: ``payloads`` (SHA-256 digest, bytes) and ``records`` (the exact
header block of each record, with the digest it refers to). ``read_archive``
checks every stored payload against its digest and joins headers and payloads
back into whole records.

Among records with equal payloads of at least ``revisit_from`` bytes, the one
with the smallest id is the response and the others revisit it; smaller
payloads are always responses.

Defined results for odd rows: a null payload is an empty one; a null URL is
written as an empty target; a row without id revisits a row that has one and
is a response otherwise; rows that repeat an id with the same payload get the
same record type; an empty table makes an empty archive. Other input columns
are not archived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import read_table

CRLF = "\r\n"


def _headers(captured_at: str) -> Column:
    """The header block of a record, without the blank line that ends it."""
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    urn = lambda record: F.concat(F.lit("<urn:page:"), F.coalesce(record.cast("string"), F.lit("")), F.lit(">"))
    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(revisit, line("WARC-Refers-To", urn(F.col("refers_to")))).otherwise(F.lit("")),
        F.when(revisit, line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))))


def write_archive(pages: DataFrame, path: str, revisit_from: int = 100,
                  captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive pages (page_id, url, html) below ``path``, which must not exist."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    (captured.select("payload_digest", "payload").dropDuplicates(["payload_digest"])
     .write.mode("errorifexists").parquet(f"{path}/payloads"))

    sized = captured.select("page_id", "url", "payload_digest",
                            F.octet_length("payload").cast("long").alias("payload_bytes"))
    firsts = (sized.filter(F.col("payload_bytes") >= revisit_from).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").drop("copies"))
    again = F.coalesce(F.col("page_id") > F.col("first_id"), F.col("first_id").isNotNull())
    typed = (sized.join(firsts, "payload_digest", "left")
             .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
             .withColumn("refers_to", F.when(again, F.col("first_id"))))
    (typed.select("page_id", "record_type", "refers_to", "payload_digest", _headers(captured_at).alias("headers"))
     .write.mode("errorifexists").parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its header block, whole payload and ``record``, its bytes in a WARC file.

    Reading fails if a stored payload does not have the digest it is filed under.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    verified = stored.select("payload_digest", F.when(
        F.sha2("payload", 256) == F.col("payload_digest"), F.col("payload")).otherwise(F.raise_error(
            F.concat(F.lit("damaged payload "), F.col("payload_digest")))).alias("payload"))
    return (spark.read.parquet(f"{path}/records").join(verified, "payload_digest")
            .withColumn("record", warc_bytes(F.col("record_type"), F.col("headers"), F.col("payload"))))


def header(record: Column, name: str) -> Column:
    """The value of a named header of a WARC record, or null where it has none."""
    head = F.substring_index(F.decode(record, "ISO-8859-1"), 2 * CRLF, 1)
    return F.nullif(F.regexp_extract(head, rf"(?md)^{name}: ([^\r\n]*)", 1), F.lit(""))


def warc_bytes(record_type: Column, headers: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file; revisits carry no payload."""
    block = F.when(record_type == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(headers, "UTF-8"), F.lit(CRLF.encode()), block, F.lit(2 * CRLF.encode()))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archive back and describe its records."""
    path = run_folder(spark, "archive")
    write_archive(read_table(spark, root, "pages"), path)
    record, refers_to = F.col("record"), header(F.col("record"), "WARC-Refers-To")
    return read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header(record, "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header(record, "WARC-Type").alias("record_type"),
        F.regexp_extract(refers_to, "<urn:page:(.*)>", 1).cast("long").alias("refers_to"))
