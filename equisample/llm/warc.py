"""Web captures in WARC archives: writing them, and joining their records back into transactions.

Archives are written and read with Spark's own text source, whose line separator is
the blank line between records. So records stream through the executors, plain
archives are split among tasks, and any store that Spark reaches will do. A payload
that itself contains the start of a record would be cut there; such an archive is
recognised by the declared lengths, and its pieces are put together again in their order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
BREAK = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What lies between the end of one record and the header fields of the next.
SPLIT = f"{BREAK}{VERSION}\r\n"


def _urn(*parts: Column) -> Column:
    """A record identifier that depends on nothing but ``parts``."""
    name = F.md5(F.concat_ws("/", *[p.cast("string") for p in parts]))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, fields: dict[str, Column | str], block: Column) -> Column:
    """One record as bytes; a header field whose value is null is left out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": record_id} | fields | {"Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in head.items()]
    return F.concat(F.concat_ws("\r\n", F.lit(VERSION), *lines).cast("binary"), F.lit(BREAK).cast("binary"), block)


def write_archives(pages: DataFrame, folder: str, shared_from: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write three records for every row: the request, the response and its metadata.

    ``pages`` needs page_id, url and html (text or bytes; null is empty). Of equal
    payloads of at least ``shared_from`` bytes only the one with the largest page_id
    is stored; the others become revisits that refer to it.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    keys = pages.where(F.octet_length("payload") >= shared_from).select("page_id", "digest")
    stored = keys.groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    # Only short rows meet on the digest; payloads travel once, by page.
    again = (keys.join(stored, "digest").where("page_id <> stored")
             .select("page_id", F.col("digest").alias("same"), "stored").distinct())
    rows = pages.join(again.withColumnRenamed("page_id", "id"), (F.col("page_id") == F.col("id")) & (F.col("digest") == F.col("same")), "left")
    main, revisit = _urn(F.col("page_id"), F.col("digest")), F.col("stored").isNotNull()
    digest = F.concat(F.lit("sha1:"), "digest")
    common = {"WARC-Date": date, "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", " ")}
    ok = F.lit(b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    http = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest}
    about = F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit("\r\n")).cast("binary")
    records = F.array(
        _record("request", _urn(main, F.lit("request")), common | {
            "WARC-Concurrent-To": main, "Content-Type": "application/http; msgtype=request"}, F.lit(b"GET / HTTP/1.1\r\n\r\n")),
        _record(F.when(revisit, "revisit").otherwise("response"), main, common | http | {
            "WARC-Refers-To": _urn(F.col("stored"), F.col("digest")), "WARC-Profile": F.when(revisit, REVISIT)},
            F.when(revisit, ok).otherwise(F.concat(ok, "payload"))),
        _record("metadata", _urn(main, F.lit("metadata")), common | {
            "WARC-Concurrent-To": main, "Content-Type": "application/warc-fields"}, about))
    (rows.select(F.explode(records).alias("record")).select(F.col("record").cast("string"))
     .write.option("lineSep", BREAK).option("compression", "gzip").text(folder))


def _mended(lines: DataFrame) -> DataFrame:
    """file, all: records whose payload was cut where it holds the start of a record, put together by their declared lengths.

    The pieces of an archive pass through a task in order, one record at a time.
    """
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, record, size = None, b"", 0
        for batch in batches:
            done = []
            for file, piece, whole in zip(batch["file"], batch["all"], batch["size"]):
                if file == last and len(record) < size:
                    record += SPLIT.encode() + piece
                    continue
                if last is not None:
                    done.append((last, record))
                last, record, size = file, piece, whole
            yield pd.DataFrame(done, columns=["file", "all"])
        if last is not None:
            yield pd.DataFrame([(last, record)], columns=["file", "all"])

    return (lines.repartition("file").sortWithinPartitions("file", "block", "place").select("file", "all", "size")
            .mapInPandas(run, "file string, all binary"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder (plain or gzip): file, type, identifiers, uri, block."""
    def field(name: str) -> Column:
        found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)\r?$", 1)
        return F.when(found != "", found)

    def measured(lines: DataFrame) -> DataFrame:
        lines = lines.withColumn("head", F.substring_index(F.col("all").cast("string"), BREAK, 1))
        return (lines.withColumn("start", F.octet_length("head") + len(BREAK))
                .withColumn("length", F.coalesce(field("Content-Length").cast("int"), F.lit(0))))

    lines = measured(spark.read.option("lineSep", SPLIT).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("all")))
    size = F.col("start") + F.col("length")
    broken = [r[0] for r in lines.where(F.octet_length("all") < size).select("file").distinct().collect()]
    if broken:
        mended = _mended(lines.where(F.col("file").isin(broken)).withColumn("size", size))
        lines = lines.where(~F.col("file").isin(broken)).select("file", "all", "head", "start", "length").unionByName(measured(mended))
    return lines.select(
        "file", field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Concurrent-To").alias("concurrent_to"),
        field("WARC-Refers-To").alias("refers_to"), field("WARC-Target-URI").alias("uri"),
        F.substring("all", F.col("start") + 1, F.col("length")).alias("block"))


def captures(records: DataFrame) -> DataFrame:
    """One nested row for each response or revisit, with the request and metadata that are concurrent to it.

    Returns record_id, uri, type, refers_to, request (struct), response (struct with
    http, payload, payload_bytes, payload_digest; that of a revisit is empty) and metadata (array of blocks).
    A request or metadata record without a response is left out.
    """
    http = F.substring_index(F.col("block").cast("string"), BREAK, 1)
    main = (records.where(F.col("type").isin("response", "revisit"))
            .withColumn("http", http).withColumn("payload", F.substring("block", F.octet_length("http") + len(BREAK) + 1, F.octet_length("block")))
            .select("record_id", "uri", "type", "refers_to", "http", "payload",
                    F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")))

    def concurrent(kind: str) -> DataFrame:
        return (records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.sort_array(F.collect_set(F.struct(F.col("record_id").alias("id"), F.col("block").cast("string").alias("text")))).alias(kind)))

    return (main.join(concurrent("request"), "record_id", "left").join(concurrent("metadata"), "record_id", "left")
            .select("record_id", "uri", "type", "refers_to", F.get("request", F.lit(0)).alias("request"),
                    F.struct("http", "payload", "payload_bytes", "payload_digest").alias("response"), "metadata"))


def page_captures(captured: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to, url of each capture of a page.

    A revisit has the payload of the response that it refers to.
    """
    page = F.regexp_extract(F.get("metadata", F.lit(0))["text"], r"page_id: (-?\d+)", 1)
    rows = captured.select("record_id", "uri", "type", F.col("refers_to").alias("to"), F.when(page != "", page).cast("long").alias("page_id"),
                           "response.payload_bytes", "response.payload_digest")
    full = rows.where("type = 'response'").groupBy(F.col("record_id").alias("to")).agg(
        F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("bytes"), F.max("payload_digest").alias("digest"))
    return rows.join(full, "to", "left").select(
        "page_id", F.coalesce("bytes", "payload_bytes").alias("payload_bytes"), F.coalesce("digest", "payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), "refers_to", F.col("uri").alias("url"))
