"""Web archives (WARC): write pages, and make archives readable record by record.

An archive compressed as one gzip stream can only be read from its start. The normaliser
inflates such a stream once and writes each record as a gzip member of its own, with an
index of offsets beside it, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightledger._workers import ship_by_value
from nightledger.llm.tables import keep, sent_if_small, table
from nightledger.storage import new_work_dir

ship_by_value(__name__)

END = "\r\n\r\n"
PAGES_A_FILE = 2000
SERVED = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
# A gzip member without content. Spark's text writer puts it after each record's member; readers pass over it.
NOTHING = gzip.compress(b"", mtime=0)


@F.arrow_udf(T.StringType())
def payload_digest(payloads: pa.Array) -> pa.Array:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32."""
    return pa.array([base64.b32encode(hashlib.sha1(p.as_py().encode()).digest()).decode() for p in payloads], pa.string())


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as archives, each one gzip stream.

    Of pages with equal html, the one with the smallest page_id is stored as response, the
    others as revisits that refer to it. A NULL html is an empty one. Line breaks are
    taken out of addresses; a page without an address has no target. Rows that share a
    page_id get a record each.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = keep(pages.select("page_id", payload_digest("html").alias("digest")).distinct(), "digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = digests.join(first, "digest").filter("page_id <> first").select("page_id", "digest", "first")
    pages = (pages.withColumn("digest", payload_digest("html"))
             .join(sent_if_small(keep(again, "revisits")), ["page_id", "digest"], "left"))
    revisit = F.col("first").isNotNull()
    block = F.concat(F.lit(SERVED), F.when(revisit, "").otherwise(F.col("html")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")), field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "")),
        F.when(revisit, F.format_string("WARC-Refers-To: <urn:page:%d>", "first")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("X-Payload-Length", F.octet_length("html").cast("string")), F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")))
    (pages.select(F.concat(record, F.lit(END), block).alias("value")).write.option("compression", "gzip")
     .option("lineSep", END).option("maxRecordsPerFile", PAGES_A_FILE).text(path))


def _records(stream: bytes) -> Iterator[bytes]:
    """The records of an archive of one or more gzip members, inflated piece by piece."""
    held, inflate, at = bytearray(), zlib.decompressobj(31), 0
    while at < len(stream):
        if inflate.eof:
            if not stream[at]:  # Zeros may pad the end of a member.
                at += 1
                continue
            inflate = zlib.decompressobj(31)
        piece = stream[at:at + (1 << 16)]
        held += inflate.decompress(piece)
        at += len(piece) - len(inflate.unused_data)
        start = 0
        while (head := held.find(b"\r\n\r\n", start)) >= 0:
            stop = head + 8 + int(_fields(held[start:head])["content-length"])
            if stop > len(held):
                break
            yield bytes(held[start:stop])
            start = stop
        del held[:start]


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            archive = posixpath.basename(path.as_py()).partition(".")[0]
            offset, lines, rows = 0, [], []
            for n, record in enumerate(_records(content.as_py())):
                member = gzip.compress(record, 6, mtime=0)
                name = _fields(record[:record.index(b"\r\n\r\n")])["warc-record-id"]
                lines.append(f"{offset} {len(member)} {name}\n")
                offset += len(member) + len(NOTHING)
                rows.append(("records", n, member))
                if len(rows) == 500:
                    yield _rows(archive, rows)
                    rows = []
            rows.append(("index", 0, gzip.compress("".join(lines).encode(), 6, mtime=0)))
            yield _rows(archive, rows)


def _rows(archive: str, rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    kind, place, data = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(kind), pa.array([archive] * len(rows)), pa.array(place, pa.int64()),
                                       pa.array(data, pa.binary())], ["kind", "archive", "place", "value"])


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite all archives under ``source`` with one gzip member for each record.

    ``target`` gets two folders for each archive: its records, and its index, whose lines
    hold a record's offset, length and id. Both are valid gzip files.
    """
    archives = spark.read.format("binaryFile").load(source).select("path", "content")
    (archives.mapInArrow(_normalised, "kind string, archive string, place bigint, value binary")
     .sortWithinPartitions("kind", "archive", "place").select("kind", "archive", F.col("value").cast("string").alias("value"))
     .write.partitionBy("kind", "archive").option("encoding", "ISO-8859-1").option("lineSep", NOTHING.decode("latin-1"))
     .text(target))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, index, content in zip(*(batch.column(c) for c in ("archive", "index", "content")), strict=True):
            rows, data = [], memoryview(content.as_buffer())
            for line in gzip.decompress(index.as_py()).decode().splitlines():
                offset, length = map(int, line.split(" ")[:2])
                record = gzip.decompress(data[offset:offset + length])
                head, _, block = record.partition(b"\r\n\r\n")
                rows.append({"archive": archive.as_py(), "offset": offset, "length": length, "fields": list(_fields(head).items()),
                             "payload": block.partition(b"\r\n\r\n")[2][:-4]})
            for start in range(0, len(rows), 500):
                yield pa.RecordBatch.from_pylist(rows[start:start + 500], _RECORD)


_RECORD = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                     ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of normalised archives, fetched by its index entry: ``archive, offset,
    length, fields, payload``."""
    files = spark.read.format("binaryFile").load(path).select("kind", F.col("archive").cast("string").alias("archive"), "content")
    index = files.filter("kind = 'index'").select("archive", F.col("content").alias("index"))
    return (files.filter("kind = 'records'").join(sent_if_small(index, F.octet_length("index")), "archive")
            .select("archive", "index", "content")
            .mapInArrow(_read, "archive string, offset bigint, length bigint, fields map<string,string>, payload binary"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, normalise the archives and read them back."""
    raw, normal = new_work_dir(spark, "archives"), new_work_dir(spark, "normalised-archives")
    write_archives(table(spark, tables_dir, "pages"), raw)
    normalise_archives(spark, raw, normal)
    records = read_archives(spark, normal)

    def page(name: str) -> Column:
        return F.regexp_extract(F.col("fields")[name], r"(-?\d+)>$", 1).cast("long")

    revisit = F.col("fields")["warc-type"] == "revisit"
    length = F.when(revisit, F.col("fields")["x-payload-length"].cast("long")).otherwise(F.octet_length("payload"))
    return records.select(page("warc-record-id").alias("page_id"), length.cast("long").alias("payload_bytes"),
                          F.substring_index(F.col("fields")["warc-payload-digest"], ":", -1).alias("payload_digest"),
                          F.col("fields")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"),
                          "archive", "offset", "length")
