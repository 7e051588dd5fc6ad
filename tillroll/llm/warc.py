"""Web archives: one gzip member per record, written by Spark and read back in sequence."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import quoted

#: Records per archive file, which a reader takes as one row.
RECORDS_PER_FILE = 5_000

#: Decompressed at a time.
CHUNK = 1 << 16

#: An empty member and the zero byte it ends with; Spark's text writer ends each record with the latter.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)

RECORD = """record_type string, record_id string, refers_to string, uri string, date string,
    payload_bytes bigint, payload_digest string, payload binary"""


class ArchiveError(ValueError):
    """A record that is cut off, framed wrongly or does not match its digest."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(uri: str, page: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP header, with the full length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c for c in uri if c.isprintable())
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page to gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes that
    with the smallest id is stored as a response, and the others as revisits
    that refer to it; repeated rows of that id are all responses.  An id that
    stands for several pages has a record for each.  A NULL page
    is an empty payload.  Ids must not be NULL.  Only digests are shuffled to
    find equal pages.  Spark's own writer commits the files, so lost and
    repeated tasks leave no partial archives.
    """
    rows = pages.select(
        F.col(quoted(id_col)).alias("page"),
        F.coalesce(F.col(quoted(uri_col)).cast("string"), F.lit("")).alias("uri"),
        F.coalesce(F.col(quoted(html_col)).cast("string"), F.lit("")).cast("binary").alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    keyed = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page", "digest")
    firsts = keyed.groupBy("digest").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    revisits = keyed.join(firsts.where("first < last"), "digest").where("page > first").select("page", "digest", "first").distinct()
    marked = rows.join(revisits, ["page", "digest"], "left").select(F.col("page").cast("string"), "uri", "payload", F.col("first").cast("string"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                page, uri, payload, first = (c[i].as_py() for c in batch.columns)
                member = gzip.compress(record(uri, page, payload, first, date), mtime=0)
                if member[-1]:  # over 16 MB the size field does not end with a zero byte
                    member += EMPTY_MEMBER
                yield pa.RecordBatch.from_arrays([pa.array([member[:-1]], pa.binary())], names=["value"])

    packed = marked.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    packed.write.mode("errorifexists").options(lineSep="\0", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def members(archive: bytes) -> Iterator[bytes]:
    """The content of each gzip member in turn, decompressed step by step."""
    view, at = memoryview(archive), 0
    while at < len(view):
        unzip, parts = zlib.decompressobj(31), []
        while not unzip.eof:
            if at >= len(view):
                raise ArchiveError("the archive ends within a record")
            chunk = view[at : at + CHUNK]
            parts.append(unzip.decompress(chunk))
            at += len(chunk) - len(unzip.unused_data)
        if content := b"".join(parts):
            yield content


def parse(content: bytes) -> dict:
    """Fields and payload of one record, after checking its framing and digests."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields.get("content-length", -1))
    if not found or not version.startswith("WARC/") or length < 0 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError("a record is framed wrongly")
    block = rest[:length]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    full = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}" or not revisit and (len(payload), sha1_base32(payload)) != (full, digest):
        raise ArchiveError(f"{fields['warc-record-id']} does not match its digest")
    return {
        "record_type": fields["warc-type"], "record_id": fields["warc-record-id"][1:-1], "refers_to": fields.get("warc-refers-to", "")[1:-1] or None,
        "uri": fields["warc-target-uri"], "date": fields["warc-date"], "payload_bytes": full, "payload_digest": digest, "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``, in their order within each file.

    Every record is decompressed and checked; a damaged one raises
    ``ArchiveError``.  ``payload`` is NULL for revisits, and for all records
    if ``payloads`` is false; length and digest are always those of the full
    payload.
    """
    schema = T.StructType.fromDDL(RECORD)
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows: list[dict] = []
                size = 0
                for content in members(archive.as_buffer()):
                    rows.append(parse(content) if payloads else parse(content) | {"payload": None})
                    size += len(content) if payloads else 500
                    if size > CHUNK * 64:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)
