"""WARC archives as Spark tables of payload chunks.

Archives are gzip files of WARC 1.1 records that Spark's text writer makes, so
they can lie in any store it reaches.  A payload longer than one chunk becomes
a segmented record: a ``response`` and its ``continuation`` records.  Every
chunk carries the digest of the payload up to there, and neither writing nor
reading builds a whole large record in Python.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 20
#: Smaller payloads are archived in full each time.
MIN_REVISIT = 100
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_BREAK = "\r\n\r\n"
_ID = re.compile(r"<urn:page:(.*?)(?::segment:\d+)?>")


def _urn(page: object, segment: int = 1) -> str:
    """A page's record id; null ids have none of their own."""
    name = "" if page is None else "=" + quote(str(page), safe="")
    return f"<urn:page:{name}{f':segment:{segment}' if segment > 1 else ''}>"


def _page(urn: str | None) -> str | None:
    name = _ID.fullmatch(urn)[1] if urn else ""
    return unquote(name[1:]) if name else None


def _records(date: str):
    """Chunk rows, in order, to the text of their records."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = hashlib.sha256()
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if r["chunk"] == 1:
                    running = hashlib.sha256()
                data = r["data"] or b""
                running.update(data)
                fields = {"WARC-Type": "revisit" if r["refers_to"] is not None else "response" if r["chunk"] == 1 else "continuation",
                          "WARC-Record-ID": _urn(r["id"], r["chunk"]), "WARC-Date": date,
                          "WARC-Target-URI": quote(r["url"] or "urn:unknown", safe=":/?#[]@!$&'()*+,;=%~"), "Payload-Length": r["bytes"]}
                if r["refers_to"] is not None:
                    fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": _urn(r["refers_to"])}
                if r["chunk"] == 1:
                    fields |= {"WARC-Payload-Digest": "sha256:" + r["digest"], "Content-Type": "application/http; msgtype=response"}
                    data = _HTTP + data
                if r["chunks"] > 1:
                    fields |= {"WARC-Segment-Number": r["chunk"], "Running-Digest": "sha256:" + running.hexdigest()}
                    if r["chunk"] > 1:
                        fields["WARC-Segment-Origin-ID"] = _urn(r["id"])
                    if r["chunk"] == r["chunks"]:
                        fields["WARC-Segment-Total-Length"] = r["bytes"] + len(_HTTP)
                fields["Content-Length"] = len(data)
                out.append(("WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items()) + _BREAK).encode() + data)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])
    return write


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", chunk: int = CHUNK) -> None:
    """Archive every page as a WARC record in a new folder.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a ``response``; the others are ``revisit`` records of it,
    without the payload.  Null payloads are empty.  Rows without an id are
    archived too, as revisits where a page with an id has their payload.
    Rows that repeat an id and its payload get the same kind of record.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.octet_length("payload").cast("long"))
    copied = (rows.filter(F.col("bytes") >= MIN_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
              .filter("copies > 1").select("digest", "first"))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    chunks = F.greatest(F.ceil(F.col("bytes") / chunk), F.lit(1)).cast("int")
    parts = (rows.join(copied, "digest", "left")
             .withColumn("refers_to", F.when(revisit, F.col("first"))).withColumn("payload", F.when(~revisit, F.col("payload")))
             .withColumn("chunks", F.when(revisit, F.lit(1)).otherwise(chunks))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("chunks"))).alias("chunk"))
             .select("id", "url", "digest", "bytes", "refers_to", "chunks", "chunk", F.substring("payload", (F.col("chunk") - 1) * chunk + 1, F.lit(chunk)).alias("data")))
    records = parts.mapInArrow(_records(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", _BREAK).option("compression", "gzip").text(folder)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of archives, in order, to chunk rows.  Lengths decide where records end, so payloads may hold anything."""
    buffer, running, so_far = bytearray(), hashlib.sha256(), 0
    for batch in batches:
        for line in batch.column("line"):
            buffer += line.as_buffer()
            buffer += b"\n"
        out, at = [], 0
        while (head := buffer.find(_BREAK.encode(), at)) >= 0:
            fields = dict(f.split(": ", 1) for f in buffer[at:head].decode().split("\r\n")[1:])
            start, end = head + 4, head + 4 + int(fields["Content-Length"])
            if len(buffer) < end + 4:
                break
            kind, segment = fields["WARC-Type"], int(fields.get("WARC-Segment-Number", 1))
            if segment == 1:
                start, running, so_far = buffer.index(_BREAK.encode(), start) + 4, hashlib.sha256(), 0
            data = bytes(buffer[start:end])
            running.update(data)
            so_far += len(data)
            last = kind == "revisit" or so_far == int(fields["Payload-Length"])
            digest = fields["WARC-Payload-Digest"].partition(":")[2] if kind == "revisit" else running.hexdigest()
            for stated in (fields.get("Running-Digest"), fields.get("WARC-Payload-Digest") if last else None):
                if stated and stated != "sha256:" + digest:
                    raise ValueError(f"damaged record {fields['WARC-Record-ID']}: {stated} is stated, {digest} was read")
            out.append((_page(fields["WARC-Record-ID"]), segment, kind if kind == "revisit" else "response", _page(fields.get("WARC-Refers-To")),
                        unquote(fields["WARC-Target-URI"]), data, int(fields["Payload-Length"]) if kind == "revisit" else so_far, digest, last))
            at = end + 4
        del buffer[:at]
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(_CHUNKS.names, r, strict=True)) for r in out], schema=_CHUNKS)
    if buffer:
        raise ValueError("an archive ends within a record")


_CHUNKS = pa.schema([("id", pa.string()), ("chunk", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                     ("data", pa.binary()), ("bytes", pa.int64()), ("digest", pa.string()), ("last", pa.bool_())])


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payload chunk: id, chunk, record_type, refers_to, url, data, bytes, digest, last.

    ``bytes`` and ``digest`` (SHA-256) cover the payload up to and including
    the chunk, so on a record's ``last`` row they are those of the whole
    payload.  A revisit has one row without data and the figures of the
    payload it repeats.  Damaged or truncated archives raise an error.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary").alias("line"))  # gzip files are read whole and in order
    return lines.mapInArrow(_parse, "id string, chunk long, record_type string, refers_to string, url string, data binary, bytes long, digest string, last boolean")
