"""Converting legacy ARC web archives to WARC files, and reading WARC files.

An ARC file starts with a ``filedesc`` record whose body names the version and
the fields of every header line. Each record is one such line, the declared
number of bytes, and a line feed. A WARC record needs more than ARC states, so
its identifier, date, type and payload digest are synthesised here. Of records
with equal payloads one is written whole; the others become revisits of it.

Archives are rows of ``path`` and ``content``, as Spark's ``binaryFile`` source
reads them; one may be gzipped, whole or record by record. WARC files are
written by Spark's text writer, whose line separator is the end of a record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qavault.operators.joins import join_counted
from qavault.sources.store import Scratch

RECORD_END = "\r\n\r\n"
RECORD_SCHEMA = ("record_id string, kind string, date string, uri string, ip string, mime string, "
                 "http binary, payload binary, payload_bytes bigint, payload_digest string")
READ_SCHEMA = ("record_id string, record_type string, date string, uri string, refers_to_id string, "
               "http string, payload binary, payload_digest string")
# Bytes of payload handed to Spark at once.
BATCH_BYTES = 8 << 20
# The field names of a header line by version, where a filedesc record states none.
FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
          "Filename", "Archive-length"],
}


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _whole(stream, length: int, where: str) -> bytes:
    body = stream.read(length)
    if len(body) < length:
        raise ValueError(f"{where} ends within a record")
    return body


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header of a block, its blank line included, and the payload after it."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(at + len(end)) for end in (b"\r\n\r\n", b"\n\n") if (at := block.find(end)) >= 0]
    return (block[:min(ends)], block[min(ends):]) if ends else (block, b"")


def arc_records(path: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, the opening ``filedesc`` included."""
    stream, fields, number = _opened(content), FIELDS["1"], 0
    while line := stream.readline():
        if not line.strip():
            continue
        # only the first field may hold spaces
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", 4 if number == 0 else len(fields) - 1)
        head = dict(zip(FIELDS["1"] if number == 0 else fields, parts))
        if not head.get("Archive-length", "").isdigit():
            raise ValueError(f"{path} has no valid header line for record {number}: {line[:200]!r}")
        block = _whole(stream, int(head["Archive-length"]), path)
        opening = number == 0 and head["URL"].startswith("filedesc:")
        if opening:
            version, _, named = block.decode("utf-8", "replace").partition("\n")
            names = named.partition("\n")[0].split()
            fields = names if names[-1:] == ["Archive-length"] else FIELDS.get(version[:1], FIELDS["1"])
        http, payload = split_http(block)
        d = head["Archive-date"].ljust(14, "0")
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{number}')}>",
            "kind": "warcinfo" if opening else "response" if http else "resource",
            "date": f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z",
            "uri": head["URL"], "ip": head["IP-address"], "mime": head["Content-type"], "http": http,
            "payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}
        number += 1


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"") + 500
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _parsed(archives: DataFrame, parse, schema: str) -> DataFrame:
    types = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}
    arrow = pa.schema([(n, types[t]) for n, t in (c.split() for c in schema.split(", "))])

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                if content.is_valid:
                    yield from _batches(parse(path.as_py() or "", content.as_py()), arrow)

    return archives.select("path", "content").mapInArrow(run, schema)


def read_arc(archives: DataFrame) -> DataFrame:
    """One row per record of ARC archives, with what a WARC record needs.

    Empty and null contents have no records; a file cut short or a header line
    without a length fails the job.
    """
    return _parsed(archives, arc_records, RECORD_SCHEMA)


def convert(archives: DataFrame, target: str, prefer: Column | None = None, min_revisit_bytes: int = 0) -> None:
    """Write the records of ARC ``archives`` as gzipped WARC files in the new folder ``target``.

    Of responses whose payloads are equal and have at least
    ``min_revisit_bytes``, the one with the largest ``prefer`` (default: date)
    stays a response and the others become revisits that refer to it; ties go
    to the larger record id. Every other record is written whole.
    """
    records = Scratch(archives.sparkSession, "arc").write(
        read_arc(archives).withColumn("preferred", F.col("date") if prefer is None else prefer))
    shared = (F.col("kind") == "response") & (F.col("payload_bytes") >= min_revisit_bytes)
    best = (records.where(shared).groupBy("payload_digest")
            .agg(F.max(F.struct("preferred", "record_id", "uri", "date")).alias("of"), F.count(F.lit(1)).alias("_n")))
    candidates = records.where(shared)
    compared = join_counted(candidates, best, "payload_digest", candidates.count())
    whole = records.where(~shared).withColumn("of", F.lit(None).cast(compared.schema["of"].dataType))
    revisit = F.coalesce(F.col("of.record_id") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("http").cast("string")).otherwise(F.concat(F.col("http").cast("string"), F.col("payload").cast("string")))

    def line(name: str, value: Column | str, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("kind"))),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip"), ~F.col("ip").isin("-", "0.0.0.0")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Refers-To", F.col("of.record_id"), revisit), line("WARC-Refers-To-Target-URI", F.col("of.uri"), revisit),
        line("WARC-Refers-To-Date", F.col("of.date"), revisit),
        line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", revisit),
        line("Content-Type", F.when(F.col("kind") == "response", "application/http;msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length("_block").cast("string")), F.lit("\r\n"))
    (compared.unionByName(whole).withColumn("_block", block).select(F.concat(head, "_block").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(target))


def warc_records(path: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file; a payload that differs from its digest is an error."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path} has no WARC record where one should start: {line[:200]!r}")
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        http, payload = split_http(_whole(stream, int(head["content-length"]), path))
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
        kind = head["warc-type"]
        if stated and kind != "revisit" and digest(payload) != stated:
            raise ValueError(f"{path}: the payload of {head['warc-record-id']} differs from its digest")
        yield {"record_id": head["warc-record-id"], "record_type": kind, "date": head.get("warc-date"),
               "uri": head.get("warc-target-uri"), "refers_to_id": head.get("warc-refers-to"),
               "http": http.decode("utf-8", "replace"), "payload": None if kind == "revisit" else payload,
               "payload_digest": stated or digest(payload)}


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the gzipped WARC files in ``folder``; a revisit has no payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return _parsed(files, warc_records, READ_SCHEMA)


def http_field(name: str) -> Column:
    """The value of a field of the HTTP header in column ``http``, as text; empty if it is absent."""
    return F.regexp_extract(F.col("http").cast("string"), rf"(?i)\r?\n{name}:[ \t]*([^\r\n]*)", 1)
