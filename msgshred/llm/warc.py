"""Web archives: captures written as WARC records, and read back as one row per transaction.

A capture is a request record, a response record and a metadata record. The
first and last name the response's record id in ``WARC-Concurrent-To``; joining on
that id assembles the transaction again. A payload that an earlier capture has
already stored is not stored twice: its record is a revisit, with the HTTP
headers and the payload's digest alone. Records are gzip members of their own.

Tasks write archives under new names and report them; only archives of finished
tasks enter the manifest. A null payload is written as an empty one, a null URL
as a record without a target. Rows that repeat an id are captures of their own;
if they share the smallest id of a payload, each is a response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgshred.llm.tables import stored
from msgshred.llm.token_files import one_task_each, open_folder

#: Payload bytes after which a task begins its next archive.
ARCHIVE_BYTES = 256 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record(kind: str, record_id: str, date: str, content_type: str, block: bytes, **fields: str | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}"]
    lines += [f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def _address(url: str | None) -> str | None:
    """A URL as it may stand in a header line."""
    return None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]")


def _new_id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def _capture(row: dict, date: str) -> Iterator[bytes]:
    payload, url = row["payload"] or b"", _address(row["url"])
    main, digest = _new_id(), "sha1:" + base32_digest(bytes.fromhex(row["digest"]))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    host, _, path = (url or "").partition("://")[2].partition("/")
    yield _record("request", _new_id(), date, "application/http;msgtype=request", f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode(), Concurrent_To=main, Target_URI=url)
    http_type = "application/http;msgtype=response"
    about = [f"captureId: {row['capture_id']}"] if row["capture_id"] is not None else []
    if row["refers_to"] is None:
        yield _record("response", main, date, http_type, http + payload, Target_URI=url, Payload_Digest=digest)
    else:
        yield _record("revisit", main, date, http_type, http, Target_URI=url, Payload_Digest=digest, Profile=SAME_PAYLOAD, Refers_To_Target_URI=_address(row["refers_url"]))
        about.append(f"refersToCapture: {row['refers_to']}")
    yield _record("metadata", _new_id(), date, "application/warc-fields", "".join(f"{a}\r\n" for a in about).encode(), Concurrent_To=main, Target_URI=url)


def write_archives(captures: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write ``captures`` (``capture_id`` long, ``url``, ``payload`` binary) to archives; returns the manifest (``archive``).

    Of equal payloads of at least ``revisit_bytes``, the one with the smallest id
    is stored and the others revisit it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.sha1(F.coalesce("payload", F.lit(b"")))
    rows = captures.select("capture_id", "url", "payload", digest.alias("digest"))
    long_enough = F.coalesce(F.length("payload"), F.lit(0)) >= revisit_bytes
    firsts = (
        rows.where(long_enough).groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min(F.struct(F.col("capture_id").isNull().alias("unnamed"), "capture_id", "url")).alias("first"))
        .where("copies > 1").select("digest", F.col("first.capture_id").alias("first_id"), F.col("first.url").alias("refers_url"))
    )
    later = F.col("capture_id").isNull() | (F.col("capture_id") != F.col("first_id"))
    linked = rows.join(firsts, "digest", "left").withColumn("refers_to", F.when(later, F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        fs.create_dir(root, recursive=True)
        out, size = None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = fs.open_output_stream(f"{root}/{name}", compression=None), 0
                row = batch.slice(i, 1).to_pylist()[0]
                for record in _capture(row, date):
                    out.write(record)
                size += len(row["payload"] or b"")
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"archive": [name]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return stored(linked.mapInArrow(write, "archive string"), "archives")


RECORD = (
    "record_id string, record_type string, concurrent_to string, target_uri string, "
    "payload_bytes long, payload_digest string, fields map<string,string>, payload binary"
)


def _records(stream: io.BufferedIOBase, keep_payload: bool) -> Iterator[dict]:
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.lower()] = value.strip()
        block, fields, payload, size, digest = stream.read(int(head["content-length"])), {}, None, None, None
        kind = head["warc-type"]
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            sent = {name.strip().lower(): value.strip() for name, _, value in (x.partition(b":") for x in http.split(b"\r\n")[1:])}
            if kind == "response":
                size, digest = len(payload), base32_digest(hashlib.sha1(payload).digest())
            else:  # the full payload is the one that was seen before
                size, digest, payload = int(sent[b"content-length"]), head["warc-payload-digest"].partition(":")[2], None
        elif kind == "metadata":
            fields = dict(x.split(": ", 1) for x in block.decode("utf-8", "replace").splitlines() if ": " in x)
        yield {
            "record_id": head["warc-record-id"], "record_type": kind, "concurrent_to": head.get("warc-concurrent-to"),
            "target_uri": head.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
            "fields": list(fields.items()), "payload": payload if keep_payload else None,
        }


def read_records(manifest: DataFrame, folder: str, keep_payload: bool = True) -> DataFrame:
    """Every record of the archives, one row each; payloads are measured even if they aren't kept."""
    schema = pa.schema([
        *((n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "target_uri")), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_folder(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                with fs.open_input_stream(f"{root}/{name}", compression=None) as f, gzip.GzipFile(fileobj=f) as stream:
                    held, size = [], 0
                    for record in _records(io.BufferedReader(stream, 1 << 20), keep_payload):
                        held.append(record)
                        size += len(record["payload"] or b"") + 500
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema=schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=schema)

    return one_task_each(manifest).mapInArrow(read, RECORD)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: ``response``, ``request`` and ``metadata``, joined through the response's record id.

    Records whose response is missing keep a row of their own, with a null response.
    """
    answer = F.struct("record_id", "record_type", "target_uri", "payload_bytes", "payload_digest", "payload")
    responses = records.where("record_type in ('response', 'revisit')").select(F.col("record_id").alias("id"), answer.alias("response"))
    others = records.withColumn("id", F.coalesce("concurrent_to", "record_id"))
    requests = others.where("record_type = 'request'").select("id", F.struct("record_id", "target_uri").alias("request"))
    metadata = others.where("record_type = 'metadata'").select("id", F.struct("record_id", "fields").alias("metadata"))
    return responses.join(requests, "id", "full").join(metadata, "id", "full").drop("id")
