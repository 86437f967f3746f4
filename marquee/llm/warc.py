"""Write pages to WARC archives and read them back, one gzip member per record.

Writers run one per task. Each attempt of a task writes a file of its own and reports it,
and only reported files are read, so a task that runs again leaves no double records.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import store_of, written
from marquee.workspace import new_folder

CHUNK = 1 << 16
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary")


def record(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One record as a gzip member. A revisit holds the response's head without its payload."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}").encode() + END
    block = head if refers_to else head + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    top = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items())
    press = zlib.compressobj(6, zlib.DEFLATED, 31)
    return press.compress(top.encode() + END + block + END) + press.flush()


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as pieces of its uncompressed bytes.

    A member must be used up before the next is asked for.
    """
    waiting = stream.read(CHUNK)

    def pieces() -> Iterator[bytes]:
        nonlocal waiting
        unpack = zlib.decompressobj(31)
        while not unpack.eof:
            if not waiting:
                raise ValueError("the archive ends inside a record")
            piece = unpack.decompress(waiting, CHUNK)
            waiting = unpack.unused_data if unpack.eof else unpack.unconsumed_tail or stream.read(CHUNK)
            if piece:
                yield piece
        waiting = waiting or stream.read(CHUNK)

    while waiting:
        yield pieces()


def _head(pieces: Iterator[bytes], start: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields up to the blank line, the bytes they took and what follows them."""
    held = start
    while END not in held:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a record ends inside its header")
        held += piece
    top, _, rest = held.partition(END)
    lines = top.decode("utf-8").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, top + END, rest


def read_record(pieces: Iterator[bytes], keep_payload: bool) -> dict:
    """Read one record by its content length and check its digests."""
    fields, _, held = _head(pieces, b"")
    http, top, held = _head(pieces, held)
    left = int(fields["content-length"]) - len(top)
    block, body, kept = hashlib.sha256(top), hashlib.sha256(), []
    while True:
        take = held[:left]
        block.update(take), body.update(take)
        if keep_payload:
            kept.append(take)
        left, held = left - len(take), held[len(take):]
        if not left:
            break
        held = next(pieces, b"")
        if not held:
            raise ValueError("a record is shorter than its content length")
    if held + b"".join(pieces) != END:
        raise ValueError("a record is longer than its content length")
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    if fields["warc-block-digest"] != f"sha256:{block.hexdigest()}" or (
            not revisit and digest != body.hexdigest()):
        raise ValueError(f"the digest of record {fields['warc-record-id']} doesn't match")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "target_uri": fields["warc-target-uri"],
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "payload_bytes": int(http["content-length"]), "payload_digest": digest,
            "payload": b"".join(kept) if keep_payload and not revisit else None}


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        name, out, n = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for name_, uri, text, digest, refers in zip(*batch.columns):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}")
                out.write(record(name_.as_py(), uri.as_py(), text.as_py().encode(), digest.as_py(),
                                 refers.as_py(), date))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})
    return write


def _read(keep_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()),
                            ("target_uri", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = store_of(path)
                with store.open_input_stream(name) as stream:
                    rows, held = [], 0
                    for pieces in members(stream):
                        rows.append(read_record(pieces, keep_payload))
                        held += len(rows[-1]["payload"] or b"") + 1000
                        if held > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)
    return read


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html", least_bytes: int = 100, date: str | None = None) -> DataFrame:
    """Write a record per page under ``folder``; return ``path, records`` of each archive.

    Of pages with equal bodies of at least ``least_bytes``, the one with the smallest id is
    a response and the others are revisits that refer to it. A NULL body is empty. Rows that
    repeat an id with the same body are responses alike. A page without an id gets a
    random record id and is a response. ``folder`` must be open to every executor.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(body_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        body.alias("body"), F.sha2(body, 256).alias("digest"))
    large = rows.where((F.octet_length("body") >= least_bytes) & F.col("id").isNotNull()).select("id", "digest")
    first = (large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    repeats = written(large.join(first, "digest").where("id <> first").select("id", "digest", "first")
                      .distinct(), "repeated-pages")
    record_id = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.uuid()))
    out = rows.join(repeats, ["id", "digest"], "left").select(
        record_id.alias("record_id"), F.coalesce("url", record_id).alias("url"), "body", "digest",
        F.concat(F.lit("urn:page:"), F.col("first").cast("string")).alias("refers_to"))
    return written(out.mapInArrow(_write(folder, date), "path string, records long"), "archives")


def read_archives(archives: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Read every record of the archives named in column ``path``, an archive per task."""
    count = max(1, archives.count())
    return (archives.select("path").repartition(count).mapInArrow(_read(keep_payload), RECORDS))


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder and list what they hold."""
    archives = write_archives(pages, new_folder(spark, "warc"))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(archives, keep_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "target_uri")
