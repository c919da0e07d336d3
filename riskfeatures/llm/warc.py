"""WARC archives written and read as streams of payload chunks.

No Python step allocates a whole record: payloads arrive, are compressed and are read back in chunks, as
rows of a chunked record table.  Each of its rows carries the SHA-1 of the payload so far, so the last one
proves the record complete.

Archives go to a folder that all executors share.  A task writes to a name of its own and
reports it with its result, so files of tasks that were lost or repeated are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeatures.session import shared_dir

CHUNK = 1 << 20  # bytes of payload in a row, and characters encoded at a time
REVISIT_BYTES = 1000  # smaller payloads are always stored
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = "file string, record long, page_id long, record_type string, refers_to long, payload_bytes long, chunk long, data binary, digest string"


def payload_revisits(pages: DataFrame, at_least: int = REVISIT_BYTES) -> DataFrame:
    """``page_id, payload_sha1, refers_to`` of pages whose payload another page stores.

    Of equal payloads the largest ``page_id`` stores it.  Copies are combined map-side and only
    ids and digests are shuffled.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.where("page_id IS NOT NULL").where(F.octet_length(html) >= at_least).select("page_id", F.sha1(html).alias("payload_sha1"))
    stored = digests.groupBy("payload_sha1").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    stored = stored.where("first < refers_to").drop("first")
    return digests.join(stored, "payload_sha1").where("page_id != refers_to").distinct()


def _header(page: dict) -> bytes:
    revisit = page["refers_to"] is not None
    block = len(_HTTP) + (0 if revisit else page["size"])
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{_id(page['page_id'])}>",
        f"WARC-Target-URI: {re.sub(r'\s', '', page['url'] or '')}",
        "WARC-Date: 1970-01-01T00:00:00Z",  # pages carry no time
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['payload_sha1'])).decode()}",
        f"WARC-Payload-Length: {page['size']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {block}",
    ]
    if revisit:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{_id(page['refers_to'])}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + _HTTP


def _id(page_id: int | None) -> str:
    return "" if page_id is None else str(page_id)


def _in_chunks(pages: DataFrame) -> DataFrame:
    """A row per piece of a payload, the pieces of a record one after the other; a revisit has a single empty one."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    stored = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.octet_length(payload) / CHUNK), F.lit(1))).otherwise(1)
    numbered = pages.select(
        "page_id", "url", "payload_sha1", "refers_to", F.octet_length(payload).alias("size"), payload.alias("payload"), stored.cast("int").alias("chunks")
    )
    rows = numbered.select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    piece = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK)))
    return rows.select("page_id", "url", "payload_sha1", "refers_to", "size", "chunks", "chunk", piece.alias("data"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``page_id, url, html`` under ``folder``; returns ``file, records``.

    Payloads are cut into chunks before they reach the writer, which compresses them one by one.  Null pages
    are empty.  Rows repeating an id and payload are written alike.  The result is saved, so archives are
    written once.
    """
    names = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("payload_sha1"))
    marked = names.join(payload_revisits(pages), ["page_id", "payload_sha1"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        name, records, out, packer = f"{uuid.uuid4().hex}.warc.gz", 0, None, None
        for batch in batches:
            for row in range(batch.num_rows):
                page = {field: batch.column(field)[row].as_py() for field in batch.schema.names}
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                if page["chunk"] == 0:
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)  # a gzip member for each record
                    out.write(packer.compress(_header(page)))
                out.write(packer.compress(page["data"] or b""))
                if page["chunk"] == page["chunks"] - 1:
                    out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [records]})

    return _in_chunks(marked).mapInArrow(write, "file string, records long").checkpoint()


def _headers(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page_of(urn: str | None) -> int | None:
    digits = re.search(r"urn:page:(-?\d+)>", urn or "")
    return int(digits[1]) if digits else None


def _records(file: str) -> Iterator[tuple]:
    """Rows of the chunked record table for one archive, none larger than a chunk."""
    store, path = pyarrow.fs.FileSystem.from_uri(file)
    with store.open_input_stream(path, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
        record = 0
        while stream.readline():
            fields = _headers(stream)
            stated = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
            row = (file, record, _page_of(fields["warc-record-id"]), fields["warc-type"], _page_of(fields.get("warc-refers-to")), int(fields["warc-payload-length"]))
            left = int(fields["content-length"])
            while (line := stream.readline()) != b"\r\n":  # the HTTP head belongs to the block, not to the payload
                left -= len(line)
            left, chunk, digest = left - 2, 0, hashlib.sha1()
            if fields["warc-type"] == "revisit":
                yield (*row, 0, b"", stated)
            else:
                while left or not chunk:
                    data = stream.read(min(left, CHUNK))
                    if len(data) < min(left, CHUNK):
                        raise ValueError(f"{file}: record {record} is cut short")
                    digest.update(data)
                    yield (*row, chunk, data, digest.hexdigest())
                    left, chunk = left - len(data), chunk + 1
                if digest.hexdigest() != stated:
                    raise ValueError(f"{file}: the payload of record {record} does not match its digest")
            stream.read(4)
            record += 1


def read_chunks(archives: DataFrame) -> DataFrame:
    """The chunked record table of the archives listed in ``archives.file``.

    ``file, record`` name a record, ``chunk`` numbers its pieces from 0, ``data`` holds the piece
    and ``digest`` the SHA-1 of the payload up to its end.  A revisit has one row without data
    and the digest and size of the payload it refers to.  A damaged record stops the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in _CHUNKS.split(", ")]
        for batch in batches:
            for file in batch["file"]:
                rows, size = [], 0
                for row in _records(file):
                    rows.append(row)
                    size += len(row[7])
                    if size >= 8 * CHUNK or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    # A range for each archive, so that as many tasks read as there are archives.
    files = archives.select("file")
    return files.repartitionByRange(max(files.count(), 1), "file").mapInPandas(read, _CHUNKS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives and list what reads back, one row per page.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``; size and digest are those
    of the full payload, also for revisits.
    """
    folder = f"{shared_dir(pages.sparkSession)}/riskfeatures/warc/{uuid.uuid4().hex}"
    chunks = read_chunks(write_archives(pages, folder))
    whole = F.when(F.col("record_type") == "revisit", F.max("payload_bytes")).otherwise(F.sum(F.octet_length("data")))
    return chunks.groupBy("file", "record", "page_id", "record_type", "refers_to").agg(
        whole.cast("long").alias("payload_bytes"), F.max_by("digest", "chunk").alias("payload_digest")
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
