"""WARC archives of web pages, written and read as tables of chunks.

Spark's text source does the input and output: an archive is text whose records
end in two line breaks, and gzip keeps each archive whole in one reading task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import join_groups, settled, small_batches

#: A longer block is written as several segments, and a longer payload is read as several chunks.
CHUNK_BYTES = 1 << 20
#: Shorter payloads aren't worth a reference to an earlier record.
LEAST_SHARED_BYTES = 100
BREAK = b"\r\n\r\n"
ID = "urn:x-record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters of a url that stay as they are; white space, controls and other scripts would break the header.
URL_SAFE = "!#$%&'()*+,/:;=?@[]~"


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """Writes one record per page into gzip-compressed WARC 1.1 files in the new ``folder``.

    Of pages with the same payload of at least 100 bytes, the one with the
    smallest id is written whole (``response``); the others refer to it
    (``revisit``), unless they repeat its id.  A null page is empty, a null url is left out, and an empty
    table gives archives without records.  A payload over 1 MiB is
    written as a chain of segments, so that neither the writer nor a reader
    needs a buffer of its size.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    read = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
    shared = settled(read.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
                     .agg(F.min("id").alias("original"), F.count("*").alias("members")).where("members > 1"))
    repeats = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    records = join_groups(read, shared, "digest", "members", "id").select(
        "id", "url", F.when(~repeats, F.col("payload")).alias("payload"), "bytes", "digest",
        F.when(repeats, F.col("original")).alias("refers_to"))
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, urls, payloads, sizes, digests, originals = batch.columns
            written: list[bytes] = []
            for i in range(batch.num_rows):
                block = payloads[i].as_buffer()
                for segment in segments(ids[i].as_py(), urls[i].as_py(), memoryview(block) if block else None,
                                        sizes[i].as_py(), digests[i].as_py(), originals[i].as_py(), date):
                    written.append(segment)
                    if len(segment) >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], ["value"])
                        written = []
            yield pa.RecordBatch.from_arrays([pa.array(written, pa.binary())], ["value"])

    (records.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", BREAK.decode()).option("compression", "gzip").option("maxRecordsPerFile", 0).text(folder))


def segments(page_id: object, url: str | None, payload: memoryview | None, size: int, digest: str, refers_to: object,
             date: str) -> Iterator[bytes]:
    """The record of a page without its final line breaks, cut into segments where its payload is long."""
    def name(value: object, part: int = 1) -> str:
        text = "" if value is None else quote(str(value), safe="")
        return f"<{ID}{text}{f':{part}' if part > 1 else ''}>"

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + BREAK
    payload = memoryview(b"") if payload is None else payload
    count = max(1, -(-len(payload) // CHUNK_BYTES))
    for part in range(1, count + 1):
        chunk = payload[(part - 1) * CHUNK_BYTES:part * CHUNK_BYTES]
        fields = {"WARC-Type": "continuation" if part > 1 else "revisit" if refers_to is not None else "response",
                  "WARC-Record-ID": name(page_id, part), "WARC-Date": date}
        if url is not None:
            fields["WARC-Target-URI"] = quote(url, safe=URL_SAFE)
        if count > 1:
            fields["WARC-Segment-Number"] = str(part)
        if part == 1:
            fields |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
        else:
            fields["WARC-Segment-Origin-ID"] = name(page_id)
            if part == count:
                fields["WARC-Segment-Total-Length"] = str(len(http) + len(payload))
        if refers_to is not None:
            fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": SAME_PAYLOAD}
        block = (http if part == 1 else b"", chunk)
        fields["Content-Length"] = str(sum(map(len, block)))
        yield b"".join([b"WARC/1.1\r\n", "\r\n".join(f"{k}: {v}" for k, v in fields.items()).encode(), BREAK, *block])


class ByteStream:
    """Blocks of bytes read as one stream, of which only the part in use is held."""

    def __init__(self, blocks: Iterator[bytes]) -> None:
        self.blocks = blocks
        self.held = bytearray()

    def _more(self) -> bool:
        block = next(self.blocks, None)
        self.held += block or b""
        return block is not None

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self._more():
                raise ValueError("the archive ends within a record")
        taken = bytes(self.held[:size])
        del self.held[:size]
        return taken

    def head(self) -> bytes:
        """Everything up to the next blank line, which is taken too; empty at the end of the stream."""
        searched = 0
        while (end := self.held.find(BREAK, searched)) < 0:
            searched = max(0, len(self.held) - len(BREAK) + 1)
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends within a header")
                return b""
        return self.take(end + len(BREAK))


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def chunk_rows(stream: ByteStream) -> Iterator[tuple]:
    """The columns of ``read_chunks`` from the bytes of whole archives, one after the other."""
    record, digest, size, chunk_no = {}, hashlib.sha256(), 0, 0
    while head := stream.head():
        if not head.startswith(b"WARC/"):
            raise ValueError("no record begins here; archives must be compressed with gzip to be read whole")
        fields = header_fields(head)
        left, kind = int(fields["content-length"]), fields["warc-type"]
        continues = kind == "continuation"
        if continues and fields["warc-segment-origin-id"] != record.get("warc-record-id"):
            raise ValueError(f"segment {fields['warc-record-id']} doesn't follow its predecessor")
        http = {}
        if not continues:
            record, digest, size, chunk_no = fields, hashlib.sha256(), 0, 0
            if left and fields.get("content-type", "").startswith("application/http"):
                start = stream.head()
                left -= len(start)
                http = header_fields(start)
        ends = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        is_page = record["warc-type"] in ("response", "revisit")
        while True:
            chunk = stream.take(min(left, CHUNK_BYTES))
            left -= len(chunk)
            digest.update(chunk)
            size += len(chunk)
            last = ends and not left
            so_far, expected = digest.hexdigest(), record.get("warc-payload-digest", "").removeprefix("sha256:")
            if record["warc-type"] == "revisit":
                size, so_far = int(http.get("content-length", 0)), expected
            elif last and len(expected) == len(so_far) and so_far != expected:
                raise ValueError(f"the payload of {record['warc-record-id']} doesn't match its digest")
            if is_page:
                yield (plain_id(record["warc-record-id"]), chunk_no, chunk, size, so_far, last, record["warc-type"],
                       plain_id(record.get("warc-refers-to")), record.get("warc-target-uri"))
            chunk_no += 1
            if not left:
                break
        stream.take(len(BREAK))


def plain_id(name: str | None) -> str | None:
    """The id of a page from the name of its record; other archives' names stay whole."""
    return unquote(name.strip("<>").removeprefix(ID)) or None if name else None


def read_chunks(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The pages in a folder of gzip-compressed WARC files as rows of at most 1 MiB of payload.

    Columns: ``record_id`` and ``chunk_no`` (from 0), ``chunk``, ``payload_bytes``
    and ``payload_digest`` up to and with this chunk, ``last``, ``record_type``,
    ``refers_to`` and ``url``.  The row marked ``last`` thus describes the
    whole payload, and its digest is checked against the record's own.  An
    empty payload has one empty chunk.  A revisit has one too, with the size and digest of the payload it
    refers to.  Other kinds of record are passed over.  Without payload only the last rows are returned.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Archives follow each other whole, so a task's lines are one stream.
        lines = (b"\n".join([*batch.column(0).to_pylist(), b""]) for batch in batches)
        rows: list[tuple] = []
        held = 0
        for row in chunk_rows(ByteStream(lines)):
            if with_payload or row[5]:
                rows.append(row if with_payload else (*row[:2], None, *row[3:]))
                held += len(row[2]) if with_payload else 0
            if len(rows) == 10_000 or held >= 4 * CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist([dict(zip(CHUNKS.names, r)) for r in rows], CHUNKS)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(CHUNKS.names, r)) for r in rows], CHUNKS)

    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary"))
    return lines.mapInArrow(read, "record_id string, chunk_no long, chunk binary, payload_bytes long, payload_digest string, "
                                  "last boolean, record_type string, refers_to string, url string")


CHUNKS = pa.schema([("record_id", pa.string()), ("chunk_no", pa.int64()), ("chunk", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("last", pa.bool_()), ("record_type", pa.string()),
                    ("refers_to", pa.string()), ("url", pa.string())])
