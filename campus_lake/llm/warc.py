"""Web archives (WARC): write payloads as records, and read archives back as a table of chunks.

A payload of any size travels as rows of a record identifier and a chunk number, each with one bounded piece. On
writing, a long payload becomes a record and its continuation records, which the format has for this. On reading, each
task streams through its files line by line and holds one chunk at a time; every chunk row carries the length and SHA-1
of the payload up to its end, so the last one has those of the whole and no task ever puts a payload together.

Spark's text writer and reader do the storage: archives can lie in any store that Spark reaches, and a lost task is
repeated without a trace. Files are compressed as one gzip stream each, which keeps a file's lines in one task.
"""

from __future__ import annotations

import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_lake.sources.lake import shared_root

CHUNK_BYTES = 1 << 20
NAME = "urn:x-record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32: each 5 hexadecimal digits make 4 of base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add `refers_to` to (`id`, `uri`, `payload`): of records with equal payloads of at least `least_bytes`, the smallest
    id, NULL on that record itself."""
    # A stronger hash than the archive's own SHA-1 decides, so payloads forged to share one stay apart.
    known = records.withColumn("content", F.sha2("payload", 256))
    shared = known.where(F.octet_length("payload") >= least_bytes).groupBy("content")
    shared = shared.agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("content", "first")
    later = F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first"))
    return known.join(shared, "content", "left").select("id", "uri", "payload", later.alias("refers_to"))


def _field(name: str, value: Column | str) -> Column:
    """A header line; none where the value is NULL."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_archives(records: DataFrame, folder: str, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Archive (`id`, `uri`, `payload`) as WARC files in a new folder.

    Of records with equal payloads of at least `least_bytes`, the one with the smallest id is a response and the others
    are revisits that refer to it, without a payload. A NULL payload is empty. Rows that repeat an id and its payload are
    alike: all responses, or all revisits. Records without an id are kept, under an empty one.
    """
    size, chunk = F.octet_length("payload"), F.col("chunk")
    pieces = F.when(F.col("refers_to").isNull(), F.greatest(F.lit(1), F.ceil(size / chunk_bytes))).otherwise(1).cast("int")
    records = records.select("id", "uri", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    chunks = mark_revisits(records, least_bytes).select(
        "*", pieces.alias("pieces"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("chunk")
    )

    revisit, first, last = F.col("refers_to").isNotNull(), chunk == 0, chunk == F.col("pieces") - 1
    many = F.col("pieces") > 1
    name = F.coalesce(F.col("id").cast("string"), F.lit(""))
    link = F.concat(F.lit(f"<{NAME}"), name, F.lit(">"))
    piece = F.when(~revisit, F.expr(f"substring(payload, chunk * {chunk_bytes} + 1, {chunk_bytes})")).otherwise(F.lit(b""))
    block = F.concat(F.when(first & ~revisit, F.lit(HTTP_HEAD.encode())).otherwise(F.lit(b"")), piece)
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        _field("WARC-Record-ID", F.when(first, link).otherwise(F.concat(F.lit(f"<{NAME}"), name, F.lit(":"), chunk, F.lit(">")))),
        _field("WARC-Date", now),
        # Header lines can't hold control characters.
        _field("WARC-Target-URI", F.regexp_replace("uri", r"[\x00-\x20\x7F]", "%20")),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))))),
        _field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _field("WARC-Refers-To", F.concat(F.lit(f"<{NAME}"), F.col("refers_to").cast("string"), F.lit(">"))),
        _field("Payload-Length", F.when(revisit, size)),
        _field("WARC-Segment-Number", F.when(many, chunk + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, link)),
        _field("WARC-Segment-Total-Length", F.when(many & last, size + len(HTTP_HEAD))),
        _field("Content-Type", F.when(first & ~revisit, "application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    # The writer ends each record with the two line ends that the format asks for. A task writes its rows in order to
    # one file, so a record's continuations follow it.
    rows = chunks.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
    rows.write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=0).text(folder)


class _Record:
    """A record in the middle of reading: one chunk of its payload, and the length and digest of all so far."""

    def __init__(self, head: dict[bytes, bytes], file: str):
        self.head, self.file = head, file
        self.buffer, self.digest, self.size, self.chunk = bytearray(), sha1(), 0, 0
        self.in_http = head.get(b"content-type", b"").startswith(b"application/http")
        self.whole = True

    def text(self, field: bytes) -> str | None:
        value = self.head.get(field)
        return None if value is None else value.decode("utf-8", "replace")

    def add(self, piece: bytes, most: int) -> Iterator[tuple]:
        if self.in_http:  # the payload starts after the first empty line
            self.in_http = piece not in (b"\r\n", b"\n")
            return
        for i in range(0, len(piece), most):
            part = piece[i : i + most]
            if len(self.buffer) + len(part) > most:
                yield self.row(False)
            self.buffer += part
            self.digest.update(part)
            self.size += len(part)

    def row(self, last: bool) -> tuple:
        stated = self.text(b"warc-payload-digest")
        stated = stated.removeprefix("sha1:") if stated else None
        size, digest = self.size, b32encode(self.digest.digest()).decode()
        if self.text(b"warc-type") == "revisit":
            length = self.head.get(b"payload-length")
            size, digest = int(length) if length else None, stated
        data, self.buffer = bytes(self.buffer), bytearray()
        self.chunk += 1
        intact = self.whole and stated in (None, digest) if last else None
        fields = map(self.text, (b"warc-record-id", b"warc-type", b"warc-target-uri", b"warc-refers-to"))
        return *fields, self.chunk - 1, data, size, digest, last, intact, self.file


def _chunks(lines: Iterator[bytes], file: str, most: int) -> Iterator[tuple]:
    """Chunk rows of one archive from its lines, whose line feeds were taken off."""
    record = None
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        for line in lines:
            if not line.strip():
                break
            field, _, value = line.partition(b":")
            head[field.strip().lower()] = value.strip()
        origin = head.get(b"warc-segment-origin-id")
        if not (record and origin and origin == record.head.get(b"warc-record-id")):
            if record:
                yield record.row(True)
            record = _Record(head, file)
        left = int(head.get(b"content-length", 0))
        while left > 0:
            line = next(lines, None)
            if line is None:
                record.whole = False
                break
            yield from record.add((line + b"\n")[:left], most)
            left -= len(line) + 1
    if record:
        yield record.row(True)


CHUNK_TABLE = (
    "record_id string, record_type string, uri string, refers_to string, chunk int, data binary, "
    "payload_bytes long, payload_digest string, last boolean, intact boolean, file string"
)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of all records in gzip-compressed WARC files: identifier, chunk number and data, with length and SHA-1 of
    the payload up to there. A record's last chunk is marked `last`, and is `intact` if its payload came whole and has the
    digest that the record states; without `payloads` only these rows come, and no data.

    HTTP headers are not part of a payload. Continuations that directly follow their record belong to it; others are
    records of their own. Revisits hold no data; length and digest are those they state. A single line in an archive of
    another maker is read whole, however long.
    """
    names = [f.split()[0] for f in CHUNK_TABLE.split(", ")]
    kinds = {"chunk": pa.int32(), "data": pa.binary(), "payload_bytes": pa.int64(), "last": pa.bool_(), "intact": pa.bool_()}

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in rows], kinds.get(n, pa.string())) for i, n in enumerate(names)]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((f, v.as_py()) for b in batches for f, v in zip(b.column("file").to_pylist(), b.column("value")))
        rows, held = [], 0
        for file, lines in groupby(pairs, itemgetter(0)):
            for row in _chunks(map(itemgetter(1), lines), file, chunk_bytes):
                if payloads:
                    held += len(row[5])
                elif row[8]:
                    row = (*row[:5], None, *row[6:])
                else:
                    continue
                rows.append(row)
                if held > 8 * chunk_bytes or len(rows) == 10_000:
                    yield table(rows)
                    rows, held = [], 0
        yield table(rows)

    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file")).mapInArrow(run, CHUNK_TABLE)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page's HTML under the shared folder, and list the records as read back from the archives."""
    folder = f"{shared_root(spark)}/warc-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    write_archives(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload")), folder)

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, {len(NAME) + 2}, length({column}) - {len(NAME) + 2}) AS long)")

    return read_archives(spark, folder, payloads=False).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "intact",
    )
