"""Web archives: pages written as WARC records, and archives read back as one nested row for each capture.

A capture is a transaction of several records: the request, the response (or a revisit, if an earlier response holds the
same payload) and metadata about it. They may lie anywhere in the archives and name each other in ``WARC-Concurrent-To``.

Every WARC record ends with two line breaks, so Spark's text source writes archives with that separator and reads them
in pieces between separators. Archives of any size are thereby streamed from any file system Spark knows, and a task
holds one record at a time. Digests, headers and joins are Spark expressions; Python only cuts the stream into records.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.stored import stored, stored_meanwhile
from rillet.session import scratch_path
from rillet.sources.tables import read_table

BREAK = "\r\n"
RECORD_END = BREAK * 2
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records that stand for a capture; others accompany one.
CAPTURE_TYPES = ("response", "revisit", "resource")
RECORD = (
    "record_id string, record_type string, target_uri string, recorded_at string, concurrent_to array<string>, "
    "refers_to string, payload_digest string, head string, payload binary"
)
_FIELDS = [
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("recorded_at", pa.string()), ("concurrent_to", pa.list_(pa.string())),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("head", pa.string()), ("payload", pa.binary()),
]
BATCH_BYTES = 1 << 22


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, as WARC digests are written."""
    # Forty bits are ten hexadecimal and eight base32 digits.
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record_id: Column, content_type: str, content: Column, **headers: Column | str) -> Column:
    """One WARC record without the line breaks behind it; headers that are null are left out."""
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, **{name.replace("_", "-"): value for name, value in headers.items()}, "Content-Type": content_type, "Content-Length": F.octet_length(content).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in named.items()]
    return F.concat(F.concat_ws(BREAK, F.lit("WARC/1.1"), *lines), F.lit(RECORD_END), content)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a request, a response or revisit, and metadata.

    Of the pages with equal html of at least ``revisit_bytes`` bytes, that with the smallest id is the response and the
    others revisit it; among rows with the same id one is chosen. Null html is an empty payload, a null id or url is left
    out of the records, and repeated rows are captures of their own. Each task writes one compressed archive.
    """
    payload = F.coalesce("html", F.lit(""))
    # Written first, so that each row keeps its number.
    numbered = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload.cast("binary")).alias("digest"), F.monotonically_increasing_id().alias("row"))
    with stored_meanwhile(numbered, "captures") as rows:
        _with_origins(rows, revisit_bytes).select(_transaction().alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _with_origins(numbered: DataFrame, revisit_bytes: int) -> DataFrame:
    """Numbered rows with the number of the ``first`` row that has their payload, if several rows have it."""
    order = F.struct(F.col("page_id").isNull(), "page_id", "row")
    shared = numbered.filter(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.min_by("row", order).alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    # Written first, so that Spark knows its size when it plans the join: with few copies, no page is shuffled.
    return numbered.join(stored(shared.select("digest", "first"), "copies"), "digest", "left")


def _transaction() -> Column:
    """The records of one row: request, response or revisit, and metadata."""
    run = uuid.uuid4().hex

    def record_id(kind: str, row: str = "row") -> Column:
        digits = F.md5(F.concat_ws("/", F.lit(run), F.lit(kind), F.col(row)).cast("binary"))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))

    revisit = F.coalesce(F.col("first") != F.col("row"), F.lit(False))
    capture = record_id("capture")
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    common = {"WARC_Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC_Target_URI": uri}
    asked = F.concat(F.lit("GET "), F.coalesce(F.nullif(F.regexp_extract(uri, "^[^:/]*://[^/]*(/[^#]*)", 1), F.lit("")), F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(F.regexp_extract(uri, "^[^:/]*://([^/?#]*)", 1), F.lit("")), F.lit(RECORD_END))
    answered = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(RECORD_END), F.when(revisit, "").otherwise(F.col("html")))
    return F.concat_ws(
        RECORD_END,
        _record("request", record_id("request"), "application/http; msgtype=request", asked, WARC_Concurrent_To=capture, **common),
        _record(
            F.when(revisit, "revisit").otherwise("response"), capture, "application/http; msgtype=response", answered,
            WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"), WARC_Refers_To=F.when(revisit, record_id("capture", "first")), WARC_Profile=F.when(revisit, SAME_PAYLOAD), **common,
        ),
        _record("metadata", record_id("metadata"), "application/warc-fields", F.coalesce(F.concat(F.lit("page_id: "), F.col("page_id").cast("string"), F.lit(BREAK)), F.lit("")), WARC_Concurrent_To=capture, **common),
    )


class _Stream:
    """Cuts the bytes of one archive into records as they arrive."""

    def __init__(self, file: str):
        self.file, self.held, self.needed = file, bytearray(), 0

    def feed(self, piece: bytes) -> Iterator[tuple]:
        self.held += piece
        self.held += RECORD_END.encode()
        while len(self.held) >= self.needed:
            start = len(self.held) - len(self.held.lstrip())
            end = self.held.find(RECORD_END.encode(), start)
            if end < 0:
                return
            version, *lines = self.held[start:end].decode("utf-8", "replace").split(BREAK)
            if not version.startswith("WARC/"):
                raise ValueError(f"{self.file}: expected a record, found {version[:40]!r}; archives are read whole and must be compressed with gzip")
            headers = [(name.strip().lower(), value.strip()) for name, _, value in (line.partition(":") for line in lines)]
            first = dict(reversed(headers))
            self.needed = end + len(RECORD_END) + int(first.get("content-length", 0))
            if len(self.held) < self.needed:
                return
            content = bytes(self.held[end + len(RECORD_END) : self.needed])
            del self.held[: self.needed]
            self.needed = 0
            head = None
            if first.get("content-type", "").startswith("application/http"):
                head, _, content = content.partition(RECORD_END.encode())
                head = head.decode("utf-8", "replace")
            joint = [value for name, value in headers if name == "warc-concurrent-to"]
            yield (first.get("warc-record-id"), first.get("warc-type"), first.get("warc-target-uri"), first.get("warc-date"), joint, first.get("warc-refers-to"), first.get("warc-payload-digest"), head, content)

    def finish(self) -> None:
        if self.held.strip():
            raise ValueError(f"{self.file}: the last record is cut short")


def _cut_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stream, rows, held = None, [], 0

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), _FIELDS)], names=[name for name, _ in _FIELDS])

    for batch in batches:
        for file, piece in zip(batch.column("file").to_pylist(), batch.column("value").to_pylist()):
            if stream is None or stream.file != file:
                if stream is not None:
                    stream.finish()
                stream = _Stream(file)
            for row in stream.feed(piece):
                rows.append(row)
                held += len(row[-1]) + 500
                if held > BATCH_BYTES:
                    yield flush()
                    rows, held = [], 0
    if stream is not None:
        stream.finish()
    if rows:
        yield flush()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives below ``path``: its headers, the head of its HTTP message and its payload.

    A record that is cut short fails the job instead of losing what follows it.
    """
    pieces = spark.read.option("lineSep", RECORD_END).text(path)
    return pieces.select(F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file")).mapInArrow(_cut_records, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row for each capture: the columns of its response, revisit or resource, and lists of its ``requests`` and ``metadata``.

    Records belong together if either names the other in ``concurrent_to``; copies of a record count once. Requests and
    metadata that no capture in the archives goes with are kept in rows of their own, with null capture columns.
    """
    is_capture = F.col("record_type").isin(*CAPTURE_TYPES)
    member = F.struct("record_id", "target_uri", "head", F.col("payload").cast("string").alias("content"))
    # Without the captures' payloads, which are read from the archives when they are joined.
    known = records.filter(is_capture | F.col("record_type").isin("request", "metadata"))
    headers = stored(known.select("record_id", "record_type", "concurrent_to", F.when(~is_capture, member).alias("member")), "headers")
    captures, others = headers.filter(is_capture), headers.filter(~is_capture)
    named = others.select(F.col("record_id").alias("other"), F.explode("concurrent_to").alias("capture"))
    named = named.join(captures.select(F.col("record_id").alias("capture")), "capture", "left_semi").select("other", "capture")
    naming = captures.select(F.explode("concurrent_to").alias("other"), F.col("record_id").alias("capture"))
    links = named.unionByName(naming).distinct()
    grouped = (
        others.join(links, F.col("record_id") == F.col("other"), "left")
        .groupBy(F.coalesce("capture", "record_id").alias("capture"))
        .agg(F.collect_set(F.when(F.col("record_type") == "request", F.col("member"))).alias("requests"), F.collect_set(F.when(F.col("record_type") == "metadata", F.col("member"))).alias("metadata"))
    )
    return records.filter(is_capture).drop("concurrent_to").join(grouped, F.col("record_id") == F.col("capture"), "full").drop("capture")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back: size and digest of its payload, and the page it revisits."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    captures = assemble_captures(read_records(spark, path))
    page_id = F.regexp_extract(F.col("metadata")[0]["content"], "page_id: (-?[0-9]+)", 1).try_cast("bigint")
    facts = captures.select(page_id.alias("page_id"), "record_id", "record_type", F.col("refers_to").alias("origin"), F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    facts = stored(facts, "captures")
    responses = facts.filter("origin IS NULL")
    origins = responses.select(F.col("record_id").alias("origin"), "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to"))
    revisits = facts.filter("origin IS NOT NULL").drop("payload_bytes", "payload_digest").join(origins, "origin", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).select(*columns).unionByName(revisits.select(*columns))
