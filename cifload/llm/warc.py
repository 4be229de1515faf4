"""Web captures written to WARC archives, and archives read back to whole payloads.

Writing: a capture is a `response` record with HTTP headers and the payload in chunked transfer framing. A record
of more than `segment` bytes goes on in `continuation` records. Of captures with one payload the largest id is
stored; the others are `revisit` records that refer to it. Spark's text writer makes the gzip files, so a task that
is lost leaves no half-written archive, on any file system.

Reading works on gzip archives of any origin. A task streams through its files and keeps one record at a time. Only
segmented records are shuffled: the segments of one origin are joined in order, their total length is verified, the
chunked framing is removed and the payload is held against its digest.

Defined cases: a null payload is an empty one; repeated ids are records of their own; of equal payloads with one id any
one is stored; an empty table gives an archive without records. Damaged records and missing segments are errors.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cifload.llm.staging import staged

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"  # the digits 0-9, A-V of ordinary base 32 are written so
_LINE = b"\r\n"
_RECORD = [("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
           ("origin", pa.string()), ("segment", pa.int64()), ("total_bytes", pa.int64()), ("block", pa.binary())]
_RECORD_DDL = ("record_id string, record_type string, uri string, refers_to string, digest string, origin string, segment long, "
               "total_bytes long, block binary")


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + at, 5), 16, 32), 4, "0") for at in range(0, 40, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _stored_captures(rows: DataFrame, revisit_from: int) -> DataFrame:
    """Add `stored`, the (id, row) of the capture that holds the payload, for payloads that come again."""
    able = rows.where(F.length("payload") >= revisit_from)
    groups = staged(able.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-payloads")
    # At most a thousand payloads make up more than a thousandth of all rows: these are broadcast.
    many = F.lit(rows.count() // 1000)
    common, rare = groups.where(F.col("n") > many).drop("n"), groups.where(F.col("n") <= many).drop("n")
    found = rows.join(F.broadcast(common.withColumnRenamed("stored", "common")), "digest", "left")
    # Rows settled by the broadcast meet no partner in the shuffle; a key of their own spreads them.
    key = F.when(F.col("common").isNull() & (F.length("payload") >= revisit_from), F.col("digest")).otherwise(F.col("row").cast("string"))
    found = found.withColumn("key", key).join(rare.select(F.col("digest").alias("key"), F.col("stored").alias("rare")), "key", "left")
    return found.withColumn("stored", F.coalesce("common", "rare")).drop("key", "common", "rare")


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, few of them as Python objects at a time."""
    for at in range(0, batch.num_rows, 64):
        yield from batch.slice(at, 64).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, large: str) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about 4 MB of the column `large`."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[large] or b"") + 200
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _records(segment: int, chunk: int):
    """Turn captures into the bytes of their records."""
    def record(headers: list[tuple[str, object]], block: bytes) -> bytes:
        lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in headers if value is not None), b"Content-Length: %d" % len(block)]
        return _LINE.join([*lines, b"", block, b""])  # the writer's line end is the second one after the block

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for c in _rows(batch):
                payload, name = c["payload"], f"<urn:capture:{c['row']}:{'' if c['id'] is None else c['id']}>"
                uri = None if c["url"] is None else re.sub(r"[\r\n]", "", c["url"])
                common = [("WARC-Record-ID", name), ("WARC-Date", c["date"]), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{c['digest']}")]
                kind = ("Content-Type", "application/http;msgtype=response")
                if c["stored_row"] is not None and c["stored_row"] != c["row"]:
                    other = f"<urn:capture:{c['stored_row']}:{'' if c['stored_id'] is None else c['stored_id']}>"
                    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    out = [record([("WARC-Type", "revisit"), *common, ("WARC-Refers-To", other), ("WARC-Profile", profile), kind],
                                  b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))]
                else:
                    chunks = [payload[a:a + chunk] for a in range(0, len(payload), chunk)]
                    block = b"".join([b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n",
                                      *(part for piece in chunks for part in (b"%x\r\n" % len(piece), piece, _LINE)), b"0\r\n\r\n"])
                    parts = [block[a:a + segment] for a in range(0, len(block), segment)]
                    number = ("WARC-Segment-Number", 1 if len(parts) > 1 else None)
                    out = [record([("WARC-Type", "response"), *common, number, kind], parts[0])]
                    for i, part in enumerate(parts[1:], 2):
                        total = len(block) if i == len(parts) else None
                        out.append(record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name[:-1]}:{i}>"), ("WARC-Date", c["date"]),
                                           ("WARC-Target-URI", uri), ("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", i),
                                           ("WARC-Segment-Total-Length", total)], part))
                yield from ({"value": r} for r in out)

    return lambda batches: _batches(records(batches), pa.schema([("value", pa.binary())]), "value")


def write_archives(captures: DataFrame, path: str, id_column: str = "id", url_column: str = "url", payload_column: str = "payload",
                   date: str = "1970-01-01T00:00:00Z", segment: int = 1 << 20, chunk: int = 1 << 16, revisit_from: int = 0) -> None:
    """Write all captures to gzip archives in a new folder. Payloads of fewer than `revisit_from` bytes are always stored."""
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                           payload.alias("payload"))
    rows = staged(rows.withColumn("digest", payload_digest(F.col("payload"))), "captures")
    marked = _stored_captures(rows, revisit_from).select("row", "id", "url", "payload", "digest", F.lit(date).alias("date"),
                                                         F.col("stored.row").alias("stored_row"), F.col("stored.id").alias("stored_id"))
    written = marked.mapInArrow(_records(segment, chunk), "value binary").select(F.col("value").cast("string"))
    written.write.option("compression", "gzip").option("lineSep", "\r\n").text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from an archive's CRLF-separated lines."""
    def record(headers: dict[str, str], block: bytes) -> dict:
        number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
        return {"record_id": headers.get("warc-record-id"), "record_type": headers.get("warc-type"), "uri": headers.get("warc-target-uri"),
                "refers_to": headers.get("warc-refers-to"), "digest": headers.get("warc-payload-digest"),
                "origin": headers.get("warc-segment-origin-id"), "segment": number and int(number), "total_bytes": total and int(total), "block": block}

    def records() -> Iterator[dict]:
        headers: dict[str, str] | None = None
        block: list[bytes] | None = None
        left = 0
        for line in (line for batch in batches for line in batch.column("value").to_pylist()):
            if block is not None:
                block.append(line)
                left -= len(line) + 2
                if left == -2:
                    yield record(headers, _LINE.join(block))
                    headers, block = None, None
                elif left < -2:
                    raise ValueError(f"record {headers.get('warc-record-id')} is longer than it says")
            elif headers is None:
                if line.startswith(b"WARC/"):
                    headers = {}
                elif line:
                    raise ValueError(f"no record begins with {line[:40]!r}")
            elif line:
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            else:
                block, left = [], int(headers["content-length"])
        if headers is not None:
            raise ValueError(f"the archive ends within record {headers.get('warc-record-id')}")

    return _batches(records(), pa.schema(_RECORD), "block")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzip archives in a folder, as they lie there."""
    lines = spark.read.schema("value string").option("lineSep", "\r\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(_parse, _RECORD_DDL)


def split_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the body of an HTTP message, without chunked transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if headers.get("transfer-encoding", "").lower() != "chunked":
        return headers, body
    parts, at = [], 0
    while True:
        end = body.index(_LINE, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return headers, b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != _LINE:
            raise ValueError("a chunk is cut short")
        parts.append(body[end + 2:at])
        at += 2


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unframe the blocks of responses and revisits and verify their payloads."""
    def captures() -> Iterator[dict]:
        for batch in batches:
            for r in _rows(batch):
                headers, body = split_message(r.pop("block"))
                size, digest = len(body), r.pop("digest") or ""
                if r["record_type"] == "revisit":
                    size, body = int(headers.get("content-length", 0)), None
                elif digest.startswith("sha1:") and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest[5:]:
                    raise ValueError(f"the payload of {r['record_id']} does not fit its digest")
                yield {**r, "payload_bytes": size, "payload_digest": digest.partition(":")[2] or None, "payload": body}

    return _batches(captures(), _CAPTURE, "payload")


_CAPTURE = pa.schema([*[(n, pa.string()) for n in ("record_id", "record_type", "uri", "refers_to")], ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: record_id, record_type, uri, refers_to (the record that holds a revisit's payload),
    payload_bytes, payload_digest and payload (null for revisits)."""
    records = read_records(spark, path)
    wanted = ["record_id", "record_type", "uri", "refers_to", "digest", "block"]
    whole = records.where("segment is null and record_type in ('response', 'revisit')").select(wanted)
    part = F.struct("segment", "total_bytes", "block", *wanted[:5])
    joined = (records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("first"))
              .agg(F.sort_array(F.collect_list(part)).alias("parts")).withColumn("head", F.col("parts")[0]))
    # String functions take the bytes as they are, so joining them is one pass whatever the number of segments.
    block = F.array_join(F.transform("parts", lambda p: F.hex(p["block"])), "")
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    complete = (length == F.element_at("parts", -1)["total_bytes"]) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    fault = F.raise_error(F.concat(F.lit("segments are missing of "), "first"))
    joined = joined.select(*[F.col(f"head.{c}") for c in wanted[:5]], F.when(complete, F.unhex(block)).otherwise(fault.cast("binary")).alias("block"))
    kinds = joined.where("record_type in ('response', 'revisit')")
    return whole.unionByName(kinds).mapInArrow(_payloads, "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def capture_id(record_id: Column) -> Column:
    """The id of the capture that a record written here holds."""
    return F.regexp_extract(record_id, "^<urn:capture:[0-9]+:(-?[0-9]*)>$", 1).try_cast("long")
