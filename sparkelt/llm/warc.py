"""Web archives: write pages as WARC records and read the pages back.

A page is an HTTP response in chunked transfer framing. A response longer than a
segment is cut: the first record carries the page's headers, continuation records
name it as their origin, and the last one states the total length. Pages whose
payload was seen before become revisit records that refer to the first.

An archive is a text table whose rows end with the two line ends that close a
WARC record, so Spark's own writer and reader move the files, whatever store
they are in.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from sparkelt.llm.scratch import Scratch, one_row_per_id

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
# Payload bytes of one archive file, on average; a reader holds one file.
FILE_BYTES = 16 << 20
MAX_RECORDS_PER_FILE = 20_000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# What a revisit record says of its page: the payload equals an earlier one.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32: ten hexadecimal digits are eight of base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX_DIGITS, _BASE32_DIGITS)


def _chunked(payload: bytes) -> bytes:
    """Payload in chunks that end between characters, then the empty chunk."""
    out, at = [_HTTP], 0
    while at < len(payload):
        end = min(at + CHUNK_BYTES, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        out.append(b"%x\r\n%s\r\n" % (end - at, payload[at:end]))
        at = end
    return b"".join([*out, b"0\r\n\r\n"])


def _unchunked(block: bytes) -> bytes:
    """Payload of an HTTP response in chunked framing."""
    at, out = block.index(b"\r\n\r\n") + 4, []
    while True:
        line = block.index(b"\r\n", at)
        size = int(block[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(block[line + 2 : line + 2 + size])
        at = line + 2 + size + 2


def _record(kind: str, name: str, block: bytes, **headers: object) -> str:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{name}>"]
    lines += [f"WARC-{k.replace('_', '-')}: {v}" for k, v in headers.items() if v is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]) + block.decode()


def _page_records(page: int, url: str | None, html: str | None, digest: str, first: int | None, date: str) -> list[str]:
    about = {"Date": date, "Target_URI": "".join((url or "about:blank").split()), "Payload_Digest": f"sha1:{digest}"}
    if first is not None:
        return [_record("revisit", f"{page}", b"", Refers_To=f"<urn:page:{first}>", Profile=_SAME_PAYLOAD, **about)]
    block = _chunked((html or "").encode())
    cuts = [0]
    while cuts[-1] < len(block):
        end = min(cuts[-1] + SEGMENT_BYTES, len(block))
        while end < len(block) and block[end] & 0xC0 == 0x80:
            end -= 1
        cuts.append(end)
    parts = [block[a:b] for a, b in zip(cuts, cuts[1:])]
    if len(parts) == 1:
        return [_record("response", f"{page}", block, **about)]
    out = [_record("response", f"{page}", parts[0], Segment_Number=1, **about)]
    for n, part in enumerate(parts[1:], 2):
        total = len(block) if n == len(parts) else None
        origin = f"<urn:page:{page}>"
        out.append(_record("continuation", f"{page}:{n}", part, Date=date, Segment_Number=n, Segment_Origin_ID=origin, Segment_Total_Length=total))
    return out


@F.arrow_udf(ArrayType(StringType()))
def _records(page: pa.Array, url: pa.Array, html: pa.Array, digest: pa.Array, first: pa.Array, date: pa.Array) -> pa.Array:
    rows = zip(*(c.to_pylist() for c in (page, url, html, digest, first, date)))
    return pa.array([_page_records(*row) for row in rows], pa.list_(pa.string()))


def write_archives(pages: DataFrame, path: str, scratch: Scratch, *, min_revisit_bytes: int = 0) -> None:
    """Write one page per ``page_id`` to gzip-compressed archives under ``path``.

    Of equal payloads of at least ``min_revisit_bytes``, the smallest
    ``page_id`` is the response and the others revisit it.
    """
    html = F.coalesce("html", F.lit(""))
    prints = scratch.save(pages.select("page_id", F.octet_length(html).alias("bytes"), base32_sha1(html).alias("digest")), "prints")
    long_enough = prints.where(F.col("bytes") >= min_revisit_bytes)
    firsts = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    again = long_enough.join(firsts.hint("rebalance"), "digest").where("page_id > first").select("page_id", "first")
    again = scratch.save(again, "revisits")  # stored, so its size decides how it is joined
    rows, size = prints.agg(F.count(F.lit(1)), F.sum("bytes")).first()
    per_file = max(1, min(MAX_RECORDS_PER_FILE, FILE_BYTES * rows // max(size or 0, 1)))
    date = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    records = pages.join(again, "page_id", "left").select(
        F.explode(_records("page_id", "url", "html", base32_sha1(html), "first", date)).alias("value")
    )
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


_RECORD_SCHEMA = (
    "kind string, page_id long, number int, origin long, total long, refers_to long, digest string, block binary"
)


def _parse(archive: bytes) -> Iterator[tuple]:
    """Records of one uncompressed archive. Lengths say where blocks end, so a
    payload may hold anything that looks like a record."""
    at = 0
    page = lambda value: int(value.removeprefix("<urn:page:").rstrip(">").split(":")[0]) if value else None
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines)
        size = int(head["Content-Length"])
        block = archive[end + 4 : end + 4 + size]
        if len(block) != size:
            raise ValueError(f"the record at byte {at} is cut short")
        number, total = head.get("WARC-Segment-Number"), head.get("WARC-Segment-Total-Length")
        yield (
            head["WARC-Type"], page(head["WARC-Record-ID"]), int(number) if number else None,
            page(head.get("WARC-Segment-Origin-ID")), int(total) if total else None, page(head.get("WARC-Refers-To")),
            head.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, block,
        )
        at = end + 4 + size + 4


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _RECORD_SCHEMA.split(", ")]
    types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    schema = pa.schema(list(zip(names, types)))
    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for row in _parse(gzip.decompress(content.as_py())):
                rows.append(row)
                size += len(row[-1])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)


@F.arrow_udf(BinaryType())
def _payload(blocks: pa.Array) -> pa.Array:
    return pa.array([None if b is None else _unchunked(b) for b in blocks.to_pylist()], pa.binary())


def read_archives(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Pages of the archives under ``path``, compressed whole or record by record.

    Continuation records are grouped by the record they continue, put in order
    of their segment numbers and checked against the stated total length; a
    missing or extra segment fails the job. Returns ``page_id``,
    ``record_type``, ``refers_to``, ``payload_digest`` as the record states it,
    and ``payload`` (null for revisits, whose payload is that of ``refers_to``).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = scratch.save(files.mapInArrow(_read_files, _RECORD_SCHEMA), "records")
    segments = records.where("number is not null").select(
        F.coalesce("origin", "page_id").alias("page_id"), "digest", "total", F.struct("number", "block").alias("part")
    )
    whole = segments.groupBy("page_id").agg(
        F.max("digest").alias("digest"), F.max("total").alias("total"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    block = F.aggregate("parts.block", F.lit(b""), lambda a, b: F.concat(a, b))
    complete = (F.octet_length("block") == F.col("total")) & (F.element_at("parts", -1)["number"] == F.size("parts"))
    checked = F.when(complete, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments do not add up for page "), F.col("page_id"))))
    whole = whole.withColumn("block", block).select(
        "page_id", F.lit("response").alias("kind"), F.lit(None).cast("long").alias("refers_to"), "digest", checked.alias("block")
    )
    single = records.where("number is null").select("page_id", "kind", "refers_to", "digest", F.when(F.col("kind") == "response", F.col("block")).alias("block"))
    return single.union(whole).select(
        "page_id", F.col("kind").alias("record_type"), "refers_to", F.col("digest").alias("payload_digest"), _payload("block").alias("payload")
    )


def archive_round_trip(pages: DataFrame, *, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages and describe them as read back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (both of the full
    payload, computed from what was read), ``record_type`` and ``refers_to``.
    Null html is an empty payload. Rows with a null ``page_id`` are left out, a
    repeated id counts once, an empty table gives no rows, and other columns
    are ignored.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "warc")
    pages = one_row_per_id(pages.select("page_id", "url", "html").where("page_id is not null"), "page_id", scratch)
    path = scratch.path("archives")
    write_archives(pages, path, scratch, min_revisit_bytes=min_revisit_bytes)
    if pages.isEmpty():
        return spark.createDataFrame([], "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
    read = read_archives(spark, path, scratch).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), base32_sha1(F.col("payload")).alias("digest")
    )
    read = scratch.save(read, "read")
    first = read.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("bytes").alias("b"), F.col("digest").alias("d"))
    seen = read.where("record_type = 'revisit'").join(first.hint("rebalance"), "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    own = read.where("record_type = 'response'").withColumnsRenamed({"bytes": "payload_bytes", "digest": "payload_digest"})
    return own.select(*columns).union(seen.withColumnsRenamed({"b": "payload_bytes", "d": "payload_digest"}).select(*columns))
