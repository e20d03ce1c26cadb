"""Writing pages as WARC archives, and reading archives back, damaged ones too.

The reader checks each record's length, its end and its payload's digest.  Where a check
fails, it looks for the next place at which a valid record or compressed member begins,
goes on there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalstar.operators.star import small_side
from medalstar.session import checkpoint_root

# Payloads below this size are always stored whole.
MIN_SHARED_BYTES = 100
# Keeps archives small enough to be read by one task each.
RECORDS_PER_FILE = 4000
FILE_BYTES = 1 << 30
# Compressed bytes read at a time, and near damage.
CHUNK, STEP = 1 << 16, 1 << 8

_END = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(_VERSION.pattern + rb"|\x1f\x8b\x08")
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages (page_id, url, html)`` to a new folder of uncompressed archives.

    Every row becomes a record with the html in UTF-8 as its payload, empty for null.  Of
    records with equal payloads of at least ``MIN_SHARED_BYTES``, the one with the smallest
    ``page_id`` holds the payload (each of its copies, if that row is repeated); the others are
    revisit records that refer to it.
    ``date`` is the time of capture.  Archives stay near ``FILE_BYTES``; a larger page has one to itself.
    """
    checkpoint_root(pages.sparkSession)
    sized = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    sized = sized.withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    large = sized.where(F.col("size") >= MIN_SHARED_BYTES)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    joined = sized.join(small_side(shared.checkpoint()), "digest", "left")
    again = F.coalesce(F.col("first_id") != F.col("page_id"), F.col("page_id").isNull() & F.col("first_id").isNotNull())

    def name(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(_END))
    block = F.when(again, http).otherwise(F.concat(http, "html"))
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\x00-\\x20]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), name("first_id"))),
        F.when(again, F.lit(f"WARC-Profile: {_REVISIT}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = joined.select(F.concat(head, F.lit(_END), block).alias("value"), "size")
    usual = F.col("size") <= FILE_BYTES // RECORDS_PER_FILE
    largest = sized.agg(F.max("size")).first()[0] or 0
    writer = records.where(usual).select("value").write.option("lineSep", _END)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    if largest > FILE_BYTES // RECORDS_PER_FILE:
        writer = records.where(~usual).select("value").write.mode("append").option("lineSep", _END)
        writer.option("maxRecordsPerFile", max(1, FILE_BYTES // largest)).text(path)


def _differs(payload: bytes, told: str) -> bool:
    """Whether a payload's digest is another than ``algorithm:value`` tells, in hex or base 32; unknown algorithms prove nothing."""
    algorithm, _, value = told.partition(":")
    if algorithm.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return False
    made = hashlib.new(algorithm.lower(), payload)
    return value.lower() != made.hexdigest() and value.upper().rstrip("=") != base64.b32encode(made.digest()).decode().rstrip("=")


def _record(data: bytes, at: int) -> tuple[int, dict] | str:
    """The end and the fields of the record that begins at ``at``, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    body = data.find(b"\r\n\r\n", at)
    if body < 0 or _VERSION.search(data, version.end(), body):
        return "header without end"
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        return "no length"
    end = body + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "wrong length"
    block, size = data[body + 4 : end], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = _HTTP_LENGTH.search(http)
    else:
        payload = block
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    stored = kind != "revisit"
    if stored and _differs(payload, digest):
        return "wrong digest"
    return end + 4, {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": digest or None,
        "payload_bytes": len(payload) if stored or not size else int(size[1]),
        "payload": payload if stored else None,
    }


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The contents and the end of the gzip member that begins at ``at``, and what is wrong with it.

    Of a damaged member, the contents up to the damage, and its place to within ``STEP`` bytes.
    """
    member, parts, step = zlib.decompressobj(31), [], CHUNK
    while not member.eof:
        if at >= len(data):
            return b"".join(parts), at, "member without end"
        before = member.copy()
        try:
            parts.append(member.decompress(data[at : at + step]))
            at = min(at + step, len(data))
        except zlib.error:
            if step == STEP:
                return b"".join(parts), at, "damaged member"
            # Go on from before this piece in smaller ones.
            member, step = before, STEP
    return b"".join(parts), at - len(member.unused_data), None


def read_records(data: bytes) -> Iterator[dict]:
    """Every record of an archive's bytes, plain or compressed, with a row for each gap.

    ``start`` and ``length`` are bytes of the archive; ``problem`` is null for records.  A
    damaged member gives the records before its damage, and then a gap.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        found, trouble = [], None
        if data.startswith(b"\x1f\x8b\x08", at):
            inner, end, trouble = _member(data, at)
            rows = list(read_records(inner))
            if trouble:
                rows = [row for row in rows if not row["problem"]]
            if any(not row["problem"] for row in rows):
                found = [row | {"start": at, "length": end - at} for row in rows]
            else:
                trouble = trouble or "no record in member"
        else:
            result = _record(data, at)
            if isinstance(result, str):
                trouble = result
            else:
                end = result[0]
                found = [result[1] | {"start": at, "length": end - at, "problem": None}]
        if found:
            if gap is not None:
                yield {"start": gap, "length": at - gap, "problem": problem}
                gap = None
            yield from found
            at = end
            if not trouble:
                continue
        if gap is None:
            gap, problem = at, trouble
        later = _NEXT.search(data, at if found else at + 1)
        at = later.start() if later else len(data)
    if gap is not None:
        yield {"start": gap, "length": len(data) - gap, "problem": problem}


SCHEMA = (
    "path string, start long, length long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records and gaps of the archives in a folder; see ``read_records``.

    A gap is a row with a ``problem`` and no record fields.  One task holds one archive at a
    time.  ``payload`` is null for revisit records, whose size and digest are those told.
    """
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in read_records(content.as_py()):
                    rows.append(row | {"path": file.as_py()})
                    held += row["length"]
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, SCHEMA)
