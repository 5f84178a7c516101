"""Write web pages to WARC archives and read archives in parallel pieces.

Archives hold one gzip member per record, so a file can be read from any
record on. The reader cuts files into byte ranges. A task looks for gzip magic
bytes in its range, takes a candidate for a record only if its first bytes
decode to a WARC header, and reads all records that start inside the range,
also where the last one ends beyond it. (A payload that stores a WARC archive
uncompressed could pass for records; text never does.)

Files are reached through ``pyarrow.fs``: local or mounted folders, S3, GCS
and HDFS. A task writes files of its own and reports them when done, so those
of failed or repeated attempts are never read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus
from tickcast.session import materialize, new_run_dir, ship_package

ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 32 << 20
# Shorter payloads are always stored, even if repeated.
REVISIT_BYTES = 100
MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 18
_HEAD = 4_096
_BATCH_BYTES = 16 << 20

RECORDS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("payload", pa.binary()), ("path", pa.string()), ("offset", pa.int64())])
RECORDS_DDL = ("record_id string, record_type string, target_uri string, refers_to string, "
               "payload_digest string, payload_bytes long, payload binary, path string, "
               "offset long")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record_member(row: dict, date: str) -> bytes:
    """One record as a gzip member. ``payload_bytes`` is the full payload's, also for revisits."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    block = http + (row["payload"] or b"")
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date, "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": row["refers_to"] and
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {re.sub(r'[\x00-\x20]', '+', str(value)) if 'URI' in name else value}"
             for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode("utf-8", "replace")
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_archives(records: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write records (columns of ``RECORDS`` up to ``payload``) as archives under ``folder``.

    Returns the archives' ``path`` and ``bytes``.
    """
    ship_package(records.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        done, out, size = [], None, 0
        for batch in batches:
            for row in (record for i in range(0, batch.num_rows, 64)
                        for record in batch.slice(i, 64).to_pylist()):
                if out is None or size >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                        done[-1][1] = size
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    done.append([f"{folder}/{name}", 0])
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                size += out.write(record_member(row, date))
        if out is not None:
            out.close()
            done[-1][1] = size
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())],
                                         names=["path", "bytes"])

    return materialize(records.mapInArrow(write, "path string, bytes long"), f"{folder}/written")


def _starts_record(head: bytes) -> bool:
    try:
        text = zlib.decompressobj(wbits=31).decompress(head, 256)
    except zlib.error:
        return False
    return re.match(rb"WARC/\d\.\d\r\n[A-Za-z-]+:", text) is not None


def _parse(content: bytes, path: str, offset: int) -> dict:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    revisit = fields["warc-type"] == "revisit"
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
            "payload_bytes": int(length[1]) if revisit and length else len(payload),
            "payload": None if revisit else payload, "path": path, "offset": offset}


def read_range(path: str, start: int, end: int) -> Iterator[dict]:
    """The records of an archive that start in a byte range.

    The file is read forward once: what a record leaves of a chunk begins the next one.
    """
    store, name = _open(path)
    with store.open_input_file(name) as file:
        file.seek(start)
        at, ahead = start, b""  # bytes read but not used yet, from offset ``at`` on
        while at < end:
            place = ahead.find(MAGIC)
            if place < 0 or len(ahead) - place < _HEAD:
                more = file.read(_CHUNK)
                if more:
                    used = place if place >= 0 else max(0, len(ahead) - len(MAGIC) + 1)
                    at, ahead = at + used, ahead[used:] + more
                    continue
                if place < 0:
                    return
            at, ahead = at + place, ahead[place:]
            if at >= end:
                return
            if not _starts_record(ahead[:_HEAD]):
                at, ahead = at + 1, ahead[1:]
                continue
            offset, unpacker = at, zlib.decompressobj(wbits=31)
            parts = [unpacker.decompress(ahead)]
            at += len(ahead)
            while not unpacker.eof:
                more = file.read(_CHUNK)
                if not more:
                    raise EOFError(f"record at byte {offset} is cut off")
                parts.append(unpacker.decompress(more))
                at += len(more)
            ahead = unpacker.unused_data
            at -= len(ahead)
            yield _parse(b"".join(parts), path, offset)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in batch.to_pylist():
            rows, size = [], 0
            for record in read_range(piece["path"], piece["start"], piece["end"]):
                rows.append(record)
                size += len(record["payload"] or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of archives given by ``path`` and ``bytes``, about one task per byte range."""
    ship_package(archives.sparkSession)
    starts = F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))
    ranges = archives.where("bytes > 0").select("path", F.explode(starts).alias("start")).select(
        "path", "start", (F.col("start") + range_bytes).alias("end"))
    return ranges.repartitionByRange(max(1, ranges.count()), "path", "start").mapInArrow(_read, RECORDS_DDL)


def page_records(pages: DataFrame) -> DataFrame:
    """Records of pages (``page_id``, ``url``, ``html``), repeated payloads as revisits.

    Of pages with the same payload of ``REVISIT_BYTES`` and more, the one with
    the smallest id is the response (all rows of that id, if repeated) and the
    others refer to it. A null html is an empty payload; a null id comes last.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "payload_digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload")})
    firsts = (rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.join(firsts, "payload_digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def name(page_id: str):
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")))

    return rows.select(
        name("page_id").alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(again, name("first")).alias("refers_to"),
        "payload_digest", F.col("payload_bytes").cast("long").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"))


def archive_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each record."""
    pages = read_corpus(spark, tables_dir, "pages")
    archives = write_archives(page_records(pages), new_run_dir(spark, "archives"))
    records = read_archives(archives)

    def page(record_id: str):
        return F.expr(f"try_cast(substring({record_id}, {len('urn:page:') + 1}) AS bigint)")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri")
