"""WARC records in ZIP packages, read in place.

A package holds two members, both stored without compression: ``archive/data.warc.gz``, one gzip member per record,
and ``indexes/index.cdxj``, a line with place and length of each record. The reader finds the members through the
central directory, with its 64-bit form for large packages, and then reads only the byte ranges of the records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayqc.llm.files import new_file, open_file
from assayqc.session import checkpoint_root, fresh_work_dir
from assayqc.sources.tables import table_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_BYTES = 100

# Packed bytes that a task reads back, about, and unpacked ones that it hands on at a time.
TASK_BYTES = 32 << 20
BATCH_BYTES = 16 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(kind: str, name: str, url: str | None, digest: str, refers: str | None, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:x-page:{name}>", "WARC-Date": date,
               "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or f"urn:x-page:{name}"),
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if kind == "revisit":
        headers |= {"WARC-Refers-To": f"<urn:x-page:{refers}>", "WARC-Profile": _PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   html: str = "html") -> list[str]:
    """Write a record per row and return the packages' paths.

    Of equal payloads of at least REVISIT_BYTES the row with the smallest key is the response, and the others are
    revisits that name it. A missing payload counts as empty. Keys are told apart by their text.

    The first rows were found by grouping on the digest as text and are joined on its bytes, so both sides are dealt
    anew and adaptive execution can spread a payload that very many rows share.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    first = (rows.where(F.length("payload") >= REVISIT_BYTES).groupBy(F.sha2("payload", 256).alias("same"))
             .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        with new_file(folder, "pages", ".zip") as (path, out), zipfile.ZipFile(out, "w") as package:
            lines, at = [], 0
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as member:
                while batch is not None:
                    for row in zip(*batch.columns, strict=True):  # one payload at a time leaves Arrow
                        name, address, data, digest, refers = (v.as_py() for v in row)
                        kind = "response" if refers is None or refers == name else "revisit"
                        packed = gzip.compress(_record(kind, name or "", address, digest, refers, data, date), 4, mtime=0)
                        member.write(packed)
                        lines.append(json.dumps({"offset": at, "length": len(packed)}))
                        at += len(packed)
                    batch = next(batches, None)
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(lines))
        yield pa.RecordBatch.from_arrays([pa.array([path])], names=["path"])

    named = rows.withColumn("digest", F.sha2("payload", 256)).join(
        first, F.unhex("digest") == F.unhex("same"), "left")
    return [r.path for r in named.select(F.col("key").cast("string"), "url", "payload", "digest",
                                         F.col("first").cast("string")).mapInArrow(write, "path string").collect()]


def stored_members(stream, size: int) -> dict[str, tuple[int, int]]:
    """(first byte, length) of each stored member of a ZIP package, from its central directory."""
    tail_at = max(0, size - 22 - 0xFFFF - 20)
    stream.seek(tail_at)
    tail = stream.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no central directory: not a ZIP package, or cut off")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":  # the 64-bit directory counts where it exists
        stream.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", stream.read(56), 32)
    stream.seek(start)
    directory, at, members = stream.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, whole, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, at = at + 46 + name_size, at + 46 + name_size + extra_size + note_size
        stop = extra + extra_size
        while extra + 4 <= stop:
            tag, n = struct.unpack_from("<HH", directory, extra)
            if tag == 1:  # holds, in this order, the values that did not fit
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + n
        if method == 0:
            stream.seek(header)
            name_size, extra_size = struct.unpack_from("<HH", stream.read(30), 26)
            members[name] = header + 30 + name_size + extra_size, packed
    return members


def _list_records(batches):
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with open_file(path) as stream:
                members = stored_members(stream, stream.size())
                start, (at, n) = members[RECORDS][0], members[INDEX]
                stream.seek(at)
                lines = [json.loads(line) for line in stream.read(n).splitlines()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(lines), pa.string()), pa.array([start + x["offset"] for x in lines], pa.int64()),
                 pa.array([x["length"] for x in lines], pa.int64())], names=["path", "at", "n"])


def _parse(record: bytes) -> tuple:
    """(name, url, type, refers to, payload digest, payload size, payload) of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    names = [headers[k][len("<urn:x-page:"):-1] if k in headers else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
    if kind == "response" and (size, digest) != (len(payload), hashlib.sha256(payload).hexdigest()):
        raise ValueError(f"record {names[0]} is damaged")
    return names[0] or None, headers["WARC-Target-URI"], kind, names[1], digest, size, None if kind == "revisit" else payload


_RECORD = pa.schema([("name", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORD, strict=True)],
                                      schema=_RECORD)


def _read_records(batches):
    path, stream, rows, held = None, None, [], 0
    for batch in batches:
        for own, at, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != path:
                if stream:
                    stream.close()
                path, stream = own, open_file(own)
            stream.seek(at)
            rows.append(_parse(gzip.decompress(stream.read(n))))
            held += 500 + len(rows[-1][-1] or b"")
            if held >= BATCH_BYTES:
                yield _batch(rows)
                rows, held = [], 0
    if rows:
        yield _batch(rows)


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per record of the packages: name, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    A revisit has no payload of its own; size and digest are those of the payload it refers to. A damaged record
    stops the job.
    """
    checkpoint_root(spark)
    listed = (spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
              .mapInArrow(_list_records, "path string, at long, n long")).checkpoint()
    # by the size of the records: the list itself is so small that Spark would give it to one task
    tasks = max(spark.sparkContext.defaultParallelism, (listed.agg(F.sum("n")).first()[0] or 0) // TASK_BYTES)
    return listed.repartitionByRange(tasks, "path", "at").sortWithinPartitions("path", "at").mapInArrow(
        _read_records, "name string, url string, record_type string, refers_to string, payload_digest string, "
                       "payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``pages`` of a folder as archives below the shared folder, read them back, and describe each record."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    kind = pages.schema["page_id"].dataType
    records = read_archives(spark, write_archives(pages, fresh_work_dir(spark, "archives")))
    return records.select(F.col("name").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"))
