"""Web archives packed in ZIP files: write them, and read single records by range."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riparo.llm.words import rows_of
from riparo.session import prepare, run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
SAME_FROM = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a URI or an absolute path names."""
    return fs.FileSystem.from_uri(path)


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member, from the central directory.

    ZIP64 fields replace those that are full (all bits set).
    """
    tail_at = max(0, size - 65557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rindex(b"PK\5\6")
    count, length, start = struct.unpack_from("<HLL", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        (wide,) = struct.unpack_from("<Q", tail, end - 12)
        file.seek(wide)
        count, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    table, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", table, at + 10)
        packed, plain, n_name, n_extra, n_note = struct.unpack_from("<LLHHH", table, at + 20)
        (local,) = struct.unpack_from("<L", table, at + 42)
        name = table[at + 46 : at + 46 + n_name].decode()
        extra = table[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, width = struct.unpack_from("<HH", extra)
            if tag == 1:
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain, packed, local = (
                    next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, local)
                )
            extra = extra[4 + width :]
        if method:
            raise ValueError(f"{name} is compressed; records can't be read by range")
        file.seek(local + 26)
        found[name] = local + 30 + sum(struct.unpack("<HH", file.read(4))), packed
        at += 46 + n_name + n_extra + n_note
    return found


def record(page: dict, payload: bytes) -> bytes:
    """A WARC record; a revisit names its response and carries no payload."""
    revisit = page["owner"] != page["page_id"]
    url = "".join((page["url"] or "").split())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Date: {dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['owner']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    body = b"" if revisit else payload
    head.append(f"Content-Length: {len(body)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages into archives under ``folder``; returns the archives' paths.

    ``pages`` has page_id, url, html and ``owner`` (the page that keeps the
    payload).  A repeated task writes a new file, and only files of tasks that
    ended well are listed.
    """

    def write(batches):
        path, index, at = f"{folder}/{uuid.uuid4().hex}.zip", [], 0
        store, name = opened(path)
        store.create_dir(name.rpartition("/")[0])
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w") as packed:
            with packed.open(RECORDS, "w", force_zip64=True) as data:
                for rows in rows_of(batches):
                    for r in rows:
                        block = gzip.compress(record(r, (r["html"] or "").encode()), 3, mtime=0)
                        data.write(block)
                        index.append(f"{r['page_id']} {at} {len(block)}")
                        at += len(block)
            packed.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [path] if index else pa.array([], pa.string())})

    return pages.mapInArrow(write, "path string").checkpoint()


_RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.string()),
    ]
)


def _read(path: str) -> Iterator[dict]:
    store, name = opened(path)
    with store.open_input_file(name) as file:
        found = members(file, file.size())
        file.seek(found[INDEX][0])
        lines = file.read(found[INDEX][1]).decode().splitlines()
        for line in lines:
            page, at, length = (None if x == "None" else int(x) for x in line.split())
            file.seek(found[RECORDS][0] + at)
            head, _, body = gzip.decompress(file.read(length)).partition(b"\r\n\r\n")
            said = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            payload = body[: int(said["Content-Length"])]
            kind = said["WARC-Type"]
            if kind == "response" and hashlib.sha1(payload).hexdigest() != said["WARC-Payload-Digest"][5:]:
                raise ValueError(f"damaged record {page} in {path}")
            refers = said.get("WARC-Refers-To")
            yield {
                "page_id": page,
                "payload_bytes": int(said["X-Payload-Length"]),
                "payload_digest": said["WARC-Payload-Digest"][5:],
                "record_type": kind,
                "refers_to": int(refers[10:-1]) if refers else None,
                "payload": payload.decode() if kind == "response" else None,
            }


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the archives in ``paths``, each read by its range."""

    def read(batches):
        for rows in rows_of(batches):
            for r in rows:
                held = []
                for found in _read(r["path"]):
                    held.append(found)
                    if len(held) == 200:
                        yield pa.RecordBatch.from_pylist(held, schema=_RECORD)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema=_RECORD)

    # A given number of tasks keeps the short list of paths from being merged into one.
    return paths.repartition(paths.sparkSession.sparkContext.defaultParallelism).mapInArrow(
        read,
        "page_id long, payload_bytes long, payload_digest string, record_type string, "
        "refers_to long, payload string",
    )


def with_owners(pages: DataFrame, least: int = SAME_FROM) -> DataFrame:
    """Pages with the largest page_id among those of equal payload; small ones own theirs.

    Null html counts as empty.  Every row is a page of its own, also a repeated
    one; those with a null page_id own theirs too.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("key"), F.octet_length(html).alias("n"))
    large = pages.where((F.col("n") >= least) & F.col("page_id").isNotNull()).select("page_id", "key")
    owners = large.groupBy("key").agg(F.max("page_id").alias("owner"), F.count("*").alias("c"))
    moved = large.distinct().join(owners.where("c > 1").drop("c"), "key")
    return pages.join(moved, ["page_id", "key"], "left").select(
        "page_id", "url", "html", F.coalesce("owner", "page_id").alias("owner")
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and list their records."""
    prepare(spark)
    pages = with_owners(spark.read.parquet(f"{root}/pages.parquet"))
    return read_archives(write_archives(pages, run_dir(spark, "archives"))).drop("payload")
