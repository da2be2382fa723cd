"""Web archives (WARC) of crawled pages, with a two-level index of their captures.

An archive folder holds ``records`` (WARC files, one gzip member a record),
``index`` (captures sorted by URL key, in compressed blocks) and ``directory``
(the first and last key of every block).  Tasks read and write these files
themselves, so the folder must be one that pyarrow can open: a shared disk,
HDFS, S3 or Google Cloud Storage.  A file takes a new name in every attempt of
a task, and only the index says which files count, so what a lost executor
leaves behind is never read.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abunda.session import store

ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
BLOCK_LINES = 3000
MOST_BLOCKS = 1 << 16
KEY_CHARS = 200
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload binary, "
          "payload_bytes long, payload_digest string")


def url_key(url: str) -> Column:
    """The sort key of a URL: its host from the top domain down, then its path.

    ``https://News.example.com/a?b#c`` gives ``com,example,news)/a?b``.  Blanks
    and control characters become ``%20``; a null URL has the key of an empty one.
    """
    text = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|#[\s\S]*$", "")
    host = F.lower(F.regexp_extract(text, r"^([^/?]*)", 1))
    path = F.substring(text, F.length(host) + 1, F.length(text))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)
    return F.regexp_replace(key, r"[\x00-\x20\x7F]", "%20")


def _open(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)


def warc_record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    revisit = page["refers_to"] is not None
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(page['payload'])}\r\n\r\n").encode()
    block = http if revisit else http + page["payload"]
    head = [f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{page['digest']}"]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {url}")
    if revisit:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.0", *head, "\r\n"]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` of one WARC record; its payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    ids = [re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(m[1]) if m else None for m in ids)
    return page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to, None if revisit else payload, size, digest


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """(page_id, url, payload, digest, refers_to) of every page.

    ``refers_to`` is the smallest id of the pages with an equal payload of at
    least ``min_bytes`` bytes, and null for that page itself.  Payloads that
    more than a thousandth of all pages share are fewer than a thousand; they
    are looked up by a broadcast, so no task gets all copies of one payload.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = store(rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .filter("n > 1 and first_id is not null"), "shared-payloads")
    many = pages.count() / 1000
    hot = shared.filter(F.col("n") > many).select("digest", F.col("first_id").alias("hot_id"))
    rest = shared.filter(F.col("n") <= many).select(F.col("digest").alias("lookup"), "first_id")
    # Pages found by the broadcast need no second lookup; their keys only spread them.
    lookup = F.when(F.col("hot_id").isNull(), F.col("digest")).otherwise(F.hex(F.xxhash64("page_id", "url")))
    first = F.coalesce("hot_id", "first_id")
    return (rows.join(F.broadcast(hot), "digest", "left").withColumn("lookup", lookup).join(rest, "lookup", "left")
            .select("page_id", "url", "payload", "digest", F.when(~first.eqNullSafe(F.col("page_id")), first).alias("refers_to")))


def _write_records(root: str, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = _open(root)
        out = None
        for batch in batches:
            rows = []
            for row in batch.astype({"page_id": object, "refers_to": object}).itertuples(index=False):
                page = {k: None if v is None or v is pd.NA or v != v else v for k, v in row._asdict().items()}
                page |= {k: int(page[k]) for k in ("page_id", "refers_to") if page[k] is not None}
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"records/{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                    out.write(gzip.compress(f"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\n"
                                            f"WARC-Date: {date}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode()))
                member = gzip.compress(warc_record(page, date), 6, mtime=0)
                rows.append((page["key"], page["page_id"], name, out.tell(), len(member)))
                out.write(member)
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})
        if out is not None:
            out.close()
    return write


def _write_index(root: str, lines: int):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = _open(root)
        out, name, rows = None, f"index/{uuid.uuid4().hex}.gz", []

        def flush() -> pd.DataFrame:
            nonlocal out
            out = out or files.open_output_stream(f"{base}/{name}", compression=None)
            member = gzip.compress("\n".join(json.dumps(r) for r in rows).encode(), 6, mtime=0)
            entry = (rows[0][0][:KEY_CHARS], rows[-1][0][:KEY_CHARS], name, out.tell(), len(member))
            out.write(member)
            rows.clear()
            return pd.DataFrame([entry], columns=["first_key", "last_key", "block_file", "block_offset", "block_length"])

        for batch in batches:
            for key, page_id, file, offset, length in batch.itertuples(index=False):
                rows.append((key, None if pd.isna(page_id) else int(page_id), file, int(offset), int(length)))
                if len(rows) == lines:
                    yield flush()
        if rows:
            yield flush()
        if out is not None:
            out.close()
    return write


def write_archives(pages: DataFrame, root: str, min_bytes: int = 100) -> None:
    """Write a WARC record per page into the new folder ``root``, and index them.

    ``pages`` has ``page_id`` (a whole number), ``url`` and ``html``; a null html
    is an empty payload.  Among equal payloads of at least ``min_bytes`` bytes,
    the page of the smallest id becomes the response and the others revisit it.
    Repeated rows get a record each; repeats of the smallest id are all
    responses.  A page without an id never becomes the one that others revisit.

    The index is sorted by URL key and cut into compressed blocks.  There are at
    most ``MOST_BLOCKS`` blocks, and one more per partition: a larger archive has
    larger blocks, so that the directory always fits into memory.
    """
    spark = pages.sparkSession
    files, base = _open(root)
    for folder in ("records", "index"):
        files.create_dir(f"{base}/{folder}", recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    marked = mark_revisits(pages, min_bytes).withColumn("key", url_key("url"))
    captures = store(marked.mapInPandas(_write_records(root, date), CAPTURE), "captures")
    lines = max(BLOCK_LINES, math.ceil(captures.count() / MOST_BLOCKS))
    order = ["key", "page_id", "file", "offset"]
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _write_index(root, lines),
        "first_key string, last_key string, block_file string, block_offset long, block_length long")
    blocks.write.parquet(f"{root}/directory")


def find_captures(spark: SparkSession, root: str, urls: DataFrame) -> DataFrame:
    """Where the captures of ``urls`` (column ``url``) lie: key, page_id, file, offset, length.

    Each URL key is searched in the block directory by bisection.  Only the
    blocks that may hold it are read, each by one task, and searched in turn.
    A URL that was never captured gives no row; repeated ones count once.
    """
    directory = sorted(map(tuple, spark.read.parquet(f"{root}/directory").collect()))
    firsts, lasts = [d[0] for d in directory], [d[1] for d in directory]

    def blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *directory[i][2:]) for key in batch["key"]
                    for i in range(bisect.bisect_left(lasts, key[:KEY_CHARS]), bisect.bisect_right(firsts, key[:KEY_CHARS]))]
            yield pd.DataFrame(rows, columns=["key", "block_file", "block_offset", "block_length"])

    def search(place: tuple, wanted: pd.DataFrame) -> pd.DataFrame:
        files, base = _open(root)
        with files.open_input_file(f"{base}/{place[0]}") as file:
            lines = gzip.decompress(file.read_at(int(place[2]), int(place[1]))).decode().split("\n")
        captures = [json.loads(line) for line in lines]
        keys = [c[0] for c in captures]
        rows = [captures[i] for key in wanted["key"] for i in range(bisect.bisect_left(keys, key), bisect.bisect_right(keys, key))]
        return pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})

    keys = urls.select(url_key("url").alias("key")).distinct()
    located = keys.mapInPandas(blocks_of, "key string, block_file string, block_offset long, block_length long")
    return located.groupBy("block_file", "block_offset", "block_length").applyInPandas(search, CAPTURE)


def read_captures(spark: SparkSession, root: str, urls: DataFrame) -> DataFrame:
    """The archived records of ``urls``: page_id, url, record_type (response or
    revisit), refers_to, payload, payload_bytes and payload_digest.

    A revisit has no payload of its own, but the size and digest of the one it
    refers to.  Records are read by byte range, neighbours in one read.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = _open(root)
        for batch in batches:
            places = list(batch[["file", "offset", "length"]].itertuples(index=False))
            start = 0
            while start < len(places):
                name, low, _ = places[start]
                stop = start + 1
                while (stop < len(places) and places[stop].file == name
                       and places[stop].offset + places[stop].length - low <= READ_BYTES):
                    stop += 1
                with files.open_input_file(f"{base}/{name}") as file:
                    data = file.read_at(int(places[stop - 1].offset + places[stop - 1].length - low), int(low))
                rows = [parse_record(gzip.decompress(data[p.offset - low:p.offset - low + p.length])) for p in places[start:stop]]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})
                start = stop

    found = store(find_captures(spark, root, urls), "found-captures")
    return found.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, RECORD)
