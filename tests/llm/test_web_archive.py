"""Web archives: round trip of odd pages, lookups by URL, and revisits.

All pages and addresses are made up for the tests.
"""

import gzip
import hashlib
import os

import pytest

from abunda.llm import web_archive
from abunda.session import scratch_path

LONG = "<p>same page</p>" * 20
PAGES = [
    (5, "https://www.example.com/a?b=1#top", LONG), (2, "http://www.example.com/a?b=1", LONG), (9, None, LONG),
    (7, "https://example.org", "short"), (8, "https://example.org", "short"), (10, "https://example.org/x y\r\nz", None),
    (11, "", ""), (12, "https://example.org/%F0%9Fé\U0001F600", "\r\n\r\nWARC/1.0\r\n\r\né\U0001F600 \x00" * 9),
    (None, "https://example.org/no-id", LONG), (12, "https://example.org/again", "x" * 100),
    (13, "https://example.net/" + "long" * 100, "y" * 300000), (14, "https://example.net/" + "long" * 100 + "er", "x" * 100),
]


def archive(spark, pages):
    root = scratch_path(spark, "test-archive")
    table = spark.createDataFrame([(*p, "clash", 1) for p in pages],
                                  "page_id long, url string, html string, digest string, key int")
    web_archive.write_archives(table, root)
    return table, root


@pytest.mark.parametrize("lines", [1, 2, 3000])
def test_pages_come_back(spark, monkeypatch, lines):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", lines)
    table, root = archive(spark, PAGES)
    rows = web_archive.read_captures(spark, root, table.unionAll(table)).collect()
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        same = [i for i, _, h in PAGES if h == html and i is not None]
        first = min(same) if len(data) >= 100 and len(same) > 1 and min(same) != page_id else None
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first,
                     None if first else data))
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)
              if r.payload is None or r.payload else b"") for r in rows]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_lookup_finds_only_the_captures_of_a_url(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 7)
    pages = [(i, f"https://host{i % 9}.example.com/{i % 40}", f"page {i}") for i in range(400)]
    pages += [(1000 + i, "https://host1.example.com/hot", f"hot {i}") for i in range(90)]
    _, root = archive(spark, pages)
    for url in ("https://host1.example.com/hot", "http://HOST3.example.com/3#part", "https://none.example.com/", "zz", None):
        asked = spark.createDataFrame([(url,)], "url string")
        found = {r.page_id for r in web_archive.read_captures(spark, root, asked).collect()}
        tail = (url or "?").split("#")[0].lower().split("//")[-1]
        assert found == {i for i, u, _ in pages if u.split("//")[-1] == tail}


def test_files_are_plain_warc(spark):
    _, root = archive(spark, PAGES[:3])
    folder = os.path.join(root.removeprefix("file://"), "records")
    data = b"".join(gzip.open(os.path.join(folder, name)).read() for name in os.listdir(folder))
    assert data.count(b"WARC-Type: response") == 1 and data.count(b"WARC-Type: revisit") == 2
    assert data.count(b"WARC-Refers-To: <urn:page:2>") == 2 and b"com,example" not in data


def test_empty_archive(spark):
    table, root = archive(spark, [])
    assert web_archive.read_captures(spark, root, table).count() == 0
    assert web_archive.read_captures(spark, root, spark.createDataFrame([("a",)], "url string")).count() == 0
