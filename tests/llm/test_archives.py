"""Web archives: every page comes back through the index, by URL and byte range."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest

from tradeloom.llm import archives
from tradeloom.session import new_run_dir

SCHEMA = "page_id bigint, url string, html string, digest string, refers_to string, file int"


def pages(spark, rows, parts=4):
    """Rows of (page_id, url, html) beside columns that bear names of the operator's own."""
    return spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA).repartition(parts)


def made_up_pages() -> list[tuple]:
    rng = random.Random(5)
    bodies = [f"<html>{i} " + "é中" * rng.randrange(10, 90) + "</html>" for i in range(12)]
    rows = [(i, f"https://www{i % 7}.example.org/p/{i % 90}?q={i % 3}", rng.choice(bodies)) for i in range(600)]
    busy = [(1_000 + i, "http://busy.example.com/", rng.choice([None, "", "short", bodies[0]])) for i in range(300)]
    odd = [(-5, None, bodies[0]), (None, "http://no.id/", bodies[0]), (None, None, None), (2_000, "not a url \n x", "a" * 99), (2_001, "é://ü.org/ö", "a" * 99)]
    return [*rows, *busy, *odd, (2_002, "http://long.org/", "long\r\n\r\n" * 200_000), rows[3], (2_003, "http://100.org/", "b" * 100), (2_004, "http://100.org/", "b" * 100)]


def expected(rows: list[tuple]) -> Counter:
    first: dict[bytes, int] = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[(html or "").encode()] = min(page_id, first.get((html or "").encode(), page_id))
    out = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = page_id is not None and len(payload) >= 100 and first[payload] != page_id
        out[page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first[payload] if revisit else None] += 1
    return out


def test_every_page_comes_back(spark):
    rows = made_up_pages()
    table = pages(spark, rows)
    folder = archives.write_archive(table)
    found = archives.read_pages(table, folder).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected(rows)
    for row in found:
        assert (row.payload is None) == (row.record_type == "revisit")
        assert row.payload is None or len(row.payload) == row.payload_bytes


def test_search_reads_only_the_urls_asked_for(spark):
    rows = made_up_pages()
    folder = new_run_dir(spark, "small-archive")
    captures = archives.write_records(pages(spark, rows), folder, archives.dt.datetime(2024, 1, 2), file_bytes=20_000)
    archives.write_index(captures, folder, block_captures=7)
    assert captures.select("file").distinct().count() > 4
    wanted = [("HTTP://user@BUSY.example.com:80#top",), ("https://www3.example.org/p/3?q=0",), ("http://nowhere.org/",), ("not a url%20%0A%20x",)]
    found = archives.read_pages(spark.createDataFrame(wanted, "url string"), folder).collect()
    keys = {archives.url_key(url) for (url,) in wanted}
    assert Counter(row.page_id for row in found) == Counter(page_id for page_id, url, _ in rows if archives.url_key(url) in keys)


def test_keys_keep_sites_together():
    assert archives.url_key("https://www.Example.org:8080/A?b#c") == b"org,example,www)/A?b"
    assert archives.url_key("//a.b") == b"b,a)/" and archives.url_key("") == b")/" and archives.url_key(None) == b""


def test_files_are_plain_archives_and_damage_is_noticed(spark):
    folder = archives.write_archive(pages(spark, [(1, "http://a.org/", "<p>one</p>")]))
    (file,) = Path(folder.removeprefix("file:")).glob("*.warc.gz")
    record = gzip.decompress(file.read_bytes())
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"\r\n\r\n<p>one</p>\r\n\r\n")
    with pytest.raises(ValueError, match="digest"):
        archives.parse_record(record.replace(b"one", b"two"))


def test_no_pages(spark):
    table = pages(spark, [])
    assert archives.read_pages(table, archives.write_archive(table)).count() == 0
