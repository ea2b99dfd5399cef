"""Pages come back from their archives as they went in."""

import datetime as dt
import gzip
import hashlib
import zlib

from ledgerlens.llm.web_archive import _parsed, _records, read_archives, write_archives


def test_round_trip(spark, tmp_path):
    htmls = [None, "", "short", "é" * 60, "é" * 60, "long ü " * 700, "long ü " * 700, "long ü " * 700, "x\r\n\r\nWARC/1.1\r\n" * 90, "\n0\r\n\r\n" * 200, "short"]
    rows = [(i, "http://made.example/ a", h, 1) for i, h in enumerate(htmls)] + [(20, None, "é" * 60, 2), (None, None, "é" * 60, 3), (21, "u", "same " * 500, 4), (21, "u", "same " * 500, 4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest long")
    write_archives(pages, str(tmp_path / "a"), segment_bytes=1000)
    got = read_archives(spark, str(tmp_path / "a")).collect()
    want = []
    for i, _, h, _ in rows:
        body = (h or "").encode()
        same = [j for j, _, g, _ in rows if (g or "") == (h or "") and j is not None]
        first = min(same) if len(body) >= 100 and i is not None and min(same) < i else None
        want.append((i, "response" if first is None else "revisit", first, len(body), hashlib.sha256(body).hexdigest(), body if first is None else None, True))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((*r[:5], None if r[5] is None else bytes(r[5]), r[6]) for r in got), key=key) == sorted(want, key=key)


def test_every_record_has_the_headers_that_the_format_requires(spark, tmp_path):
    rows = [(1, "u", "long " * 500), (2, "u", "long " * 500), (3, "u", "short")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "h"), 1000, dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc))
    content = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "h").glob("part-*"))
    found = {}
    for headers, block in _parsed(content):
        found.setdefault(headers["warc-type"], []).append(headers)
        assert headers["warc-date"] == "2024-03-05T00:00:00Z"
        assert headers["warc-record-id"].startswith("<urn:") and int(headers["content-length"]) == len(block)
    assert {kind: len(headers) for kind, headers in found.items()} == {"response": 2, "continuation": 2, "revisit": 1}
    assert all(h["content-type"] == "application/http; msgtype=response" for kind in ("response", "revisit") for h in found[kind])
    assert found["revisit"][0]["warc-profile"].endswith("identical-payload-digest")


def test_every_record_can_be_read_from_its_own_offset(spark, tmp_path):
    rows = [(i, "u", f"page {i} " * 40 * i) for i in range(30)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "o"), 1000)
    names = []
    for file in (tmp_path / "o").glob("part-*"):
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(rest)
            assert member.eof and record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            ((headers, _),) = _parsed(record)
            names.append(headers["warc-record-id"])
            rest = member.unused_data
    assert len(names) == len(set(names)) > 30


def test_damaged_archives(spark, tmp_path):
    """The archive is damaged on purpose: one segment is missing, and the last record is cut off."""
    page = lambda i, html: {"page_id": i, "url": "u", "html": html, "digest": hashlib.sha256(html.encode()).hexdigest(), "refers_to": None}
    parts, whole, cut = (list(_records(page(i, html), 1000, "2024-03-05T00:00:00Z")) for i, html in [(1, "abc " * 600), (2, "fine"), (3, "cut off")])
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "1.warc.gz").write_bytes(gzip.compress(b"".join(parts[:1] + parts[2:])) + gzip.compress(b"".join(whole)))
    (tmp_path / "b" / "2.warc").write_bytes(cut[0][:-14])
    got = {r.page_id: (r.complete, r.payload and bytes(r.payload)) for r in read_archives(spark, str(tmp_path / "b")).collect()}
    assert got == {1: (False, None), 2: (True, b"fine"), 3: (False, None)}


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "c"))
    assert read_archives(spark, str(tmp_path / "c")).collect() == []
