"""Web archives: a round trip with revisits, and salvage of damaged files."""

from __future__ import annotations

import hashlib
import random

from cardwatch.llm import warc

DATE = "2026-01-01T00:00:00Z"


def record(key: int, payload: bytes) -> bytes:
    row = {"key": str(key), "url": "http://a.com/", "payload": payload, "digest": hashlib.sha1(payload).hexdigest(),
           "size": len(payload), "record_type": "response", "refers_to": None}
    return warc.record_bytes(row, DATE)


def summary(data: bytes) -> list:
    return [(r.start, r.end) if r.problem else r.payload for r in warc.salvage(data)]


def test_salvage_goes_on_after_damage():
    # Deliberately corrupted archives, made up for this test.
    members = [warc.gzip_member(record(i, b"<p>%d</p>" % i * 50)) for i in range(4)]
    payloads = [b"<p>%d</p>" % i * 50 for i in range(4)]
    assert summary(b"".join(members)) == payloads
    broken = bytearray(b"".join(members))
    at = len(members[0])
    broken[at + 40] ^= 0xFF
    assert summary(bytes(broken)) == [payloads[0], (at, at + len(members[1])), *payloads[2:]]
    cut = members[0] + members[1][:30] + members[2]
    assert summary(cut) == [payloads[0], (at, at + 30), payloads[2]]
    assert summary(members[0] + b"junk") == [payloads[0], (at, at + 4)]


def test_salvage_inside_a_member():
    # Deliberately corrupted archives, made up for this test.
    draw = random.Random(4)
    payloads = [draw.randbytes(3000) for _ in range(5)]
    plain = [record(i, p) for i, p in enumerate(payloads)]
    wrong = plain[1].replace(payloads[1], payloads[1][::-1])
    one = warc.gzip_member(plain[0] + wrong + b"".join(plain[2:]))
    after = warc.gzip_member(record(9, b"after"))
    assert summary(one + after) == [payloads[0], (0, len(one)), *payloads[2:], b"after"]
    whole = warc.gzip_member(b"".join(plain))
    cut = whole[: len(whole) // 2]
    assert summary(cut) == [*payloads[:2], (0, len(cut))]
    assert summary(cut + after) == [*payloads[:2], (0, len(cut)), b"after"]
    checksum = whole[:-8] + bytes(4) + whole[-4:]
    assert summary(checksum + after) == [*payloads, (0, len(whole)), b"after"]


def test_salvage_of_plain_records():
    # Deliberately corrupted archives, made up for this test.
    plain = [record(i, b"x%d" % i) for i in range(3)]
    wrong = plain[1].replace(b"x1", b"y1")
    assert summary(b"".join(plain)) == [b"x0", b"x1", b"x2"]
    assert summary(plain[0] + wrong + plain[2]) == [b"x0", (len(plain[0]), len(plain[0] + wrong)), b"x2"]
    assert summary(b"") == []


def test_round_trip_with_revisits(spark, scratch):
    long, other = "é" * 600, "b" * 1000
    rows = [(1, None, long), (2, "http://a.com/x y\n", long), (3, "u", other), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archive(warc.with_revisits(pages, "page_id", "html"), f"{scratch}/w", "page_id", "url", "html", DATE, 3)
    found = warc.read_archive(spark, f"{scratch}/w").collect()
    assert all(r.problem is None for r in found)
    by = {r.record_id: r for r in found}
    assert len(by) == 8
    assert by["urn:page:1"].refers_to == by["urn:page:"].refers_to == "urn:page:2"
    assert by["urn:page:2"].record_type == "response" and by["urn:page:2"].payload.decode() == long
    for key, _, html in rows:
        data = (html or "").encode()
        r = by[f"urn:page:{key or ''}"]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())


def test_members_over_sixteen_megabytes_end_in_zero(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a" * (17 << 20)), (2, "u", "b")], "page_id long, url string, html string")
    warc.write_archive(warc.with_revisits(pages, "page_id", "html"), f"{scratch}/w", "page_id", "url", "html", DATE)
    assert sorted(r.payload_bytes for r in warc.read_archive(spark, f"{scratch}/w", payloads=False).collect()) == [1, 17 << 20]


def test_revisits_keep_columns_with_any_name(spark):
    body = "x" * 1000
    pages = spark.createDataFrame([(1, body, "a", "b"), (2, body, "c", "d")], "page_id long, html string, newest string, copies string")
    found = warc.with_revisits(pages, "page_id", "html").orderBy("page_id").collect()
    assert [(r.newest, r.copies, r.record_type, r.refers_to) for r in found] == [("a", "b", "revisit", 2), ("c", "d", "response", None)]
