"""Web archives, url rules, shards and fingerprints."""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib

from stationrank.llm import order_minhash, sharding, url_filter, warc
from tests.llm.rows import ODD, documents, prose

DATE = "1970-01-01T00:00:00Z"


def test_salvage_skips_damage_and_reports_it():
    records = [warc.record_bytes(f"urn:page:{i}", "http://a.b/ c\n", b"x" * 99 * i, None, DATE) for i in range(6)]
    damaged = bytearray(records[1])
    damaged[40] ^= 255
    bare = zlib.decompress(records[4], wbits=31)
    data = records[0] + bytes(damaged) + b"\x1f\x8b\x08 no member" + records[2] + bare + records[3][:-20] + records[5] + b"end"
    found = list(warc.salvage(io.BytesIO(data)))
    assert [r.get("record_id") for r in found if r["kind"] != "gap"] == [f"urn:page:{i}" for i in (0, 2, 4, 5)]
    assert sum(r["length"] for r in found) == len(data) and [r["offset"] for r in found] == [sum(r["length"] for r in found[:i]) for i in range(len(found))]
    assert all(r["reason"] for r in found if r["kind"] == "gap") and found[-1]["kind"] == "gap"
    assert list(warc.salvage(io.BytesIO(b""))) == []


def test_long_headers_and_members_with_several_records():
    records = [warc.record_bytes(f"urn:page:{i}", f"http://a.b/{'x' * (100_000 if i else 1)}", b"p", None, DATE) for i in range(3)]
    plain = [zlib.decompress(r, wbits=31) for r in records]
    damaged = plain[1].replace(b"sha256:", b"sha256:0")  # a digest that is wrong for this test
    ids = lambda data: [r.get("record_id") for r in warc.salvage(io.BytesIO(data))]
    assert ids(b"".join(records)) == ids(b"".join(plain)) == ids(gzip.compress(b"".join(plain))) == [f"urn:page:{i}" for i in range(3)]
    assert ids(gzip.compress(plain[0] + damaged + plain[2])) == ["urn:page:0", None, "urn:page:2"]
    assert ids(gzip.compress(plain[0] + damaged)) == ["urn:page:0", None] and ids(gzip.compress(damaged)) == [None]


def test_archives_store_equal_payloads_once(spark):
    html = [None, "", "ä" * 50, "ä" * 50, "b" * 99, "b" * 99, "<p>" * 40_000, "ä" * 50, "\r\n\r\nWARC/1.1\r\n" * 9]
    pages = spark.createDataFrame([(i, None if i % 2 else f"http://x/{i}", h, "w") for i, h in enumerate(html)], "page_id long, url string, html string, digest string")
    found = {int(r.record_id.rpartition(":")[2]): r for r in warc.round_trip(pages).collect()}
    assert len(found) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert found[i].refers_to == ("urn:page:2" if i in (3, 7) else None)
        assert found[i].payload == (None if i in (3, 7) else payload)
    assert warc.round_trip(pages.limit(0)).count() == 0


def test_longest_rule_wins(spark):
    urls = ["http://A.Example.NET/en/x?q#f", "http://example.net/de/", "x://net/", "http://net", "http://fritznet/a", "http://org/fr/?", None, "net/", "http://a.b/x#y/z", "http:///p", "http://x.net?/en/"]
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"), ("a.b", "block"), (None, "block"), ("", "block")], "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found[:4] == [("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("net", "/", "net/", "block"), ("net", "", None, "allow")]
    assert found[4:] == [("fritznet", "/a", None, "allow"), ("org", "/fr/", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.b", "/x", "a.b", "block"), ("", "/p", None, "allow"), ("x.net", "", None, "allow")]
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_equal_texts_share_a_shard_and_sizes_are_even(spark):
    texts = ODD + [prose(i % 300, 20 + i % 50) for i in range(600)]
    found = sharding.shard_documents(documents(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    shard = {r.doc_id: r.shard for r in found}
    by_text = {}
    for i, t in enumerate(texts):
        assert by_text.setdefault(t or "", shard[i]) == shard[i]
    for s in range(5):
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))
    loads = [sum(r.size for r in found if r.shard == s) for s in range(5)]
    assert max(loads) - min(loads) < 0.02 * sum(loads)
    assert sharding.shard_documents(documents(spark, [])).count() == 0


def test_fingerprints_follow_order_and_edits(spark):
    base = prose(7, 400)
    words = base.split()
    texts = ODD + [base, base, " ".join(words[:200] + ["new"] + words[200:]), " ".join(words[200:] + words[:200]), prose(8, 400)]
    found = {r.doc_id: r for r in order_minhash.fingerprint_edits(documents(spark, texts)).collect()}
    n = len(ODD)
    assert len(found) == len(texts) and found[n].fingerprint == found[n + 1].fingerprint and found[0].fingerprint == found[1].fingerprint
    assert found[n].near_next == 1 and 0.7 < found[n + 1].near_next < 1 and found[n + 3].near_next == 0
    assert found[n + 2].near_next < found[n + 1].near_next
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert found[i].n_chars == len(text) and found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    docs = documents(spark, ["b", "a", "c"])
    assert order_minhash.fingerprint_edits(docs.union(docs)).count() == 3
    assert order_minhash.fingerprint_edits(docs.limit(0)).count() == 0
