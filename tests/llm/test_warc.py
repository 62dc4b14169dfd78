from __future__ import annotations

import base64
import hashlib
import random

from audiencelens.llm import warc

SCHEMA = "page_id long, url string, html string, payload int"


def digest(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_pages_survive_the_archives(spark, scratch):
    pick = random.Random(2)
    parts = ["\r\n\r\n", "WARC/1.1\r\n", "é𝒳", "\x00", "<p>", "Content-Length: 3\r\n", "x" * 50]
    bodies = ["", None, "a", *("".join(pick.choices(parts, k=8)) for _ in range(20))]
    pages = [(i, pick.choice([None, "http://a.b/c d\r\nX: 1", "http://é"]), pick.choice(bodies), 0) for i in range(200)]
    pages.append((1000, None, "long " * 500_000, 0))
    warc.write_archives(spark.createDataFrame(pages, SCHEMA), f"{scratch}/all")
    found = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/all").collect()}
    assert len(found) == len(pages)
    largest = {}
    for page_id, _, html, _ in pages:
        largest[html or ""] = page_id
    for page_id, _, html, _ in pages:
        row, text = found[page_id], html or ""
        original = largest[text]
        assert row["payload_digest"] == digest(text) and row["payload_bytes"] == len(text.encode())
        if page_id == original:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("response", None, text)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", original, None)


def test_small_payloads_can_stay_responses(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abc", 0), (4, "u", "abc", 0)], SCHEMA)
    warc.write_archives(pages, f"{scratch}/small", min_bytes=3)
    found = {r["page_id"]: r["refers_to"] for r in warc.read_archives(spark, f"{scratch}/small").collect()}
    assert found == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
