"""All personal data and secrets in these tests are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from audiencelens.llm import personal_data

SCHEMA = "doc_id long, text string, kind string, spans int"


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    only = lambda told: "".join(c for c in told if c in "0123456789")
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda told: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda told: max(map(int, told.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda told: 13 <= len(only(told)) <= 19 and luhn(only(told))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda told: 9 <= len(only(told)) <= 15),
    }
    return [
        (kind, m.start(), m.end()) for kind, (rule, passes) in rules.items() for m in re.finditer(rule, text) if passes(m.group())
    ]


def test_strict_spans_are_the_leftmost_matches():
    pick = random.Random(8)
    parts = ["@", ".", "-", " ", "+", "a", "b.c", "me@x.org", "1", "25", "256", "4539", "5780 ", "1488", "0343", "6467", "+49 ", "(0)", "é", "٣", "\n", "10.0.0.7"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(20_000)]
    texts += ["a@b.c.@d.e", "4539 1488 0343 6467", "1.2.3.4.5.6.7.8", "007.1.1.1", "x@y", "@@a@b.cc", "1 2 3 4 5 6 7 8 9 0 1 2 8", "9" * 30]
    found = 0
    for text in texts:
        assert personal_data.strict_spans(text) == plain_spans(text), text
        found += len(plain_spans(text))
    assert found > 5000


def test_long_runs_take_linear_time():
    started = time.process_time()
    for run in ("a", "1", "1.", "+1", "@", "a@", "1 ", "a1", "+1 ", "4539578763621486 x ", "1.2.3.4 "):
        personal_data.all_spans(run * (1_000_000 // len(run)), {"any": -1.0})
    assert time.process_time() - started < 60


def corpus() -> dict[int, str]:
    pick = random.Random(2)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    texts = {}
    for i in range(400):
        card = digits(15)
        card += next(d for d in "0123456789" if luhn(card + d))
        wrong = card[:-1] + str((int(card[-1]) + pick.randint(1, 9)) % 10)
        key = "".join(pick.choices("0123456789abcdef", k=40))
        texts[i] = [f"Paid with {card} today", f"Number {wrong} here", f"Ring +1 ({digits(3)}) 555-{digits(4)} now", f'token = "{key}" end'][i % 4]
    return texts


def test_spans_that_strict_patterns_miss_are_added(spark):
    texts = corpus()
    # Two cards and a phone number followed by an address run into each other.
    texts[900] = "see 4539578763621486 4539148803436467 there"
    texts[901] = "at +1 (826) 555-4081 190.137.223.204 then"
    texts[902] = "an ordinary sentence about 2024 and 17.5 metres"
    texts |= {903: None, 904: "", 905: "word " * 500_000 + "me@example.com"}
    rows = [(i, text, "other", 1) for i, text in texts.items()]
    found = personal_data.find_personal_data(spark.createDataFrame([*rows, rows[0]], SCHEMA), ["doc_id"])
    rows = {r["doc_id"]: r for r in personal_data.span_digests(found, "doc_id").collect()}
    assert found.count() == len(texts) + 1 and len(rows) == len(texts)
    assert rows[900]["spans"] == "card:4:20,card:21:37" and rows[900]["n_card"] == 0
    assert rows[901]["spans"] == "ip:21:36,phone:3:20" and rows[901]["n_ip"] == 1
    assert rows[902]["spans"] == rows[903]["spans"] == rows[904]["spans"] == ""
    assert rows[905]["spans"] == "email:2500000:2500014"
    secrets = [i for i in range(400) if "secret" in rows[i]["spans"]]
    assert secrets == list(range(3, 400, 4))
    assert not any(rows[i]["spans"] for i in range(1, 400, 4))
    for i, text in texts.items():
        strict = ",".join(":".join(map(str, span)) for span in plain_spans(text or ""))
        assert rows[i]["base_sha256"] == hashlib.sha256(strict.encode()).hexdigest()


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert personal_data.find_personal_data(empty, ["doc_id"]).count() == 0
    plain = spark.createDataFrame([(1, "Only words.", "", 0), (1, None, "", 0)], SCHEMA)
    assert [r["spans"] for r in personal_data.find_personal_data(plain, ["doc_id"]).collect()] == [[], []]
