from __future__ import annotations

import random

from audiencelens.llm import quality_rules
from tests.llm.brute import measures

SCHEMA = "doc_id long, text string, source string, n_words string"


def judged(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return {r["row"]["doc_id"]: r for r in quality_rules.judge_documents(docs, docs.columns).collect()}


def test_measures_equal_a_plain_count(spark):
    pick = random.Random(3)
    parts = ["a", "b", "cé", "𝒳", " ", "  ", "\n", "\t", "\x0b", "#*", "|", " ", "\r\n", "\x1c"]
    texts = ["", " ", "a", "a a a a", "x\nx\n x\n\n", None, *("".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(300))]
    found = judged(spark, [(i, text, "s", "kept as it is") for i, text in enumerate(texts)])
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = measures(text)
        assert {name: found[i][name] for name in want} == want, repr(text)
        assert found[i]["row"]["n_words"] == "kept as it is"
        assert found[i]["base_failed"] == (want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"])


def prose(seed: int, words: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(words))


def test_suspect_hosts_are_held_to_stricter_limits(spark):
    junk = "% ".join(prose(1).split())
    borderline = prose(2) + " #" * 20
    rows = [(i, junk, "bad", None) for i in range(200)] + [(i, prose(i), "good", None) for i in range(200, 400)]
    rows += [(400, borderline, "bad", None), (401, borderline, "good", None), (402, prose(9), "bad", None), (403, junk, None, None)]
    found = judged(spark, rows)
    assert not found[400]["kept"] and found[401]["kept"]
    assert found[402]["kept"], "a clean document stays, whatever its host"
    assert not found[0]["kept"] and found[300]["kept"] and not found[403]["kept"]


def test_other_hosts_change_verdicts_but_not_on_clean_documents(spark):
    junk = "% ".join(prose(1).split())
    edge = prose(2) + " #" * 36  # a little more signs than an average host may have
    long = "word of many " + " ".join(prose(i) for i in range(700))
    texts = [prose(i) for i in range(100, 180)] + [junk] * 20 + [edge, long, long]

    def kept(hosts):
        found = judged(spark, [(i, text, hosts(i), None) for i, text in enumerate(texts)])
        return {i for i in found if found[i]["kept"]}

    apart = kept(lambda i: "bad" if 80 <= i < 100 else f"good{i % 2}")
    mixed = kept(lambda i: "bad" if i % 2 else "other")
    among_junk = kept(lambda i: "bad" if 60 <= i <= 100 else "good")
    clean = {*range(80), 101, 102}
    assert apart == clean | {100} and mixed == among_junk == clean


def test_no_documents(spark):
    assert judged(spark, []) == {}
