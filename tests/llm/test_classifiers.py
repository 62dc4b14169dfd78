"""The texts here, insults included, are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencelens.llm import quality_neighbours, toxicity

INSULTS = ["numskull", "blockhead", "nitwit"]


def prose(pick: random.Random, words: int) -> list[str]:
    return ["".join(pick.choices("aeiounrst", k=pick.randint(2, 7))) for _ in range(words)]


def plain_segments(scores: list[float]) -> list[tuple[int, int]]:
    """The best segment, then those of what lies left and right of it."""
    best = max(
        ((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
        key=lambda x: (x[0], x[1]), default=(0,),
    )
    if best[0] <= 0:
        return []
    _, _, a, b = best
    right = [(x + b, y + b) for x, y in plain_segments(scores[b:])]
    return [*plain_segments(scores[:a]), (a, b), *right]


def test_segments_equal_the_recursive_definition():
    pick = np.random.default_rng(1)
    for _ in range(200):
        scores = pick.normal(-0.2, 1, pick.integers(0, 14))
        found = toxicity.maximal_segments(scores)
        assert [(a, b) for a, b, _ in found] == plain_segments(scores.tolist())
        assert np.allclose([s for _, _, s in found], [scores[a:b].sum() for a, b, _ in found])


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(7)
    docs, labels = [], []
    for i in range(900):
        words = prose(pick, pick.randint(20, 200))
        toxic, junk = i % 5 == 0, i % 4 == 0
        if toxic:
            at = pick.randrange(len(words))
            words[at:at] = pick.choices(INSULTS, k=3)
        text = " ".join(f"{w}&&&" if junk else w for w in words)
        docs.append((i, text, "x"))
        labels.append((i, int(not junk), int(toxic)))
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, "word " * 50_000, "x")]
    labels += [(1003, 1, 1), (0, None, None), (None, 0, 0)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, label string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def accuracy(scores: dict[int, float], wanted: dict[int, int], limit: float) -> float:
    held_out = [i for i in wanted if i % 3 == 0]
    return np.mean([(scores[i] >= limit) == wanted[i] for i in held_out])


def test_toxicity_on_held_out_documents(tables):
    docs, labels = tables
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") % 3 != 0).collect()}
    assert len(rows) == docs.count() and all(0 <= r["toxicity"] <= 1 for r in rows.values())
    assert accuracy({i: r["toxicity"] for i, r in rows.items()}, {i: int(i % 5 == 0) for i in range(900)}, 0.3) > 0.97
    words = {r["doc_id"]: r["text"].replace("&", "").split() for r in docs.where("doc_id < 900").collect()}
    for i in range(0, 900, 15):
        assert any(set(INSULTS) & set(words[i][p["start"] : p["end"]]) for p in rows[i]["passages"])
    assert rows[1000]["passages"] == rows[1001]["passages"] == []


def test_quality_on_held_out_documents(tables):
    docs, labels = tables
    rows = quality_neighbours.score_quality(docs, labels, F.col("doc_id") % 3 != 0, ["doc_id", "label"]).collect()
    scores = {r["doc_id"]: r["quality_score"] for r in rows}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert accuracy(scores, {i: int(i % 4 != 0) for i in range(900)}, 0.5) > 0.97
    assert scores[1000] == scores[1001] == 0  # null and empty, with no label for such texts


def test_without_labels_or_documents(tables):
    docs, labels = tables
    none = F.lit(False)
    assert {r["quality_score"] for r in quality_neighbours.score_quality(docs, labels, none, ["doc_id"]).collect()} == {0.5}
    assert all(r["toxicity"] < 0.3 for r in toxicity.score_toxicity(docs, labels, none).collect())
    assert toxicity.score_toxicity(docs.limit(0), labels, ~none).count() == 0
    assert quality_neighbours.score_quality(docs.limit(0), labels, ~none, ["doc_id"]).count() == 0


def test_labelled_empty_texts_speak_for_others(spark):
    rows = [(i, [None, "", " \n"][i % 3]) for i in range(12)] + [(i, "Some words here.") for i in range(20, 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(9)] + [(20, 0), (21, 0)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["quality_score"] for r in quality_neighbours.score_quality(docs, labels, F.lit(True), ["doc_id"]).collect()}
    assert [scores[i] for i in (9, 10, 11, 22)] == pytest.approx([0.9, 0.9, 0.9, 0])
