from __future__ import annotations

import random

import numpy as np

from audiencelens.llm import decontamination


def plain_alignment(item: list[int], weights: list[int], text: list[int]) -> float:
    table, added = np.zeros((len(item) + 1, len(text) + 1)), round(sum(weights) / len(weights))
    for i, (a, weight) in enumerate(zip(item, weights), 1):
        for j, b in enumerate(text, 1):
            met = table[i - 1, j - 1] + (weight if a == b else -weight)
            table[i, j] = max(0, met, table[i - 1, j] - weight, table[i, j - 1] - added)
    return table.max() / sum(weights)


def test_alignment_equals_the_full_table():
    pick = np.random.default_rng(0)
    for _ in range(50):
        item, windows = pick.integers(1, 5, 9), pick.integers(0, 5, (6, 20))
        weights = pick.integers(1, 20, 9).astype(np.int32)
        want = [plain_alignment(item.tolist(), weights.tolist(), w.tolist()) for w in windows]
        assert np.allclose(decontamination.align(item, weights, windows), want)


def test_copies_with_many_exchanged_words_are_found(spark):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(3000)]
    text = lambda n: [pick.choice(["the", "of", "and"] if pick.random() < 0.4 else vocabulary) for _ in range(n)]
    items = {i: text(pick.randint(20, 50)) for i in range(200)}
    docs = []
    for i, item in items.items():
        copy = list(item)
        for at in pick.sample(range(len(copy)), round(0.3 * len(copy))):
            copy[at] = pick.choice(vocabulary)
        docs += [(i, " ".join(text(60) + copy + text(60))), (1000 + i, " ".join(text(150)))]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(rows, tests).collect()}
    assert all(doc == item for doc, item in found)
    assert len(found) >= 0.9 * len(items)


def test_copies_are_found_and_other_texts_left_alone(spark):
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdefghé", k=5)) for _ in range(3000)]
    common = ["the", "of", "and"]
    text = lambda n: [pick.choice(common if pick.random() < 0.4 else vocabulary) for _ in range(n)]
    items = {i: text(30) for i in range(40)}
    docs, want = [], set()
    for i in range(400):
        words = text(pick.randint(0, 300))
        if i % 4 == 0:
            item = pick.randrange(40)
            copy = list(items[item])
            for _ in range(i % 12 // 4 * 2):  # up to four edits
                copy[pick.randrange(len(copy))] = "edited"
            at = pick.randint(0, len(words))
            words[at:at] = [w.upper() for w in copy] if i % 8 == 0 else copy
            want.add((i, item))
        docs.append((i, " ".join(words), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, "the of and " * 30_000, "x"), (903, " ".join(items[0]), "x"), (903, " ".join(items[0]), "x")]
    tests = [(i, ", ".join(words)) for i, words in items.items()] + [(98, None), (99, ""), (97, "the")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    tests = spark.createDataFrame(tests, "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, tests).collect()]
    assert sorted(found) == sorted([*want, (903, 0), (903, 0)])
    assert decontamination.find_leaks(docs, tests.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), tests).count() == 0


def test_items_in_blocks_give_the_same_leaks(spark, monkeypatch):
    words = [f"word{i} other{i} third{i} last{i}" for i in range(20)]
    docs = spark.createDataFrame([(i, f"start {w} end") for i, w in enumerate(words)], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(words)), "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 200)
    monkeypatch.setattr(decontamination, "SEED_BITS", 2.0)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(i, i) for i in range(20)}


def test_cut_items_belong_to_the_text_that_holds_them():
    item = [b"word%d" % i for i in range(38)]
    index = decontamination.SeedIndex([(7, item)], {}, 1_000_000)
    gap, other = np.zeros(1, np.int64), np.zeros(60, np.int64)
    late, early = (np.concatenate(x) for x in ((index.words[0][19:], other), (other, index.words[0][:19])))
    for cut in (late, early):
        alone = [found[1:] for found in decontamination.leaks_in([cut], index)]
        assert len(alone) == 1
        for n in range(40, 60):
            found = list(decontamination.leaks_in([other[:n], gap, cut, gap, other], index))
            assert [(f[0], f[1:]) for f in found] == [(2, alone[0])]
