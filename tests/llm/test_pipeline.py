"""The corpus here is made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_removes_what_it_should(spark, scratch):
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcdefghijklm", k=6)) for _ in range(2000)]
    text = lambda n=120: " ".join(pick.choices(vocabulary, k=n))
    clean = [text() for _ in range(200)]
    leak = text(30)
    docs = [(i, t, "en", f"s{i % 3}", len(t), "x", i) for i, t in enumerate(clean)]
    junk = [" ".join(f"{w}&&&" for w in text().split()) for _ in range(60)]
    docs += [(1000 + i, t, "en", "s1", 0, None, 0) for i, t in enumerate(junk)]
    docs += [(2000, clean[0], "en", None, 0, "x", 0), (2001, clean[1] + " more", None, "s1", 0, "x", 0)]
    docs += [(3000, f"{text()} {leak} {text()}", "en", "s2", 0, "x", 0), (3001, None, "en", "s2", 0, "x", 0), (3002, "", "en", "s2", 0, "x", 0)]
    docs += [(None, text(), "en", "s2", 0, "x", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, quality_score int"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1) for i in range(100)] + [(1000 + i, 0) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch)
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "quality_score"]
        left.append({r["doc_id"] for r in rows.collect()})
    good = {*range(200), None}
    assert left[0] - {3001, 3002} == good | {2000, 2001, 3000}
    assert left[1] == good | {2000, 2001, 3000}
    assert left[2] == good | {3000}
    assert left[3] == good
    encoded = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in encoded.collect()} == good
    empty = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0


def test_repeated_rows_leave_one(spark, scratch):
    pick = random.Random(5)
    text = " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(80))
    rows = [(1, text), (1, text), (2, text), (3, text[:200]), (3, text[:200]), (None, text[200:]), (None, text[200:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch).collect()
    assert sorted(r["doc_id"] for r in left if r["doc_id"]) == [1, 3]
