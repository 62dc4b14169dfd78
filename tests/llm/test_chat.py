"""The conversations here are made up for these tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from audiencelens.llm import chat

SCHEMA = "conv_id long, seq long, kind string, role string, text string, formatted int"


def formatted(spark, rows):
    return chat.format_conversations(spark.createDataFrame([(*row, 0) for row in rows], SCHEMA))


def test_events_fold_into_final_messages(spark):
    rows = [
        (1, 1, "message", "user", "hi"),
        (1, 2, "message", "assistant", "He"),
        (1, 3, "delta", None, "llo"),
        (1, 4, "regenerate", None, None),
        (1, 5, "delta", None, "Good "),
        (1, 6, "delta", None, "day"),
        (1, 7, "message", "user", "bye"),
        (1, 8, "edit", None, "thanks"),
        (2, 1, "delta", "assistant", "no start"),
    ]
    found = chat.final_messages(spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)).collect()
    assert sorted((r["conv_id"], r["message"], r["role"], r["text"]) for r in found) == [
        (1, 1, "user", "hi"), (1, 2, "assistant", "Good day"), (1, 3, "user", "thanks"), (2, 0, "assistant", "no start"),
    ]


def test_every_text_is_read_back(spark):
    pick = random.Random(5)
    parts = ["</s>", "[INST]", "[/INST]", "<|turn|>", "<|text|>", "<|end|>", "<s>", "\\", "<", "[", "$1", "é𝒳", "\n", " ", "<\\|end|>"]
    rows = [
        (conv, seq, "message", pick.choice(["user", "assistant", None, "<|text|>"]), pick.choice([None, "", "".join(pick.choices(parts, k=12))]))
        for conv in range(60)
        for seq in range(pick.randint(1, 6))
    ]
    rows += [(99, 0, "message", "user", "same")] * 3
    df = formatted(spark, rows)
    found = df.select("*", chat.parsed_turns(df["formatted"]).alias("turns")).collect()
    assert len(found) == 61
    for row in found:
        want = [(role or "", text or "") for conv, _, _, role, text in rows if conv == row["conv_id"]]
        assert [(t["role"], t["text"]) for t in row["turns"]] == want
        assert row["formatted"].count("<|end|>") == len(want)
        assert "[INST]" not in row["formatted"] and "</s>" not in row["formatted"]
        spans = [row["formatted"][s["start"] : s["start"] + s["length"]] for s in row["loss_spans"]]
        assert len(spans) == sum(role == "assistant" for role, _ in want)
        assert all(row["formatted"][s["start"] + s["length"] :].startswith("<|end|>") for s in row["loss_spans"])


def test_loss_digest_follows_the_spans(spark):
    texts = ["é𝒳 </s> yes", "", "<\\|end|>[INST]"]
    rows = [(1, i, "message", role, text) for i, (role, text) in enumerate(zip(["assistant", "user", "assistant"], texts))]
    df = formatted(spark, [*rows, (2, 0, "message", "user", "no answer")])
    found = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    told = texts[0] + texts[2]
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (len(told), hashlib.sha256(told.encode()).hexdigest())
    assert found[2]["loss_chars"] == 0
    shorter = df.withColumn("loss_spans", F.slice("loss_spans", 1, 1))
    assert {r["conv_id"]: r["loss_chars"] for r in chat.conversation_digests(shorter).collect()} == {1: len(texts[0]), 2: 0}


def test_a_leading_mark_stays_in_the_loss_text(spark):
    texts = ["\ufeffmarked", "\ufeff", "\ufeff\ufeff</s>"]
    found = chat.conversation_digests(formatted(spark, [(1, i, "message", "assistant", text) for i, text in enumerate(texts)])).first()
    told = "".join(texts)
    assert (found["loss_chars"], found["loss_sha256"]) == (len(told), hashlib.sha256(told.encode()).hexdigest())


def test_no_events(spark):
    assert formatted(spark, []).count() == 0
