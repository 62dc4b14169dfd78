"""The conversations here are made up, and damaged on purpose, for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from audiencelens.llm import turn_repair

BLANKS = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, piece string, codes int"


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, list]:
    """Search over all edits. A turn is its role, whether it must go and whether it is cut short."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, initials, made = heapq.heappop(heap)
        phase = initials if len(initials) < 2 else initials[-1]
        if (i, phase, bool(initials)) in seen:
            continue
        seen.add((i, phase, bool(initials)))
        if i == len(turns) and (not initials or initials[-1] == "a"):
            return cost, audit, list(made)
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[initials[-1:]]
        new = "a" if fits == "a" else "u"
        name = {"u": "user", "a": "assistant"}[new]
        heapq.heappush(heap, (cost + 2, audit + "I", i, initials + new, (*made, (name, None))))
        if i < len(turns):
            role, must_go, cut = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, initials, made))
            if not must_go:
                if role[:1] and role[:1] in fits:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, initials + role[0], (*made, (role, i))))
                heapq.heappush(heap, (cost + 2 + cut, audit + "R", i + 1, initials + new, (*made, (name, i))))
    raise AssertionError("every conversation can be repaired")


def plain_repair(rows: list[tuple]) -> dict:
    told = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows = sorted(told, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, turns = set(), []
    found = dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in rows:
        blank, again = not text.strip(BLANKS), (role, text) in seen
        cut = not blank and not again and text.strip(BLANKS)[-1] not in ".!?"
        found["blank"] += blank
        found["duplicate"] += again and not blank
        found["truncated"] += cut
        seen.add((role, text))
        turns.append((role, blank or again, cut))
    numbers = [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for _, role, _ in rows]
    cost, audit, made = cheapest_edits(turns)
    told = "\n".join(f"{role}:{'' if i is None else rows[i][2]}" for role, i in made)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **found,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(told.encode()).hexdigest(),
    }


def repaired(spark, conversations: dict, ids=()):
    rows = [(conv_id, *row, "other", 1) for conv_id, turns in conversations.items() for row in turns]
    random.Random(1).shuffle(rows)
    reported = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    found = turn_repair.repair_digests(turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA), reported)).collect()
    assert len({row["conv_id"] for row in found}) == len(found)
    return {row["conv_id"]: {k: v for k, v in row.asDict().items() if k != "conv_id"} for row in found}


def made_up(pick: random.Random, size: int) -> list[tuple]:
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "cut sho", "", " \n", None, "é𝒳 ok.", "A. "]
    return [
        (pick.choice([None, i, i, i, i + 1]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.4 else f"Line {i}" + pick.choice(".!?,"))
        for i in range(size)
    ]


@pytest.mark.parametrize("bits", [12, 2])
def test_repair_agrees_with_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", bits)
    pick = random.Random(bits)
    conversations = {i: made_up(pick, pick.randint(1, 14)) for i in range(80)}
    conversations[None] = made_up(pick, 6)
    found = repaired(spark, conversations)
    assert set(found) == set(conversations)
    for conv_id, turns in conversations.items():
        assert found[conv_id] == plain_repair(turns), turns


@pytest.mark.parametrize("role", ["user", "tool", "assistant"])
def test_long_conversations_whose_chunks_depend_on_each_other(spark, monkeypatch, role):
    """Where one role repeats throughout, guessed costs at a chunk's end never wear off."""
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", 3)
    turns = [(i, role, f"Turn {i}.") for i in range(151)] + [(151 + i, "user", "") for i in range(60)]
    turns += [(300 + i, role, f"Turn {300 + i}") for i in range(50)]
    assert repaired(spark, {5: turns})[5] == plain_repair(turns)


def test_odd_conversations(spark):
    long_text = "word " * 400_000 + "end."
    rows = {
        1: [(1, "system", "Be kind."), (2, "user", "Hi."), (3, "assistant", "Hello.")],
        2: [(1, "user", "Same."), (1, "user", "Same."), (1, "user", "Same.")],
        3: [(0, "user", long_text), (4, "assistant", long_text)],
    }
    found = repaired(spark, rows, ids=[1, 9, 9])
    assert {i: found[i]["audit"] for i in found} == {1: "KKK", 2: plain_repair(rows[2])["audit"], 3: "KK", 9: ""}
    assert found[3] == plain_repair(rows[3])
    assert found[9] == plain_repair([])
    assert found[2]["duplicate"] == 2


def test_no_conversations(spark):
    assert repaired(spark, {}) == {}
