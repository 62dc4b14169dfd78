"""Repair of conversations whose turns were lost, repeated, cut or mislabelled.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, ending with an assistant. Each turn is kept (K) for 0,
given the other role (R) for 2 or deleted (D) for 3, and an empty turn can be
inserted (I) anywhere for 2. Blank and repeated turns must go, and a turn that
ends in mid-sentence costs 1 more if it stays. The cheapest edits win; among
equally cheap ones, those whose letters come first in the alphabet.

The cheapest costs are found from the last turn to the first (Viterbi). A long
conversation is cut into chunks that run in parallel, each from guessed costs
at its end. Costs soon depend on the guess by no more than a constant, which
changes no decision. Fix-up passes compare the guess with what the next chunk
found, and run a chunk again where they differ by more. With the costs settled,
every chunk traces its edits from each state it can start in, and the traces
that fit together make the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from audiencelens.llm.texts import GROUP_BYTES, GROUP_ROWS, written

BLANKS = " \t\n\x0b\x0c\r"
#: Turns of a conversation that are solved together, as a power of two.
CHUNK_BITS = 12
DELETE, REROLE, INSERT = 3, 2, 2
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
#: The state after an inserted or relabelled turn; only one role fits in each state.
NEXT = (2, 2, 3, 2)
#: The state after a turn that keeps its role, by its first letter.
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {2: "user", 3: "assistant"}
#: Pairs of neighbouring roles that are in order.
LEGAL = ("su", "ua", "au")
#: Costs after the last turn: what inserts are needed to end with an assistant.
END = (0, 4, 2, 0)

Costs = tuple[int, ...]


def choices(after: Costs, code: str, state: int) -> list[tuple[int, str, int]]:
    """Cost to the end, edit and next state for each edit of one turn.

    ``code`` is the first letter of the role (``o`` for any other), upper-case
    for a turn cut short, or ``d`` for one that must be deleted."""
    found = [(DELETE + after[state], "D", state)]
    if code != "d":
        cut = code.isupper()
        kept = KEPT[state].get(code.lower())
        if kept is not None:
            found.append((cut + after[kept], "K", kept))
        found.append((REROLE + cut + after[NEXT[state]], "R", NEXT[state]))
    return found


@lru_cache(maxsize=None)
def costs_before(after: Costs, code: str) -> Costs:
    """Cheapest cost to the end from each state before a turn, inserts included."""
    costs = [min(choices(after, code, state))[0] for state in STATES]
    for _ in STATES:
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=None)
def step_back(after: Costs, code: str) -> Costs:
    """``costs_before`` less the smallest cost, so that vectors that differ by a constant are equal."""
    costs = costs_before(after, code)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def step_forward(after: Costs, code: str, state: int) -> tuple[str, int]:
    """The first of the cheapest edits of one turn, with inserts before it, and the state they lead to."""
    costs, letters = costs_before(after, code), ""
    while True:
        cheapest = {edit: then for cost, edit, then in choices(after, code, state) if cost == costs[state]}
        if "D" not in cheapest and INSERT + costs[NEXT[state]] == costs[state]:
            letters, state = letters + "I", NEXT[state]
            continue
        edit = min(cheapest)
        return letters + edit, cheapest[edit]


def costs_along(codes: str, end: Costs) -> list[Costs]:
    """Costs after each turn and, last, before the first one; from the last turn to the first."""
    found = [end]
    for code in reversed(codes):
        found.append(step_back(found[-1], code))
    return found


def trace(codes: str, end: Costs, state: int) -> tuple[str, int]:
    """Edits of a chunk that starts in ``state``, and the state that they end in."""
    letters = []
    for code, after in zip(codes, reversed(costs_along(codes, end)[:-1])):
        edits, state = step_forward(after, code, state)
        letters.append(edits)
    return "".join(letters), state


def read_turns(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space and the columns that order them.

    Equal turn numbers are ordered by role and text (its first 32 characters, then a hash)."""
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(32)).alias("opening"),
        digest.alias("digest"), text.alias("text"),
    )


ORDER = ["turn", "role", "opening", "digest"]


def chunk_codes(rows: DataFrame) -> DataFrame:
    """conv_id, piece, codes and ``many``: a letter for each turn (see ``choices``), in chunks.

    ``piece`` numbers the chunks in order; ``many`` says that the conversation has several."""
    told = F.rtrim("text", F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(told == "", "d").when(F.right(told, F.lit(1)).isin(".", "!", "?"), code).otherwise(F.upper(code))
    # The running id spreads copies of one turn over several ranges.
    light = rows.select("conv_id", *ORDER, code.alias("code"), F.monotonically_increasing_id().alias("row"))
    ordered = light.repartitionByRange("conv_id", *ORDER, "row").sortWithinPartitions("conv_id", *ORDER, "row")
    placed = written(ordered.select("conv_id", "digest", "code", F.monotonically_increasing_id().alias("place")), "turns")
    firsts = placed.groupBy("conv_id", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    judged = placed.join(firsts, "place", "left").withColumn("code", F.when(F.col("first"), F.col("code")).otherwise("d"))
    found = judged.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(
        F.min("place").alias("piece"), F.sort_array(F.collect_list(F.struct("place", "code")))["code"].alias("codes")
    )
    order = W.partitionBy("conv_id").orderBy("piece")
    many = F.lead("piece").over(order).isNotNull() | F.lag("piece").over(order).isNotNull()
    return written(found.select("conv_id", "piece", F.array_join("codes", "").alias("codes"), many.alias("many")), "chunks")


def run_back(chunks: DataFrame) -> DataFrame:
    """``start``: costs before each chunk, for the costs ``end`` after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(["codes", "end"]).to_pylist()
            start = [costs_along(row["codes"], tuple(row["end"]))[-1] for row in rows]
            kept = [batch.column(batch.schema.get_field_index(name)) for name in ("conv_id", "piece", "end")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(start, pa.list_(pa.int32()))], ["conv_id", "piece", "end", "start"])

    return chunks.select("conv_id", "piece", "codes", "end").mapInArrow(run, "conv_id long, piece long, end array<int>, start array<int>")


def stitch(runs: pd.DataFrame) -> pd.DataFrame:
    """The costs after each chunk of a conversation, taken from the chunk that follows.

    ``known`` is false where a chunk has no run from these costs yet; the chunks
    before it go on from its latest run."""
    found, costs = [], END
    for piece, tries in sorted(runs.groupby("piece"), key=lambda item: item[0], reverse=True):
        starts = {tuple(end): tuple(start) for end, start in zip(tries["end"], tries["start"])}
        found.append((piece, list(costs), costs in starts))
        costs = starts.get(costs) or list(starts.values())[-1]
    return pd.DataFrame(found, columns=["piece", "end", "known"])


def settled_ends(chunks: DataFrame) -> DataFrame:
    """piece and ``end``, the true costs after it up to a constant, for conversations of several chunks."""
    several = chunks.where("many")
    guess = F.array(*(F.lit(cost) for cost in END))
    runs = written(run_back(several.withColumn("end", guess)), "runs")
    while True:
        ends = written(runs.groupBy("conv_id").applyInPandas(stitch, "piece long, end array<int>, known boolean"), "ends")
        open_ends = ends.where("NOT known").drop("known")
        if open_ends.isEmpty():
            return ends.drop("known")
        runs = written(runs.unionByName(run_back(several.join(open_ends, "piece"))), "runs")


def traced_edits(chunks: DataFrame) -> DataFrame:
    """``traces``: for each state that a chunk can start in, its edits and the state after it."""
    kind = pa.list_(pa.struct([("edits", pa.string()), ("state", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            traces = []
            for row in batch.select(["codes", "end"]).to_pylist():
                made = (trace(row["codes"], tuple(row["end"] or END), state) for state in STATES)
                traces.append([{"edits": edits, "state": state} for edits, state in made])
            kept = [batch.column(batch.schema.get_field_index(name)) for name in ("conv_id", "piece", "codes")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(traces, kind)], ["conv_id", "piece", "codes", "traces"])

    ends = settled_ends(chunks)
    schema = "conv_id long, piece long, codes string, traces array<struct<edits:string,state:int>>"
    return chunks.join(ends, "piece", "left").select("conv_id", "piece", "codes", "end").mapInArrow(run, schema)


class Repair:
    """One conversation: first its traced chunks, then its turns, both in order."""

    def __init__(self) -> None:
        self.state, self.codes, self.parts, self.turns = 0, [], [], []
        self.found = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        self.first: int | None = None
        self.last: int | None = None
        self.numbers = 0
        self.before: str | None = None
        self.steps: Iterator[str] | None = None

    def add_chunk(self, codes: str, traces: list[dict]) -> None:
        chosen = traces[self.state]
        self.codes.append(codes)
        self.parts.append(chosen["edits"])
        self.state = chosen["state"]

    def insert(self) -> None:
        self.state = NEXT[self.state]
        self.turns.append((ROLES[self.state], ""))
        self.found["cost"] += INSERT

    def add_turn(self, turn: int | None, role: str, text: str) -> None:
        if self.steps is None:  # the first turn
            self.steps, self.marks, self.state = iter("".join(self.parts)), iter("".join(self.codes)), 0
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.found["illegal"] += self.before is not None and self.before + role[:1] not in LEGAL
        self.before = role[:1]
        mark = next(self.marks)
        cut = mark.isupper()
        self.found["truncated"] += cut
        if mark == "d":
            self.found["duplicate" if text.strip(BLANKS) else "blank"] += 1
        while (edit := next(self.steps)) == "I":
            self.insert()
        if edit == "D":
            self.found["cost"] += DELETE
            return
        self.state = KEPT[self.state][role[:1]] if edit == "K" else NEXT[self.state]
        self.found["cost"] += cut + (edit == "R") * REROLE
        self.turns.append((role if edit == "K" else ROLES[self.state], text))

    def result(self) -> dict:
        parts = self.parts
        while self.state in (1, 2):
            self.insert()
            parts.append("I")
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {"gaps": gaps, **self.found, "audit": "".join(parts), "turns": [{"role": r, "text": t} for r, t in self.turns]}


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and repaired turns of each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are not read. A
    null role or text counts as one space, and null turn numbers come first.
    Each turn's first fault counts: ``blank``, ``duplicate`` (role and text seen
    earlier) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``gaps``
    counts missing turn numbers and ``illegal`` neighbours whose roles don't
    follow each other. Conversations in ``conv_ids`` without any turn have
    zeros, no edits and no turns. Repeated rows are duplicates.

    Solving passes one letter a turn around. The repaired turns of a
    conversation make one row, so a conversation has to fit in a task's memory.
    """
    rows = read_turns(turns)
    edits = traced_edits(chunk_codes(rows))
    both = edits.unionByName(rows, allowMissingColumns=True)
    if conv_ids is not None:
        both = both.unionByName(conv_ids.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    # Ids and chunks have no digest, so they come before the turns.
    order = ["conv_id", F.col("digest").isNotNull(), "piece", *ORDER]
    together = both.repartition("conv_id").sortWithinPartitions(*order)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema(
        [("conv_id", pa.int64()), *((name, pa.int64()) for name in counts), ("audit", pa.string())]
        + [("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        current, repair, size = None, None, 0
        for batch in batches:
            columns = [batch.column(i) for i in range(batch.num_columns)]
            for conv_id, piece, codes, traces, turn, role, text in zip(*columns):
                conv_id = conv_id.as_py()
                if repair is None or conv_id != current:
                    if repair is not None:
                        done.append({"conv_id": current, **repair.result()})
                    if size > GROUP_BYTES or len(done) >= GROUP_ROWS:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, size = [], 0
                    current, repair = conv_id, Repair()
                if piece.is_valid:
                    repair.add_chunk(codes.as_py(), traces.as_py())
                elif text.is_valid:
                    told = text.as_py()
                    repair.add_turn(turn.as_py(), role.as_py(), told)
                    size += len(told)
        if repair is not None:
            yield pa.RecordBatch.from_pylist([*done, {"conv_id": current, **repair.result()}], schema)

    made = "conv_id long, " + "".join(f"{name} long, " for name in counts) + "audit string, turns array<struct<role:string,text:string>>"
    return together.select("conv_id", "piece", "codes", "traces", "turn", "role", "text").mapInArrow(run, made)


def repaired_text() -> Column:
    """The repaired turns as lines of role and text."""
    return F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Repaired conversations with a digest in place of their turns."""
    return repaired.select("*", F.sha2(repaired_text().cast("binary"), 256).alias("repaired_sha256")).drop("turns")
