"""Benchmark passages in training documents, edited copies included.

Short runs of words that are rare by the corpus's own word frequencies are the
seeds: a document that shares one with a test item is aligned with it around
that place, by the local alignment of Smith and Waterman over words, rare words counting
more. An
alignment that covers enough of the item is a leak.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.texts import map_texts, plain_words, text_groups

#: Runs of words are seeds if chance puts any of them at fewer than one in 2**this places.
SEED_BITS = 10.0
#: Share of an item that a leak has to match, net of edits, with words weighed by their rarity.
#: Unrelated texts that share a seed hardly reach 0.25; copies with 30% of their words exchanged do reach 0.3.
LEAST_SCORE = 0.3
#: Items are searched for in blocks of this many characters, which bounds what is broadcast.
BLOCK_CHARACTERS = 20_000_000
#: Windows aligned at once.
MAX_WINDOWS = 512
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20
UNKNOWN = 0


def folded_words(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, in lower case for every script."""
    return plain_words(text if text.isascii() else text.decode().lower().encode())


class SeedIndex:
    """Rare word runs of the items, and the items as word numbers (from 1)."""

    def __init__(self, items: list[tuple[object, list[bytes]]], counts: dict[bytes, int], n_words: int) -> None:
        self.items = [(key, words) for key, words in items if words]
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, words in self.items for w in words}), 1)}
        self.words = [np.array([self.numbers[w] for w in words], np.int64) for _, words in self.items]
        bits = {w: math.log2((n_words + len(self.numbers)) / (counts.get(w, 0) + 1)) for w in self.numbers}
        self.weights = [np.array([max(round(bits[w]), 1) for w in words], np.int32) for _, words in self.items]
        least_bits = SEED_BITS + math.log2(sum(map(len, self.words)) + 1)
        found = defaultdict(list)  # run length to (hash, item, offset)
        for item, (_, words) in enumerate(self.items):
            for start in range(len(words)):
                total, end = 0.0, start
                while end < len(words) and total < least_bits:
                    total, end = total + bits[words[end]], end + 1
                if total >= least_bits:
                    run = run_hashes(self.words[item][start:end], end - start)[0]
                    found[end - start].append((run, item, start))
        self.seeds = {}
        for length, rows in found.items():
            rows.sort()
            hashes = np.array([r[0] for r in rows], np.uint64)
            places = np.array([r[1:] for r in rows], np.int64)
            likely = np.zeros(1 << FILTER_BITS, bool)
            likely[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds[length] = hashes, places, likely

    def hits(self, text: np.ndarray) -> np.ndarray:
        """Rows (item, start in the text that puts the item's first word there, the seed's place)."""
        found = [np.zeros((0, 3), np.int64)]
        for length, (hashes, places, likely) in self.seeds.items():
            if len(text) < length:
                continue
            runs = run_hashes(text, length)
            at = np.flatnonzero(likely[runs >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(hashes, runs[at], side) for side in ("left", "right"))
            many = last - first
            rows = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
            item, offset = places[rows].T
            seed = np.repeat(at, many)
            found.append(np.stack([item, seed - offset, seed], axis=1))
        return np.concatenate(found)


def run_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    n = len(numbers) - length + 1
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = (found + numbers[i : i + n].astype(np.uint64) + np.uint64(1)) * MULTIPLIER
        found ^= found >> np.uint64(29)
    return found * MULTIPLIER


def align(item: np.ndarray, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Best local alignment of an item in each window: a match adds the word's
    weight, an exchanged or missing word takes it away, and so does an added
    word with the item's mean weight. Returns the scores as a share of the
    item's whole weight."""
    added = np.arange(windows.shape[1], dtype=np.int32) * np.int32(round(weights.mean()))
    row, best = np.zeros(windows.shape, np.int32), np.zeros(len(windows), np.int32)
    for word, weight in zip(item, weights):
        met = np.where(windows == word, weight, -weight)
        met[:, 1:] += row[:, :-1]
        row = np.maximum(np.maximum(met, row - weight), 0)
        row = np.maximum.accumulate(row + added, axis=1) - added
        best = np.maximum(best, row.max(axis=1))
    return best / weights.sum()


def leaks_in(texts: list[np.ndarray], index: SeedIndex) -> Iterator[tuple[int, int, float, int]]:
    """(text number, item number, score, first word) of the best match of each leaked item."""
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths) - lengths
    joined = np.concatenate(texts)
    hits = index.hits(joined)
    if not len(hits):
        return
    sizes = np.array([len(w) for w in index.words])
    margin = sizes[hits[:, 0]] // 4 + 3
    # A match belongs to the text that holds its seed, even if the item would begin or end outside.
    owner = np.searchsorted(starts, hits[:, 2], "right") - 1
    # Seeds at nearly the same place of a text share a window, which reaches a margin further on both sides.
    place = np.unique(np.stack([hits[:, 0], owner, (hits[:, 1] - starts[owner]) // margin], axis=1), axis=0)
    for item in np.unique(place[:, 0]):
        width = sizes[item] // 4 + 3
        _, owners, first = place[place[:, 0] == item].T
        first = first * width - width
        reach = np.arange(sizes[item] + 3 * width)
        best: dict[int, tuple[float, int]] = {}
        for begin in range(0, len(first), MAX_WINDOWS):
            at, text = first[begin : begin + MAX_WINDOWS], owners[begin : begin + MAX_WINDOWS]
            within = at[:, None] + reach
            inside = (within >= 0) & (within < lengths[text][:, None])
            windows = np.where(inside, joined[np.where(inside, within + starts[text][:, None], 0)], UNKNOWN)
            for score, number, where in zip(align(index.words[item], index.weights[item], windows), text, at):
                if score >= LEAST_SCORE and score > best.get(number, (0.0, 0))[0]:
                    best[number] = score, max(int(where), 0)
        yield from ((number, item, score, where) for number, (score, where) in best.items())


def corpus_counts(docs: DataFrame, vocabulary: set[bytes]) -> tuple[dict[bytes, int], int]:
    """How often the corpus holds each word of the items, and its number of words."""
    shared = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(sorted(vocabulary), 1)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        totals = np.zeros(len(numbers) + 1, np.int64)
        for batch in batches:
            for _, texts in text_groups(batch):
                for text in texts:
                    words = folded_words(text)
                    totals += np.bincount(np.fromiter((numbers.get(w, 0) for w in words), np.int64, len(words)), minlength=len(totals))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["word", "n"])

    parts = docs.select("text").mapInArrow(count, "word bigint, n bigint")
    rows = {r["word"]: r["n"] for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: rows.get(i, 0) for w, i in shared.value.items()}, sum(rows.values())


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """doc_id, item_id, score and position of every benchmark item found in a document.

    ``score`` is the share of the item that matches, net of edits and with words
    weighed by their rarity, and
    ``position`` the word near which the match starts. Null and empty texts on
    either side match nothing, nor do items that are common words by chance.
    Repeated documents are reported each, repeated items once for each row.
    """
    n_blocks = (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    blocks = items.where(F.col("text").isNotNull()).select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).alias("block"))
    found = [leaks_of_block(docs, blocks.where(F.col("block") == i)) for i in range(n_blocks)]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    return leaks.where(F.col("score") >= least_score)


def leaks_of_block(docs: DataFrame, block: DataFrame) -> DataFrame:
    rows = [(r["item_id"], folded_words(r["text"].encode())) for r in block.select("item_id", "text").orderBy("item_id", "text").collect()]
    counts, n_words = corpus_counts(docs, {w for _, words in rows for w in words})
    shared = docs.sparkSession.sparkContext.broadcast(SeedIndex(rows, counts, n_words))
    schema = "array<struct<item_id:bigint,score:double,position:int>>"

    def build() -> Callable[[list[bytes]], dict]:
        index = shared.value
        gap = np.full(1, UNKNOWN, np.int64)  # keeps runs from crossing into the next text

        def run(texts: list[bytes]) -> dict:
            found: list[list[dict]] = [[] for _ in texts]
            numbers = []
            for text in texts:
                words = folded_words(text)
                numbers += [np.fromiter((index.numbers.get(w, UNKNOWN) for w in words), np.int64, len(words)), gap]
            for text, item, score, where in leaks_in(numbers, index):
                found[text // 2].append({"item_id": index.items[item][0], "score": score, "position": where})
            return {"leaks": found}

        return run

    return map_texts(docs, ["doc_id"], {"leaks": schema}, build).select("doc_id", F.inline("leaks"))
