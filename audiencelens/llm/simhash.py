"""Near-duplicate documents by SimHash fingerprints and the Golay code.

A fingerprint holds 64 bits, each the majority over the hashes of a text's
shingles. Fingerprints that differ in at most four bits are found without
comparing all pairs: they are cut into three segments, and each segment is
decoded with the perfect binary Golay code to its nearest codeword and to all
codewords at distance four or less. Two segments within one bit of each other
share the first one's nearest codeword and a nearby one of the second; two
within two bits share a nearby one. Four errors in three segments leave either
two segments with at most one error each, or one without any and two with two
each, and each case has its own keys. Rows that share a key are compared, and
the links that hold are joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.texts import map_texts, written

SHINGLE_WORDS = 4
HASH_SEED = 42
#: The keys below find every pair up to this distance.
MAX_BITS = 4
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
GENERATOR = 0b101011100011
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Links held before they are reduced to a forest.
MAX_LINKS = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.uint64:
    """Fingerprint of a text in UTF-8; A-Z count as lower case."""
    words = text.lower().split()
    if not words:
        return np.uint64(0)
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    ones, n = np.zeros(64, np.int64), 0
    for block in batched(map(b" ".join, runs), BLOCK):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, block, repeat(HASH_SEED)), "<u8", len(block))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(block)
    return np.packbits(2 * ones > n, bitorder="little").view("<u8")[0]


def remainder(value: int) -> int:
    """Remainder of a 23-bit word, as a polynomial, by the generator."""
    for bit in range(22, 10, -1):
        if value >> bit & 1:
            value ^= GENERATOR << (bit - 11)
    return value


class GolayDecoder:
    """Decodes 23-bit words to indices of codewords, of which there are 4096."""

    def __init__(self) -> None:
        self.high = np.array([remainder(i << 11) for i in range(1 << 12)], np.int64)
        bits = [(1 << i, remainder(1 << i)) for i in range(23)]
        by_weight = [[(0, 0, 0)]]  # error pattern, its remainder, next free bit
        for _ in range(4):
            by_weight.append([(p | b, r ^ s, i + 1) for p, r, start in by_weight[-1] for i, (b, s) in enumerate(bits) if i >= start])
        patterns: list[list[int]] = [[] for _ in range(1 << 11)]
        for found in by_weight:
            for pattern, rest, _ in found:
                patterns[rest].append(pattern)
        # One pattern of up to three errors, then none or five of four errors.
        self.near = np.array([x + x[:1] * (6 - len(x)) for x in patterns], np.int64)

    def indices(self, words: np.ndarray) -> np.ndarray:
        """The nearest codeword of each word, then those at distance four or
        less; the nearest is repeated where there are no others."""
        patterns = self.near[self.high[words >> 11] ^ (words & 0x7FF)]
        return (words[:, None] ^ patterns) >> 11


def candidate_keys(fingerprints: np.ndarray, decoder: GolayDecoder) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys; rows within ``MAX_BITS`` of each other share a key."""
    segments = [(fingerprints >> np.uint64(start) & np.uint64((1 << size) - 1)).astype(np.int64) for start, size in SEGMENTS]
    near = [decoder.indices(segment) for segment in segments]
    keys = []
    for kind, (a, b) in enumerate(((0, 1), (1, 2), (2, 0))):
        keys += [(kind << 40) | near[a][:, :1] << 12 | near[b], (kind << 40) | near[a] << 12 | near[b][:, :1]]
        keys.append((kind + 3 << 40) | segments[a][:, None] << 12 | near[b])
    table = np.sort(np.concatenate(keys, axis=1), axis=1)
    fresh = np.ones(table.shape, bool)
    fresh[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(fresh)[0], table[fresh]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node and the smallest node it reaches, but for those themselves."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (further := root[root]).tolist() != root.tolist():
            root = further
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def links_within(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Forest of the links among rows that share a key; rows are sorted by key."""
    found: list[np.ndarray] = [np.zeros((2, 0), np.int64)]
    size, rows, step = 0, np.arange(len(keys)), 1
    while len(rows := rows[rows + step < len(keys)]):
        rows = rows[keys[rows] == keys[rows + step]]
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        found.append(np.stack([nodes[close], nodes[close + step]]))
        size, step = size + len(close), step + 1
        if size > MAX_LINKS:
            found = [np.stack(forest(*np.concatenate(found, axis=1)))]
            size = 0
    return forest(*np.concatenate(found, axis=1))


def similar_nodes(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all similar rows of ``groups`` (node, bits)."""

    def make_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = GolayDecoder()
        for batch in batches:
            nodes, bits = (batch.column(i).to_numpy() for i in range(2))
            for start in range(0, len(nodes), BLOCK):
                rows, keys = candidate_keys(bits[start : start + BLOCK].view(np.uint64), decoder)
                arrays = [keys, bits[start:][rows], nodes[start:][rows]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["key", "bits", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in filter(len, batches):
            held = [np.concatenate([x, batch.column(i).to_numpy()]) for i, x in enumerate(held)]
            end = int(np.searchsorted(held[0], held[0][-1]))  # the last key may go on in the next batch
            yield linked([x[:end] for x in held])
            held = [x[end:] for x in held]
        yield linked(held)

    def linked(rows: list[np.ndarray]) -> pa.RecordBatch:
        keys, bits, nodes = rows
        return pa.RecordBatch.from_arrays([pa.array(x) for x in links_within(keys, bits.view(np.uint64), nodes, max_bits)], names=["a", "b"])

    keys = groups.select("node", "bits").mapInArrow(make_keys, "key bigint, bits bigint, node bigint")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected with, for linked nodes.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour. The table of
    each round is written, so the lineage stays short.
    """

    def linked_to_least(pairs: DataFrame) -> DataFrame:
        """Links (u, v): every v, and u itself, to the least of u's group."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
        return pairs.join(least, "u")

    edges, seen = written(links, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = linked_to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = linked_to_least(large)
        moved = small.select(F.col("v").alias("a"), F.col("least").alias("b")).unionByName(small.select(F.col("u").alias("a"), F.col("least").alias("b")))
        edges = written(moved.where("a != b").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, bits (the fingerprint as a signed integer) and component_id of every document.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` (up to 4) differing bits, the document's own
    included. Null and empty texts have fingerprint 0 and are linked like any
    other. Equal fingerprints are grouped before the search, so copies cost
    one row; repeated rows get the same result each. A document without an id
    belongs to its copies' group, or to none.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits has to be 0 to {MAX_BITS}")

    def build() -> Callable[[list[bytes]], dict]:
        return lambda texts: {"bits": np.array([fingerprint(t, shingle_words) for t in texts], "<u8").view("<i8")}

    prints = written(map_texts(docs, ["doc_id"], {"bits": "bigint"}, build), "fingerprints")
    groups = written(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-groups")
    roots = components(similar_nodes(groups.where("node IS NOT NULL"), max_bits))
    named = groups.join(roots, "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")
