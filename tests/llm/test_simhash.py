from __future__ import annotations

import random

import numpy as np
import xxhash

from audiencelens.llm import simhash
from tests.llm.brute import words_of

SCHEMA = "doc_id long, text string, bits string"


def plain_fingerprint(text: str | None) -> int:
    words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [words[i : i + 4] for i in range(len(words) - 3)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    """Smallest id that each id reaches over close fingerprints."""
    found: dict[int, int] = {}
    for start in sorted(prints):
        if start not in found:
            found[start], waiting = start, [start]
            while waiting:
                at = waiting.pop()
                for other in prints:
                    if other not in found and (prints[at] ^ prints[other]).bit_count() <= max_bits:
                        found[other] = start
                        waiting.append(other)
    return found


def test_documents(spark):
    pick = random.Random(4)
    base = [" ".join("".join(pick.choices("abcdeé", k=4)) for _ in range(200)) for _ in range(8)]
    texts = [None, "", " \n", "One", "one", "a b c", "A b\tC", "a b c d e", *base]
    for text in base * 12:
        words = text.split()
        words[pick.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i + 100, t, "x") for i, t in enumerate(texts)], SCHEMA)
    want = {i + 100: plain_fingerprint(t) for i, t in enumerate(texts)}
    for max_bits in (4, 1):
        rows = simhash.near_duplicates(docs, max_bits=max_bits).collect()
        assert {r["doc_id"]: r["bits"] % (1 << 64) for r in rows} == want
        assert {r["doc_id"]: r["component_id"] for r in rows} == reachable(want, max_bits)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_close_pair_shares_a_key():
    random_bits = np.random.default_rng(0)
    decoder = simhash.GolayDecoder()
    first = random_bits.integers(0, 1 << 64, 20_000, np.uint64, endpoint=False)
    second = first.copy()
    for i in range(len(second)):
        for bit in random_bits.choice(64, 4, replace=False):
            second[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [set(zip(*(x.tolist() for x in simhash.candidate_keys(side, decoder)))) for side in (first, second)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(first)))


def test_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (200, 201)], "a long, b long")
    roots = {r["node"]: r["root"] for r in simhash.components(links).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)} | {201: 200}
