"""Text quality by vote of the nearest labelled documents.

Documents are described by the pairs of neighbouring characters they hold and
by how often words and lines repeat. A latent space is fitted to a bounded
sample of labelled documents; the sample's vectors are broadcast, and the
exact cosine similarity of every document to all of them is computed in
blocks. The nearest ones vote with their labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.texts import labelled_sample, map_texts

#: Labelled documents in the sample: a bound on what is fitted and broadcast.
SAMPLE_SIZE = 3000
DIMENSIONS = 48
NEIGHBOURS = 15
#: Higher powers give close neighbours more weight.
SIMILARITY_POWER = 8


def character_classes() -> np.ndarray:
    """A class below 64 for every byte: letters by themselves, capitals, digits
    and bytes of other scripts each as one class, punctuation by itself."""
    classes = np.zeros(256, np.uint16)
    single = "abcdefghijklmnopqrstuvwxyz\n !\"#$%&'()*+,-./:;<=>?@[\\]_`{|}"
    classes[[ord(c) for c in single]] = np.arange(4, 4 + len(single))
    classes[65:91], classes[48:58], classes[128:] = 1, 2, 3
    return classes


CLASSES = character_classes()
PAIRS = 64 * 64
N_FEATURES = PAIRS + 2
#: The percentages of repeated words and lines weigh as much as this many character pairs.
REPETITION_WEIGHT = 6


def features(texts: list[bytes]) -> np.ndarray:
    """Logarithms of counts and percentages: a row for each text, all zeros without any words."""
    found = np.zeros((len(texts), N_FEATURES), np.float32)
    for row, text in zip(found, texts):
        if len(text) > 1 and not text.isspace():
            seen = CLASSES[np.frombuffer(text, np.uint8)]
            row[:PAIRS] = np.bincount(seen[:-1] * 64 + seen[1:], minlength=PAIRS)
            words, lines = text.split(), text.split(b"\n")
            row[PAIRS] = 100 * sum(map(eq, words, words[1:])) / (len(words) + 20)  # so that short texts aren't judged by one pair
            row[PAIRS + 1] = 100 * (1 - len(set(lines)) / len(lines))
    np.log1p(found, out=found)
    found[:, PAIRS:] *= REPETITION_WEIGHT
    return found


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class NeighbourVote:
    """The latent space and the labelled vectors in it."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray) -> None:
        self.rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(0))).astype("f4") + 0.1
        weighted = unit(rows * self.rarity)
        # Largest singular directions by repeated multiplication.
        basis = np.random.default_rng(0).standard_normal((N_FEATURES, min(DIMENSIONS, len(rows)))).astype("f4")
        for _ in range(6):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        self.basis, self.labels = basis, labels.astype("f4")
        self.vectors = unit(weighted @ basis)
        empty = labels[~rows.any(axis=1)]
        self.empty_score = empty.sum() / (len(empty) + 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        rows = features(texts)
        vectors = unit(unit(rows * self.rarity) @ self.basis)
        similarity = vectors @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similarity, nearest, 1), 1e-3) ** SIMILARITY_POWER
        votes = ((weight * self.labels[nearest]).sum(1) / weight.sum(1)).clip(0, 1).astype("f8")
        return np.where(rows.any(axis=1), votes, self.empty_score)


def fit(sample: DataFrame) -> NeighbourVote | None:
    """Fit to labelled documents (text, label); None if there are none."""

    def build() -> Callable[[list[bytes]], dict]:
        return lambda texts: {"found": [row.astype("f2").tobytes() for row in features(texts)]}

    rows = map_texts(sample, ["doc_id", "label"], {"found": "binary"}, build).orderBy("doc_id", "label").collect()
    if not rows:
        return None
    return NeighbourVote(np.stack([np.frombuffer(r["found"], "f2") for r in rows]).astype("f4"), np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, keep: list[str], sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """The columns in ``keep`` and quality_score (0 to 1) of every document.

    Learns from the rows of ``labels`` (doc_id, quality) where ``usable``
    holds. Null, empty and blank texts resemble each other only: labelled ones
    vote, with one more vote for poor quality, so they score 0 where none is
    labelled. Without any labelled document every score is 0.5. Repeated rows
    are scored alike, and very long texts are read whole.
    """
    model = fit(labelled_sample(docs, labels, "quality", usable, sample_size))
    if model is None:
        return docs.select(*keep, F.lit(0.5).alias("quality_score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build() -> Callable[[list[bytes]], dict]:
        return lambda texts: {"quality_score": shared.value.score(texts)}

    return map_texts(docs, keep, {"quality_score": "double"}, build)
