"""Toxic passages by maximum-scoring segments.

Each word weighs as much as its log-odds between toxic and clean documents,
estimated with a Dirichlet prior from the words of both. Words too rare to
judge take the weight of their longest known beginning, so inflected and
compound forms count too. One linear scan finds
all maximal segments of a text; the extreme-value distribution of segment
scores in clean text says how surprising each is, and the surprise of the
significant ones, added up and calibrated, is the document's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.texts import labelled_sample, map_texts, plain_words, text_groups

#: Labelled documents in the sample: a bound on what is fitted.
SAMPLE_SIZE = 20_000
#: Weight of the prior, as a share of the words in the sample.
PRIOR_SHARE = 0.1
#: A word counts as neutral unless its log-odds lies this many standard errors above zero.
LEAST_DEVIATION = 3.0
#: Shortest beginning of a word that is judged, in characters.
SHORTEST_STEM = 3
#: A task forgets the weights of words beyond this number, which bounds its memory.
MAX_WORDS = 500_000
#: What every word costs, so that segments of ordinary text score below zero.
COST = 0.5
#: A passage is significant if clean texts as long hold fewer than this many like it.
SIGNIFICANT = 0.1
PASSAGES = "array<struct<start:int,end:int,score:double>>"


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, score) of all maximal scoring segments, ends excluded.

    Only positive scores open a candidate, and each candidate knows the last
    earlier one that starts from a lower running total, so the scan takes
    linear time.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, end, total before, total after
    lower: list[int] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, end, left, right = at, at + 1, total[at], total[at + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = lower[j]
            if j < 0 or found[j][3] >= right:
                break
            start, left = found[j][0], found[j][2]
            del found[j:], lower[j:]
        found.append((start, end, left, right))
        lower.append(j)
    return [(start, end, float(right - left)) for start, end, left, right in found]


class WordScores(dict):
    """Scores of the words met so far, looked up by their longest known beginning."""

    def __init__(self, stems: dict[bytes, float]) -> None:
        self.stems = stems

    def __missing__(self, word: bytes) -> float:
        known = (self.stems[word[:n]] for n in range(len(word), SHORTEST_STEM - 1, -1) if word[:n] in self.stems)
        self[word] = score = next(known, 0.0) - COST
        return score

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), "f8", len(words))


class ToxicPassages:
    """Word weights and the distribution of segment scores in clean text."""

    def __init__(self, weights: dict[bytes, float], clean_rates: dict[bytes, float]) -> None:
        self.scores = WordScores(weights)
        rates = np.array([clean_rates[word] for word in weights])
        self.decay = self.solve_decay(np.array(list(weights.values())) - COST, rates / max(1.0, 2 * rates.sum()))
        self.density = 1.0
        self.slope, self.offset = 1.0, -2.0

    @staticmethod
    def solve_decay(scores: np.ndarray, rates: np.ndarray) -> float:
        """The exponent at which the mean of exp(exponent * score) is 1 in clean text."""
        low, high = 1e-3, 20.0
        for _ in range(60):
            middle = (low + high) / 2
            mean = (rates * np.exp(np.minimum(middle * scores, 500))).sum() + (1 - rates.sum()) * np.exp(-middle * COST)
            low, high = (middle, high) if mean < 1 else (low, middle)
        return low

    def passages(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal segments."""
        words = plain_words(text)
        return len(words), maximal_segments(self.scores.of(words))

    def surprise(self, n_words: int, score: float) -> float:
        """Minus the logarithm of how many such passages a clean text would hold."""
        return self.decay * score - np.log(max(self.density * n_words, 1e-9))

    def significant(self, text: bytes) -> tuple[float, list[dict]]:
        """Total surprise of the significant passages, and the passages."""
        n_words, segments = self.passages(text)
        told = [(self.surprise(n_words, x[2]), x) for x in segments]
        told = [(s, x) for s, x in told if s > -np.log(SIGNIFICANT)]
        return sum(s for s, _ in told), [{"start": a, "end": b, "score": s} for s, (a, b, _) in told]

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(surprise) + self.offset, -30, 30)))


def word_counts(sample: DataFrame) -> DataFrame:
    """word, and how many clean and toxic documents hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_groups(batch):
                counts = Counter(), Counter()
                for label, text in zip(part.column("label").to_pylist(), texts):
                    counts[label].update(set(plain_words(text)))
                words = list(counts[0].keys() | counts[1].keys())
                columns = [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "clean", "toxic"])

    parts = sample.select("label", "text").mapInArrow(count, "word binary, clean bigint, toxic bigint")
    return parts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def toxic_words(counts: DataFrame) -> tuple[dict[bytes, float], dict[bytes, float]]:
    """Log-odds of the words that mark toxic documents, and their rates in clean ones."""
    sums = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    n_clean, n_toxic = sums["clean"] or 0, sums["toxic"] or 0
    if not n_toxic or not n_clean:
        return {}, {}
    word = F.col("word").cast("string")
    lengths = F.sequence(F.least(F.lit(SHORTEST_STEM), F.char_length(word)), F.char_length(word))
    stems = F.transform(lengths, lambda n: F.substring(word, F.lit(1), n).cast("binary"))
    by_stem = counts.select(F.explode(stems).alias("word"), "clean", "toxic")
    by_stem = by_stem.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    prior = PRIOR_SHARE * (F.col("clean") + F.col("toxic"))
    all_prior = PRIOR_SHARE * (n_clean + n_toxic)
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(toxic / (n_toxic + all_prior)) - F.log(clean / (n_clean + all_prior))
    marked = by_stem.select("word", "clean", odds.alias("odds"), F.sqrt(1 / toxic + 1 / clean).alias("error"))
    rows = marked.where((F.col("odds") > COST) & (F.col("odds") > LEAST_DEVIATION * F.col("error"))).collect()
    return {bytes(r["word"]): r["odds"] for r in rows}, {bytes(r["word"]): (r["clean"] + 0.5) / n_clean for r in rows}


def calibrate(model: ToxicPassages, sample: DataFrame) -> None:
    """Fit the density of segments in clean text, then the step to a probability."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def build() -> Callable[[list[bytes]], dict]:
        def run(texts: list[bytes]) -> dict:
            found = [shared.value.passages(text) for text in texts]
            return {"n": [n for n, _ in found], "s": [[{"start": a, "end": b, "score": s} for a, b, s in x] for _, x in found]}

        return run

    rows = map_texts(sample, ["doc_id", "label"], {"n": "int", "s": PASSAGES}, build).orderBy("doc_id", "label").collect()
    clean = [r for r in rows if not r["label"]]
    expected = sum(np.exp(-model.decay * COST) for _ in clean) + sum(r["n"] for r in clean)
    model.density = (0.5 + sum(len(r["s"]) for r in clean)) / max(expected, 1.0)
    least = -np.log(SIGNIFICANT)
    told = [sum(t for x in r["s"] if (t := model.surprise(r["n"], x["score"])) > least) for r in rows]
    x = np.stack([np.log1p(told), np.ones(len(rows))], 1)
    y, beta = np.array([r["label"] for r in rows], "f8"), np.array([1.0, -2.0])
    for _ in range(50 if 0 < y.sum() < len(y) else 0):  # Newton's method with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - y) + 0.1 * beta
        beta = beta - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), gradient)
    model.slope, model.offset = max(float(beta[0]), 0.0), float(beta[1])


def fit(sample: DataFrame) -> ToxicPassages:
    """Learn word weights from four fifths of the sample and calibrate on the rest."""
    rest = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0
    model = ToxicPassages(*toxic_words(word_counts(sample.where(~rest))))
    calibrate(model, sample.where(rest))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """doc_id, toxicity (0 to 1) and the significant passages of every document.

    Learns from the rows of ``labels`` (doc_id, toxic) where ``usable`` holds.
    Passages give the positions of their first word and of the word behind
    them, and their surprise. Null and empty texts hold no passage; without
    toxic or clean examples no text does. Repeated rows are scored each.
    """
    model = fit(labelled_sample(docs, labels, "toxic", usable, sample_size))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build() -> Callable[[list[bytes]], dict]:
        def run(texts: list[bytes]) -> dict:
            surprise, passages = zip(*map(shared.value.significant, texts))
            return {"toxicity": shared.value.probability(np.array(surprise, "f8")), "passages": passages}

        return run

    return map_texts(docs, ["doc_id"], {"toxicity": "double", "passages": PASSAGES}, build)
