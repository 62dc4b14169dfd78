"""Personal data in texts, found without labelled examples.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers. They miss items that touch other digits and know no secrets. So wider
patterns propose further spans, and three labelers vote on each: its format, a
word list that is looked up in the words before it, and the characters around
it. Each may abstain. How far each labeler can be trusted is estimated from how
often they agree over the whole corpus (expectation-maximisation), which gives
every proposed span a probability. A logistic classifier learns these from the
votes and the span's shape, and decides which spans are added.

Labelers and shapes have few values, so the corpus is summed up by the number
of spans for each combination; only these sums reach the driver.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelens.llm.texts import map_texts, text_groups

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Wider patterns, which also find items that other digits follow.
PROPOSED = {
    "card": re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])"),
    "phone": re.compile(r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9+]))(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-][0-9]{3,4}(?![0-9])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+={0,2}"),
}
#: Words that announce an item of a kind, in English, German, French and Spanish.
CUES = {
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta iban konto compte cuenta".split(),
    "phone": "phone tel telephone mobile cell call fax whatsapp telefon handy anruf téléphone portable teléfono móvil llamar".split(),
    "secret": "token key apikey secret password passwd pwd bearer auth credential passwort schlüssel clé contraseña clave".split(),
}
#: Words that announce other numbers and codes.
OTHER_CUES = "version isbn issn doi page figure total order invoice commit sha md5 checksum hash uuid build seite page página".split()

ABSTAINS, NO, YES = range(3)
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; looking left from each @ keeps long runs of letters cheap."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> list[Span]:
    """Leftmost spans of the strict patterns, by kind and start."""
    found: list[Span] = [("email", *span) for span in emails(text)]
    if not DIGIT.search(text):
        return found
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(digits := digits_of(m.group())) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m.group())) <= 15]
    return found


def format_vote(kind: str, told: str) -> int:
    digits = digits_of(told)
    if kind == "card":
        return YES if passes_luhn(digits) and len(set(digits)) > 2 else NO
    if kind == "phone":
        return YES if told[0] == "+" and 9 <= len(digits) <= 15 else ABSTAINS if len(digits) == 10 else NO
    letters = len(told) - len(digits)
    return YES if min(len(digits), letters) > 3 and len(set(told)) > 9 else NO


def cue_vote(kind: str, before: str) -> int:
    words = set(re.findall(r"[^\W\d_]+\d?", before.lower())[-3:])
    return YES if words.intersection(CUES[kind]) else NO if words.intersection(OTHER_CUES) else ABSTAINS


def side(char: str) -> int:
    """0 for a border or white space, 1 for quotes and brackets, 2 for other signs, 3 for letters and digits."""
    return 0 if not char.strip() else 1 if char in "\"'`()[]{}<>|" else 3 if char.isalnum() else 2


def proposals(text: str, taken: list[Span]) -> Iterator[tuple[Span, tuple]]:
    """Spans of the wider patterns outside ``taken``, each with its votes and shape."""
    if not DIGIT.search(text):
        return
    covered = sorted((start, end) for _, start, end in taken)
    ends = list(accumulate((end for _, end in covered), max, initial=0))
    for kind, pattern in PROPOSED.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if ends[bisect_left(covered, (end, 0))] > start:
                continue
            told = m.group()
            if kind == "secret" and (told.isalpha() or not digits_of(told)):
                continue
            left, right = side(text[max(0, start - 1) : start]), side(text[end : end + 1])
            around = YES if max(left, right) < 2 else NO if max(left, right) == 3 else ABSTAINS
            votes = format_vote(kind, told), cue_vote(kind, text[max(0, start - 40) : start]), around
            yield (kind, start, end), (kind, *votes, min(len(told) // 8, 7), min(len(set(told)) // 4, 5), left, right)


def proposal_counts(docs: DataFrame) -> dict[tuple, int]:
    """Number of proposed spans in the corpus for each combination of kind, votes and shape.

    Spans that the strict patterns find too are counted, since they tell most about the labelers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for _, texts in text_groups(batch):
                for raw in texts:
                    text = raw.decode()
                    others = [span for span in strict_spans(text) if span[0] not in PROPOSED]
                    found.update(" ".join(map(str, key)) for _, key in proposals(text, others))
        yield pa.RecordBatch.from_pydict({"key": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    rows = docs.select("text").mapInArrow(run, "key string, n long").groupBy("key").agg(F.sum("n")).orderBy("key").collect()
    return {(key.split()[0], *map(int, key.split()[1:])): n for key, n in rows}


def estimate_truth(counts: dict[tuple, int], rounds: int = 50) -> np.ndarray:
    """Probability that the spans of each combination are personal, from the labelers' agreement.

    For each labeler and truth there is a share of yes among its votes; a labeler
    that abstains says nothing. A few imagined spans on which the labelers are
    right keep "personal" from changing places with its opposite."""
    kinds = np.array([KINDS.index(key[0]) for key in counts])
    votes = np.array([key[1:4] for key in counts])
    weights = np.array(list(counts.values()), float)
    truth = 1 / (1 + np.exp((votes == NO).sum(axis=1) - (votes == YES).sum(axis=1)))
    for _ in range(rounds):
        log_odds = np.zeros(len(weights))
        for labeler in range(votes.shape[1]):
            share = []
            for given, right in ((truth, YES), (1 - truth, NO)):
                total = np.bincount(votes[:, labeler], weights * given, 3) + 1
                total[right] += 4
                total[ABSTAINS] = total[NO] + total[YES]
                share.append(total / total[ABSTAINS])
            log_odds += np.log(share[0] / share[1])[votes[:, labeler]]
        personal = np.bincount(kinds, weights * truth, len(KINDS)) + 1
        prior = personal / (np.bincount(kinds, weights, len(KINDS)) + 2)
        truth = 1 / (1 + np.exp(-log_odds - np.log(prior / (1 - prior))[kinds]))
    return truth


def features(key: tuple) -> list[str]:
    """Names of what the classifier sees of a span: votes and shape, by kind."""
    return ["any", *(f"{key[0]} {place} {value}" for place, value in enumerate(key[1:]))]


def fit_classifier(counts: dict[tuple, int], truth: np.ndarray, rounds: int = 30) -> dict[str, float]:
    """Weights of a logistic regression (Newton's method) on the estimated truth."""
    names = sorted({name for key in counts for name in features(key)})
    places = {name: i for i, name in enumerate(names)}
    seen = np.zeros((len(counts), len(names)))
    for row, key in enumerate(counts):
        seen[row, [places[name] for name in features(key)]] = 1
    amounts, weights = np.array(list(counts.values()), float), np.zeros(len(names))
    amounts /= max(1.0, amounts.sum() / 10_000)  # so that the penalty weighs the same at every size
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(seen @ weights, -30, 30)))
        slope = seen.T @ (amounts * (truth - guess)) - weights
        bend = (seen * (amounts * guess * (1 - guess))[:, None]).T @ seen + np.eye(len(names))
        weights += np.linalg.solve(bend, slope)
    return dict(zip(names, weights.tolist()))


def train(docs: DataFrame) -> dict[str, float]:
    """The span classifier, learnt from all texts; empty where nothing is proposed."""
    counts = proposal_counts(docs)
    return fit_classifier(counts, estimate_truth(counts)) if counts else {}


def all_spans(text: str, weights: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """Strict spans, and all spans: the strict ones and those that the classifier adds."""
    strict = strict_spans(text)
    found, done = list(strict), 0
    likely = (span for span, key in proposals(text, strict) if sum(weights.get(name, 0.0) for name in features(key)) > 0)
    for span in sorted(likely, key=lambda span: span[1:]):
        if span[1] >= done:
            found.append(span)
            done = span[2]
    return strict, sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``strict`` and ``spans`` of each whole text, with the columns in ``keep``.

    Both are arrays of kind, start and end (exclusive) in characters, by kind
    and start; ``strict`` holds those of the strict patterns, which are all in
    ``spans`` too. A null or empty text has none. Repeated rows are scored alike
    and count each time in training. Very long texts are read whole.
    """
    weights = train(docs)

    def build() -> Callable[[list[bytes]], dict]:
        def run(texts: list[bytes]) -> dict:
            found = [all_spans(raw.decode(), weights) for raw in texts]
            named = [[[dict(zip(("kind", "start", "end"), span)) for span in spans] for spans in both] for both in found]
            return {"strict": [both[0] for both in named], "spans": [both[1] for both in named]}

        return run

    kind = "array<struct<kind:string,start:int,end:int>>"
    return map_texts(docs, keep, {"strict": kind, "spans": kind}, build)


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame, *keep: str) -> DataFrame:
    """Number of strict spans of each kind, their digest and the list of all spans."""
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.sha2(listed("strict").cast("binary"), 256).alias("base_sha256")
    return found.select(*keep, *(count(kind) for kind in KINDS[:4]), base, listed("spans").alias("spans"))
