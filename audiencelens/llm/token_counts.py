"""Token counts with a whole-token shortcut.

Most words of a text are one token. Which strings of the vocabulary encode
alone as exactly one token is found once, with the tokenizer itself; words
among them are counted directly, and only the others are merged.
"""

from __future__ import annotations

import json
import unicodedata
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, decoders, normalizers, pre_tokenizers

from audiencelens.llm.texts import map_texts

#: A task forgets the counts of merged words beyond this number.
MAX_WORDS = 500_000
#: The vocabulary writes each byte of a word as one printable character.
BYTE_CHARACTERS = decoders.ByteLevel()
#: The tokenizer's own composition and lower case.
NEWER_UNICODE = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
TO_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def split_pattern(spec: dict) -> str:
    """The pattern that cuts a text into words; checks that the rest of the
    tokenizer's rules are those that ``WordCounter`` follows."""
    rules = spec["normalizer"]["normalizers"], spec["pre_tokenizer"]["pretokenizers"]
    if [[x["type"] for x in part] for part in rules] != [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
        raise ValueError("this tokenizer normalizes or splits texts by other rules")
    return rules[1][0]["pattern"]["Regex"]


def whole_tokens(tokenizer: Tokenizer, pattern: str) -> set[str]:
    """Vocabulary strings that are one word and encode alone as one token."""
    word, suffix = regex.compile(pattern), tokenizer.model.end_of_word_suffix
    ends = [x.removesuffix(suffix) for x in tokenizer.get_vocab() if x.endswith(suffix) and x != suffix]
    alone = [x for x in ends if len(tokenizer.model.tokenize(x)) == 1]
    strings = (BYTE_CHARACTERS.decode([x]) for x in alone)
    return {x for x in strings if word.fullmatch(x) and normalized(x) == x}


def normalized(text: str) -> str:
    """Lower case in composed form. The tokenizer maps each character by
    itself, so a sigma never takes its form for the end of a word."""
    if text.isascii():
        return text.lower()
    if "Cn" in map(unicodedata.category, set(text)):  # letters newer than Python's tables
        return NEWER_UNICODE.normalize_str(text)
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordCounter:
    """Counts the tokens of texts."""

    def __init__(self, source: str, whole: set[str]) -> None:
        spec = json.loads(source)
        self.tokenizer = Tokenizer.from_str(source)
        self.find = regex.compile(split_pattern(spec)).findall
        special = [regex.escape(x["content"]) for x in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.whole = dict.fromkeys(whole, 1)
        self.counts = dict(self.whole)

    def merge(self, word: str) -> int:
        """Tokens of one word after all merges."""
        shown = word if word.isascii() and word.isprintable() else TO_BYTES.pre_tokenize_str(word)[0][0]
        return len(self.tokenizer.model.tokenize(shown))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string in a text is that token."""
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        words = [[w for part in found for w in self.find(normalized(part))] for found in parts]
        if len(self.counts) > len(self.whole) + MAX_WORDS:
            self.counts = dict(self.whole)
        rest = {w for found in words for w in found if w not in self.counts}
        self.counts.update((w, self.merge(w)) for w in rest)
        return [sum(map(self.counts.__getitem__, w)) + len(part) - 1 for w, part in zip(words, parts, strict=True)]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and n_tokens of every document, as the tokenizers library counts
    them without added begin or end tokens, and its n_bytes. A null text has
    none; other columns are not read; repeated rows each get their count."""
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    whole = whole_tokens(Tokenizer.from_str(source), split_pattern(json.loads(source)))
    shared = docs.sparkSession.sparkContext.broadcast((source, whole))  # no larger than the vocabulary

    def build():
        counter = WordCounter(*shared.value)
        return lambda texts: {"n_bytes": [len(t) for t in texts], "n_tokens": counter.count([t.decode() for t in texts])}

    return map_texts(docs, ["doc_id"], {"n_bytes": "bigint", "n_tokens": "bigint"}, build)
