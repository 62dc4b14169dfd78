"""Counts and ids must be those of the tokenizer libraries."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from audiencelens.llm import pieces, token_counts
from audiencelens.llm.texts import tokenizer_file

SCHEMA = "doc_id long, text string, ids int"
PARTS = [
    "<|endoftext|>", "<|startoftext|>", "</s>", "<s>", "<unk>", "<0x41>", "▁", "▁▁", "  ", " ", "\n", "\x00", "\r", "\x85",
    "'LL", "don't", " the", "Σσς", "é", "é", "ﬁ", "İ", "漢字", "🙂", "12", "​", "﻿", "　", "a", "B",
]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    made = ["".join(pick.choices(PARTS, k=pick.randint(1, 25))) for _ in range(3000)]
    return [None, "", " ", "▁", "same text", "same text", "word " * 30_000, "a \uA7CB \uA7DCb É", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], SCHEMA)


def test_token_counts(docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = [len(x.ids) for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = {r["doc_id"]: r for r in token_counts.count_tokens(docs, path).collect()}
    assert [found[i]["n_tokens"] for i in range(len(texts))] == want
    assert [found[i]["n_bytes"] for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_pieces(docs, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r["doc_id"]: r for r in pieces.encode_texts(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["decoded"] == library.decode(ids)


def test_no_documents(docs):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert pieces.encode_texts(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
