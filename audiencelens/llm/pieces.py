"""SentencePiece encoding and decoding with a table of distinct chunks.

SentencePiece turns each space into the marker U+2581. Where no piece of the
vocabulary has a marker after another character, no merge can cross the start
of a marked word, so each distinct chunk (markers and the word behind them) is
segmented once and its ids are put back at every position where it stands.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from audiencelens.llm.texts import map_texts

MARKER = "▁"
#: A task forgets its chunks beyond this number, which bounds its memory.
MAX_CHUNKS = 500_000
#: What stands behind the first marker of each chunk.
CHUNK = re.compile(rb" ( *[^ ]*)")


def chunks_are_separate(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece holds a marker behind another character."""
    pieces = (model.id_to_piece(i) for i in range(model.vocab_size()))
    return not any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces)


class ChunkTable(dict):
    """Ids of each chunk met so far, packed as little-endian 32-bit integers."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self.model = model
        self.learn([])

    def learn(self, chunks: list[bytes]) -> None:
        # The library sets a marker before each text, which stands for the chunk's first one.
        encoded = self.model.encode([chunk.decode() for chunk in chunks], num_threads=1)
        self.update((chunk, np.array(ids, "<u4").tobytes()) for chunk, ids in zip(chunks, encoded, strict=True))
        self[b""] = np.array([self.model.piece_to_id(MARKER)], "<u4").tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self) > MAX_CHUNKS:
            self.clear()
        marked = [b" " + text.replace(MARKER.encode(), b" ") if text else b"" for text in texts]
        chunks = [CHUNK.findall(text) for text in marked]
        self.learn(list({chunk for found in chunks for chunk in found if chunk not in self}))
        return [b"".join(map(self.__getitem__, found)) for found in chunks]


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids and decoded text of every document.

    Returns doc_id, ids (binary: begin id, the text's ids and end id as
    little-endian unsigned 32-bit integers) and decoded (the text that the ids
    stand for). A null text counts as empty and gets begin and end only; other
    columns are not read. Repeated rows each get their own result.
    """
    proto = Path(model_path).read_bytes()  # travels with the tasks, which may run on other machines
    if not chunks_are_separate(sentencepiece.SentencePieceProcessor(model_proto=proto)):
        raise ValueError(f"pieces of {model_path} cross the start of a word")

    def build():
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        table = ChunkTable(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))

        def encode(texts: list[bytes]) -> dict:
            ids = [begin + found + end for found in table.encode(texts)]
            return {"ids": ids, "decoded": [model.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]}

        return encode

    return map_texts(docs, ["doc_id"], {"ids": "binary", "decoded": "string"}, build)
