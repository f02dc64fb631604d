"""Token counts of whole texts for a SentencePiece BPE model, with a shortcut for whole-token words.

No piece of such a vocabulary has the white-space mark after another character,
so merges never cross the start of a word. A text can therefore be counted word
by word. Most words are single tokens: which ones, is proved once per model by
encoding every vocabulary string alone. Only the other words are merged, each
distinct one once per batch of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.batches import hold_few_texts

_MARK = "▁"
_WORD = re.compile(" +[^ ]*")
_CACHED_WORDS = 200_000


def load_model(path: str) -> bytes:
    """Read a model file and check that its words can be counted one by one."""
    with open(path, "rb") as file:
        content = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    joined = [p for p in map(model.id_to_piece, range(model.get_piece_size())) if _MARK in p.lstrip(_MARK)]
    if joined or model.encode("a  b ", out_type=str)[0] != _MARK + "a" or len(model.encode("a ")) == len(model.encode("a")):
        raise ValueError(f"{path}: merges cross words or spaces are dropped, so words cannot be counted alone")
    return content


def whole_tokens(model: sentencepiece.SentencePieceProcessor) -> list[str]:
    """Words, with their leading space, that the model encodes alone as one token."""
    pieces = [p for p in map(model.id_to_piece, range(model.get_piece_size())) if p.startswith(_MARK)]
    words = [" " + p[1:].replace(_MARK, " ") for p in pieces]
    # A text that is empty gets no mark, so the lone mark is encoded after a letter.
    lone = len(model.encode("a ")) - len(model.encode("a"))
    return [w for w, ids in zip(words, model.encode([w[1:] for w in words])) if len(ids) == 1 or w == " " and lone == 1]


class _WordCosts(dict):
    """Tokens of each word; starts with the whole tokens and returns to them when full."""

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._whole = dict.fromkeys(whole_tokens(self._model), 1)
        super().__init__(self._whole)

    def learn(self, words: set[str]) -> None:
        if len(self) > _CACHED_WORDS:
            self.clear()
            self.update(self._whole)
        new = [w for w in words if w not in self]
        self.update(zip(new, map(len, self._model.encode([w[1:] for w in new], num_threads=1))))


def _count(words: list[str], costs: _WordCosts) -> int:
    costs.learn(set(words))
    return sum(map(costs.__getitem__, words))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens`` to the ``doc_id`` and ``text`` of every document.

    Counts equal those of the SentencePiece library for the whole text, without
    begin and end tokens. A NULL or empty text has none. Other columns are left
    out; repeated rows and NULL ids pass through. The model file is read on the
    driver and travels with the job.
    """
    hold_few_texts(docs.sparkSession)
    content = load_model(model_path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        costs = _WordCosts(content)
        for batch in batches:
            # The library puts one space before a text that is not empty, and reads the mark as a space.
            found = (_WORD.findall(" " + text.replace(_MARK, " ")) if text else [] for text in batch["text"])
            yield batch.assign(n_tokens=[_count(words, costs) for words in found])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(count, "doc_id bigint, text string, n_tokens bigint")
