"""Byte-pair encoding and decoding of whole texts through tables of distinct words.

The tokenizer drops white space before it merges, so each word between spaces
can be encoded alone. A hundred documents at a time are split into words, each
distinct word not seen lately is encoded once, and the ids are joined back by the words'
positions. A word of plain letters goes straight to the merges, as its only
normalisation is lower case. Decoding looks every id up in the table of pieces.
"""

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldscope.llm.batches import hold_few_texts

_SPACES = re.compile("[ \t\r\n]+")
_CACHED_WORDS = 100_000
#: Texts whose words are held at once.
_TEXTS = 100


def load_tokenizer(path: str) -> str:
    """Read a tokenizer file and check that words can be encoded alone and ids decoded one by one."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in (".,", " Words\t\n words., ")]
    word = [token.id for token in tokenizer.model.tokenize("words")]
    if word + word + ids[0] != ids[1] or tokenizer.decoder is not None:
        raise ValueError(f"{path}: the tokenizer keeps white space or joins its pieces in its own way")
    return content


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIds(dict):
    """Ids of each word as little-endian 32-bit integers; emptied when full."""

    def __init__(self, content: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize

    def _encode_letters(self, word: str) -> bytes:
        word = word.lower()
        if word not in self:
            self[word] = _pack([token.id for token in self._merge(word)])
        return self[word]

    def learn(self, words: set[str]) -> None:
        if len(self) > _CACHED_WORDS:
            self.clear()
        plain, other = [], set()
        for word in words:
            if word not in self:
                letters = word.rstrip(".,")
                if letters.isascii() and letters.isalpha():
                    plain.append((word, letters, word[len(letters) :]))
                    other.add(word[len(letters) :])
                else:
                    other.add(word)
        other = [word for word in other if word not in self]
        for word, found in zip(other, self._tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self[word] = _pack(found.ids)
        for word, letters, end in plain:
            self[word] = self._encode_letters(letters) + self[end]


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``: its token ids, packed as little-endian 32-bit integers.

    The ids equal those of the tokenizers library for the whole text without
    added special tokens; special strings inside a text are encoded as the
    library does. A NULL or empty text gives no ids. All other columns and all
    rows stay as they are; an existing column ``ids`` is replaced.
    """
    hold_few_texts(docs.sparkSession)
    content = load_tokenizer(tokenizer_path)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Spark runs a task on every core already; the library's own threads would only hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = _WordIds(content)
        for texts in batches:
            packed = []
            for at in range(0, len(texts), _TEXTS):
                split = [_SPACES.split(value or "") for value in texts.iloc[at : at + _TEXTS]]
                table.learn(set().union(*split))
                packed += [b"".join(map(table.__getitem__, words)) for words in split]
            yield pd.Series(packed, dtype=object)

    encoded = F.pandas_udf(encode, "binary")
    return docs.withColumn(ids, encoded(F.col(text))).drop(text)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the pieces of packed ids, joined by spaces as the library does.

    No ids give an empty text, and a NULL gives a NULL.
    """
    content = load_tokenizer(tokenizer_path)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer.from_str(content)
        pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        for packed in batches:
            yield pd.Series(
                [None if x is None else " ".join(map(pieces.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in packed],
                dtype=object,
            )

    return encoded.withColumn(text, F.pandas_udf(decode, "string")(F.col(ids)))
