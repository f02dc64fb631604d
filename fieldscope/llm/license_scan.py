"""Licence texts in documents, found by MinHash and verified by shingle containment.

For every length of licence text, overlapping windows of that length slide over the document,
a quarter of it at a time. A window is a candidate when one of 12 MinHash values
equals the licence's. The window nearest to a whole licence text shares at least
three quarters of its shingles, so it is missed with a probability below one in
ten million. The text around a candidate is then searched for the licence's shingles.

Licences share passages. Where several are found in one place, the one that explains the most
of the text is reported.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.batches import hold_few_texts
from fieldscope.llm.license_texts import NOTICES
from fieldscope.llm.shingles import shingle_hashes, words_of

SHINGLE_WORDS = 5
CONTAINED = 0.75
_HASHES = 12
_BLOCK = 100_000


def _all_hashes(shingles: np.ndarray) -> np.ndarray:
    """Every shingle under every hash function, one row for each function."""
    factors = np.random.default_rng(7).integers(0, 2**31, _HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return (shingles >> np.uint64(32)).astype(np.uint32) * factors[:, None]


def _run_minima(hashes: np.ndarray, longest: int) -> list[np.ndarray]:
    """The smallest hash of each run of 1, 2, 4, ... shingles, up to ``longest``."""
    runs, length = [hashes], 1
    while 2 * length <= longest:
        runs.append(np.minimum(runs[-1][:, :-length], runs[-1][:, length:]))
        length *= 2
    return runs


def _window_minima(runs: list[np.ndarray], length: int, step: int) -> np.ndarray:
    """The smallest hash of every ``step``-th window of ``length`` shingles, from two runs that cover it."""
    power = length.bit_length() - 1
    rest, windows = length - (1 << power), runs[0].shape[1] - length + 1
    return np.minimum(runs[power][:, :windows:step], runs[power][:, rest : rest + windows : step])


def prepare(notices: Mapping[str, str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The shingle hashes of each licence text, in order, and its MinHash values."""
    hashed = {name: shingle_hashes(words_of(text), SHINGLE_WORDS) for name, text in notices.items()}
    return {name: (own, _all_hashes(own).min(axis=1, keepdims=True)) for name, own in hashed.items() if len(own)}


def _first_copy(near: np.ndarray, length: int, step: int, least: float) -> np.ndarray:
    """Of the places of a licence's shingles, those of its first copy with at least ``least`` of them."""
    held = np.searchsorted(near, near + length) - np.arange(len(near))
    enough = np.flatnonzero(held >= least)
    if not len(enough):
        return near[:0]
    # A stray shingle may stand before the copy, so the fullest stretch close by is taken.
    first = enough[0]
    close = np.searchsorted(near, near[first] + length // 2 + 1)
    start = near[first + np.argmax(held[first:close])]
    return near[(near >= start) & (near < start + length + step)]


def find_notices(text: str | None, notices: Mapping[str, tuple[np.ndarray, np.ndarray]]) -> list[tuple[str, int, int, float]]:
    """Name, first word, number of words and containment of each licence in a text.

    ``notices`` comes from :func:`prepare`.
    """
    shingles = shingle_hashes(words_of(text), SHINGLE_WORDS)
    # A text much shorter than a licence cannot contain it.
    notices = {name: own for name, own in notices.items() if len(shingles) >= CONTAINED * len(np.unique(own[0]))}
    longest = max((len(own) for own, _ in notices.values()), default=0)
    ends, found = dict.fromkeys(notices, 0), []
    for at in range(0, len(shingles) if notices else 0, _BLOCK):
        hashes = _all_hashes(shingles[at : at + _BLOCK + longest])
        runs = _run_minima(hashes, min(longest, hashes.shape[1]))
        for name, (notice, signature) in notices.items():
            length, end = len(notice), ends[name]
            step = max(1, length // 4)
            minima = _window_minima(runs, min(length, hashes.shape[1]), step)
            for window in np.flatnonzero((minima == signature).any(axis=0)):
                start = max(end, at + int(window) * step - length)
                near = np.flatnonzero(np.isin(shingles[start : at + int(window) * step + 2 * length], notice)) + start
                near = _first_copy(near, length, step, CONTAINED * len(np.unique(notice)))
                matched = len(np.unique(shingles[near]))
                share = matched / len(np.unique(notice))
                if share >= CONTAINED:
                    ends[name] = end = int(near[-1]) + 1
                    found.append((matched, share, name, int(near[0]), end))
    taken, kept = np.zeros(len(shingles), bool), []
    for _, share, name, start, end in sorted(found, key=lambda hit: (-hit[0], -hit[1], hit[3])):
        if 2 * np.count_nonzero(taken[start:end]) <= end - start:
            taken[start:end] = True
            kept.append((name.partition("#")[0], start, end - start + SHINGLE_WORDS - 1, share))
    return sorted(kept, key=lambda hit: hit[1])


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Find licence texts and notices in whole texts.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row with ``licenses``, an array of ``name``, ``first_word`` (from 0),
    ``n_words`` and ``contained`` (share of the licence text's five-word shingles, at
    least 0.75) in the order of the text. Where several licences match one place, only the
    one with the most shingles in common is listed. NULL and empty texts have none.
    """
    hold_few_texts(docs.sparkSession)
    prepared = prepare(notices)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                [dict(zip(("name", "first_word", "n_words", "contained"), hit)) for hit in find_notices(text, prepared)]
                for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "licenses": found})

    hit = "struct<name: string, first_word: bigint, n_words: bigint, contained: double>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(scan, f"doc_id bigint, licenses array<{hit}>")
