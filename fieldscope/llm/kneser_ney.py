"""Interpolated modified Kneser-Ney model of characters, counted, smoothed and applied in Spark.

The tables of counts are spread over the cluster by their n-grams. Each order's
probabilities come from a join with those of the next lower order. To score texts,
their n-grams are joined with these tables, so nothing is left out however large the
corpus. Most characters of a text belong to a few frequent n-grams. Their
probabilities are at hand in every task, which keeps them out of the joins and
changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.sources.sinks import materialize

ORDER = 5
#: Most n-grams, the most frequent ones, that every task holds; all others are joined.
COMMON_GRAMS = 1_000_000
#: Begins every text, so that its first characters have a context.
_BEGIN = "\x02"
#: Stand for a word that repeats the word before it, one character for each place in a run of repeats.
_REPEATS = [chr(0xE000 + i) for i in range(20)]
_UNSEEN_CHARACTERS = 2.0**16
_BLOCK = 1_000_000
_WEIGHT = np.uint64(0x9E3779B97F4A7C15)


def _mark_repeats(text: str) -> str:
    """The text with every repeat of the word before it as one rare character."""
    words, last, run = text.split(" "), None, 0
    for i, word in enumerate(words):
        run = run + 1 if word == last and word else 0
        last = word
        if run:
            words[i] = _REPEATS[min(run, len(_REPEATS)) - 1]
    return " ".join(words)


def _blocks(text: str | None) -> Iterator[np.ndarray]:
    """Code points of a text in overlapping blocks, each with the context of its first character."""
    whole = np.frombuffer((_BEGIN * (ORDER - 1) + _mark_repeats(text or "")).encode("utf-32-le", "replace"), "<u4")
    for at in range(0, len(whole) - ORDER + 1, _BLOCK):
        yield whole[at : at + _BLOCK + ORDER - 1]


def _gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` characters."""
    runs = max(0, len(codes) - length + 1)
    hashes = np.full(runs, length, np.uint64)
    for i in range(length):
        hashes = (hashes ^ codes[i : i + runs].astype(np.uint64)) * _WEIGHT
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the longest n-grams within blocks of text."""

    def counted(blocks: list[np.ndarray]) -> pd.DataFrame:
        hashes = np.concatenate([_gram_hashes(codes, ORDER) for codes in blocks])
        starts = np.concatenate([[0], np.cumsum([len(codes) - ORDER + 1 for codes in blocks])])
        _, places, counts = np.unique(hashes, return_index=True, return_counts=True)
        owners = np.searchsorted(starts, places, "right") - 1
        joined = np.concatenate(blocks)
        places = places + owners * (ORDER - 1)
        grams = joined[places[:, None] + np.arange(ORDER)].astype("<u4")
        return pd.DataFrame({"gram": [g.tobytes().decode("utf-32-le") for g in grams], "n": counts})

    waiting, size = [], 0
    for batch in batches:
        for text in batch["text"]:
            for codes in _blocks(text):
                waiting.append(codes)
                size += len(codes)
                if size >= _BLOCK:
                    yield counted(waiting)
                    waiting, size = [], 0
    if waiting:
        yield counted(waiting)


def _smooth(grams: DataFrame, lower: DataFrame | None, length: int) -> DataFrame:
    """Probability of each n-gram's last character, and its context's weight for lower orders."""
    n1, n2, n3, n4 = (float(x or 0) for x in grams.agg(*[F.sum((F.col("n") == i).cast("int")) for i in (1, 2, 3, 4)]).first())
    step = n1 / (n1 + 2 * n2) if n1 else 0.5
    discounts = [
        min(max(i - (i + 1) * step * more / one if one else i * step, 0.1 * i), 0.9 * i)
        for i, one, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    ]
    discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
    context = Window.partitionBy("context")
    sized = grams.select(
        "gram", "n", F.substring("gram", 1, length - 1).alias("context"), F.substring("gram", 2, length).alias("ending")
    )
    weighed = sized.select(
        "gram",
        "n",
        "context",
        "ending",
        ((F.col("n") - discount) / F.sum("n").over(context)).alias("own"),
        (F.sum(discount).over(context) / F.sum("n").over(context)).alias("rest"),
    )
    if lower is None:
        return weighed.select("gram", "n", "context", "rest", (F.col("own") + F.col("rest") / _UNSEEN_CHARACTERS).alias("p"))
    below = lower.select(F.col("gram").alias("ending"), F.col("p").alias("below"))
    return weighed.join(below, "ending").select("gram", "n", "context", "rest", (F.col("own") + F.col("rest") * F.col("below")).alias("p"))


def train(texts: DataFrame) -> list[DataFrame]:
    """Fit the model to the column ``text``.

    Returns a table for each length of n-gram, from 1: ``gram``, ``n``, ``context``
    (all but its last character), ``rest`` (the context's weight for lower orders)
    and ``p``. Without texts they are empty, and all characters are equally likely.
    """
    counts = materialize(texts.select("text").mapInPandas(_count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n")))
    by_length = [counts]
    for length in range(ORDER - 1, 0, -1):
        by_length.insert(0, materialize(by_length[0].groupBy(F.substring("gram", 2, length).alias("gram")).agg(F.count(F.lit(1)).alias("n"))))
    model, lower = [], None
    for length, table in enumerate(by_length, start=1):
        lower = materialize(_smooth(table, lower, length))
        model.append(lower)
    return model


def _common(grams: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent n-grams, at most ``most``, and their log probabilities."""
    tally = grams.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    kept, lowest = 0, 10_001
    for row in tally:
        kept += row["count"]
        if kept > most:
            break
        lowest = row["n"]
    frame = grams.where(F.col("n") >= lowest).select("gram", F.log("p").alias("value")).toArrow().to_pandas()
    hashes = _gram_hashes(np.frombuffer("".join(frame["gram"]).encode("utf-32-le"), "<u4"), ORDER)[::ORDER]
    order = np.argsort(hashes)
    return hashes[order], frame["value"].to_numpy(np.float64)[order]


def _look_up(text: str | None, keys: np.ndarray, values: np.ndarray) -> tuple[float, int, list[str], list[int]]:
    """Loss over the common n-grams of a text, its number of characters, and the other n-grams with their counts."""
    loss, size, others, times = 0.0, 0, [], []
    for codes in _blocks(text):
        hashes = _gram_hashes(codes, ORDER)
        size += len(hashes)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        common = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
        if len(keys):
            loss -= float(values[at[common]].sum())
        other = np.flatnonzero(~common)
        _, first, counts = np.unique(hashes[other], return_index=True, return_counts=True)
        joined = codes[other[first][:, None] + np.arange(ORDER)].astype("<u4").tobytes().decode("utf-32-le")
        others += [joined[i : i + ORDER] for i in range(0, len(joined), ORDER)]
        times += counts.tolist()
    return loss, size, others, times


def _probabilities(grams: DataFrame, model: list[DataFrame]) -> DataFrame:
    """``gram`` and ``p`` for distinct n-grams of the highest order, seen by the model or not."""
    levels = []
    for length in range(ORDER, 0, -1):
        table = model[length - 1]
        parts = grams.select("gram", F.substring("gram", 1, length - 1).alias("context"), F.substring("gram", 2, length).alias("ending"))
        contexts = table.groupBy("context").agg(F.first("rest").alias("rest"))
        levels.append(materialize(parts.join(table.select("gram", "p"), "gram", "left").join(contexts, "context", "left")))
        grams = levels[-1].where("p IS NULL").select(F.col("ending").alias("gram")).distinct()
    known = grams.select("gram", F.lit(1 / _UNSEEN_CHARACTERS).alias("p"))
    for level in reversed(levels):
        backed_off = F.coalesce("rest", F.lit(1.0)) * F.col("below")
        known = level.join(known.toDF("ending", "below"), "ending", "left").select("gram", F.coalesce("p", backed_off).alias("p"))
    return known


def log_loss(docs: DataFrame, model: list[DataFrame], most_common: int = COMMON_GRAMS) -> DataFrame:
    """Replace ``text`` by its ``loss`` (negative log probability) and ``size`` (characters), one row per input row."""
    kept = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(_common(model[-1], most_common))

    def look_up(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_look_up(x, *shared.value) for x in texts], columns=["loss", "size", "grams", "times"])

    look_up.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    found = F.pandas_udf(look_up, "loss double, size bigint, grams array<string>, times array<int>")
    scored = materialize(docs.select(F.struct(*kept).alias("doc"), F.monotonically_increasing_id().alias("row"), found("text").alias("found")))
    # The results are stored, so executors need not keep the table for the rest of the session.
    shared.destroy()
    others = scored.select("row", F.inline(F.arrays_zip("found.grams", "found.times")).alias("gram", "times"))
    known = _probabilities(others.select("gram").distinct(), model)
    rest = others.join(known, "gram").groupBy("row").agg(F.sum(-F.col("times") * F.log("p")).alias("more"))
    return scored.join(rest, "row", "left").select("doc.*", (F.col("found.loss") + F.coalesce("more", F.lit(0.0))).alias("loss"), "found.size")
