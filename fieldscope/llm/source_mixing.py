"""A training mixture in which small sources count for more than their size.

Each source's share of all tokens is raised to an exponent between 0 and 1, and
the results are scaled to sum to one: 1 keeps the shares, 0 makes all sources
equal. The exponent is found by bisection so that the mixture meets a limit on
repetition or a target entropy. The largest source is then read once and every
other one as often as its weight asks for.

A source's documents are dealt into blocks. Every reading of a source goes
through its blocks in an order of its own and stops where the source's budget of
tokens is spent, so weights are met to within one block, 1/1024 of a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldscope.llm.joins import join_usually_small
from fieldscope.sources.sinks import materialize

BLOCKS = 1024
_BISECTIONS = 50


def word_count(text: Column) -> Column:
    """Words of a text as its number of tokens, at least one."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("bigint")


def _enough(shares: str, exponent: str, max_repeats: float | None, entropy: float | None) -> str:
    """SQL condition: this exponent is high enough for the repetition limit, or still too low for the entropy."""
    if max_repeats is not None:
        return f"pow(array_min({shares}) / array_max({shares}), {exponent} - 1) <= {float(max_repeats)!r}D"
    scale = f"aggregate({shares}, 0D, (z, p) -> z + pow(p, {exponent}))"
    logs = f"aggregate({shares}, 0D, (z, p) -> z + pow(p, {exponent}) * ln(p))"
    return f"ln({scale}) - {exponent} * {logs} / {scale} <= {float(entropy)!r}D"


def source_weights(totals: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> DataFrame:
    """Weight and number of readings of each source.

    ``totals`` has ``source_key`` and ``tokens`` (above 0). Give either
    ``max_repeats``, the most often that a document may appear, or ``entropy``
    in nats. A target beyond what exponents from 0 to 1 reach gives the nearest
    of them. Returns ``source_key``, ``tokens``, ``weight`` and ``readings``.
    """
    if (max_repeats is None) == (entropy is None) or (max_repeats or 1) < 1 or not math.isfinite(max_repeats or entropy or 0):
        raise ValueError("give either max_repeats of at least 1 or an entropy")
    shares = totals.agg(F.expr("transform(collect_list(tokens), t -> t / aggregate(collect_list(tokens), 0D, (z, x) -> z + x))").alias("shares"))
    middle = "((s.low + s.high) / 2)"
    halve = (
        f"aggregate(sequence(1, {_BISECTIONS}), named_struct('low', 0D, 'high', 1D), (s, i) -> "
        f"if({_enough('shares', middle, max_repeats, entropy)}, "
        f"named_struct('low', s.low, 'high', {middle}), named_struct('low', {middle}, 'high', s.high)), s -> s.high)"
    )
    fitted = shares.select(F.expr(halve).alias("exponent"), "shares").select(
        F.struct(
            "exponent",
            F.expr("array_max(shares)").alias("top"),
            F.expr("aggregate(shares, 0D, (z, p) -> z + pow(p, exponent))").alias("scale"),
        )
    )
    mixture = totals.withColumn("share", F.col("tokens") / totals.agg(F.sum("tokens")).scalar()).withColumn(
        "fitted", fitted.scalar()
    )
    return mixture.select(
        "source_key",
        "tokens",
        (F.pow("share", "fitted.exponent") / F.col("fitted.scale")).alias("weight"),
        F.pow(F.col("share") / F.col("fitted.top"), F.col("fitted.exponent") - 1).alias("readings"),
    )


def mix_sources(
    docs: DataFrame, tokens: Column | None = None, max_repeats: float | None = None, entropy: float | None = None, seed: int = 0
) -> DataFrame:
    """Repeat the documents of small sources until the mixture has its target weights.

    Needs ``doc_id``, ``source`` and, unless ``tokens`` says otherwise, ``text``.
    Returns all columns of ``docs`` in the struct ``doc``, with ``n_tokens``,
    ``reading`` (0 for the first) and ``position``: sorted by it, sources are
    interleaved at their weights. Every document appears at least once.

    A NULL source is a source of its own. Rows that repeat an id are documents
    of their own in the same block. An empty table gives an empty mixture.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    block = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(BLOCKS)).cast("int")
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        (word_count(F.col("text")) if tokens is None else tokens).alias("n_tokens"),
        key.alias("source_key"),
        block.alias("block"),
    )
    blocks = materialize(sized.groupBy("source_key", "block").agg(F.sum("n_tokens").alias("block_tokens")))
    weights = source_weights(
        blocks.groupBy("source_key").agg(F.sum("block_tokens").alias("tokens")), max_repeats, entropy
    )
    readings = (
        blocks.join(weights, "source_key")
        .withColumn("reading", F.explode(F.sequence(F.lit(0), F.ceil(F.round("readings", 9)).cast("int") - 1)))
        .withColumn("order", F.xxhash64(F.lit(seed), "source_key", "block", "reading"))
    )
    before = Window.partitionBy("source_key", "reading").orderBy("order", "block").rowsBetween(Window.unboundedPreceding, -1)
    spent = (F.col("reading") + F.coalesce(F.sum("block_tokens").over(before), F.lit(0)) / F.col("tokens")) / F.col("readings")
    plan = (
        readings.withColumn("position", spent)
        .where("reading = 0 OR position + block_tokens / tokens / readings <= 1 + 1e-9")
        .select("source_key", "block", "reading", "position")
    )
    return join_usually_small(sized, plan, ["source_key", "block"]).select("doc", "n_tokens", "reading", "position")
