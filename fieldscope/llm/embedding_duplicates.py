"""Near-duplicate vectors by sorted passes over random projections.

In each of 16 passes every vector gets a key of 64 bits, each the side of a random
hyperplane it lies on, and the vectors are sorted by it. Similar vectors agree in
most bits, so they tend to share a long prefix and stand close together. Each vector
is compared with the 256 after it, and the verified pairs of all passes are united
into groups. The hyperplanes pass through the mean direction of each label, so they
also tell vectors apart that all point a similar way.

Links are counted afterwards: every vector is compared with its whole group. A large
group is cut into blocks, and any two of its blocks are compared in a task of their
own, which returns one count for each vector, never the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.components import connected_components
from fieldscope.llm.joins import join_usually_small
from fieldscope.sources.sinks import materialize

SIMILARITY = 0.98
PASSES = 16
#: Vectors in a block of a group.
BLOCK = 2000
_BITS = 64
_WINDOW = 256
_COMPARED_AT_ONCE = 500


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and however deep it is used."""
    return F.transform(F.array(value), use)[0]


def _unit(vector: str) -> Column:
    """A vector of length one; dividing by the largest number first keeps squares finite."""

    def shorten(scaled: Column) -> Column:
        length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, y: total + y * y))
        return _once(length, lambda n: F.transform(scaled, lambda x: x / n))

    largest = F.array_max(F.transform(vector, F.abs))
    return _once(_once(largest, lambda n: F.transform(vector, lambda x: x / n)), shorten)


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector once for every pass, with its sort key."""
    for batch in batches:
        for size, same in batch.groupby(batch["unit"].map(len), sort=False):
            planes = np.random.default_rng(5).standard_normal((size, PASSES * _BITS))
            sides = (np.stack(same["unit"].to_numpy()) - np.stack(same["centre"].to_numpy())) @ planes > 0
            keys = np.packbits(sides, axis=1).view(">i8").astype(np.int64)
            for turn in range(PASSES):
                yield same[["id", "part", "unit"]].assign(turn=turn, key=keys[:, turn])


def _link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Similar pairs within the windows of one sorted partition, enough of them to connect all that are similar."""
    held = None
    for batch in batches:
        # ``root`` is a vector that earlier pairs connect with this one, so vectors with equal roots need no further pair.
        batch["root"] = batch["id"]
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        ids, root = rows["id"].to_numpy(), rows["root"].to_numpy().copy()
        group = (rows[["turn", "part"]].diff() != 0).any(axis=1).cumsum().to_numpy()
        unit = np.zeros((len(rows), rows["unit"].map(len).max()))
        for at, vector in enumerate(rows["unit"]):
            unit[at, : len(vector)] = vector
        found = [pd.DataFrame({"a": ids[:0], "b": ids[:0]})]
        for at in range(0, len(rows), _WINDOW):
            here, near = slice(at, at + _WINDOW), slice(at, at + 2 * _WINDOW)
            similar = np.triu((unit[here] @ unit[near].T >= SIMILARITY) & (group[here, None] == group[near]), 1)
            for first in np.flatnonzero(similar.any(axis=1)):
                others = at + np.flatnonzero(similar[first])
                others = others[root[others] != root[at + first]]
                if len(others):
                    found.append(pd.DataFrame({"a": ids[at + first], "b": ids[others]}))
                    root[others] = root[at + first]
        yield pd.concat(found)
        held = rows.assign(root=root).tail(_WINDOW)


def _count_links(rows: pd.DataFrame) -> pd.DataFrame:
    """How many vectors of the other block, or of the same one, each vector is linked with; copies count each."""
    unit, blocks = np.stack(rows["unit"].to_numpy()), rows["block"].to_numpy()
    component, copies = rows["component"].to_numpy(), rows["copies"].to_numpy()
    other = rows["low"].to_numpy() + rows["high"].to_numpy() - blocks
    counts = [
        ((unit[at : at + _COMPARED_AT_ONCE] @ unit.T >= SIMILARITY)
         & (component[at : at + _COMPARED_AT_ONCE, None] == component)
         & (other[at : at + _COMPARED_AT_ONCE, None] == blocks)) @ copies
        for at in range(0, len(rows), _COMPARED_AT_ONCE)
    ]
    return pd.DataFrame({"id": rows["id"], "linked": np.concatenate(counts)})


def _links_within(members: DataFrame, block: int) -> DataFrame:
    """``id`` and ``linked``, the number of vectors in the same component that are similar, itself included.

    Small components share a task; one above ``block`` vectors is cut into blocks.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    total = F.coalesce(members.agg(F.count(F.lit(1))).scalar(), F.lit(0))
    large = F.col("members") > block
    blocks = F.when(large, F.ceil(F.col("members") / block)).otherwise(1)
    bins = F.ceil(F.col("total") / block)
    dealt = members.join(sizes, "component").withColumn("total", total).select(
        "id", "unit", "copies", "component", large.alias("large"), blocks.alias("blocks"),
        F.when(large, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), bins)).alias("bin"),
        F.pmod(F.xxhash64("id"), blocks).alias("block"),
    )
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "id", "unit", "copies", "component", "large", "bin", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    counted = paired.groupBy("large", "bin", "low", "high").applyInPandas(_count_links, "id bigint, linked bigint")
    return counted.groupBy("id").agg(F.sum("linked").alias("linked"))


def near_duplicate_vectors(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """Link vectors of the same label whose cosine similarity is at least 0.98.

    Needs ``vec_id`` (integer), ``embedding`` (array of numbers) and ``label``;
    other columns are ignored. Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable over links, itself included) and ``kept`` (whether that
    is the vector itself).

    Cosines are computed in double precision, so no pair below the limit is
    linked. Vectors that are NULL, empty, all zero, or hold a NULL or a number
    that is not finite link with nothing, nor do vectors without a label or of
    different lengths. Equal vectors are compared once, as one. An empty table
    gives an empty result.
    """
    source = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), "label"
    )
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    checked = source.withColumn("usable", F.coalesce(usable & F.col("label").isNotNull() & F.col("id").isNotNull(), F.lit(False)))
    equal = materialize(
        checked.where("usable")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select("*", F.xxhash64("label", F.size("vector")).alias("part"), _unit("vector").alias("unit"))
    )
    units = equal.select("id", "part", "copies", "unit")
    centres = units.groupBy("part").agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("centre"))
    placed = join_usually_small(units.drop("copies"), centres, ["part"]).mapInPandas(
        _place, "id bigint, part bigint, unit array<double>, turn int, key bigint"
    )
    order = ["turn", "part", "key", "id"]
    sorted_rows = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    pairs = materialize(sorted_rows.mapInPandas(_link, "a bigint, b bigint").distinct())

    components = materialize(connected_components(pairs).withColumnRenamed("node", "id"))
    linked = _links_within(units.join(components, "id"), block)
    found = equal.join(linked, "id", "left").join(components, "id", "left").select(
        "label",
        "vector",
        (F.coalesce("linked", "copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    results = checked.where("usable").join(found, ["label", "vector"]).select("id", "links", "component")
    alone = checked.where("NOT usable").select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("component"))
    return results.union(alone).select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
