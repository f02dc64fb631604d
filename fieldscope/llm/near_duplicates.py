"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document gets 256 MinHash values of its five-word shingles, one byte of
each kept. They are cut into 32 sorted orders (trees). In each order, documents
that share a long prefix of values stand side by side, so a document's nearest
places hold its most similar documents. How deep a shared prefix must be thus
adapts to how crowded that part of the order is. Neighbours that share at least
four values are candidates; two documents with a similarity of 0.75 share them
in at least one order with a probability above 0.99999.

The most similar neighbour of each document is confirmed first, on the full shingle
sets, which joins most of every group. Only the regions of a shared prefix that still hold
several groups are then searched whole: first by signatures, to find the documents
that may have a partner in another group, then by the shingle sets of these. Large regions are
dealt out in blocks, each two of them to a task of their own, and tasks return a few
links that join what is similar, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fieldscope.llm.batches import hold_few_texts
from fieldscope.llm.components import connected_components
from fieldscope.llm.joins import join_usually_small
from fieldscope.llm.shingles import shingle_set
from fieldscope.sources.sinks import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
TREES = 32
_LEVELS = 8
_SHARED_BITS = 32
#: Five standard deviations of a 256-value estimate below the similarity asked for.
_LEAST_ESTIMATE = SIMILARITY_PERCENT / 100 - 0.13
_BLOCK = 4096
#: Documents of a region, about, that a block holds.
REGION_BLOCK = 2000


def _multipliers() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 2**31, TREES * _LEVELS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _tree_keys(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One big-endian key of eight MinHash bytes per tree."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for at in range(0, len(short), _BLOCK):
        np.minimum(lowest, (short[at : at + _BLOCK, None] * multipliers).min(axis=0), out=lowest)
    return lowest.astype(np.uint8).view(">i8").astype(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (digest of the shingle set) and ``keys`` of each document.

    ``content`` and ``keys`` are NULL for a text without words.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        multipliers = _multipliers()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, SHINGLE_WORDS)
                if len(found):
                    rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found), _tree_keys(found, multipliers)))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "keys"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        sign, "doc_id bigint, n_shingles bigint, content binary, keys array<bigint>"
    )


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adjacent rows of a sorted partition that share enough values, as pairs ``a`` < ``b``."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        tree, doc = rows["tree"].to_numpy(), rows["doc"].to_numpy()
        prefix = rows["key"].to_numpy(np.int64) >> np.int64(64 - _SHARED_BITS)
        near = (tree[:-1] == tree[1:]) & (prefix[:-1] == prefix[1:])
        a, b = doc[:-1][near], doc[1:][near]
        yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
        held = rows.tail(1)


def _equal_share(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal MinHash values."""
    if not len(a):
        return pd.Series([], dtype="float32")
    same = np.stack(a.to_numpy()).view(np.uint8) == np.stack(b.to_numpy()).view(np.uint8)
    return pd.Series(same.mean(axis=1, dtype=np.float32))


#: Else Spark computes it once to filter and once more for the result, in twice as many Python workers,
#: which stay and hold memory for as long as the session runs tasks.
_estimate = F.pandas_udf(_equal_share, FloatType()).asNondeterministic()


def _candidates(docs: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents that stand side by side in a sorted order."""
    placed = docs.select("doc", "keys", F.posexplode("keys").alias("tree", "key")).select(
        "doc", "tree", "key", F.get("keys", (F.col("tree") + 1) % TREES).alias("tail")
    )
    order = ["tree", "key", "tail", "doc"]
    sorted_rows = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_rows.mapInPandas(_neighbours, "a bigint, b bigint").distinct()


def _promising(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose signatures are similar, with their ``estimate``."""
    keys_a = docs.select(F.col("doc").alias("a"), F.col("keys").alias("keys_a"))
    keys_b = docs.select(F.col("doc").alias("b"), F.col("keys").alias("keys_b"))
    rated = pairs.join(keys_a, "a").join(keys_b, "b").select("a", "b", _estimate("keys_a", "keys_b").alias("estimate"))
    return rated.where(F.col("estimate") >= _LEAST_ESTIMATE)


def _nearest(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Of the pairs whose signatures are similar, the most similar one of each document."""
    good = materialize(_promising(pairs, docs))
    both = good.union(good.select("b", "a", "estimate"))
    best = both.groupBy("a").agg(F.max(F.struct("estimate", "b"))["b"].alias("b"))
    return best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """The whole shingle set of each document, as ``shingles``."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [shingle_set(text, SHINGLE_WORDS).view(np.int64) for text in batch["text"]]})

    return docs.select("doc", "text").mapInPandas(spread, "doc bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    a = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b"))
    sized = pairs.join(a, "a").join(b, "b").select(
        "a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes")
    )
    return sized.where(100 * F.col("shared") >= SIMILARITY_PERCENT * (F.col("sizes") - F.col("shared"))).select("a", "b")


_REGION = ["tree", "prefix"]
_TASK = [*_REGION, "one", "other"]


def _dealt(rows: DataFrame, block: int, details: DataFrame) -> DataFrame:
    """Rows, with the ``details`` of their documents, sorted so that those of different groups of a region meet in a task.

    Regions of one group are left out. A region of up to ``block`` rows is one task. Of a larger one, each
    two blocks meet in one, but for those of its largest group, whose members need not meet each other.
    """
    sizes = rows.groupBy(*_REGION, "group").agg(F.count(F.lit(1)).alias("n")).groupBy(*_REGION)
    regions = sizes.agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n")).where("main.n < n")
    regions = regions.select(
        *_REGION,
        F.col("main.group").alias("main"),
        (F.col("n") <= block).alias("small"),
        F.ceil(F.col("main.n") / block).cast("int").alias("mains"),
        F.ceil((F.col("n") - F.col("main.n")) / block).cast("int").alias("others"),
    )
    main, place = F.col("group") == F.col("main"), F.xxhash64("doc")
    own = F.when(main, F.pmod(place, F.col("mains"))).otherwise(F.col("mains") + F.pmod(place, F.col("others"))).cast("int")
    met = F.sequence(F.when(main, F.col("mains")).otherwise(F.lit(0)), F.col("mains") + F.col("others") - 1)
    tasks = F.transform(met, lambda x: F.struct(F.least(x, "own").alias("one"), F.greatest(x, "own").alias("other")))
    alone = F.array(F.struct(F.lit(0).alias("one"), F.lit(0).alias("other")))
    placed = rows.join(regions, _REGION).withColumn("own", own)
    spread = placed.select(*rows.columns, F.inline(F.when(F.col("small"), alone).otherwise(tasks)))
    return spread.join(details, "doc").repartition(*_TASK).sortWithinPartitions(*_TASK)


def _whole_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows of whole regions or blocks, with the number of each row's one."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(rows):
            continue
        names = rows[_TASK].to_numpy()
        number = np.concatenate([[0], np.cumsum((names[1:] != names[:-1]).any(axis=1))])
        end = int(np.searchsorted(number, number[-1]))
        if end:
            yield rows.iloc[:end], number[:end]
        held = rows.iloc[end:]
    if held is not None and len(held):
        yield held, np.zeros(len(held), np.int64)


def _with_partner(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows whose signature is similar to that of a row of another group."""
    for rows, task in _whole_tasks(batches):
        group, values = rows["group"].to_numpy(), np.stack(rows["keys"].to_numpy()).view(np.uint8)
        found = np.zeros(len(rows), bool)
        for step in range(1, len(rows)):
            together = task[:-step] == task[step:]
            if not together.any():
                break
            first = np.flatnonzero(together & (group[:-step] != group[step:]) & ~(found[:-step] & found[step:]))
            near = first[(values[first] == values[first + step]).mean(axis=1) >= _LEAST_ESTIMATE]
            found[near] = found[near + step] = True
        yield rows.loc[found, ["doc", "group", *_REGION]]


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the shingle sets are similar enough to each other, as a matrix."""
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts > 1
    owners, columns = owners[common[columns]], (np.cumsum(common) - 1)[columns[common[columns]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    shared = np.zeros((len(sets), len(sets)))
    for at in range(0, int(common.sum()), _BLOCK):
        own = slice(*np.searchsorted(columns, [at, at + _BLOCK]))
        held = np.zeros((len(sets), _BLOCK), np.float32)
        held[owners[own], columns[own] - at] = 1
        shared += held @ held.T
    return 100 * shared >= SIMILARITY_PERCENT * (sizes[:, None] + sizes - shared)


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join all similar rows of a region or of two blocks, fewer than it has rows."""
    for rows, task in _whole_tasks(batches):
        docs, sets = rows["doc"].to_numpy(), rows["shingles"].to_numpy()
        starts = np.flatnonzero(np.diff(task, prepend=-1))
        links = []
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            near = _similar(list(sets[start:end]))
            lowest, before = np.arange(end - start), None
            while before is None or (lowest != before).any():
                before, lowest = lowest, np.where(near, lowest, end - start).min(axis=1, initial=end - start)
                lowest = np.minimum(before, lowest)
            joined = np.flatnonzero(lowest != np.arange(end - start))
            links.append(np.stack([docs[start:end][lowest[joined]], docs[start:end][joined]], axis=1))
        yield pd.DataFrame(np.concatenate(links), columns=["a", "b"])


def _links_between_groups(docs: DataFrame, sets: DataFrame, block: int) -> DataFrame:
    """Links that join all similar documents of different groups that share a region."""
    placed = docs.select("doc", "group", F.posexplode("keys").alias("tree", "key"))
    rows = placed.select("doc", "group", "tree", F.shiftright("key", 64 - _SHARED_BITS).alias("prefix"))
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    promising = _dealt(rows, block, docs.select("doc", "keys")).mapInPandas(_with_partner, kinds).distinct()
    return _dealt(materialize(promising), block, sets).mapInPandas(_linked, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, region_block: int = REGION_BLOCK) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75.

    Needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    reachable over similar documents, the document itself included) and
    ``kept`` (whether that is the document itself), one row per input row.

    * A text of fewer than five words counts as one shingle.
    * NULL texts and texts without words have no shingles and are their own component.
    * Rows without a ``doc_id`` are not grouped: ``component_id`` is NULL and ``kept`` true.
    * Rows that repeat a ``doc_id`` and text share one answer.
    * An empty table gives an empty result.
    """
    hold_few_texts(docs.sparkSession)
    signed = materialize(signatures(docs))
    groups = materialize(
        signed.where("content IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc"), F.first("keys").alias("keys"))
    )
    adjacent = materialize(_candidates(groups))
    # Whoever shares a region has an adjacent document there, so these are all the sets that are needed.
    involved = adjacent.select(F.col("a").alias("doc")).union(adjacent.select("b")).distinct()
    texts = join_usually_small(docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text"), involved, ["doc"], "left_semi")
    if not signed.where("content IS NOT NULL").groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").isEmpty():
        texts = texts.dropDuplicates(["doc"])
    sets = materialize(_shingle_sets(texts))
    first = connected_components(_confirmed(_nearest(adjacent, groups), sets))
    grouped = groups.join(first.withColumnRenamed("node", "doc"), "doc", "left").join(involved, "doc", "left_semi")
    apart = materialize(grouped.select("doc", F.coalesce("component", "doc").alias("group"), "keys"))
    links = first.toDF("a", "b").union(_links_between_groups(apart, sets, region_block))
    found = groups.select("content", "doc").join(
        connected_components(links).withColumnRenamed("node", "doc"), "doc", "left"
    )
    labels = found.select("content", F.coalesce("component", "doc").alias("component_id"))
    joined = signed.select("doc_id", "n_shingles", "content").join(labels, "content", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    All columns stay. Of rows that repeat a ``doc_id`` one stays; rows without a ``doc_id`` all stay.
    """
    judged = near_duplicates(docs).where("doc_id IS NOT NULL").groupBy("doc_id")
    found = materialize(judged.agg(F.bool_and("kept").alias("kept"), (F.count(F.lit(1)) > 1).alias("repeated")))
    single = join_usually_small(docs, found.where("repeated OR NOT kept").select("doc_id"), ["doc_id"], "left_anti")
    repeated = join_usually_small(docs, found.where("repeated AND kept").select("doc_id"), ["doc_id"], "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id"]))
