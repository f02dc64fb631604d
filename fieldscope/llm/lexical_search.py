"""Ranked lexical search: exact maximum inner products over ball trees.

A document's score for a query is the inner product of the query's term counts with the
document's term weights. Each task arranges its documents in trees. A node knows
the centre of its documents' weights and the largest distance from it, which bounds
the score of all documents below. Nodes are visited best first until no bound reaches
the lowest score kept, so most documents are never scored. Bounds are rounded
up, and scores are computed in integers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fieldscope.llm.batches import hold_few_texts
from fieldscope.sources.sinks import materialize

#: Characters, about, of the queries that are answered together.
QUERY_BLOCK = 1_000_000
TREE_DOCS = 20_000
_LEAF_DOCS = 64
#: Far above the rounding errors of sums of doubles, relative to the numbers summed.
_SLACK = 1e-9
#: Letters, digits and all bytes beyond ASCII belong to terms; capitals become small letters.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text, in order: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class _Tree:
    """Documents as sparse weight vectors, ordered so that each node holds a run of them."""

    def __init__(self, docs: np.ndarray, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, vocabulary: int):
        self._vocabulary = vocabulary
        self.docs, self._starts, self._terms, self._weights = docs, starts, terms, weights
        self._squares = np.add.reduceat(weights.astype(np.float64) ** 2, starts[:-1])
        order, self.nodes = np.arange(len(docs)), []
        self._split(order)
        entries, lengths = self._entries(order)
        self.docs, self._terms, self._weights = docs[order], terms[entries], weights[entries]
        self._starts = np.concatenate([[0], np.cumsum(lengths)])

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the rows' terms, and their number in each row."""
        lengths = self._starts[rows + 1] - self._starts[rows]
        before = np.cumsum(lengths) - lengths
        return np.repeat(self._starts[rows] - before, lengths) + np.arange(lengths.sum()), lengths

    def _split(self, order: np.ndarray) -> None:
        """Reorder the documents and list the nodes: first and last document, children, centre and radius."""
        waiting = [(0, len(order), None)]
        while waiting:
            first, end, parent = waiting.pop()
            rows = order[first:end]
            entries, lengths = self._entries(rows)
            terms, weights = self._terms[entries], self._weights[entries].astype(np.float64)
            starts = np.cumsum(lengths) - lengths
            centre = np.bincount(terms, weights, self._vocabulary) / len(rows)
            length = float(centre @ centre)

            def distances(point: np.ndarray, square: float) -> np.ndarray:
                return self._squares[rows] - 2 * np.add.reduceat(weights * point[terms], starts) + square

            apart = distances(centre, length)
            radius = float(np.sqrt(np.max(apart + _SLACK * (self._squares[rows] + length)))) * (1 + _SLACK)
            used = np.flatnonzero(centre)
            if parent is not None:
                self.nodes[parent][2].append(len(self.nodes))
            self.nodes.append((first, end, [], used, centre[used], radius))
            if len(rows) <= _LEAF_DOCS:
                continue
            # Two documents far from each other; every document goes to the nearer one's half.
            sides = []
            far = int(np.argmax(apart))
            for _ in range(2):
                own = slice(starts[far], starts[far] + lengths[far])
                point = np.bincount(terms[own], weights[own], self._vocabulary)
                sides.append(distances(point, float(self._squares[rows[far]])))
                far = int(np.argmax(sides[-1]))
            order[first:end] = rows[np.argsort(sides[0] - sides[1], kind="stable")]
            middle = (first + end) // 2
            waiting += [(first, middle, len(self.nodes) - 1), (middle, end, len(self.nodes) - 1)]

    def search(self, query: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge this tree's documents into the ``best`` scores and documents found so far."""
        norm = float(np.sqrt(query @ query))

        def bound(node: int) -> float:
            _, _, _, used, centre, radius = self.nodes[node]
            return (float(centre @ query[used]) + norm * radius) * (1 + _SLACK)

        scores, docs = best
        waiting = [(-bound(0), 0)]
        while waiting:
            highest, node = heapq.heappop(waiting)
            lowest = int(scores[-1]) if len(scores) == k else 1
            if -highest < lowest:
                break
            first, end, children, *_ = self.nodes[node]
            if children:
                for child in children:
                    heapq.heappush(waiting, (-bound(child), child))
                continue
            at = self._starts[first : end + 1]
            own = slice(at[0], at[-1])
            found = np.add.reduceat(self._weights[own] * query[self._terms[own]], at[:-1] - at[0])
            good = found >= lowest
            if good.any():
                scores, docs = np.concatenate([scores, found[good]]), np.concatenate([docs, self.docs[first:end][good]])
                order = np.lexsort((docs, -scores))[:k]
                scores, docs = scores[order], docs[order]
        return scores, docs


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The queries in blocks of bounded text, one block at a time."""
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append(item)
        size += len(item["text"] or "")
        if size >= QUERY_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms, and which terms of the vocabulary it has how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms_of(text)
                found = Counter(map(vocabulary.get, words))
                found.pop(None, None)
                rows.append((doc_id, len(words), list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return docs.mapInPandas(count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


def _best_in_tasks(counted: DataFrame, queries: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int, k: int, tree_docs: int) -> DataFrame:
    """The best documents of every task for each query: ``query``, ``doc_id`` and ``score``."""

    def grow(batch: pd.DataFrame) -> _Tree:
        lengths = batch["terms"].map(len).to_numpy()
        terms, counts = (np.concatenate(batch[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
        damping = 25 + 75 * batch["n"].to_numpy(np.int64) * n_docs // n_terms
        held = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, lengths))
        return _Tree(batch["doc_id"].to_numpy(np.int64), np.concatenate([[0], np.cumsum(lengths)]), terms, weights[terms] * held, len(weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def visit(waiting: list[pd.DataFrame]) -> None:
            tree = grow(pd.concat(waiting))
            query = np.zeros(len(weights), np.int64)
            for at, terms in enumerate(queries):
                own = np.fromiter(terms, np.int64, len(terms))
                query[own] = list(terms.values())
                best[at] = tree.search(query, best[at], k)
                query[own] = 0

        waiting, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), tree_docs):
                waiting.append(batch.iloc[start : start + tree_docs])
                size += len(waiting[-1])
                if size >= tree_docs:
                    visit(waiting)
                    waiting, size = [], 0
        if size:
            visit(waiting)
        for at, (scores, docs) in enumerate(best):
            yield pd.DataFrame({"query": at, "doc_id": docs, "score": scores})

    return counted.where(F.size("terms") > 0).mapInPandas(search, "query int, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10, tree_docs: int = TREE_DOCS) -> DataFrame:
    """The ``k`` highest-scoring documents for each item, by the words they share.

    ``docs`` needs ``doc_id`` (integer) and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A rare term weighs more than a common one, further occurrences of a term
    count ever less, and long documents are damped. Only scores above 0 are listed; equal scores rank by ``doc_id``.
    NULL and empty texts match nothing, and rows without a ``doc_id`` are left out. Each row of ``items`` is a query
    of its own, also if it repeats an ``item_id``. No items or no documents give no rows.

    Items are answered in blocks of a million characters. Each block reads the documents once.
    """
    spark = docs.sparkSession
    hold_few_texts(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")
    asked = items.select("item_id", "text")
    answers = []
    for block in _blocks(asked):
        words = [Counter(terms_of(item["text"])) for item in block]
        vocabulary = {term: at for at, term in enumerate(dict.fromkeys(term for query in words for term in query))}
        queries = [Counter({vocabulary[term]: n for term, n in query.items()}) for query in words]
        counted = materialize(_count_terms(texts, vocabulary))
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not vocabulary or not n_terms:
            continue
        # One row per term of the block's queries at most.
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))])
        found = _best_in_tasks(counted, queries, weights, n_docs, n_terms, k, tree_docs)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(at, item["item_id"]) for at, item in enumerate(block)], f"query int, item_id {dict(asked.dtypes)['item_id']}")
        answers.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not answers:
        return asked.where("false").selectExpr("item_id", "int(NULL) AS rank", "bigint(NULL) AS doc_id", "bigint(NULL) AS score")
    result = answers[0]
    for answer in answers[1:]:
        result = result.union(answer)
    return result
