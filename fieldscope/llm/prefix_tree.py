"""Tree of shared conversation openings.

Every turn becomes an id of 16 bytes and a conversation the string of its turns'
ids, so conversations with the same first turns have the same first bytes. The
strings are sorted over the cluster, and each task arranges its share in adaptive radix
trees: a node has room for few or for all next bytes, as needed, and bytes without a
branch are skipped. Depths that end a turn are the nodes of the result.

A node that lies on the first or last path of a task's tree may go on in the next task.
Only these few nodes are merged afterwards, so no task has to hold a popular
opening's conversations alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.batches import hold_few_texts
from fieldscope.sources.sinks import materialize

#: Bytes of a turn's id: four for the length of its text, twelve of its digest.
TURN_BYTES = 16
TREE_CONVERSATIONS = 20_000
_NARROW = 16


class _Node:
    """A branching of the keys, or the end of some, after their first ``end`` bytes."""

    __slots__ = ("key", "end", "labels", "kids", "places", "ids")

    def __init__(self, key: bytes, end: int):
        self.key, self.end, self.ids = key, end, []
        self.labels, self.kids, self.places = bytearray(), [], None

    def find(self, byte: int) -> int:
        """Place of the child that goes on with this byte, or -1."""
        return self.labels.find(byte) if self.places is None else self.places[byte]

    def add(self, byte: int, kid: _Node) -> None:
        """Add a child. Up to 16 are searched; with more, a table of all bytes names their places."""
        self.labels.append(byte)
        self.kids.append(kid)
        if self.places is not None:
            self.places[byte] = len(self.kids) - 1
        elif len(self.kids) > _NARROW:
            self.places = [self.labels.find(b) for b in range(256)]


def _shared(a: bytes, b: bytes, start: int, end: int) -> int:
    """The first place from ``start`` where the keys differ, ``end`` if there is none."""
    if a[start:end] == b[start:end]:
        return end
    while end - start > 1:
        middle = (start + end) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            end = middle
    return start


def radix_tree(keys: list[bytes], ids: list[int]) -> _Node:
    """The tree of all keys; the ids of equal keys stay in order."""
    root = _Node(b"", 0)
    for key, conv_id in zip(keys, ids):
        node = root
        while node.end < len(key):
            at = node.find(key[node.end])
            if at < 0:
                leaf = _Node(key, len(key))
                node.add(key[node.end], leaf)
                node = leaf
                break
            kid = node.kids[at]
            split = _shared(key, kid.key, node.end, min(kid.end, len(key)))
            if split < kid.end:
                fork = _Node(key, split)
                fork.add(kid.key[split], kid)
                node.kids[at] = kid = fork
            node = kid
        node.ids.append(conv_id)
    return root


class _Row(NamedTuple):
    """A node of the result. Those that may go on in other tasks have a ``node``, and their sums leave out such nodes."""

    conv_id: int
    depth: int
    parent_conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends_sha256: str | None
    parent: bytes | None
    node: bytes | None
    chars: int
    first_end: int | None
    ends: str | None


def _digests(key: bytes) -> list[bytes]:
    """A digest of the first 0, 1, 2 ... turns of a key."""
    state = xxhash.xxh3_128()
    found = [state.digest()]
    for at in range(0, len(key), TURN_BYTES):
        state.update(key[at : at + TURN_BYTES])
        found.append(state.digest())
    return found


def tree_rows(keys: list[bytes], ids: list[int]) -> list[_Row]:
    """The turn-aligned nodes over sorted keys, all sums within them."""
    edges = [(key, _digests(key)) for key in (keys[0], keys[-1])]
    rows: list[_Row] = []
    #: For each radix node on the way: conversations, smallest one, and the rows right below.
    results: dict[int, tuple[int, int, list[int]]] = {}
    waiting = [(radix_tree(keys, ids), -1, False)]
    while waiting:
        node, start, ready = waiting.pop()
        if not ready:
            waiting.append((node, start, True))
            waiting += [(kid, node.end, False) for kid in node.kids]
            continue
        below = [results.pop(id(kid)) for kid in node.kids]
        n = len(node.ids) + sum(b[0] for b in below)
        lowest = min([*node.ids[:1], *(b[1] for b in below)])
        tops = [row for b in below for row in b[2]]
        for end in range(node.end - node.end % TURN_BYTES, start, -TURN_BYTES):
            depth, prefix = end // TURN_BYTES, node.key[:end]
            name = next((digests[depth] for key, digests in edges if key[:end] == prefix), None)
            chars = int.from_bytes(prefix[-TURN_BYTES:][:4], "big")
            inner = [rows[row] for row in tops if rows[row].node is None]
            leaves, saved = sum(r.n_leaves for r in inner), sum(r.saved_tokens for r in inner)
            own = node.ids if end == node.end else []
            ends = ",".join(map(str, own))
            for row in tops:
                rows[row] = rows[row]._replace(parent=name) if name else rows[row]._replace(parent_conv_id=lowest)
            if name is None:
                saved += (n - 1) * chars
                digest = hashlib.sha256(ends.encode()).hexdigest()
                rows.append(_Row(lowest, depth, None, n, len(inner), leaves or 1, saved, digest, None, None, 0, None, None))
            else:
                first = own[0] if own else None
                rows.append(_Row(lowest, depth, None, n, len(inner), leaves, saved, None, None, name, chars, first, ends or None))
            tops = [len(rows) - 1]
        results[id(node)] = (n, lowest, tops)
    return rows


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's joined ``ends``, which are hashed piece by piece in their order."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch["node"], batch["ends"]):
                if name == node:
                    state.update(b"," + text.encode())
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    pieces = ends.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends")
    return pieces.mapInPandas(digest, "node binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add up ``n_leaves`` and ``saved_tokens`` of each node and all nodes below it.

    Each step doubles the number of levels that the sums reach down.
    """
    sums = nodes.select("node", F.col("parent").alias("up"), "n_leaves", "saved_tokens")
    for _ in range(int(nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]).bit_length()):
        given = sums.where("up IS NOT NULL").groupBy(F.col("up").alias("node"))
        given = given.agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        further = sums.select(F.col("node").alias("up"), F.col("up").alias("next"))
        sums = materialize(
            sums.join(given, "node", "left")
            .join(further, "up", "left")
            .select(
                "node",
                F.col("next").alias("up"),
                (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            )
        )
    return sums.drop("up")


def _merged_edges(edges: DataFrame) -> DataFrame:
    """The nodes that several tasks may have met, one row each."""
    merged = materialize(
        edges.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            *[F.first(c, ignorenulls=True).alias(c) for c in ("depth", "parent", "chars")],
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        )
    )
    kids = merged.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    children = F.col("n_children") + F.coalesce("kids", F.lit(0))
    nodes = materialize(
        merged.join(kids, "node", "left")
        .withColumn("n_children", children)
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("bigint"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars"))
    )
    ends = _end_digests(edges.where("ends IS NOT NULL").select("node", "first_end", "ends"))
    return nodes.drop("n_leaves", "saved_tokens").join(_subtree_sums(nodes), "node").join(ends, "node", "left")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn: ``conv_id`` and ``turns``, an array of ``role`` and ``text``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, NULL first, and
    equal ones by role and text. NULL roles and texts become empty. Rows without a ``conv_id`` are left out.
    """
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    lists = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
    return lists.agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")
    )


def _turn_id(turn: Column) -> Column:
    """A turn's id in hexadecimal digits."""
    digest = F.md5(F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"]))
    return F.concat(F.lpad(F.hex(F.length(turn["text"])), 8, "0"), F.substring(digest, 1, 2 * TURN_BYTES - 8))


def prefix_tree(conversations: DataFrame, tree_conversations: int = TREE_CONVERSATIONS) -> DataFrame:
    """One node for every distinct sequence of first turns, from none to whole conversations.

    ``conversations`` has a ``conv_id`` (unique integer) and ``turns`` as ``gather_turns`` gives them,
    maybe an empty array. The conversations that begin with a node's turns are its members. Returns

    * ``conv_id``, the smallest member, ``depth``, the number of turns, and ``parent_conv_id``,
      the ``conv_id`` of the node one turn shorter (NULL for the root), which together name the node;
    * ``n_convs``, its members, ``n_children``, and ``n_leaves``, the nodes without children in its subtree;
    * ``saved_tokens``, the characters that need not be read again when members share the turns: over its subtree,
      the last turn's length for each member but one;
    * ``ends_sha256``, the digest of the ids, ascending and joined by commas, of the members that end here.

    An empty table has no nodes. Only the ids of a conversation's turns are held together, not their texts.
    """
    hold_few_texts(conversations.sparkSession)
    turn_ids = F.unhex(F.array_join(F.transform("turns", _turn_id), ""))
    keys = materialize(conversations.select(F.col("conv_id").cast("bigint"), turn_ids.alias("key")))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting_keys, waiting_ids = [], []
        for batch in batches:
            for start in range(0, len(batch), tree_conversations):
                part = batch.iloc[start : start + tree_conversations]
                waiting_keys += part["key"].tolist()
                waiting_ids += part["conv_id"].tolist()
                if len(waiting_ids) >= tree_conversations:
                    yield pd.DataFrame(tree_rows(waiting_keys, waiting_ids))
                    waiting_keys, waiting_ids = [], []
        if waiting_ids:
            yield pd.DataFrame(tree_rows(waiting_keys, waiting_ids))

    kinds = (
        "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
        "ends_sha256 string, parent binary, node binary, chars bigint, first_end bigint, ends string"
    )
    found = materialize(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(grow, kinds))
    edges = materialize(_merged_edges(found.where("node IS NOT NULL")))
    nodes = found.where("node IS NULL").unionByName(edges, allowMissingColumns=True)
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("edge_parent"))
    # A popular node may be the parent of many others; there are only a few parents for each task.
    return nodes.join(parents, "parent", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "edge_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
